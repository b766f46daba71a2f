"""Read and write CSV with a header row, doubled quotes, UTC timestamps and no trimming.

Tables are stored at `train/<table>.csv` or `test/test_<table>.csv`, as a file or a folder of files.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StringType, StructField, StructType

from holdfast.dataset import Dataset
from holdfast.runtime import run_concurrently
from holdfast.sources.fields import parse_field_or_fail
from holdfast.sources.folders import reserve_output_path
from holdfast.sources.schemas import DATASET_PREFIXES, DATASET_SCHEMAS

# Multiline CSV files are not splittable (one task reads each file), so keep them small.
ROWS_PER_FILE = 250_000

# Uncompressed CSV is much larger than Parquet, so tables above this row count are gzipped.
MAX_PLAIN_ROWS = 1_000_000

# Maps column names to CSV header names where they differ.
_HEADINGS = {"event_time": "timestamp"}

_DIALECT = {
    "header": True,
    "escape": '"',
    # If unset, this defaults to the NUL character, which is then dropped from quoted values.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def csv_path(folder: str, dataset: str, table: str) -> str:
    """Return the CSV path of a table in the 'train' or 'test' dataset."""
    return f"{folder}/{dataset}/{DATASET_PREFIXES[dataset]}{table}.csv"


def write_csv(
    df: DataFrame, path: str, rows_per_file: int = 0, compression: str = "none"
) -> None:
    """Write a CSV folder, overwriting previous output. `rows_per_file=0` means no limit."""
    writer = df.withColumnsRenamed(_HEADINGS).write.mode("overwrite")
    writer = writer.options(**_DIALECT, lineSep="\n", maxRecordsPerFile=rows_per_file)
    writer.csv(reserve_output_path(df.sparkSession, path), compression=compression)


def read_csv(
    spark: SparkSession, path: str, schema: StructType, **options: object
) -> DataFrame:
    """Read CSV, validating the header against the schema. A malformed record fails the job."""
    reader = spark.read.schema(schema).options(**_DIALECT, **options)
    try:
        return reader.csv(path, mode="FAILFAST", enforceSchema=False)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise FileNotFoundError(f"No CSV file or folder at {path}") from error
        raise


def write_csv_dataset(
    tables: Dataset, folder: str, dataset: str = "train", compression: str | None = None
) -> None:
    """Write the tables of a dataset in the CSV folder layout.

    Large tables are gzipped by default. Set `compression` to a codec or 'none' to override this
    for all tables.
    """

    def write_table_csv(name: str, df: DataFrame) -> None:
        codec = compression or ("gzip" if df.count() > MAX_PLAIN_ROWS else "none")
        write_csv(df, csv_path(folder, dataset, name), ROWS_PER_FILE, codec)

    writes = [partial(write_table_csv, name, df) for name, df in tables.tables.items()]
    run_concurrently(tables.web_visits.sparkSession, *writes)


def read_csv_dataset(
    spark: SparkSession,
    folder: str,
    dataset: str = "train",
    one_line_tables: Collection[str] = (),
    line_ending: str | None = None,
) -> Dataset:
    """Load the 'train' or 'test' dataset from the CSV folder layout.

    A missing file fails immediately; a header mismatch or unparseable value fails when it is read.
    Tables in `one_line_tables` must have no line breaks inside values, which lets Spark split their
    files. Other files are read by one task each, since finding record boundaries requires reading
    from the start. Line endings are auto-detected by default, which also normalises those inside
    values; set `line_ending` to preserve them.
    """
    if unknown_tables := set(one_line_tables) - set(DATASET_SCHEMAS):
        raise ValueError(f"A dataset has no table {min(unknown_tables)}")
    line_sep_option = {"lineSep": line_ending} if line_ending else {}
    tables = {}
    for table, schema in DATASET_SCHEMAS.items():
        options = {"multiLine": table not in one_line_tables, **line_sep_option}
        tables[table] = _read_typed_csv(
            spark, csv_path(folder, dataset, table), schema, options
        )
    return Dataset(**tables)


def _read_typed_csv(
    spark: SparkSession, path: str, schema: StructType, options: dict
) -> DataFrame:
    """Read columns as strings and then parse them, as Spark's reader allows only one null token."""
    headers = [_HEADINGS.get(name, name) for name in schema.names]
    string_schema = StructType(
        [StructField(header, StringType()) for header in headers]
    )
    parsed_columns = [
        parse_field_or_fail(col(header), field.dataType, f"{header} of {path}").alias(
            field.name
        )
        for header, field in zip(headers, schema)
    ]
    return read_csv(spark, path, string_schema, **options).select(parsed_columns)
