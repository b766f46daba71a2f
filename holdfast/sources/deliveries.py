"""Parse raw CSV deliveries, one row per line, and validate them against their table schemas.

Spark's CSV parser silently repairs improperly closed quotes, so lines are split by regex instead.
Each line is validated independently, which needs no shuffle and also works on streams.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    get,
    isnull,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring_index,
    transform,
    when,
)
from pyspark.sql.types import StringType, StructType

from holdfast.sources.fields import null_if_missing, parse_field
from holdfast.sources.schemas import DATASET_PREFIXES, DATASET_SCHEMAS, RECORD_SCHEMA
from holdfast.sources.tables import write_table

OK = "ok"
MALFORMED = "malformed"
BAD_VALUE = "bad_value"
QUARANTINE = "quarantine"

# Destinations: eight typed tables with source lineage columns, plus the quarantine table.
_ORIGIN_SCHEMA = "file_name string, line_no bigint"
DESTINATION_SCHEMAS = {
    prefix
    + table: "".join(f"{f.name} {f.dataType.simpleString()}, " for f in schema)
    + _ORIGIN_SCHEMA
    for prefix in DATASET_PREFIXES.values()
    for table, schema in DATASET_SCHEMAS.items()
} | {QUARANTINE: f"{_ORIGIN_SCHEMA}, line_text string, status string"}

# A field and its trailing comma: quoted with inner quotes doubled, or not starting with a quote.
_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|(?!")[^,]*+),'


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each non-header line into its `dataset`, `table_name`, `status` and typed values.

    A line is 'malformed' if its table is unknown, a quoted field is improperly closed or the field
    count is wrong, and 'bad_value' if a field cannot be parsed as its type. The `RECORD_SCHEMA`
    columns are populated only for 'ok' lines.
    """
    base_name = substring_index("file_name", "/", -1)
    test_prefix = DATASET_PREFIXES["test"]
    split_df = lines.where(col("line_no") != 1).select(
        "file_name",
        "line_no",
        "line_text",
        when(base_name.startswith(test_prefix), "test")
        .otherwise("train")
        .alias("dataset"),
        regexp_replace(base_name, rf"\A{test_prefix}|\.csv\z", "").alias("table_name"),
        transform(_split_fields(col("line_text")), _unquote).alias("fields"),
    )
    raw_df = split_df.withColumns(
        {f"{name}_text": _get_field(name) for name in RECORD_SCHEMA.names}
    )
    typed_df = raw_df.withColumns(
        {f.name: parse_field(col(f"{f.name}_text"), f.dataType) for f in RECORD_SCHEMA}
    )
    is_valid = col("status") == OK
    return typed_df.withColumn("status", _classify_line()).select(
        "file_name",
        "line_no",
        "line_text",
        "dataset",
        "table_name",
        "status",
        *[when(is_valid, col(name)).alias(name) for name in RECORD_SCHEMA.names],
    )


def stage_records(records: DataFrame, folder: str) -> DataFrame:
    """Write parsed lines to a staging table partitioned by destination.

    Lines are thus parsed once and each destination reads only its own partition. Only rejected
    lines keep their raw text.
    """
    is_valid = col("status") == OK
    target_table = concat(_lookup(DATASET_PREFIXES, "dataset"), "table_name")
    routed_df = records.withColumns(
        {
            "destination": when(is_valid, target_table).otherwise(QUARANTINE),
            "line_text": when(~is_valid, col("line_text")),
        }
    )
    return write_table(
        routed_df, folder, "staged_records", partition_by=["destination"]
    )


def select_destination_rows(destination: str, staged_df: DataFrame) -> DataFrame:
    """Return a destination's staged rows, projected to its columns in `DESTINATION_SCHEMAS`."""
    columns = StructType.fromDDL(DESTINATION_SCHEMAS[destination]).names
    return staged_df.where(col("destination") == destination).select(columns)


def _split_fields(line: Column) -> Column:
    """Split a line into fields, keeping quotes; null if a quoted field is improperly closed."""
    terminated = concat(line, lit(","))
    return when(~line.contains('"'), split(line, ",")).when(
        terminated.rlike(rf"\A(?:{_FIELD_PATTERN})++\z"),
        regexp_extract_all(terminated, lit(_FIELD_PATTERN)),
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return null_if_missing(when(field.startswith('"'), unquoted).otherwise(field))


def _get_field(column: str) -> Column:
    """Return the field for a column, or null if the line's table has no such column."""
    positions = {
        table: schema.names.index(column)
        for table, schema in DATASET_SCHEMAS.items()
        if column in schema.names
    }
    return get("fields", _lookup(positions, "table_name"))


def _classify_line() -> Column:
    field_counts = {table: len(schema) for table, schema in DATASET_SCHEMAS.items()}
    is_well_formed = array_size("fields") == _lookup(field_counts, "table_name")
    type_checks = [
        col(field.name).isNotNull() | isnull(f"{field.name}_text")
        for field in RECORD_SCHEMA
        if field.dataType != StringType()
    ]
    value_status = when(reduce(and_, type_checks), OK).otherwise(BAD_VALUE)
    return when(is_well_formed, value_status).otherwise(MALFORMED)


def _lookup(mapping: dict[str, object], key_col: str) -> Column:
    return coalesce(
        *[when(col(key_col) == key, value) for key, value in mapping.items()]
    )
