"""Read and write Parquet tables at `<folder>/<name>.parquet`, each a file or a folder of files."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from holdfast.dataset import Dataset
from holdfast.runtime import SESSION_SETTINGS
from holdfast.sources.folders import reserve_output_path
from holdfast.sources.schemas import DATASET_PREFIXES, DATASET_SCHEMAS, SCHEMAS

FILES_PER_BATCH = 10_000
ALL_FILES = 2**31 - 1

OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


def table_path(folder: str, name: str) -> str:
    """Return the path of the named Parquet table in a folder."""
    return f"{folder}/{name}.parquet"


def read_table(
    spark: SparkSession, folder: str, name: str, dataset: str = "train"
) -> DataFrame:
    """Read an input table with its declared schema."""
    path = table_path(folder, DATASET_PREFIXES[dataset] + name)
    return spark.read.schema(SCHEMAS[name]).parquet(path).select(SCHEMAS[name].names)


def read_dataset(
    spark: SparkSession, folder: str, dataset: str = "train", labels: bool = True
) -> Dataset:
    """Read the 'train' or 'test' dataset. If `labels` is false, `churn_labels` is never opened."""
    table_names = [name for name in DATASET_SCHEMAS if labels or name != "churn_labels"]
    return Dataset(
        **{name: read_table(spark, folder, name, dataset) for name in table_names}
    )


def stream_table(
    spark: SparkSession,
    folder: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
    dataset: str = "train",
) -> DataFrame:
    """Read an input table as a stream that processes each file once."""
    reader = spark.readStream.schema(SCHEMAS[name])
    reader = reader.options(
        recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch
    )
    # A file stream needs a folder or a glob. The braces make this a glob, so single files work too.
    return reader.parquet(table_path(folder, f"{{{DATASET_PREFIXES[dataset]}{name}}}"))


def write_table(
    frame: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a table, overwriting any previous output of that name, and return it as read back."""
    path = reserve_output_path(frame.sparkSession, table_path(folder, name))
    conf = frame.sparkSession.conf
    if partition_by and conf.get(OPEN_FILES_SETTING, None) is None:
        # Without concurrent file writers, each task would first sort all its rows by partition.
        conf.set(OPEN_FILES_SETTING, SESSION_SETTINGS[OPEN_FILES_SETTING])
    writer = frame.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(path)
    stored_df = frame.sparkSession.read.schema(frame.schema).parquet(path)
    return stored_df.select(frame.columns) if partition_by else stored_df


def overwrite_day_partition(
    frame: DataFrame, folder: str, name: str, date_col: str, day: date
) -> DataFrame:
    """Overwrite the partition for `day` with that day's rows, if any, and return the full table."""
    path = reserve_output_path(frame.sparkSession, table_path(folder, name))
    partition_df = frame.where(frame[date_col] == day).drop(date_col)
    partition_df.write.mode("overwrite").parquet(f"{path}/{date_col}={day}")
    return (
        frame.sparkSession.read.schema(frame.schema).parquet(path).select(frame.columns)
    )
