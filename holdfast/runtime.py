"""Spark session setup, checkpointing, and helpers to move small data to and from the driver."""

from __future__ import annotations

import gc
import json
import logging
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import from_json, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 << 20
MAX_CONCURRENT_ACTIONS = 12
MAX_MODEL_BYTES = 1 << 30
MAX_REPORT_ROWS = 1_000

SESSION_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Training, the holdout and every micro-batch reuse the same few hundred generated classes.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Partitioned outputs have few partitions, so tasks can write them without sorting their rows.
    "spark.sql.maxConcurrentOutputFileWriters": "12",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings, none of which affect results."""
    config = {**SESSION_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("holdfast").config(map=config).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python workers at `BATCH_BYTES`, unless a limit is already set."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(BATCH_BYTES))


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It may be unset only in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="holdfast-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_output_folder(
    spark: SparkSession, output_folder: str | None, job_name: str
) -> str:
    """Return `output_folder` if given, otherwise a unique path under the shared folder."""
    if output_folder:
        return output_folder
    folder = f"{get_shared_folder(spark)}/holdfast/{job_name}-{uuid.uuid4().hex}"
    logging.getLogger(__name__).warning(
        "No output folder was given, so outputs go to %s", folder
    )
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable eager cleanup of shuffle files after each action in the block."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def materialize_sequentially(
    spark: SparkSession, *jobs: Callable[[], DataFrame]
) -> list[DataFrame]:
    """Run and checkpoint jobs sequentially, so that only one needs scratch space at a time."""
    results = []
    for job in jobs:
        with freeing_shuffles(spark):
            results.append(materialize(job()))
        # Spark only cleans up unused checkpoints and broadcasts after garbage collection.
        gc.collect()
        spark._jvm.System.gc()
    return results


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a DataFrame, raising ValueError rather than truncating if it exceeds `max_rows`."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"Expected at most {max_rows:,} {description}")
    return rows


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from driver-side rows, with exact size statistics for the optimizer."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def typed_literal(value: Any, data_type: str) -> Column:
    """Build a single literal for a large or nested value; `lit` adds an expression per element."""
    return from_json(lit(json.dumps(value)), data_type)


def broadcast_factory(
    spark: SparkSession, factory: Callable[[], Any]
) -> Callable[[], Any]:
    """Broadcast a factory and return a getter that lazily builds and caches its result.

    The factory and the data it captures are sent to each executor once. Each Python worker calls
    it once and reuses the instance across tasks.
    """
    payload = cloudpickle.dumps(factory)
    if len(payload) > MAX_MODEL_BYTES:
        raise ValueError(f"A model of {len(payload):,} bytes is too large to broadcast")
    broadcast_state = spark.sparkContext.broadcast({"recipe": payload})

    def get_instance() -> Any:
        state = broadcast_state.value
        if "built" not in state:
            state["built"] = cloudpickle.loads(state["recipe"])()
        return state["built"]

    return get_instance


def log_summary(logger: logging.Logger, title: str, summary: DataFrame) -> None:
    """Log a small summary table, one line per row."""
    rows = collect_bounded(summary, MAX_REPORT_ROWS, f"rows in the report '{title}'")
    lines = [
        ", ".join(f"{name}={value}" for name, value in row.asDict().items())
        for row in rows
    ]
    logger.info("%s\n  %s", title, "\n  ".join(sorted(lines)))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def submit_action(spark: SparkSession, action: Callable[[], Any]) -> Callable[[], Any]:
    """Start a Spark action in the background and return a function that blocks on its result."""
    pool = ThreadPoolExecutor(1)
    future = pool.submit(inheritable_thread_target(spark)(action))
    pool.shutdown(wait=False)
    return future.result
