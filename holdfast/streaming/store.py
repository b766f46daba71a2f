"""Incrementally updated Parquet tables with exactly-once batch commits.

Each batch writes its changes to `<table>.parquet/batch=<n>`, followed by a commit marker. Readers
see only committed batches, so a partially written batch has no effect and is overwritten on retry.
Batches that are already committed are skipped. A batch writes only the rows that it changes.

Rows are sorted by a hash of their lookup key and stored in small pages, so a small batch reads
only the pages that contain its keys. Compaction is tiered, so a row is rewritten a logarithmic
number of times.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Generic, TypeVar
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number, shiftright, xxhash64
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from holdfast.operators.skew import (
    SkewSplit,
    filter_by_keys,
    split_heavy_members,
    drop_null_members,
)
from holdfast.runtime import create_local_dataframe, materialize, get_shuffle_partitions
from holdfast.sources.folders import reserve_output_path, leave_marker, list_folder
from holdfast.sources.tables import table_path

# Tiered compaction: every 16th batch compacts the first tier, every 256th the second, and so on.
MERGE_INTERVAL = 16

BY_MEMBER = ("member_id",)
PAGE_ROWS = 500

# Above this many keys the pushdown predicate gets too long, so lookups fall back to a full scan.
MAX_LOOKED_UP_KEYS = 1_000

# Spark pushes IN lists up to this size down to Parquet value by value, longer ones only as a range.
_LISTED_VALUES = 10

_WITHDRAWN, _PLACE = "withdrawn", "key_hash"

Batch = TypeVar("Batch")


@dataclass(frozen=True)
class StoredTable:
    """A table definition. Tables with a `key` are upserted; those without are append-only.

    `found_by` lists the lookup key columns.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    found_by: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        """The column names in the schema."""
        return StructType.fromDDL(self.schema).names

    @property
    def place(self) -> Column:
        """The hash of the lookup key, used as the on-disk sort key."""
        return xxhash64(*self.found_by)


class BatchStore(ABC, Generic[Batch]):
    """An incrementally maintained result in one directory. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder
        self._applied = list_folder(spark, f"{folder}/applied")

    @abstractmethod
    def current(self) -> DataFrame:
        """Return the result as of the last committed batch."""

    @abstractmethod
    def _update(self, batch: Batch) -> None:
        """Write a batch's changes, with exactly one write to each of the store's tables."""

    @property
    def batches(self) -> int:
        """The number of committed batches."""
        return len(self._applied)

    def apply(self, name: str, batch: Batch) -> bool:
        """Apply a batch unless its name is already committed. Return whether it was applied."""
        marker = f"batch-{quote(name, safe='')}"
        if marker in self._applied:
            return False
        self._update(batch)
        leave_marker(self.spark, f"{self.folder}/applied", marker)
        self._applied.add(marker)
        return True

    def _read(self, table: StoredTable, among: DataFrame | None = None) -> DataFrame:
        """Read a table's latest committed snapshot, optionally filtered to the keys in `among`.

        Filtering precedes deduplication, so shuffle size scales with the batch, not the table.
        """
        batch_ids = _live_batches(self.batches - 1)
        df = self._scan(table, batch_ids)
        if batch_ids and among is not None:
            keys_df = materialize(among.distinct())
            df = filter_by_keys(_prefilter_by_keys(df, table, keys_df), keys_df)
        if table.key and len(batch_ids) > 1:
            df = _get_latest_records(df, table.key).where(~col(_WITHDRAWN))
        return df.select(table.columns)

    def _append(self, table: StoredTable, rows: DataFrame) -> DataFrame:
        """Append this batch's rows to a table and return them as stored."""
        rows = rows.select(table.columns)
        if ids_to_compact := _batches_to_compact(self.batches):
            rows = materialize(rows)
            self._write(
                table,
                self._scan(table, ids_to_compact).select(table.columns).union(rows),
            )
            return rows
        self._write(table, rows)
        return self._scan(table, [self.batches]).select(table.columns)

    def _extend_histories(self, table: StoredTable, rows: DataFrame) -> SkewSplit:
        """Append rows and return the affected members' full history, scanning stored rows once."""
        history_df = appended_df = self._append(table, drop_null_members(rows))
        if self.batches:
            stored_df = self._read(table, among=appended_df.select("member_id"))
            history_df = materialize(stored_df).unionByName(appended_df)
        return split_heavy_members(history_df)

    def _upsert(
        self, table: StoredTable, rows: DataFrame, replacing: DataFrame | None = None
    ) -> None:
        """Upsert rows by key. Keys in `replacing` are deleted unless they also appear in `rows`."""
        changes_df = rows.select(*table.columns, lit(False).alias(_WITHDRAWN))
        if self.batches and replacing is not None:
            tombstones_df = replacing.select(*table.key, lit(True).alias(_WITHDRAWN))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        if ids_to_compact := _batches_to_compact(self.batches):
            changes_df = changes_df.withColumn("batch", lit(self.batches))
            versions_df = (
                self._scan(table, ids_to_compact).drop(_PLACE).unionByName(changes_df)
            )
            changes_df = _get_latest_records(versions_df, table.key).drop("batch")
            if len(_live_batches(self.batches)) == 1:
                changes_df = changes_df.where(~col(_WITHDRAWN))
        self._write(table, changes_df)

    def _scan(self, table: StoredTable, batch_ids: Sequence[int]) -> DataFrame:
        schema = f"{table.schema}, {_WITHDRAWN} boolean, {_PLACE} bigint, batch int"
        if not batch_ids:
            return create_local_dataframe(self.spark, [], schema)
        root = table_path(self.folder, table.name)
        reader = self.spark.read.schema(schema).option("basePath", root)
        return reader.parquet(*[f"{root}/batch={batch_id}" for batch_id in batch_ids])

    def _write(self, table: StoredTable, rows: DataFrame) -> None:
        root = reserve_output_path(self.spark, table_path(self.folder, table.name))
        options = {}
        if table.found_by:
            # Each file covers a few contiguous hash ranges, so a key lookup can skip most files.
            # Rebalancing coalesces small ranges and splits those skewed by a heavy member.
            prefix_bits = (2 * get_shuffle_partitions(self.spark)).bit_length()
            hash_prefix = shiftright(table.place, 64 - prefix_bits)
            hashed_df = rows.withColumns({_PLACE: table.place, "_stretch": hash_prefix})
            rows = hashed_df.hint("rebalance", "_stretch").drop("_stretch")
            rows = rows.sortWithinPartitions(_PLACE)
            options = {"parquet.page.row.count.limit": PAGE_ROWS}
        rows.write.mode("overwrite").options(**options).parquet(
            f"{root}/batch={self.batches}"
        )


class StreamStore(BatchStore[DataFrame]):
    """A store updated by a streaming query. No watermark is set, so late data is never dropped."""

    def follow(
        self, stream: DataFrame, interval: str | None = None, feed: str = ""
    ) -> StreamingQuery:
        """Start a query that applies a stream's micro-batches, resuming from its checkpoint.

        The query stops once it has caught up, unless given a trigger `interval` like '5 minutes'.
        Streams that take turns writing to the same store each need a unique `feed` name.
        """
        prefix = f"{feed}-" if feed else ""

        def apply_batch(batch: DataFrame, batch_id: int) -> None:
            self._bind(f"{self.folder}/{prefix}stream")
            if not self.apply(f"{prefix}stream-{batch_id}", batch):
                # A replayed batch must still be executed for Spark to advance its state store.
                batch.write.format("noop").mode("append").save()

        return (
            self._aggregate(stream)
            .writeStream.foreachBatch(apply_batch)
            .outputMode("update")
            .option("checkpointLocation", f"{self.folder}/{prefix}progress")
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
            .start()
        )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all data currently available in a stream and return the result."""
        self.follow(stream).awaitTermination()
        return self.current()

    def _bind(self, folder: str) -> None:
        """Bind the store to the running query's ID. A new query would restart batch IDs at 0."""
        query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        bound_query_ids = list_folder(self.spark, folder)
        if not bound_query_ids:
            leave_marker(self.spark, folder, query_id)
        elif query_id not in bound_query_ids:
            raise RuntimeError(
                f"{self.folder} has lost the progress of the stream that filled it"
            )

    def _aggregate(self, stream: DataFrame) -> DataFrame:
        """Override to add a stateful aggregation. Micro-batches then contain its updated rows."""
        return stream


def _live_batches(batch_id: int) -> list[int]:
    """Return the IDs of the batches that make up a table's snapshot as of `batch_id`."""
    live_ids = []
    while batch_id >= 0:
        live_ids.append(batch_id)
        span = 1
        while batch_id and batch_id % (span * MERGE_INTERVAL) == 0:
            span *= MERGE_INTERVAL
        # The first compaction of each tier also includes batch 0.
        batch_id -= span + (batch_id == span > 1)
    return live_ids


def _batches_to_compact(batch_id: int) -> list[int]:
    """Return the IDs of the earlier batches to compact into `batch_id`."""
    return sorted(set(_live_batches(batch_id - 1)) - set(_live_batches(batch_id)))


def _prefilter_by_keys(
    rows: DataFrame, table: StoredTable, keys_df: DataFrame
) -> DataFrame:
    """Return a superset of the rows matching `keys_df`, pruned using Parquet's page index."""
    if not table.found_by:
        return rows
    key_hashes = (
        keys_df.select(table.place)
        .limit(MAX_LOOKED_UP_KEYS + 1)
        .toArrow()[0]
        .to_pylist()
    )
    if len(key_hashes) > MAX_LOOKED_UP_KEYS:
        return rows
    return rows.where(_build_or_predicate(key_hashes) | col(_PLACE).isNull())


def _build_or_predicate(key_hashes: list[int]) -> Column:
    if len(key_hashes) <= _LISTED_VALUES:
        return col(_PLACE).isin(key_hashes)
    return _build_or_predicate(key_hashes[::2]) | _build_or_predicate(key_hashes[1::2])


def _get_latest_records(versions_df: DataFrame, key: tuple[str, ...]) -> DataFrame:
    window = Window.partitionBy(*key).orderBy(desc("batch"), _WITHDRAWN)
    ranked_df = versions_df.withColumn("_age", row_number().over(window))
    return ranked_df.where(col("_age") == 1).drop("_age")
