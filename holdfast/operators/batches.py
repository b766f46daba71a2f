"""Vectorized per-member aggregation over Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def map_members(
    df: DataFrame, aggregate: Callable[[pa.Table], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply `aggregate` to roughly batch-sized tables of complete groups, sorted by `member_id`.

    `member_id` must be non-null and each member's row count bounded. Rows within a member are
    unordered: a single numeric sort key lets Spark sort without comparing rows.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Buffer the last member of each batch, since their rows may continue in later batches.
        buffer = []
        for batch in filter(len, batches):
            member_ids = batch["member_id"].to_numpy()
            last_group_start = int(member_ids.searchsorted(member_ids[-1]))
            if (
                last_group_start
                or buffer
                and buffer[-1]["member_id"][0].as_py() != member_ids[0]
            ):
                yield aggregate(
                    pa.Table.from_batches([*buffer, batch[:last_group_start]])
                )
                buffer = []
            buffer.append(batch[last_group_start:])
        if buffer:
            yield aggregate(pa.Table.from_batches(buffer))

    sorted_df = df.repartition("member_id").sortWithinPartitions("member_id")
    return sorted_df.mapInArrow(aggregate_partition, schema)
