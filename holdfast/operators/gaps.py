"""Time gaps between a member's consecutive events, and their summary statistics.

Light (non-skewed) members need one shuffle and spillable sorts, and are aggregated with window
functions or in batches. For heavy (skewed) members, events are sorted within time ranges and only
the range of gaps containing the median is sorted, so no task processes more than one range. Gaps
are kept as integer microseconds until the final step.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    broadcast,
    col,
    count,
    explode,
    kurtosis,
    lag,
    least,
    lit,
    row_number,
    sequence,
    skewness,
    sqrt,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
    zeroifnull,
)

from holdfast.functions.times import seconds
from holdfast.operators.batches import map_members
from holdfast.operators.ordering import OrderedRows, compute_exact_medians
from holdfast.operators.skew import SkewSplit, split_heavy_members, drop_null_members
from holdfast.runtime import materialize, get_shuffle_partitions

GAP_STATISTICS = ("mean", "median", "min", "max", "skew", "kurt")

_COPIES_PER_CHUNK = 20_000

_MOMENTS = (
    "member_id bigint, n bigint, total bigint, median double, least bigint, most bigint, "
    "skewness double, kurtosis double"
)


def gap_columns(prefix: str) -> list[str]:
    """Return the six gap feature names for a source, such as `usage_gap_mean`."""
    return [f"{prefix}_gap_{statistic}" for statistic in GAP_STATISTICS]


def event_gaps(events: DataFrame) -> DataFrame:
    """Return timestamped events with a per-member `seq` and `gap_seconds` since the prior event."""
    timestamped_events = split_heavy_members(
        events.where(col("event_time").isNotNull())
    )
    return (
        timeline(timestamped_events)
        .union()
        .select(
            "member_id",
            "seq",
            timestamp_micros("micros").alias("event_time"),
            seconds(col("gap")).alias("gap_seconds"),
        )
    )


def gap_features(events: DataFrame | SkewSplit, prefix: str) -> DataFrame:
    """Compute each member's mean, median, min and max gap in seconds, plus skewness and kurtosis.

    Every member with at least one event gets a row. Undefined statistics are set to 0.
    """
    return summarize_timeline(timeline(split_heavy_members(events)), prefix)


def batched_gap_features(events: DataFrame | SkewSplit, prefix: str) -> DataFrame:
    """Compute `gap_features` with one fewer sort, for jobs that already use Python workers."""
    by = ["member_id"]
    moments = split_heavy_members(events).map(
        _light_moments,
        lambda heavy: _aggregate_moments(
            _mark_median_gap(heavy_timeline(heavy), by), by
        ),
    )
    return _features_from_moments(moments.union(), prefix, by)


def mean_gaps(events: DataFrame) -> DataFrame:
    """Compute each member's `gap_mean`, which is null with fewer than two timestamped events.

    Gaps sum to the span between the first and last event, so no sort is needed.
    """
    micros = unix_micros("event_time")
    mean = try_divide(F.max(micros) - F.min(micros), count("event_time") - 1)
    return (
        drop_null_members(events)
        .groupBy("member_id")
        .agg(seconds(mean).alias("gap_mean"))
    )


def timeline(events: SkewSplit) -> SkewSplit:
    """Return each event's `member_id`, `micros`, `seq` and preceding `gap` in microseconds.

    Events with a null timestamp sort first. `gap` is null for them and the first timestamped event.
    """
    return events.map(_light_timeline, heavy_timeline)


def heavy_timeline(events: DataFrame) -> DataFrame:
    """Build the timeline for a few members with unbounded event counts, materialized for reuse."""
    ordered = OrderedRows(
        materialize(_select_event_micros(events)),
        ["micros"],
        ["member_id"],
        lag="micros",
    )
    rows = (
        _expand_instants(ordered.merged()) if ordered.has_large_tie else ordered.rows()
    )
    seq = col("rank").alias("seq")
    gap = (col("micros") - col("previous")).alias("gap")
    return materialize(rows.select("member_id", "micros", seq, gap))


def with_median_gap(heavy: DataFrame, by: Sequence[str] = ("member_id",)) -> DataFrame:
    """Add each group's `median` gap to a heavy-member timeline.

    The medians are broadcast, so the number of groups must be bounded.
    """
    medians = materialize(compute_exact_medians(heavy, "gap", by))
    return heavy.join(broadcast(medians), list(by), "left")


def summarize_timeline(
    rows: SkewSplit, prefix: str, by: Sequence[str] = ("member_id",)
) -> DataFrame:
    """Aggregate a timeline into the six gap features, per member or at a finer grain."""
    with_medians = rows.map(
        lambda light: _mark_middle_gaps(light, by),
        lambda heavy: _mark_median_gap(heavy, by),
    )
    return _features_from_moments(
        with_medians.map(lambda df: _aggregate_moments(df, by)).union(), prefix, by
    )


def _features_from_moments(
    moments: DataFrame, prefix: str, by: Sequence[str]
) -> DataFrame:
    n = col("n").cast("double")
    has_variance = col("least") < col("most")

    # Convert population skewness and kurtosis to bias-corrected sample estimates.
    skew = col("skewness") * sqrt(n * (n - 1)) / (n - 2)
    kurt = ((n + 1) * col("kurtosis") + 6) * (n - 1) / ((n - 2) * (n - 3))
    duration_stats = [try_divide("total", n), *map(col, ("median", "least", "most"))]
    shape_stats = [
        when(has_variance & (n >= 3), skew),
        when(has_variance & (n >= 4), kurt),
    ]
    features = [
        zeroifnull(value).alias(name)
        for name, value in zip(
            gap_columns(prefix), [*map(seconds, duration_stats), *shape_stats]
        )
    ]
    return moments.select(*by, *features)


def _aggregate_moments(gaps: DataFrame, by: Sequence[str]) -> DataFrame:
    # Shifting by a reference gap keeps the moments numerically stable for large, nearly equal gaps.
    shifted_gap = col("gap") - col("origin")
    return gaps.groupBy(*by).agg(
        count("gap").alias("n"),
        F.sum("gap").alias("total"),
        avg("median").alias("median"),
        F.min("gap").alias("least"),
        F.max("gap").alias("most"),
        skewness(shifted_gap).alias("skewness"),
        kurtosis(shifted_gap).alias("kurtosis"),
    )


def _light_moments(events: DataFrame) -> DataFrame:
    """Compute the `_aggregate_moments` statistics for light members.

    This uses a single sort, which is far cheaper than window functions.
    """
    return map_members(_select_event_micros(events), _batch_moments, _MOMENTS)


def _batch_moments(events: pa.Table) -> pa.RecordBatch:
    """Compute gap moments for a batch of complete member histories, with zeros if no gaps exist."""
    sort_keys = [("member_id", "ascending"), ("micros", "ascending")]
    events = events.combine_chunks().sort_by(sort_keys, null_placement="at_start")
    ids = events["member_id"].to_numpy()
    micros = events["micros"]
    members, member_idx = np.unique(ids, return_inverse=True)
    has_gap = (ids[1:] == ids[:-1]) & micros.is_valid().to_numpy()[:-1]
    gaps, member_idx = (
        np.diff(micros.fill_null(0).to_numpy())[has_gap],
        member_idx[1:][has_gap],
    )
    gaps = gaps[np.lexsort((gaps, member_idx))]
    n = np.bincount(member_idx, minlength=len(members))
    starts = np.cumsum(n) - n
    padded_gaps = np.append(gaps, 0)
    total = np.zeros_like(n)
    np.add.at(total, member_idx, gaps)

    def gap_at_rank(rank: np.ndarray | int) -> np.ndarray:
        return padded_gaps[np.where(n > 0, starts + rank, -1)]

    def mean_by_member(values: np.ndarray) -> np.ndarray:
        return np.bincount(member_idx, values, len(members)) / np.maximum(n, 1)

    shifted_gaps = gaps - gap_at_rank(0)[member_idx]
    deviations = shifted_gaps - mean_by_member(shifted_gaps)[member_idx]
    squared_deviations = deviations**2
    variance = np.where(
        gap_at_rank(0) < gap_at_rank(n - 1), mean_by_member(squared_deviations), 1
    )
    return pa.record_batch(
        {
            "member_id": members.astype(np.int64),
            "n": n,
            "total": total,
            "median": gap_at_rank((n - 1) // 2) / 2 + gap_at_rank(n // 2) / 2,
            "least": gap_at_rank(0),
            "most": gap_at_rank(n - 1),
            "skewness": mean_by_member(squared_deviations * deviations) / variance**1.5,
            "kurtosis": mean_by_member(squared_deviations**2) / variance**2 - 3,
        }
    )


def _mark_median_gap(heavy: DataFrame, by: Sequence[str]) -> DataFrame:
    return with_median_gap(heavy, by).withColumn("origin", col("median"))


def _select_event_micros(events: DataFrame) -> DataFrame:
    return events.select("member_id", unix_micros("event_time").alias("micros"))


def _light_timeline(events: DataFrame) -> DataFrame:
    member_window = Window.partitionBy("member_id").orderBy("micros")
    seq = row_number().over(member_window).cast("long")
    gap = col("micros") - lag("micros").over(member_window)
    return _select_event_micros(events).withColumns({"seq": seq, "gap": gap})


def _mark_middle_gaps(light: DataFrame, by: Sequence[str]) -> DataFrame:
    """Copy each group's middle one or two gaps to `median`, and set `origin` to its minimum gap."""
    gap_window = Window.partitionBy(*by).orderBy(asc_nulls_last("gap"))
    full_window = gap_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    mid_offset = (
        2 * row_number().over(gap_window).cast("long")
        - count("gap").over(full_window)
        - 1
    )
    middle_gap = when(F.abs(mid_offset) <= 1, col("gap"))
    return light.withColumns(
        {"median": middle_gap, "origin": F.min("gap").over(full_window)}
    )


def _expand_instants(merged_events: DataFrame) -> DataFrame:
    """Explode events merged by timestamp back to one row per event.

    Any number of events can share a timestamp, so they are repartitioned in chunks to avoid skew.
    """
    num_duplicates = col("rank_here") - 1
    chunk_start = col("chunk")
    copy_index = col("copy")
    chunk_starts = sequence(lit(0), num_duplicates, lit(_COPIES_PER_CHUNK))
    copy_indices = sequence(
        chunk_start, least(chunk_start + (_COPIES_PER_CHUNK - 1), num_duplicates)
    )
    return (
        merged_events.withColumn("chunk", explode(chunk_starts))
        .repartition(
            get_shuffle_partitions(merged_events.sparkSession),
            "member_id",
            "rank",
            "chunk",
        )
        .withColumn("copy", explode(copy_indices))
        .withColumn("rank", col("rank") - num_duplicates + copy_index)
        .withColumn(
            "previous", when(copy_index == 0, col("previous")).otherwise(col("micros"))
        )
    )
