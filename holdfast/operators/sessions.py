"""Sessionisation and inactivity detection.

Both use the first and last event of fixed time buckets rather than individual events. The size of
a member's window partition is therefore bounded by the time range, regardless of their row count.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    get,
    lit,
    posexplode,
    timestamp_micros,
    unix_micros,
    when,
)

from holdfast.functions.numbers import floor_div
from holdfast.functions.times import midnight_micros, seconds, to_micros
from holdfast.operators.skew import drop_null_members
from holdfast.programme import WINDOW_END, WINDOW_START

SESSION_TIMEOUT = timedelta(minutes=30)
INACTIVITY_THRESHOLD = timedelta(days=7)


def build_partial_sessions(
    visits_df: DataFrame, timeout: timedelta = SESSION_TIMEOUT
) -> DataFrame:
    """Aggregate visits by member and `timeout`-sized bucket. A bucket never spans two sessions."""
    time_bucket = floor_div(unix_micros("event_time"), to_micros(timeout)).alias(
        "stretch"
    )
    return (
        visits_df.dropna(subset=["member_id", "event_time"])
        .groupBy("member_id", time_bucket)
        .agg(
            F.min("event_time").alias("session_start"),
            F.max("event_time").alias("session_end"),
            count("*").alias("visit_count"),
        )
        .drop("stretch")
    )


def merge_sessions(
    sessions_df: DataFrame, *agg_exprs: Column, timeout: timedelta = SESSION_TIMEOUT
) -> DataFrame:
    """Merge a member's partial or existing sessions that overlap or are at most `timeout` apart."""
    member_window = Window.partitionBy("member_id").orderBy(
        "session_start", "session_end"
    )
    max_previous_end = F.max("session_end").over(
        member_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_micros = unix_micros("session_start") - unix_micros(max_previous_end)
    return (
        sessions_df.withColumn("opens", gap_micros > to_micros(timeout))
        .withColumn("session", count_if("opens").over(member_window))
        .groupBy("member_id", "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("visit_count").alias("visit_count"),
            *agg_exprs,
        )
        .drop("session")
    )


def aggregate_activity_bounds(
    events_df: DataFrame,
    start: date = WINDOW_START,
    end: date = WINDOW_END,
    min_inactivity: timedelta = INACTIVITY_THRESHOLD,
) -> DataFrame:
    """Collect each member's first and last event time per time bucket. Supports streaming input.

    Buckets are `min_inactivity` long, so no qualifying inactivity period fits inside one. The
    bounded-size `outline` array is therefore enough to detect them all.
    """
    start_micros = midnight_micros(start)
    end_micros = midnight_micros(end)
    bucket_size = to_micros(min_inactivity)
    event_micros = unix_micros("event_time")
    buckets = [
        when(
            event_micros.between(bucket_start, bucket_start + bucket_size - 1),
            event_micros,
        )
        for bucket_start in range(start_micros, end_micros, bucket_size)
    ]
    bounds = [agg_func(bucket) for bucket in buckets for agg_func in (F.min, F.max)]
    return (
        drop_null_members(events_df)
        .where(event_micros.between(start_micros, end_micros - 1))
        .groupBy("member_id")
        .agg(array_compact(array(*bounds)).alias("outline"))
    )


def find_inactivity_spells(
    bounds_df: DataFrame,
    end: date = WINDOW_END,
    min_inactivity: timedelta = INACTIVITY_THRESHOLD,
) -> DataFrame:
    """Find gaps of at least `min_inactivity` between events, or from the last event to `end`."""
    next_event_micros = get("outline", col("position") + 1)
    gap_micros = coalesce(next_event_micros, lit(midnight_micros(end))) - col("micros")
    return (
        bounds_df.select(
            "member_id", "outline", posexplode("outline").alias("position", "micros")
        )
        .where(gap_micros >= to_micros(min_inactivity))
        .select(
            "member_id",
            timestamp_micros("micros").alias("silent_from"),
            timestamp_micros(next_event_micros).alias("returned_at"),
            seconds(gap_micros).alias("silent_seconds"),
        )
    )
