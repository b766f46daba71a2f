"""Habit features as a `MemberCalculation`: active days, longest streak and gap dispersion."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, unix_date, zeroifnull

from holdfast.functions.times import MICROS_PER_SECOND, seconds, utc_date
from holdfast.operators.custom import MemberCalculation
from holdfast.operators.gaps import heavy_timeline, with_median_gap
from holdfast.operators.ordering import compute_exact_medians


def _compute_habits(times: np.ndarray) -> dict[str, float]:
    days = np.unique(times.astype("datetime64[D]").astype(np.int64))
    # Gaps and islands: date minus index is constant within a run of consecutive days.
    streak_lengths = np.unique_counts(days - np.arange(len(days))).counts
    gaps = np.diff(times).astype(np.float64)
    return {
        "active_days": len(days),
        "longest_streak": streak_lengths.max(initial=0),
        "gap_mad": _median(abs(gaps - _median(gaps))) / MICROS_PER_SECOND,
    }


def _median(values: np.ndarray) -> float:
    sorted_values, size = np.sort(values), len(values)
    return (
        (sorted_values[(size - 1) // 2] + sorted_values[size // 2]) / 2 if size else 0.0
    )


def _compute_heavy_member_habits(events: DataFrame) -> DataFrame:
    days = events.select(
        "member_id", unix_date(utc_date("event_time")).alias("day")
    ).distinct()
    row_number = F.row_number().over(Window.partitionBy("member_id").orderBy("day"))
    streaks = (
        days.withColumn("streak", col("day") - row_number)
        .groupBy("member_id", "streak")
        .agg(count("day").alias("days"))
        .groupBy("member_id")
        .agg(F.sum("days").alias("active_days"), F.max("days").alias("longest_streak"))
    )
    gaps = heavy_timeline(events)
    deviations = with_median_gap(gaps).withColumn(
        "off", F.abs(col("gap") - col("median"))
    )
    median_deviations = compute_exact_medians(deviations, "off", ["member_id"])
    gap_mad = zeroifnull(seconds(col("median"))).alias("gap_mad")
    return streaks.join(median_deviations, "member_id", "left").select(
        *streaks.columns, gap_mad
    )


# `gap_mad` is the median absolute deviation (MAD) of a member's gaps, in seconds.
HABITS = MemberCalculation(
    results="active_days bigint, longest_streak bigint, gap_mad double",
    calculate=_compute_habits,
    calculate_heavy=_compute_heavy_member_habits,
)
