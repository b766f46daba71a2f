"""Weekly engagement metrics and point-in-time feature snapshots."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    greatest,
    lead,
    lit,
    sequence,
    timestamp_micros,
    zeroifnull,
)

from holdfast.dataset import Dataset, union_all
from holdfast.functions.numbers import not_null_indicator, sum_or_zero
from holdfast.functions.times import utc_date, week_number
from holdfast.operators.gaps import summarize_timeline, timeline
from holdfast.operators.members import rows_per_member
from holdfast.operators.skew import split_heavy_members, drop_null_members
from holdfast.programme import WINDOW_START, WINDOW_WEEKS

SNAPSHOT_COUNTS = ("title_count", "title_nunique", "claim_count")
SNAPSHOT_GAPS = ("usage_gap_mean", "usage_gap_median", "usage_gap_max")


def weekly_engagement(
    visits: DataFrame,
    usage: DataFrame,
    labels: DataFrame,
    start_date: date = WINDOW_START,
    num_weeks: int = WINDOW_WEEKS,
) -> DataFrame:
    """Count visits, sessions and active members by week and `churn`, including inactive weeks."""
    week = week_number(utc_date("event_time"), start_date).alias("week")
    tables = {
        name: table.select("member_id", week).where(
            col("week").between(0, num_weeks - 1)
        )
        for name, table in {"visit_count": visits, "session_count": usage}.items()
    }
    weekly_activity = (
        rows_per_member(tables, by=("week",))
        .join(labels.select("member_id", "churn"), "member_id")
        .groupBy("week", "churn")
        .agg(
            count("*").alias("active_members"),
            *[F.sum(name).alias(name) for name in tables],
        )
    )
    class_counts = labels.groupBy("churn").agg(count("*").alias("members"))
    return (
        class_counts.withColumn("week", explode(lit(list(range(num_weeks)))))
        .join(weekly_activity, ["week", "churn"], "left")
        .fillna(0)
        .withColumn("week", _week_start_date(start_date, col("week")))
        .withColumnRenamed("week", "week_start")
        .withColumn("active_share", col("active_members") / col("members"))
    )


def feature_snapshots(
    dataset: Dataset, start_date: date = WINDOW_START, num_weeks: int = WINDOW_WEEKS
) -> DataFrame:
    """Compute each member's features as of the end of each week, using all earlier rows.

    The tables are read once for all snapshots. Counts accumulate from the week in which a row
    first appears. Gaps are also computed once, and each is included from the week of the session
    that ends it.
    """

    def assign_first_week(df: DataFrame, date_col: Column) -> DataFrame:
        week = week_number(date_col, start_date)
        return (
            drop_null_members(df)
            .where(week < num_weeks)
            .withColumn("week", greatest(week, lit(0)))
        )

    def explode_snapshot_weeks(gaps: DataFrame) -> DataFrame:
        gaps_with_week = assign_first_week(gaps, utc_date(timestamp_micros("micros")))
        return gaps_with_week.withColumn(
            "week", explode(sequence("week", lit(num_weeks - 1)))
        )

    visits = assign_first_week(dataset.web_visits, utc_date("event_time"))
    usage = assign_first_week(dataset.app_usage, utc_date("event_time"))
    claims = assign_first_week(dataset.claims, col("diagnosis_date"))
    increments = [
        visits.select(
            "member_id", "week", not_null_indicator("title").alias("title_count")
        ),
        visits.groupBy("member_id", "title")
        .agg(F.min("week").alias("week"))
        .select(
            "member_id", "week", not_null_indicator("title").alias("title_nunique")
        ),
        claims.select(
            "member_id", "week", not_null_indicator("icd_code").alias("claim_count")
        ),
        usage.select("member_id", "week"),
    ]
    gaps = timeline(split_heavy_members(usage)).map(explode_snapshot_weeks)
    keys = ["member_id", "week"]
    return (
        _cumulative_counts(union_all(increments), num_weeks)
        .join(summarize_timeline(gaps, "usage", keys).hint("merge"), keys, "left")
        .select(
            "member_id",
            _week_start_date(start_date, col("week") + 1).alias("as_of"),
            *SNAPSHOT_COUNTS,
            *[zeroifnull(name).alias(name) for name in SNAPSHOT_GAPS],
        )
    )


def _cumulative_counts(increments: DataFrame, num_weeks: int) -> DataFrame:
    """Compute each member's running counts, forward-filled weekly from their first active week."""
    member_window = Window.partitionBy("member_id").orderBy("week")
    return (
        increments.groupBy("member_id", "week")
        .agg(*[sum_or_zero(name).alias(name) for name in SNAPSHOT_COUNTS])
        .withColumns(
            {name: F.sum(name).over(member_window) for name in SNAPSHOT_COUNTS}
        )
        .withColumn("next_change", lead("week", default=num_weeks).over(member_window))
        .withColumn("week", explode(sequence("week", col("next_change") - 1)))
    )


def _week_start_date(start_date: date, week: Column) -> Column:
    return date_add(lit(start_date), 7 * week)
