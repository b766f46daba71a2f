"""Approximate jobs for frequent monitoring that accept a bounded error for a cheaper plan."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from holdfast.dataset import union_tagged
from holdfast.operators.ranking import SCORE
from holdfast.operators.sketches import (
    HEAVY_MEMBER_SHARE,
    estimate_combined_reach,
    estimate_roc_auc,
    estimate_gap_medians,
    estimate_gap_quantiles,
    estimate_heavy_members,
    estimate_top_share,
    estimate_weekly_reach,
    build_weekly_reach_sketches,
)
from holdfast.plans.steps import read_event_tables
from holdfast.programme import OUTREACH_SHARE
from holdfast.runtime import run_concurrently, resolve_output_folder
from holdfast.sources.tables import read_table, write_table


def approx_member_gap_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate every member's median time between visits without sorting their gaps."""
    return estimate_gap_medians(read_table(spark, data_dir, "web_visits"))


def approx_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of time between events by churn label, to set inactivity thresholds."""
    labels = read_table(spark, data_dir, "churn_labels")
    tables = read_event_tables(spark, data_dir)
    actions = [
        partial(estimate_gap_quantiles, events, labels) for events in tables.values()
    ]
    return union_tagged("source", dict(zip(tables, run_concurrently(spark, *actions))))


def approx_heavy_members(
    spark: SparkSession, data_dir: str, share: float = HEAVY_MEMBER_SHARE
) -> DataFrame:
    """Detect shared or automated accounts whose volume would distort member features."""
    tables = read_event_tables(spark, data_dir)
    return union_tagged(
        "source", {s: estimate_heavy_members(t, share) for s, t in tables.items()}
    )


def approx_page_reach(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the number of distinct members who visit each page, per week and overall.

    The weekly sketches are saved so `estimate_combined_reach` can merge them for other periods.
    """
    sketches = build_weekly_reach_sketches(read_table(spark, data_dir, "web_visits"))
    saved = write_table(
        sketches, resolve_output_folder(spark, output_dir, "reach"), "weekly_reach"
    )
    weekly = estimate_weekly_reach(saved).withColumn(
        "period", col("week_start").cast("string")
    )
    overall = estimate_combined_reach(saved).withColumn("period", lit("all"))
    columns = ["title", "period", "visit_count", "members"]
    return weekly.select(columns).union(overall.select(columns))


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ROC AUC to three decimal places in a single pass."""
    return estimate_roc_auc(read_table(spark, data_dir, "scored_members"))


def approx_outreach_list(
    spark: SparkSession, data_dir: str, share: float = OUTREACH_SHARE
) -> DataFrame:
    """Flag approximately the top `share` of members for outreach without ranking them."""
    scored = read_table(spark, data_dir, "scored_members").select("member_id", SCORE)
    return estimate_top_share(scored, share)
