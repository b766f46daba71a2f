"""Exploratory analysis jobs: outreach effects, cohorts, engagement and drift."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    date_format,
    length,
    lit,
    try_divide,
    zeroifnull,
)

from holdfast.operators.categories import category_rows, value_counts
from holdfast.operators.cohorts import frequent_code_sets
from holdfast.operators.diagnoses import (
    activity_around_diagnoses,
    members_by_code,
    with_code_flags,
)
from holdfast.operators.drift import category_drift, feature_drift
from holdfast.operators.effects import (
    arm_proportions,
    base_rate,
    churn_by,
    outreach_effect,
    preview,
    stratified_outreach_effect,
)
from holdfast.operators.engagement import weekly_engagement
from holdfast.operators.features import activity_summary
from holdfast.operators.members import rows_per_member
from holdfast.operators.screening import screen_categories
from holdfast.plans.steps import read_event_tables
from holdfast.programme import PRIORITY_CONDITIONS
from holdfast.runtime import run_concurrently, resolve_output_folder
from holdfast.sources.schemas import DATASET_PREFIXES
from holdfast.sources.tables import read_dataset, read_table, write_table

WATCHED_FEATURES = (
    "title_count",
    "title_nunique",
    "visits_gap_median",
    "visits_gap_max",
    "usage_gap_median",
    "usage_gap_max",
)


def outreach_effect_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Test whether the churn rate differs between the outreach arms.

    Also writes summary tables for analysts: previews of the claims and labels, the distribution
    of claims by diagnosis code, and the churn proportions of each arm.
    """
    labels, claims = (
        read_table(spark, data_dir, name) for name in ("churn_labels", "claims")
    )
    folder = resolve_output_folder(spark, output_dir, "exploration")
    run_concurrently(
        spark,
        lambda: write_table(preview(claims), folder, "claims_preview"),
        lambda: write_table(preview(labels), folder, "labels_preview"),
        lambda: write_table(
            claim_code_distribution(spark, data_dir), folder, "code_shares"
        ),
        lambda: write_table(arm_proportions(labels), folder, "arm_proportions"),
    )
    return outreach_effect(labels)


def outreach_effect_by_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the outreach effect within the member cohort of each diagnosis code."""
    labels, claims = (
        read_table(spark, data_dir, name) for name in ("churn_labels", "claims")
    )
    effects = outreach_effect(members_by_code(labels, claims), by=["icd_code"])
    return effects.drop("rate_no", "rate_yes", "correlation")


def outreach_effect_adjusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the outreach effect, stratified by priority diagnoses and activity level.

    Outreach assignment is not fully random, which biases an unadjusted comparison of the two arms.
    Activity levels are log2 buckets (bit lengths) of each member's visit and session counts.
    """
    labels, claims = (
        read_table(spark, data_dir, name) for name in ("churn_labels", "claims")
    )
    events = read_event_tables(spark, data_dir)
    buckets = {name: length(F.bin(zeroifnull(name))) for name in events}
    members = labels.join(rows_per_member(events), "member_id", "left").withColumns(
        buckets
    )
    strata = [*buckets, *PRIORITY_CONDITIONS.values()]
    return stratified_outreach_effect(
        with_code_flags(members, claims, PRIORITY_CONDITIONS), strata
    )


def churn_outreach_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the proportions of retained and churned members in each outreach arm."""
    return arm_proportions(read_table(spark, data_dir, "churn_labels"))


def claim_code_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of claims by diagnosis code, most frequent first."""
    return value_counts(
        read_table(spark, data_dir, "claims"), "icd_code", "claim_count"
    )


def churn_by_signup_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate churn and outreach by signup month, with lift over the base churn rate."""
    labels = read_table(spark, data_dir, "churn_labels")
    month = coalesce(date_format("signup_date", "yyyy-MM"), lit("unknown"))
    monthly_churn = churn_by(labels, month.alias("signup_month"))
    return monthly_churn.withColumn("lift", try_divide("churn_rate", base_rate(labels)))


def priority_cohort_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report churn and outreach for every combination of the priority diagnoses."""
    labels, claims = (
        read_table(spark, data_dir, name) for name in ("churn_labels", "claims")
    )
    flags = {
        code: f"has_{condition}" for code, condition in PRIORITY_CONDITIONS.items()
    }
    return churn_by(with_code_flags(labels, claims, flags), *flags.values())


def frequent_diagnosis_sets(
    spark: SparkSession, data_dir: str, min_members: int = 10, one_in: int = 1000
) -> DataFrame:
    """Mine frequent itemsets of diagnosis codes and rank them by churn."""
    claims, labels = (
        read_table(spark, data_dir, name) for name in ("claims", "churn_labels")
    )
    return frequent_code_sets(claims, labels, min_members, one_in)


def visits_around_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare visit counts in the week before and the week after a diagnosis, per code."""
    visits, claims = (
        read_table(spark, data_dir, name) for name in ("web_visits", "claims")
    )
    return activity_around_diagnoses(claims, visits)


def weekly_engagement_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare weekly engagement between churned and retained members."""
    table_names = ("web_visits", "app_usage", "churn_labels")
    return weekly_engagement(
        *[read_table(spark, data_dir, name) for name in table_names]
    )


def feature_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each page and diagnosis count as a univariate predictor of churn."""
    labels = read_table(spark, data_dir, "churn_labels")
    return screen_categories(_read_category_rows(spark, data_dir, "train"), labels)


def holdout_category_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare title and code frequencies in training and holdout, and flag unseen categories."""
    return category_drift(
        *[_read_category_rows(spark, data_dir, name) for name in DATASET_PREFIXES]
    )


def holdout_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure member feature drift between the training and holdout datasets."""
    datasets = [read_dataset(spark, data_dir, name) for name in DATASET_PREFIXES]
    train, holdout = run_concurrently(
        spark, *[partial(activity_summary, d) for d in datasets]
    )
    return feature_drift(train, holdout, WATCHED_FEATURES)


def _read_category_rows(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    tables = [
        read_table(spark, data_dir, name, dataset) for name in ("web_visits", "claims")
    ]
    return category_rows(*tables)
