"""Jobs that build per-member features."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from holdfast.models.training import shuffled_matrix
from holdfast.operators.basis import DIMENSIONS
from holdfast.operators.categories import (
    category_rows,
    count_per_member,
    store_vocabularies,
    vocabulary_table,
)
from holdfast.operators.custom import MemberCalculation, member_statistics
from holdfast.operators.encoders import TextEncoder
from holdfast.operators.engagement import feature_snapshots
from holdfast.operators.features import FeatureLayout, visit_summary
from holdfast.operators.gaps import event_gaps, gap_features
from holdfast.operators.habits import HABITS
from holdfast.operators.imputation import impute_mean_gaps
from holdfast.operators.members import distinct_members, tenure_and_recency
from holdfast.plans.steps import choose_encoder, read_event_tables
from holdfast.programme import SEED, SNAPSHOT_DAYS
from holdfast.runtime import resolve_output_folder
from holdfast.sources.tables import (
    read_dataset,
    read_table,
    overwrite_day_partition,
    write_table,
)


def member_features(
    spark: SparkSession,
    data_dir: str,
    dimensions: int = DIMENSIONS,
    encoder: TextEncoder | None = None,
) -> DataFrame:
    """Build the full feature table: one row per training member, with missing values set to 0."""
    encoder = choose_encoder(spark, data_dir, encoder)
    _, features = FeatureLayout.fit_transform(
        read_dataset(spark, data_dir), encoder, dimensions
    )
    return features


def member_feature_columns(
    spark: SparkSession,
    data_dir: str,
    dimensions: int = DIMENSIONS,
    encoder: TextEncoder | None = None,
) -> DataFrame:
    """Build a wide feature table with one column per feature, for tools without array support."""
    encoder = choose_encoder(spark, data_dir, encoder)
    dataset = read_dataset(spark, data_dir)
    layout, features = FeatureLayout.fit_transform(dataset, encoder, dimensions)
    return layout.widen(features)


def holdout_features(
    spark: SparkSession,
    data_dir: str,
    dimensions: int = DIMENSIONS,
    encoder: TextEncoder | None = None,
) -> DataFrame:
    """Build the holdout feature table using the vocabularies and basis fitted on training data."""
    training = read_dataset(spark, data_dir, labels=False)
    layout, _ = FeatureLayout.fit(
        training, choose_encoder(spark, data_dir, encoder), dimensions
    )
    return layout.transform(read_dataset(spark, data_dir, "test"))


def training_matrix(
    spark: SparkSession,
    data_dir: str,
    seed: int = SEED,
    encoder: TextEncoder | None = None,
) -> DataFrame:
    """Return each member's feature array, label, class weight and shuffled position."""
    return shuffled_matrix(member_features(spark, data_dir, encoder=encoder), seed)


def usage_gap_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute six summary statistics of the gaps between each member's app sessions."""
    return gap_features(read_table(spark, data_dir, "app_usage"), "usage")


def visit_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each member's total and distinct title counts and visit gap statistics."""
    return visit_summary(read_table(spark, data_dir, "web_visits"))


def visit_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each member's timestamped visits and compute the time since the previous visit."""
    return event_gaps(read_table(spark, data_dir, "web_visits"))


def page_visit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visits per member and page title, in long format to scale to many pages."""
    return count_per_member(
        read_table(spark, data_dir, "web_visits"), ["title"], "visit_count"
    )


def claim_code_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count claims per member and diagnosis code, in long format to scale to many codes."""
    return count_per_member(
        read_table(spark, data_dir, "claims"), ["icd_code"], "claim_count"
    )


def claim_code_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each holdout claim's diagnosis code using the training vocabulary."""
    train_categories = category_rows(claims=read_table(spark, data_dir, "claims"))
    _, code_vocabulary = store_vocabularies(vocabulary_table(train_categories))
    return code_vocabulary.with_indicators(
        read_table(spark, data_dir, "claims", "test"), "icd_code"
    )


def feature_vocabulary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the vocabulary: the index and column name of each title and diagnosis code."""
    visits, claims = (
        read_table(spark, data_dir, name) for name in ("web_visits", "claims")
    )
    folder = resolve_output_folder(spark, output_dir, "vocabulary")
    return write_table(
        vocabulary_table(category_rows(visits, claims)), folder, "vocabulary"
    )


def member_custom_statistics(
    spark: SparkSession, data_dir: str, calculation: MemberCalculation = HABITS
) -> DataFrame:
    """Apply a custom calculation to each member's session times (habit features by default)."""
    return member_statistics(read_table(spark, data_dir, "app_usage"), calculation)


def member_tenure_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the days since each member's signup, last claim, last visit and last session."""
    return tenure_and_recency(read_dataset(spark, data_dir))


def weekly_feature_snapshots(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: str | None = None,
) -> DataFrame:
    """Backfill point-in-time features for the end of each week, partitioned by `as_of`.

    If `as_of` is given (a Monday, as YYYY-MM-DD), only that partition is overwritten.
    """
    as_of_date = date.fromisoformat(as_of) if as_of else None
    if as_of_date and as_of_date not in SNAPSHOT_DAYS:
        raise ValueError(
            f"Expected a Monday from {SNAPSHOT_DAYS[0]} to {SNAPSHOT_DAYS[-1]}"
        )
    folder = resolve_output_folder(spark, output_dir, "snapshots")
    snapshots = feature_snapshots(read_dataset(spark, data_dir, labels=False))
    if as_of_date:
        return overwrite_day_partition(
            snapshots, folder, "feature_snapshots", "as_of", as_of_date
        )
    return write_table(snapshots, folder, "feature_snapshots", ["as_of"])


def imputed_gap_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing holdout mean gaps with the training medians and flag the imputed values."""
    members = distinct_members(*read_dataset(spark, data_dir, "test").tables.values())
    holdout = read_event_tables(spark, data_dir, "test")
    training = read_event_tables(spark, data_dir)
    return impute_mean_gaps(members, holdout, training)
