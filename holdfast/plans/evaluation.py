"""Jobs that evaluate existing scores against observed churn outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, year

from holdfast.operators.bootstrap import RESAMPLES, bootstrap_intervals
from holdfast.operators.metrics import (
    area_under_roc,
    class_report,
    confusion_by_threshold,
    metrics_table,
    with_random_scores,
)
from holdfast.operators.ranking import SCORE, Ranking
from holdfast.programme import CHURN_THRESHOLD, OUTREACH_SHARE, SEED
from holdfast.runtime import resolve_output_folder
from holdfast.sources.tables import read_table, write_table


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under the ROC curve of the scores."""
    return area_under_roc(read_table(spark, data_dir, "scored_members"))


def auc_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROC AUC per outreach arm and per signup year to compare ranking quality."""
    segments = {
        "outreach": col("outreach").cast("string"),
        "signup_year": coalesce(year("signup_date").cast("string"), lit("unknown")),
    }
    scored = read_table(spark, data_dir, "scored_members").withColumns(segments)
    unpivoted_df = scored.unpivot(
        [SCORE, "churn"], list(segments), "segment_kind", "segment"
    )
    return area_under_roc(unpivoted_df, ["segment_kind", "segment"]).select(
        "segment_kind",
        "segment",
        (col("positives") + col("negatives")).alias("members"),
        col("positives").alias("churners"),
        "roc_auc",
    )


def classification_report(
    spark: SparkSession, data_dir: str, threshold: float = CHURN_THRESHOLD
) -> DataFrame:
    """Report precision, recall, F1 and support per class, with accuracy and averages."""
    return class_report(read_table(spark, data_dir, "scored_members"), threshold)


def publish_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float = CHURN_THRESHOLD,
) -> DataFrame:
    """Write ROC AUC and the classification report to one table and return the written table."""
    metrics = metrics_table(read_table(spark, data_dir, "scored_members"), threshold)
    return write_table(
        metrics, resolve_output_folder(spark, output_dir, "metrics"), "metrics"
    )


def threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return confusion matrix counts at every possible threshold, for ROC and precision curves."""
    return confusion_by_threshold(read_table(spark, data_dir, "scored_members"))


def cumulative_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative gains curve: churners captured and missed at each rank cutoff."""
    return Ranking(read_table(spark, data_dir, "scored_members")).capture_curve()


def precision_lift_at_k(
    spark: SparkSession, data_dir: str, share: float = OUTREACH_SHARE
) -> DataFrame:
    """Compute precision and lift over the base churn rate for the top `share` of members."""
    return Ranking(read_table(spark, data_dir, "scored_members")).precision_and_lift(
        share
    )


def risk_decile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report churn, lift and the outreach effect for each risk decile."""
    return Ranking(read_table(spark, data_dir, "scored_members")).deciles()


def bootstrap_metric_intervals(
    spark: SparkSession,
    data_dir: str,
    share: float = OUTREACH_SHARE,
    resamples: int = RESAMPLES,
    seed: int = SEED,
) -> DataFrame:
    """Compute 95% bootstrap confidence intervals for ROC AUC, precision and lift.

    The intervals help distinguish real improvements from sampling noise.
    """
    ranking = Ranking(read_table(spark, data_dir, "scored_members"))
    return bootstrap_intervals(ranking, share, resamples=resamples, seed=seed)


def random_baseline(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Return the classification report and ROC AUC for a random ranking of the holdout members."""
    scored = with_random_scores(
        read_table(spark, data_dir, "churn_labels", "test"), seed
    )
    report = class_report(scored, class_names=("no_churn", "churn"))
    return report.withColumn(
        "roc_auc", area_under_roc(scored).select("roc_auc").scalar()
    )
