"""End-to-end jobs that build a ranked outreach list from raw tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    concat_ws,
    lit,
    map_from_entries,
    struct,
    zeroifnull,
)

from holdfast.dataset import union_tagged
from holdfast.functions.numbers import format_metric, rows_for_fraction
from holdfast.models.churn import ChurnModel
from holdfast.models.experiments import Experiment, validation_scores
from holdfast.models.training import fit_in_parallel, score
from holdfast.operators.costs import campaign_costs, cheapest_campaigns
from holdfast.operators.encoders import TextEncoder
from holdfast.operators.features import Activity
from holdfast.operators.members import VALIDATION, MemberSplit, count_members_by_class
from holdfast.operators.metrics import metrics_table
from holdfast.operators.ranking import SCORE, Ranking, predicted, with_rank
from holdfast.plans.steps import (
    choose_encoder,
    build_holdout_experiment,
    train_and_save,
)
from holdfast.programme import CHURN_THRESHOLD, COST_RATIO, OUTREACH_SHARE, SEED
from holdfast.runtime import (
    run_concurrently,
    materialize,
    resolve_output_folder,
    log_summary,
    submit_action,
)
from holdfast.sources.outreach_lists import write_outreach_list
from holdfast.sources.tables import read_dataset, write_table

log = logging.getLogger(__name__)


def validation_run(
    spark: SparkSession,
    data_dir: str,
    threshold: float = CHURN_THRESHOLD,
    seed: int = SEED,
    encoder: TextEncoder | None = None,
) -> DataFrame:
    """Train on 90% of the active members, then score and rank both subsets.

    Logs the same counts and metrics as `validation_report`; no output file is written.
    """
    tagged, scored = _train_and_score_split(spark, data_dir, seed, encoder)

    def log_metrics() -> None:
        metrics = metrics_table(scored, threshold, by=["subset"])
        log_summary(
            log,
            "Metrics",
            metrics.withColumn("metric_value", format_metric("metric_value")),
        )

    ranked, *_ = run_concurrently(
        spark,
        lambda: with_rank(scored, by=["subset"]),
        lambda: log_summary(log, "Labelled members", count_members_by_class(tagged)),
        log_metrics,
    )
    return ranked.select(
        "member_id", "subset", SCORE, "churn", "outreach", "signup_date", "rank"
    )


def validation_report(
    spark: SparkSession,
    data_dir: str,
    threshold: float = CHURN_THRESHOLD,
    seed: int = SEED,
    encoder: TextEncoder | None = None,
) -> DataFrame:
    """Return each subset's labelled member counts, ROC AUC and classification report."""
    tagged, scored = _train_and_score_split(spark, data_dir, seed, encoder)
    counts = count_members_by_class(tagged).select(
        "subset", lit("labelled_members"), col("churn").cast("string"), "members"
    )
    return metrics_table(scored, threshold, by=["subset"]).union(counts)


def holdout_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float = CHURN_THRESHOLD,
    share: float = OUTREACH_SHARE,
    encoder: TextEncoder | None = None,
) -> DataFrame:
    """Train on all training data and rank the holdout, writing its metrics and outreach list."""
    ranking = _rank_holdout(build_holdout_experiment(spark, data_dir, encoder))
    return _publish_metrics_and_list(
        ranking, resolve_output_folder(spark, output_dir, "holdout"), threshold, share
    )


def final_model_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float = CHURN_THRESHOLD,
    encoder: TextEncoder | None = None,
) -> DataFrame:
    """Score training and holdout members with the final model to measure overfitting.

    Each row includes the metrics for its dataset and class. All metrics are written to `metrics`.
    """
    experiment = build_holdout_experiment(spark, data_dir, encoder)
    inputs = {"train": experiment.training.inputs, "test": experiment.holdout}
    scores = {name: score(df, experiment.model) for name, df in inputs.items()}
    scored = materialize(union_tagged("dataset", scores))
    folder = resolve_output_folder(spark, output_dir, "final_model")
    metrics = write_table(
        metrics_table(scored, threshold, by=["dataset"]), folder, "metrics"
    )

    entry = struct(concat_ws(" ", "metric", "label"), "metric_value")
    metric_map_agg = map_from_entries(collect_list(entry)).alias("figures")
    metrics_by_dataset = broadcast(metrics.groupBy("dataset").agg(metric_map_agg))
    metric_map = col("figures")
    ranked = with_rank(scored, by=["dataset"]).join(metrics_by_dataset, "dataset")
    return ranked.select(
        *("dataset", "member_id", "churn", SCORE, predicted(threshold), "rank"),
        (zeroifnull(metric_map["support 1"]) / metric_map["support macro avg"]).alias(
            "churn_rate"
        ),
        *[metric_map[f"{name} all"].alias(name) for name in ("roc_auc", "accuracy")],
        *[
            metric_map[concat_ws(" ", lit(name), "churn")].alias(f"class_{name}")
            for name in ("precision", "recall", "f1")
        ],
    )


def outreach_campaign_plan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cost_ratio: float = COST_RATIO,
    threshold: float = CHURN_THRESHOLD,
    seed: int = SEED,
    encoder: TextEncoder | None = None,
) -> DataFrame:
    """Select the lowest-cost outreach share on the validation set and apply it to the holdout.

    Writes the validation cost curve, the holdout metrics and the outreach list. Nothing is
    written until both models are trained, and a rerun overwrites all three.
    """
    encoder, train = choose_encoder(spark, data_dir, encoder), read_dataset(
        spark, data_dir
    )
    get_split = submit_action(spark, lambda: MemberSplit.draw(train, seed=seed))
    get_activity = submit_action(spark, lambda: Activity.of(get_split().tag(train)))

    def compute_validation_costs() -> DataFrame:
        scored = validation_scores(
            get_split().tag(train), get_split(), encoder, get_activity
        )
        return campaign_costs(
            Ranking(scored.where(col("subset") == VALIDATION)), [cost_ratio]
        )

    def build_holdout_ranking() -> Ranking:
        holdout = read_dataset(spark, data_dir, "test")
        return _rank_holdout(
            Experiment.run(train, holdout, encoder, activity=get_activity)
        )

    n_members = train.churn_labels.count()
    costs, ranking = fit_in_parallel(
        spark, n_members, compute_validation_costs, build_holdout_ranking
    )
    folder = resolve_output_folder(spark, output_dir, "campaign")
    best_pct = (
        cheapest_campaigns(write_table(costs, folder, "validation_costs"))
        .first()
        .best_pct
    )
    ranked, top_k_metrics = run_concurrently(
        spark,
        lambda: _publish_metrics_and_list(ranking, folder, threshold, best_pct / 100),
        lambda: ranking.precision_and_lift(best_pct / 100).first(),
    )
    return ranked.drop("outreach", "signup_date").withColumns(
        {
            "best_pct": lit(best_pct),
            "precision_at_k": lit(top_k_metrics.precision_at_k).cast("double"),
            "lift_at_k": lit(top_k_metrics.lift_at_k).cast("double"),
        }
    )


def score_new_members(
    spark: SparkSession,
    data_dir: str,
    model_dir: str,
    output_dir: str | None = None,
    threshold: float = CHURN_THRESHOLD,
    encoder: TextEncoder | None = None,
) -> DataFrame:
    """Score the holdout's activity with a saved model, overwriting any existing scores."""
    model = ChurnModel.load(spark, model_dir, encoder)
    scores = model.score(read_dataset(spark, data_dir, "test", labels=False))
    folder = resolve_output_folder(spark, output_dir, "scores")
    return write_table(scores.select("*", predicted(threshold)), folder, "scores")


def score_with_saved_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float = CHURN_THRESHOLD,
    encoder: TextEncoder | None = None,
) -> DataFrame:
    """Train and save a model, then reload it to score the holdout's activity."""
    folder = resolve_output_folder(spark, output_dir, "scores")
    train_and_save(spark, data_dir, f"{folder}/model", encoder)
    return score_new_members(
        spark, data_dir, f"{folder}/model", folder, threshold, encoder
    )


def _train_and_score_split(
    spark: SparkSession, data_dir: str, seed: int, encoder: TextEncoder | None
) -> tuple[Dataset, DataFrame]:
    dataset = read_dataset(spark, data_dir)
    split, resolved_encoder = run_concurrently(
        spark,
        lambda: MemberSplit.draw(dataset, seed=seed),
        lambda: choose_encoder(spark, data_dir, encoder),
    )
    tagged = split.tag(dataset)
    return tagged, validation_scores(tagged, split, resolved_encoder)


def _rank_holdout(experiment: Experiment) -> Ranking:
    return Ranking(materialize(score(experiment.holdout, experiment.model)))


def _publish_metrics_and_list(
    ranking: Ranking, folder: str, threshold: float, share: float
) -> DataFrame:
    """Write overall metrics and the top-share outreach list; return all members with `listed`."""
    list_size = rows_for_fraction(share, ranking.members)
    run_concurrently(
        ranking.scored.sparkSession,
        lambda: write_table(
            metrics_table(ranking.scored, threshold), folder, "metrics"
        ),
        lambda: write_outreach_list(ranking.top(list_size), folder),
    )
    return ranking.rows().withColumn("listed", col("rank") <= list_size)
