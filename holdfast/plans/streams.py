"""Streaming and batch jobs that incrementally update a stored result.

Each job processes new data from its source tables and returns the stored result. Rerunning with the
same `output_dir` resumes from the previous run. `files_per_batch` limits the micro-batch size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.dataset import ACTIVITY_TABLES, Dataset
from holdfast.models.churn import ChurnModel
from holdfast.operators.categories import category_rows
from holdfast.operators.encoders import TextEncoder
from holdfast.plans.steps import choose_encoder, train_and_save
from holdfast.runtime import resolve_output_folder
from holdfast.sources.schemas import DATASET_PREFIXES
from holdfast.sources.tables import (
    ALL_FILES,
    FILES_PER_BATCH,
    read_dataset,
    read_table,
    stream_table,
)
from holdfast.streaming.counts import DailyEngagement, MemberCounts, engagement_rows
from holdfast.streaming.deliveries import CsvIngest, CurrentLabels
from holdfast.streaming.embeddings import TextVectorStore
from holdfast.streaming.features import ActivityFeatures, UsageFeatures
from holdfast.streaming.scoring import MemberScores, activity_rows
from holdfast.streaming.sessions import InactivitySpells, VisitSessions


def stream_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Ingest CSV files into typed tables, quarantine invalid rows and return per-file counts."""
    store = CsvIngest(spark, resolve_output_folder(spark, output_dir, "ingest"))
    return store.catch_up(stream_table(spark, data_dir, "csv_lines", files_per_batch))


def stream_usage_gap_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update each member's usage gap features from sessions that may arrive out of order."""
    store = UsageFeatures(spark, resolve_output_folder(spark, output_dir, "usage"))
    return store.catch_up(stream_table(spark, data_dir, "app_usage", files_per_batch))


def stream_member_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update each member's page and diagnosis counts from the visit and claim streams."""
    visits = stream_table(spark, data_dir, "web_visits", files_per_batch)
    claims = stream_table(spark, data_dir, "claims", files_per_batch)
    store = MemberCounts(spark, resolve_output_folder(spark, output_dir, "counts"))
    return store.catch_up(category_rows(visits, claims))


def stream_daily_engagement(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update daily visit, app session and active member counts from the two event streams."""
    visits = stream_table(spark, data_dir, "web_visits", files_per_batch)
    usage = stream_table(spark, data_dir, "app_usage", files_per_batch)
    store = DailyEngagement(
        spark, resolve_output_folder(spark, output_dir, "engagement")
    )
    return store.catch_up(engagement_rows(visits, usage))


def stream_inactivity_spells(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Flag members with no app activity for a week or more, as an early churn warning."""
    store = InactivitySpells(spark, resolve_output_folder(spark, output_dir, "spells"))
    return store.catch_up(stream_table(spark, data_dir, "app_usage", files_per_batch))


def stream_visit_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Group each member's streamed visits into browsing sessions."""
    store = VisitSessions(spark, resolve_output_folder(spark, output_dir, "sessions"))
    return store.catch_up(stream_table(spark, data_dir, "web_visits", files_per_batch))


def stream_member_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    encoder: TextEncoder | None = None,
) -> DataFrame:
    """Rescore holdout members whenever visits, sessions or claims arrive for them.

    Uses the model saved in the output folder. A model is trained only if none exists, so a
    resumed job scores with the same model.
    """
    folder = resolve_output_folder(spark, output_dir, "scoring")
    model_dir = f"{folder}/model"
    if not ChurnModel.is_saved(spark, model_dir):
        train_and_save(spark, data_dir, model_dir, encoder)
    streams = [
        stream_table(spark, data_dir, t, files_per_batch, "test")
        for t in ACTIVITY_TABLES
    ]
    store = MemberScores(spark, folder, ChurnModel.load(spark, model_dir, encoder))
    return store.catch_up(activity_rows(Dataset(*streams)))


def incremental_text_embeddings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    encoder: TextEncoder | None = None,
) -> DataFrame:
    """Incrementally embed training visits, then holdout visits, encoding each distinct text once.

    Each load consists of all unprocessed files in one table.
    """
    folder = resolve_output_folder(spark, output_dir, "vectors")
    store = TextVectorStore(spark, folder, choose_encoder(spark, data_dir, encoder))
    for dataset in DATASET_PREFIXES:
        visits = stream_table(spark, data_dir, "web_visits", ALL_FILES, dataset)
        store.follow(visits, feed=dataset).awaitTermination()
    return store.current()


def refresh_features(
    spark: SparkSession, data_dir: str, output_dir: str, batch: str
) -> DataFrame:
    """Update the stored features with one named batch of the three activity tables."""
    store = ActivityFeatures(spark, output_dir)
    store.apply(batch, read_dataset(spark, data_dir, labels=False))
    return store.current()


def merge_labels(
    spark: SparkSession, data_dir: str, output_dir: str, batch: str
) -> DataFrame:
    """Upsert the labels from one named batch of CSV files into the stored current labels."""
    store = CurrentLabels(spark, output_dir)
    store.apply(batch, read_table(spark, data_dir, "csv_lines"))
    return store.current()
