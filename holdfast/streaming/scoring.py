"""Incremental churn scoring over the activity streams, using a single saved model."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from holdfast.dataset import ACTIVITY_TABLES, Dataset, union_tagged
from holdfast.models.churn import ChurnModel
from holdfast.models.training import model_input, score
from holdfast.operators.features import Activity
from holdfast.operators.ranking import SCORE
from holdfast.operators.skew import drop_null_members
from holdfast.operators.texts import (
    TEXT_KEY,
    TextLookup,
    aggregate_distinct_texts,
    text_key,
)
from holdfast.runtime import run_concurrently, materialize
from holdfast.streaming.store import BY_MEMBER, StoredTable, StreamStore

_KEY_SCHEMA = ", ".join(f"{name} bigint" for name in TEXT_KEY)


def activity_rows(dataset: Dataset) -> DataFrame:
    """Union the three activity tables or streams, tagging each row with its `source` table."""
    return union_tagged("source", dataset.activity).drop(
        "url", "event_type", "diagnosis_date"
    )


class MemberScores(StreamStore):
    """Per-member churn score and processed row count, from `activity_rows`.

    Members in each micro-batch are rescored from their full history by the same code as in a batch
    run, so results do not depend on micro-batch boundaries. The history stores text hashes instead
    of full texts, and each text is encoded only when it first appears.
    """

    _ACTIVITY = StoredTable(
        "activity",
        "member_id bigint, source string, event_time timestamp, title string, icd_code string, "
        + _KEY_SCHEMA,
        found_by=BY_MEMBER,
    )
    _SCORES = StoredTable(
        "member_scores",
        f"member_id bigint, rows_seen bigint, {SCORE} double",
        ("member_id",),
    )

    def __init__(self, spark: SparkSession, folder: str, model: ChurnModel) -> None:
        super().__init__(spark, folder)
        self.model = model
        schema = f"{_KEY_SCHEMA}, vector {model.layout.embedding.vector_type}"
        self._vectors = StoredTable("text_vectors", schema, found_by=tuple(TEXT_KEY))

    def current(self) -> DataFrame:
        return self._read(self._SCORES)

    def _update(self, batch: DataFrame) -> None:
        rows = drop_null_members(batch)
        layout = self.model.layout
        history, new_vectors = run_concurrently(
            self.spark,
            lambda: self._extend_histories(
                self._ACTIVITY, rows.select("*", *text_key())
            ),
            lambda: self._add_vectors(_filter_by_source("web_visits", rows)),
        )
        visits, usage, claims = (
            history.map(partial(_filter_by_source, t)) for t in ACTIVITY_TABLES
        )
        activity, lookup = run_concurrently(
            self.spark,
            lambda: Activity.of_splits(visits, usage, claims),
            lambda: self._lookup(visits.union(), new_vectors),
        )
        scores = score(
            model_input(layout.assemble(activity, lookup)), self.model.classifier
        )
        rows_seen = count("*").alias("rows_seen")
        counts = history.map(lambda df: df.groupBy("member_id").agg(rows_seen)).union()
        self._upsert(self._SCORES, scores.join(counts, "member_id", "left"))

    def _add_vectors(self, visits: DataFrame) -> DataFrame:
        """Encode previously unseen texts, then store and return their vectors."""
        texts = materialize(aggregate_distinct_texts(visits))
        stored_vectors = self._read(self._vectors, among=texts.select(TEXT_KEY))
        new_texts = texts.join(stored_vectors, TEXT_KEY, "left_anti")
        return self._append(
            self._vectors, self.model.layout.embedding.vectors(new_texts)
        )

    def _lookup(self, visits: DataFrame, new_vectors: DataFrame) -> TextLookup:
        """Build a lookup of stored and new vectors for the texts in `visits`."""
        counts = materialize(
            visits.groupBy(TEXT_KEY).agg(count("*").alias("visit_count"))
        )
        vectors = self._read(self._vectors, among=counts.select(TEXT_KEY)).unionByName(
            new_vectors
        )
        return self.model.layout.embedding.lookup(
            vectors.hint("merge").join(counts, TEXT_KEY)
        )


def _filter_by_source(table: str, rows: DataFrame) -> DataFrame:
    return rows.where(col("source") == table)
