"""Incremental embedding store that encodes each text once, in the first batch that contains it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, zeroifnull

from holdfast.operators.embeddings import embed_texts
from holdfast.operators.encoders import TextEncoder
from holdfast.operators.texts import aggregate_distinct_texts
from holdfast.runtime import run_concurrently, materialize
from holdfast.streaming.store import StoredTable, StreamStore


class TextVectorStore(StreamStore):
    """Maintain the embedding and visit count of each distinct text from batches of visits.

    Embeddings and counts are stored in separate tables, so existing embeddings are never rewritten.
    """

    _VECTORS = StoredTable(
        "text_vectors", "visit_text string, first_load int, embedding array<double>"
    )
    _COUNTS = StoredTable(
        "text_counts",
        "visit_text string, visit_count bigint",
        key=("visit_text",),
        found_by=("visit_text",),
    )

    def __init__(self, spark: SparkSession, folder: str, encoder: TextEncoder) -> None:
        super().__init__(spark, folder)
        self.encoder = encoder

    def current(self) -> DataFrame:
        texts = self._read(self._VECTORS).join(
            self._read(self._COUNTS), "visit_text", "left"
        )
        return texts.select("visit_text", "first_load", "visit_count", "embedding")

    def _update(self, batch: DataFrame) -> None:
        incoming = materialize(aggregate_distinct_texts(batch))
        stored = self._read(self._COUNTS, among=incoming.select("visit_text"))
        texts = materialize(
            incoming.join(stored.toDF("visit_text", "earlier"), "visit_text", "left")
        )
        new_texts = texts.where(isnull("earlier")).withColumn(
            "first_load", lit(self.batches + 1)
        )
        counts = texts.withColumn(
            "visit_count", col("visit_count") + zeroifnull("earlier")
        )
        run_concurrently(
            self.spark,
            lambda: self._append(self._VECTORS, embed_texts(new_texts, self.encoder)),
            lambda: self._upsert(self._COUNTS, counts),
        )
