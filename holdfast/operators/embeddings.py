"""Visit text embeddings: text encoding with optional dimensionality reduction."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from holdfast.operators.basis import DIMENSIONS, Basis
from holdfast.operators.encoders import Projection, TextEncoder, encode, encoder_width
from holdfast.operators.texts import TEXT_KEY, TextLookup
from holdfast.runtime import materialize, get_shuffle_partitions

_MIN_TEXTS_PER_TASK = 1_500


def embed_texts(
    texts: DataFrame, encoder: TextEncoder, projection: Projection = np.asarray
) -> DataFrame:
    """Add `embedding` (unreduced by default) and `known_words` for each `visit_text`.

    Texts are small but expensive to encode. Spark sizes partitions by bytes, so the partition
    count is derived from the row count instead.
    """
    texts = materialize(texts)
    num_partitions = min(
        texts.count() // _MIN_TEXTS_PER_TASK + 1,
        get_shuffle_partitions(texts.sparkSession),
    )
    return encode(texts.repartition(num_partitions, "visit_text"), encoder, projection)


@dataclass(frozen=True)
class TextEmbedding:
    """A text encoder and its fitted projection basis. Without a basis, vectors are not reduced."""

    encoder: TextEncoder
    basis: Basis | None = None

    @classmethod
    def fit(
        cls, embeddings: DataFrame, encoder: TextEncoder, dimensions: int = DIMENSIONS
    ) -> TextEmbedding:
        """Fit a basis on the output of `embed_texts` if its vectors exceed `dimensions`."""
        if dimensions >= encoder_width(encoder):
            return cls(encoder)
        return cls(encoder, Basis.fit(embeddings, "embedding", dimensions))

    @property
    def width(self) -> int:
        """The dimensionality of the output vectors."""
        return encoder_width(self.encoder) if self.basis is None else len(self.basis)

    def reduced(self) -> Column:
        """Return the `embedding` column, projected onto the basis if there is one."""
        return (
            col("embedding") if self.basis is None else self.basis.project("embedding")
        )

    def vectors(self, texts: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Compute the output `vector` for each distinct text, encoding it first if needed.

        Reduced vectors are already approximate, so they use single precision to halve their size.
        Any `passthrough_cols` are included in the output.
        """
        if "embedding" in texts.columns:
            vector = self.reduced()
        else:
            projection = np.asarray if self.basis is None else self.basis.project_rows
            texts = embed_texts(texts, self.encoder, projection)
            vector = col("embedding")
        vector = vector.cast(self.vector_type).alias("vector")
        return texts.select(*TEXT_KEY, "visit_count", vector, *passthrough_cols)

    @property
    def vector_type(self) -> str:
        """The SQL type of the output vectors."""
        return "array<double>" if self.basis is None else "array<float>"

    def lookup(self, vectors: DataFrame) -> TextLookup:
        """Materialize the output of `vectors` as a lookup table for joining to visits."""
        return TextLookup.of(vectors, self.width * (8 if self.basis is None else 4))
