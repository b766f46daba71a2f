"""Text encoders. Any picklable object that implements the `TextEncoder` protocol can be used."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Protocol
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    coalesce,
    col,
    explode,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    size,
)

from holdfast.functions.vectors import from_matrix, map_vectors, to_matrix
from holdfast.operators.texts import TEXT_KEY
from holdfast.runtime import limit_arrow_batch_size, broadcast_factory

DEFAULT_SENTENCE_MODEL = "all-MiniLM-L6-v2"

# Word vectors up to this size are broadcast. Larger tables are joined, with the same result.
MAX_BROADCAST_WORD_BYTES = 128 * 2**20

_WORD = re.compile(r"[A-Za-z0-9]+")
_OVERHEAD_BYTES_PER_WORD = 128
_TEXTS_PER_CALL = 512
_broadcasts: WeakKeyDictionary = WeakKeyDictionary()

# Maps each row of a matrix to a lower-dimensional vector.
Projection = Callable[[np.ndarray], np.ndarray]


class TextEncoder(Protocol):
    """Encodes texts as fixed-length vectors."""

    def encode(self, texts: list[str]) -> np.ndarray:
        """Return an embedding matrix with one row per text."""


class WordVectorEncoder:
    """Encodes a text as the L2-normalized sum of its word vectors.

    Words are lowercased runs of ASCII letters and digits. Every occurrence counts,
    out-of-vocabulary words are skipped, and a text with no known words maps to the zero vector.
    """

    def __init__(self, words: list[str], vectors: np.ndarray) -> None:
        self.words = words
        self.vectors = vectors
        self._positions = {word: index for index, word in enumerate(words)}

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the word vectors as a DataFrame with `word` and `embedding` columns."""
        embeddings = from_matrix(self.vectors).cast(pa.list_(pa.float32()))
        return spark.createDataFrame(
            pa.table({"word": self.words, "embedding": embeddings})
        )

    def encode(self, texts: list[str]) -> np.ndarray:
        """Return an embedding matrix with one unit or zero vector per text."""
        return self.encode_and_count(texts)[0]

    def encode_and_count(self, texts: list[str]) -> tuple[np.ndarray, list[int]]:
        """Return the embedding matrix and the number of in-vocabulary tokens in each text."""
        sums = np.zeros((len(texts), self.vectors.shape[1]))
        known_word_counts = []
        for row, text in enumerate(texts):
            counts = Counter(self.word_positions(text))
            indices = sorted(counts)
            sums[row] = (
                np.array([counts[i] for i in indices], float) @ self.vectors[indices]
            )
            known_word_counts.append(counts.total())
        return _normalize_rows(sums), known_word_counts

    def word_positions(self, text: str) -> list[int]:
        """Return the index in `words` of each in-vocabulary token, including duplicates."""
        indices = map(self._positions.get, map(str.lower, _WORD.findall(text)))
        return [index for index in indices if index is not None]

    def encode_positions(self, texts: pa.ListArray) -> np.ndarray:
        """Encode texts that have already been tokenized with `word_positions`."""
        sums = np.zeros((len(texts), self.vectors.shape[1]))
        indices = texts.values.to_numpy()
        for total, (start, end) in zip(sums, pairwise(texts.offsets.to_pylist())):
            self.vectors.take(indices[start:end], axis=0).sum(
                axis=0, dtype=float, out=total
            )
        return _normalize_rows(sums)


@dataclass(frozen=True)
class WordTableEncoder:
    """Join-based equivalent of `WordVectorEncoder` for word vector tables of any size."""

    table: DataFrame
    width: int

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the word vectors as a DataFrame with `word` and `embedding` columns."""
        return self.table

    def join(self, texts: DataFrame, projection: Projection = np.asarray) -> DataFrame:
        """Add `known_words` and `embedding` to materialized, deduplicated texts."""
        words = explode(regexp_extract_all("visit_text", lit(_WORD.pattern), 0))
        total = Summarizer.sum(
            array_to_vector(col("embedding")), col("count").cast("double")
        )
        sums = (
            texts.withColumn("word", words)
            .groupBy(*TEXT_KEY, lower("word").alias("word"))
            .count()
            .join(self.table.hint("merge"), "word")
            .groupBy(TEXT_KEY)
            .agg(
                F.sum("count").alias("known_words"),
                vector_to_array(total).alias("embedding"),
            )
        )
        vector_sum = coalesce("embedding", array_repeat(lit(0.0), self.width))
        joined = texts.join(sums, TEXT_KEY, "left").fillna({"known_words": 0})
        embedding = map_vectors(
            vector_sum, lambda matrix: projection(_normalize_rows(matrix))
        )
        return joined.withColumn("embedding", embedding)


def word_encoder(word_vectors: DataFrame) -> WordVectorEncoder | WordTableEncoder:
    """Build an encoder from a DataFrame with `word` and `embedding` columns.

    The encoder is in-memory if the vectors are small enough to broadcast, and join-based otherwise.
    """
    width = size("embedding")
    row_bytes = 4 * width + octet_length("word") + _OVERHEAD_BYTES_PER_WORD
    total_bytes, width = word_vectors.agg(F.sum(row_bytes), F.max(width)).first()
    if not total_bytes:
        raise ValueError("Expected at least one word vector")
    if total_bytes > MAX_BROADCAST_WORD_BYTES:
        return WordTableEncoder(word_vectors.select("word", "embedding"), width)
    table = word_vectors.select("word", "embedding").toArrow().sort_by("word")
    vectors = to_matrix(table["embedding"].combine_chunks())
    return WordVectorEncoder(table["word"].to_pylist(), vectors)


class SentenceEncoder:
    """A pretrained sentence model, loaded by name or path. Requires `sentence-transformers`.

    The weights are loaded once at construction and broadcast once.
    """

    def __init__(self, name: str = DEFAULT_SENTENCE_MODEL) -> None:
        try:
            from sentence_transformers import SentenceTransformer
        except ImportError as error:
            raise ImportError(
                "Install holdfast[sentence-model], or supply word vectors or an encoder"
            ) from error
        self.name = name
        self._model = SentenceTransformer(name, device="cpu")

    def encode(self, texts: list[str]) -> np.ndarray:
        """Return an embedding matrix with one row per text."""
        return self._model.encode(texts)


def encoder_width(encoder: TextEncoder) -> int:
    """Return the dimensionality of an encoder's vectors."""
    return (
        encoder.width
        if isinstance(encoder, WordTableEncoder)
        else len(encoder.encode([" "])[0])
    )


def encode(
    texts: DataFrame, encoder: TextEncoder, projection: Projection = np.asarray
) -> DataFrame:
    """Add each `visit_text`'s `embedding` and, for word-based encoders, its `known_words` count.

    The encoder runs on the executors in batches of a few hundred texts, because the vectors use
    far more memory than the texts. `projection` is applied in the same Python worker, since a
    separate step would need a second worker per task.
    """
    limit_arrow_batch_size(texts.sparkSession)
    if isinstance(encoder, WordTableEncoder):
        return encoder.join(texts, projection)
    width = encoder_width(encoder)
    get_encoder = _broadcast_encoder(texts.sparkSession, encoder)
    is_word_encoder = isinstance(encoder, WordVectorEncoder)

    def encode_batch(batch: pa.Array) -> pa.Array:
        if is_word_encoder:
            vectors, known_word_counts = get_encoder().encode_and_count(
                batch.to_pylist()
            )
        else:
            vectors = get_encoder().encode(batch.to_pylist())
            known_word_counts = [None] * len(batch)
        vectors = np.asarray(vectors, dtype=np.float64)
        if vectors.shape != (len(batch), width) or not np.isfinite(vectors).all():
            raise ValueError(
                f"The encoder must give {width} finite numbers for every text"
            )
        columns = [
            pa.array(known_word_counts, pa.int64()),
            from_matrix(projection(vectors)),
        ]
        return pa.StructArray.from_arrays(columns, ["known_words", "embedding"])

    @arrow_udf("known_words bigint, embedding array<double>")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), _TEXTS_PER_CALL):
                yield encode_batch(batch.slice(start, _TEXTS_PER_CALL))

    result = encode_udf("visit_text")
    return texts.withColumns(
        {name: result[name] for name in ("known_words", "embedding")}
    )


def _broadcast_encoder(
    spark: SparkSession, encoder: TextEncoder
) -> Callable[[], TextEncoder]:
    """Return an encoder getter for tasks. Built-in encoders are broadcast once per application."""
    if not isinstance(encoder, (WordVectorEncoder, SentenceEncoder)):
        return lambda: encoder
    broadcasts_by_app = _broadcasts.setdefault(encoder, {})
    app_id = spark.sparkContext.applicationId
    if app_id not in broadcasts_by_app:
        broadcasts_by_app[app_id] = broadcast_factory(spark, lambda: encoder)
    return broadcasts_by_app[app_id]


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)
