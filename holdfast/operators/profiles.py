"""Reading profiles: the mean and standard deviation of each member's visit text embeddings.

Visits are counted per member and text while rows are still narrow, and vectors are attached last.
Tasks aggregate rows sorted by member one batch at a time, so memory use does not grow with a
member's visit count. Heavy (skewed) members use two-stage aggregation: partial profiles are
computed per partition and then merged.

A full-width vector is many times larger than its text. With word vectors, texts too rare to
broadcast are therefore shuffled as vocabulary indices and encoded in the aggregating task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, coalesce, col, count, when

from holdfast.functions.vectors import from_matrix, to_matrix
from holdfast.operators.encoders import TextEncoder, WordVectorEncoder
from holdfast.operators.skew import SkewSplit, split_heavy_members
from holdfast.operators.texts import TEXT_KEY, TextLookup
from holdfast.runtime import broadcast_factory

PROFILE_SCHEMA = "member_id bigint, visit_count bigint, emb_mean array<double>, emb_std array<double>"

# Aggregate rows in blocks small enough to fit in the CPU cache.
_BLOCK_ROWS = 96

# A variance below this fraction of the mean square is floating-point error and is treated as zero.
_VARIANCE_TOLERANCE = 1e-14

# Yields the mean vector and mean squared vector for each row of a batch, one block at a time.
_BatchReader = Callable[[pa.RecordBatch], Iterator[tuple[np.ndarray, np.ndarray]]]

_EncoderFactory = Callable[[], WordVectorEncoder]


def build_reading_profiles(
    visits: DataFrame | SkewSplit,
    vector_lookup: TextLookup,
    dim: int,
    by_member: bool = False,
    encoder: TextEncoder | None = None,
) -> DataFrame:
    """Compute each member's `visit_count` and per-dimension `emb_mean` and sample `emb_std`.

    `visits` needs `member_id` and a text key, and `vector_lookup` needs a `vector` for each text.
    The standard deviation is 0 for a single visit or when all visits have the same vector.
    Set `by_member` if the visits of non-skewed members are already partitioned by member.
    Pass `encoder` only if the vectors are its unmodified output; the lookup must then also
    include `visit_text`.
    """
    encoder_factory = None
    if vector_lookup.rare is not None and isinstance(encoder, WordVectorEncoder):
        encoder_factory = broadcast_factory(
            vector_lookup.rare.sparkSession, lambda: encoder
        )
        vector_lookup = replace(
            vector_lookup,
            rare=_select_words_or_vector(vector_lookup.rare, dim, encoder_factory),
        )
    top_tier_df, second_tier_df = vector_lookup.tiers or (vector_lookup.popular, None)
    reader = _make_vector_reader(top_tier_df, dim, encoder_factory)

    def aggregate_profiles(counts_df: DataFrame) -> DataFrame:
        return _aggregate_partition_profiles(
            (
                counts_df
                if second_tier_df is None
                else _broadcast_join_vectors(counts_df, second_tier_df)
            ),
            reader,
            dim,
        )

    def count_text_visits(df: DataFrame) -> DataFrame:
        counts_df = df.groupBy("member_id", *TEXT_KEY).agg(
            count("*").alias("visit_count")
        )
        return (
            counts_df
            if vector_lookup.rare is None
            else vector_lookup.attach(counts_df, popular_values=False)
        )

    def aggregate_light_members(df: DataFrame) -> DataFrame:
        if vector_lookup.rare is None:
            df = df if by_member else df.repartition("member_id")
            return aggregate_profiles(count_text_visits(df))
        return aggregate_profiles(count_text_visits(df).repartition("member_id"))

    def aggregate_heavy_members(df: DataFrame) -> DataFrame:
        partial_df = aggregate_profiles(count_text_visits(df))
        return _aggregate_partition_profiles(
            partial_df.repartition("member_id"), _read_profile_moments, dim
        )

    return (
        split_heavy_members(visits)
        .map(aggregate_light_members, aggregate_heavy_members)
        .union()
    )


def _broadcast_join_vectors(df: DataFrame, texts_df: DataFrame) -> DataFrame:
    """Set `vector` by broadcast joining `texts_df`. Unmatched rows keep any existing vector."""
    lookup_df = texts_df.select(*TEXT_KEY, col("vector").alias("found"))
    vector = coalesce("found", "vector") if "vector" in df.columns else col("found")
    joined_df = df.join(broadcast(lookup_df), TEXT_KEY, "left")
    return joined_df.withColumn("vector", vector).drop("found")


def _select_words_or_vector(
    texts_df: DataFrame, dim: int, encoder_factory: _EncoderFactory
) -> DataFrame:
    """Keep the smaller of `words` and `vector` for each text, and set the other to null."""

    @arrow_udf("array<int>")
    def to_word_indices(batch: pa.Array) -> pa.Array:
        word_indices = map(encoder_factory().word_positions, batch.to_pylist())
        short_text_indices = [
            indices if len(indices) < 2 * dim else None for indices in word_indices
        ]
        return pa.array(short_text_indices, pa.list_(pa.int32()))

    vector = when(col("words").isNull(), col("vector")).alias("vector")
    return texts_df.withColumn("words", to_word_indices("visit_text")).select(
        *TEXT_KEY, "words", vector
    )


def _aggregate_partition_profiles(
    df: DataFrame, reader: _BatchReader, dim: int
) -> DataFrame:
    """Compute one profile per member within each partition."""

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Carry over the last member's sums, as their rows may continue in the next batch.
        last_member = np.zeros(0, np.int64)
        last_sums = np.zeros((0, 2 * dim + 1))
        for batch in filter(len, batches):
            ids = np.concatenate([last_member, batch["member_id"].to_numpy()])
            member_ids, member_indices = np.unique(ids, return_inverse=True)
            sums = _sum_moments_by_member(
                batch, reader, member_indices[len(last_member) :], dim
            )
            sums[: len(last_sums)] += last_sums
            last_member = member_ids[-1:]
            last_sums = sums[-1:]
            yield _to_profile_batch(member_ids[:-1], sums[:-1])
        yield _to_profile_batch(last_member, last_sums)

    sort_columns = [name for name in ("member_id", *TEXT_KEY) if name in df.columns]
    return df.sortWithinPartitions(sort_columns).mapInArrow(
        aggregate_batches, PROFILE_SCHEMA
    )


def _sum_moments_by_member(
    batch: pa.RecordBatch, reader: _BatchReader, member_indices: np.ndarray, dim: int
) -> np.ndarray:
    """Sum visits and visit-weighted vectors and squares per member. Indices must be ascending."""
    visit_counts = batch["visit_count"].to_numpy().astype(np.float64)
    sums, sum_squares = np.zeros((2, member_indices[-1] + 1, dim))
    for block, (vectors, squared_vectors) in zip(_block_slices(batch), reader(batch)):
        first, last = member_indices[block][[0, -1]]
        weights = (
            np.arange(first, last + 1)[:, None] == member_indices[block]
        ) * visit_counts[block]
        sums[first : last + 1] += weights @ vectors
        sum_squares[first : last + 1] += weights @ squared_vectors
    return np.column_stack(
        [np.bincount(member_indices, visit_counts), sums, sum_squares]
    )


def _to_profile_batch(member_ids: np.ndarray, sums: np.ndarray) -> pa.RecordBatch:
    visit_counts = sums[:, :1]
    means, mean_squares = np.hsplit(sums[:, 1:] / visit_counts, 2)
    variances = mean_squares - means**2
    variances[variances <= _VARIANCE_TOLERANCE * mean_squares] = 0
    return pa.record_batch(
        {
            "member_id": member_ids,
            "visit_count": visit_counts.ravel().astype(np.int64),
            "emb_mean": from_matrix(means),
            "emb_std": from_matrix(
                np.sqrt(variances * (visit_counts / np.maximum(visit_counts - 1, 1)))
            ),
        }
    )


def _read_profile_moments(
    batch: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    visit_counts = batch["visit_count"].to_numpy()[:, None]
    means = to_matrix(batch["emb_mean"])
    mean_squares = (
        means**2 + to_matrix(batch["emb_std"]) ** 2 * (visit_counts - 1) / visit_counts
    )
    return ((means[block], mean_squares[block]) for block in _block_slices(batch))


def _make_vector_reader(
    popular_df: DataFrame, dim: int, encoder_factory: _EncoderFactory | None
) -> _BatchReader:
    """Build an in-task lookup of popular vectors to avoid sorting or serialising them per visit."""
    table = popular_df.select(*TEXT_KEY, "vector").toArrow()
    keys = _key_bytes(table)
    sort_indices = keys.argsort()
    matrix = (
        table["vector"].combine_chunks().flatten().to_numpy().reshape(len(keys), dim)
    )
    # Append a sentinel row for rare texts whose key sorts after all popular keys.
    padded_matrix = np.concatenate(
        [matrix[sort_indices], np.zeros((1, dim), matrix.dtype)]
    )
    broadcast_lookup = popular_df.sparkSession.sparkContext.broadcast(
        (keys[sort_indices], padded_matrix)
    )

    def read_batch(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        popular_keys, popular_vectors = broadcast_lookup.value
        lookup_indices = popular_keys.searchsorted(_key_bytes(batch))
        joined_vectors = batch["vector"] if "vector" in batch.column_names else None
        word_indices = None if encoder_factory is None else batch["words"]
        for block in _block_slices(batch):
            vectors = popular_vectors[lookup_indices[block]].astype(
                np.float64, copy=False
            )
            if joined_vectors is not None and len(
                rare_vectors := joined_vectors[block].drop_null()
            ):
                vectors[
                    joined_vectors[block].is_valid().to_numpy(zero_copy_only=False)
                ] = to_matrix(rare_vectors)
            if word_indices is not None and len(
                short_text_indices := word_indices[block].drop_null()
            ):
                has_words = (
                    word_indices[block].is_valid().to_numpy(zero_copy_only=False)
                )
                vectors[has_words] = encoder_factory().encode_positions(
                    short_text_indices
                )
            yield vectors, vectors**2

    return read_batch


def _block_slices(batch: pa.RecordBatch) -> list[slice]:
    return [
        slice(start, start + _BLOCK_ROWS) for start in range(0, len(batch), _BLOCK_ROWS)
    ]


def _key_bytes(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    return (
        np.column_stack([table[column].to_numpy() for column in TEXT_KEY])
        .view("S16")
        .ravel()
    )
