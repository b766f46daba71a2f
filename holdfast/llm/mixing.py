"""Weighted mixing of data sources in fixed-length blocks of words.

Each source's documents are shuffled, concatenated and split into blocks. Each output shard samples
how many of its slots to assign to each source. A pseudorandom permutation, regenerated every epoch,
maps a source's n-th slot to a block index, which is the join key between slots and blocks. Only
span metadata is shuffled until the text is requested.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    col,
    collect_list,
    concat_ws,
    explode,
    explode_outer,
    expr,
    greatest,
    least,
    lit,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from holdfast.llm.arrays import mix64, concat_ranges, text_bytes, word_bounds
from holdfast.llm.corpus import with_unique_key, word_count
from holdfast.llm.draws import permute_indices, shard_counts
from holdfast.runtime import (
    limit_arrow_batch_size,
    collect_bounded,
    create_local_dataframe,
    materialize,
    get_shuffle_partitions,
)

# Limit on distinct sources, because planning a mixture collects one size per source to the driver.
MAX_SOURCES = 1_000_000

Sizes = Mapping[str | None, int]
Weights = Mapping[str | None, float]


@dataclass(frozen=True)
class MixtureConfig:
    """Mixture size as a fraction of the total word count, epoch limit, output layout and seed."""

    share: float = 1.0
    max_epochs: float = 1.0
    block_words: int = 1024
    shard_blocks: int = 4096
    seed: int = 0


def capped_targets(
    sizes: Sequence[int], weights: Sequence[float], recipe: MixtureConfig
) -> list[float]:
    """Allocate the word budget by weight, redistributing any excess over a source's epoch limit."""
    targets = [0.0] * len(sizes)
    budget = recipe.share * sum(sizes)
    active_sources = [source for source, weight in enumerate(weights) if weight > 0]
    remaining_weight = sum(weights[source] for source in active_sources)
    for source in sorted(
        active_sources, key=lambda source: sizes[source] / weights[source]
    ):
        uncapped_target = (
            budget * weights[source] / max(remaining_weight, weights[source])
        )
        targets[source] = float(min(uncapped_target, recipe.max_epochs * sizes[source]))
        budget = budget - targets[source]
        remaining_weight = remaining_weight - weights[source]
    return targets


class Mixture:
    """Samples a DataFrame of `doc_id`, `text` and `source` to a target word count per source.

    `weights` maps sources to weights, or is a callable that builds that mapping from source sizes.
    Null is a valid source, and sources without a weight are excluded. Null text has zero words.
    Each row counts as a document, including duplicates, and other columns are ignored. The result
    depends only on the rows and `recipe`, not on row order or cluster configuration.
    """

    def __init__(
        self,
        documents: DataFrame,
        weights: Weights | Callable[[Sizes], Weights],
        recipe: MixtureConfig,
    ) -> None:
        spark = documents.sparkSession
        limit_arrow_batch_size(spark)
        self._recipe = recipe
        self._rows = with_unique_key(documents)
        size = word_count("doc.text").alias("size")
        doc_sizes = materialize(
            self._rows.select("key", "doc.doc_id", "doc.source", size)
        )
        totals = collect_bounded(
            doc_sizes.groupBy("source").agg(F.sum("size")), MAX_SOURCES, "sources"
        )
        sizes = dict(sorted(totals, key=lambda row: (row[0] is None, row[0])))
        weights = weights(sizes) if callable(weights) else weights
        targets = capped_targets(
            [*sizes.values()], [weights.get(s, 0) for s in sizes], recipe
        )
        self._sizes = np.int64([*sizes.values()])
        self._wanted = np.int64(targets)
        sources = create_local_dataframe(
            spark,
            zip(sizes, range(len(sizes)), sizes.values(), targets),
            "name string, stream bigint, source_size bigint, target double",
        )
        self._sized = doc_sizes.join(
            sources, col("source").eqNullSafe(col("name"))
        ).drop("name")

    def spans(self) -> DataFrame:
        """Return one row per span: `n_words` of `doc_id` from `first_word`, at `offset` in a slot.

        A slot is a `position` in a `shard` and holds one `block` of a `source` for a given `epoch`.
        Only a source's final block and the last block sampled from it can be partial.
        """
        return self._spans().drop("key")

    def blocks(self) -> DataFrame:
        """Return one row per slot, with the `doc_ids` and `texts` of its spans in order."""
        slot_cols = ["shard", "position", "source", "epoch", "block"]
        span = struct("first_word", "n_words", "offset", "doc_id", *slot_cols)
        spans_by_doc = (
            self._spans().groupBy("key").agg(collect_list(span).alias("spans"))
        )
        return (
            self._rows.join(spans_by_doc, "key")
            .select("spans", _extract_word_spans("doc.text", "spans").alias("text"))
            .select(explode_outer(arrays_zip("spans", "text")).alias("cut"))
            .select("cut.spans.*", "cut.text")
            .withColumn("piece", struct("offset", "doc_id", "text"))
            .groupBy(slot_cols)
            .agg(sort_array(collect_list("piece")).alias("pieces"))
            .select(
                *slot_cols,
                col("pieces.doc_id").alias("doc_ids"),
                expr("pieces.text AS texts"),
            )
        )

    def documents(self) -> DataFrame:
        """Return each input row once per epoch that samples it, keeping only the sampled `text`."""
        sorted_spans = sort_array(collect_list(struct("first_word", "n_words")))
        sampled_spans = (
            self._spans().groupBy("key", "epoch").agg(sorted_spans.alias("stretches"))
        )
        doc = col("doc").withField(
            "text", concat_ws("", _extract_word_spans("doc.text", "stretches"))
        )
        return (
            self._rows.join(sampled_spans, "key")
            .select(doc.alias("doc"))
            .select("doc.*")
        )

    def usage(self) -> DataFrame:
        """Return each document's `size`, `source_size`, `target` and words sampled (`taken`)."""
        sampled_counts = (
            self._spans().groupBy("key").agg(F.sum("n_words").alias("taken"))
        )
        joined = self._sized.join(sampled_counts, "key", "left").fillna({"taken": 0})
        return joined.select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def _spans(self) -> DataFrame:
        recipe = self._recipe
        quotas = _blocks_needed(self._sizes, self._wanted, recipe.block_words)
        shards = self._rows.sparkSession.range(
            -(-int(quotas.sum()) // recipe.shard_blocks)
        )
        slots = shards.mapInArrow(
            partial(_generate_slots, recipe, self._sizes, self._wanted, quotas),
            "shard long, position long, stream long, epoch long, block long, room long",
        )
        n_words = least("n_words", col("room") - col("offset"))
        # Force a sort-merge join: Spark would estimate the size of `slots` from the few shard rows
        # that generate it, and broadcast it.
        spans = slots.hint("merge").join(self._packed(), ["stream", "block"])
        return (
            spans.where(n_words > 0)
            .withColumn("n_words", n_words)
            .drop("stream", "room")
        )

    def _packed(self) -> DataFrame:
        """Pack documents into blocks and return the spans of each block.

        Running totals are bucketed by `lane` so that a source is not processed by a single task.
        """
        block_words = self._recipe.block_words
        size = col("size")
        bucket_bits = (4 * get_shuffle_partitions(self._rows.sparkSession)).bit_length()
        hashed_docs = self._sized.withColumn(
            "draw", xxhash64(lit(self._recipe.seed), "key")
        )
        hashed_docs = hashed_docs.where(size > 0).withColumn(
            "lane", shiftright("draw", 64 - bucket_bits)
        )
        bucket_start = (
            F.sum(size).over(Window.partitionBy("stream").orderBy("lane")) - size
        )
        buckets = hashed_docs.groupBy("stream", "lane").agg(F.sum(size).alias("size"))
        buckets = buckets.select("stream", "lane", bucket_start.alias("lane_start"))
        running_total = F.sum(size).over(
            Window.partitionBy("stream", "lane").orderBy("draw", "key")
        )

        start = col("start")
        block_start = col("block") * block_words
        blocks = expr(
            f"sequence(start div {block_words}, (start + size - 1) div {block_words})"
        )
        span_start = greatest(start, block_start)
        span_end = least(start + size, block_start + block_words)
        return (
            hashed_docs.join(buckets, ["stream", "lane"])
            .withColumn("start", col("lane_start") + running_total - size)
            .withColumn("block", explode(blocks))
            .select(
                *("stream", "block", "source", "key", "doc_id"),
                (span_start - block_start).alias("offset"),
                (span_start - start).alias("first_word"),
                (span_end - span_start).alias("n_words"),
            )
        )


def _blocks_needed(
    sizes: np.ndarray, wanted: np.ndarray, block_words: int
) -> np.ndarray:
    epochs, remainder = np.divmod(wanted, np.maximum(sizes, 1))
    return epochs * -(-sizes // block_words) + -(-remainder // block_words)


def _generate_slots(
    recipe: MixtureConfig,
    sizes: np.ndarray,
    wanted: np.ndarray,
    quotas: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each shard's slots, with their block and the source's remaining word budget (`room`)."""
    block_words = recipe.block_words
    for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
        counts, start_indices = shard_counts(
            quotas, shard, recipe.shard_blocks, recipe.seed
        )
        source_ids = np.repeat(np.arange(len(counts)), counts)
        epochs, epoch_offsets = np.divmod(
            concat_ranges(start_indices, counts), -(-sizes[source_ids] // block_words)
        )
        keys = mix64(
            mix64(source_ids.view(np.uint64)) + np.uint64(recipe.seed)
        ) + epochs.view(np.uint64)
        # Keep a source's partial block last in each epoch so that every slot's word offset is known.
        num_full_blocks = sizes[source_ids] // block_words
        blocks = epoch_offsets.copy()
        is_full = epoch_offsets < num_full_blocks
        blocks[is_full] = permute_indices(
            epoch_offsets[is_full], num_full_blocks[is_full], keys[is_full]
        )
        yield pa.record_batch(
            {
                "shard": np.full(len(source_ids), shard),
                "position": np.random.default_rng([recipe.seed, 0, shard]).permutation(
                    len(is_full)
                ),
                "stream": source_ids,
                "epoch": epochs,
                "block": blocks,
                "room": wanted[source_ids]
                - epochs * sizes[source_ids]
                - epoch_offsets * block_words,
            }
        )


def _extract_word_spans(text_col: str, spans_col: str) -> Column:
    """Extract the text of each word span, preserving the whitespace after each word."""

    @arrow_udf("array<string>")
    def extract_spans(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        data, offsets = text_bytes(texts)
        word_starts = word_bounds(data, offsets)[0]
        word_offsets = np.searchsorted(word_starts, offsets)
        span_texts = []
        for row, spans in enumerate(span_lists.to_pylist()):
            inner_bounds = word_starts[word_offsets[row] + 1 : word_offsets[row + 1]]
            bounds = np.concatenate(
                (offsets[row : row + 1], inner_bounds, offsets[row + 1 : row + 2])
            )
            word_ranges = (
                (s["first_word"], s["first_word"] + s["n_words"]) for s in spans
            )
            span_texts.append(
                [
                    data[bounds[start] : bounds[end]].tobytes()
                    for start, end in word_ranges
                ]
            )
        return pa.array(span_texts, pa.list_(pa.string()))

    return extract_spans(text_col, spans_col)
