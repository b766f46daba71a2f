"""Exact Jaccard similarity self-join of documents on their word shingle sets.

1. Deduplicate identical sets, using the first document as the representative.
2. Prune sets whose prefix contains only shingles unique to that set, which is true of most sets.
   Counting shingles in a single hash range is enough to prove this.
3. Sort each remaining set's shingles by frequency and index its prefix (see `signatures`).
4. Partition the sets into bounded blocks, colocating similar sets. Two blocks that share a signature
   form a tile, in which one task finds and verifies the candidate pairs with a common signature.

Candidate pairs are never materialized as rows, and large near-duplicate clusters are spread across
many tiles. When only components are needed, tiles that cannot change them are skipped (see `tiles`).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
)

from holdfast.llm.components import connected_components
from holdfast.llm.corpus import (
    select_join_keys,
    with_unique_key,
    materialize_and_cleanup,
)
from holdfast.llm.shingles import DEFAULT_SHINGLE_WORDS, shingle_hashes, shingle_sets
from holdfast.llm.signatures import prefix_signatures
from holdfast.llm.tiles import MIN_SET_WEIGHT, Tiling
from holdfast.runtime import limit_arrow_batch_size, materialize

_EDGES_SCHEMA = "low bigint, high bigint, n_shared bigint, n_union bigint"
_FOREST_SCHEMA = "high bigint, low bigint, links bigint"


class JaccardJoin:
    """Matches documents whose shingle sets satisfy `100 * intersection >= percent * union`.

    Shingles are defined by `shingle_sets` and compared by their 63-bit hashes. Null text or text
    with no words has an empty set and matches nothing. Each row is a separate document, so
    duplicate rows match each other. Null IDs sort last. Other columns are ignored.
    """

    def __init__(
        self,
        documents: DataFrame,
        words: int = DEFAULT_SHINGLE_WORDS,
        percent: int = 80,
    ) -> None:
        if words < 1 or not 50 <= percent <= 100:
            raise ValueError(
                "Expected shingles of a word or more, and 50 to 100 percent"
            )
        limit_arrow_batch_size(documents.sparkSession)
        self._percent = percent
        self._rows = with_unique_key(documents)
        self._members, distinct_sets = _deduplicate_sets(self._rows, words)
        texts = self._rows.select("key", "doc.text")
        candidates = _filter_candidate_sets(texts, distinct_sets, words, percent)
        texts = texts.join(select_join_keys(candidates), "key", "left_semi")
        shingles_df = materialize(
            texts.select("key", shingle_hashes("text", words).alias("shingles"))
        )
        self._sets = shingles_df.join(candidates, "key")
        self._tiling = Tiling(_with_signatures(shingles_df, percent))

    def membership(self) -> DataFrame:
        """Map each `doc_id` to `set_id`, the ID of the first document with the same shingle set."""
        return self._with_id(self._members, "set_key", "set_id").select(
            "doc_id", "set_id"
        )

    def pairs(self) -> DataFrame:
        """Return all matching pairs of distinct sets: `left_id` < `right_id`, `n_shared`, `n_union`."""
        edges = self._per_tile(self._tiling.complete(), _build_edges, _EDGES_SCHEMA)
        pairs_df = self._with_id(
            self._with_id(edges, "low", "left_id"), "high", "right_id"
        )
        return pairs_df.select("left_id", "right_id", "n_shared", "n_union")

    def components(self) -> DataFrame:
        """Return `doc_id`, `n_shingles`, `component_id` and `n_links` for each document.

        `component_id` is the smallest ID in its connected component; `n_links` is its match count.
        """
        components_df = self._with_id(self._counted, "root", "component_id")
        return components_df.select("doc_id", "n_shingles", "component_id", "n_links")

    def classes(self) -> DataFrame:
        """Return `components` without `n_links`, at linear cost for dense near-duplicate clusters."""
        components_df = self._with_id(self._rooted, "root", "component_id")
        return components_df.select("doc_id", "n_shingles", "component_id")

    def first_of_each_component(self) -> DataFrame:
        """Deduplicate the input rows, keeping the first document of each component in `classes`."""
        duplicate_keys = materialize(
            self._rooted.where(col("root") != col("key")).select("key")
        )
        return self._rows.join(
            select_join_keys(duplicate_keys), "key", "left_anti"
        ).select("doc.*")

    @cached_property
    def _counted(self) -> DataFrame:
        """All documents with their `root` and `n_links`, computed from every tile."""
        forest = materialize(
            self._per_tile(
                self._tiling.complete(), _build_spanning_forest, _FOREST_SCHEMA
            )
        )
        roots = connected_components(forest.where("high > low").select("high", "low"))
        degrees = forest.groupBy(col("high").alias("node")).agg(
            F.sum("links").alias("links")
        )
        members = self._members_of(materialize(degrees.join(roots, "node", "left")))
        return members.withColumn(
            "n_links", col("copies") - 1 + coalesce("links", lit(0))
        )

    @cached_property
    def _rooted(self) -> DataFrame:
        """All documents with their `root`, computed only from tiles that can merge components."""
        roots = connected_components(self._edges(self._tiling.opening()))
        if (assignments := self._tiling.closing(roots)) is not None:
            roots = connected_components(
                self._edges(assignments).union(roots.select("node", "root"))
            )
        return self._members_of(roots)

    def _edges(self, assignments: DataFrame) -> DataFrame:
        forest = self._per_tile(assignments, _build_spanning_forest, _FOREST_SCHEMA)
        return materialize_and_cleanup(forest.where("high > low").select("high", "low"))

    def _members_of(self, nodes: DataFrame) -> DataFrame:
        members = self._members.join(nodes, col("set_key") == col("node"), "left")
        return members.withColumn("root", coalesce("root", "set_key"))

    def _per_tile(
        self,
        assignments: DataFrame,
        verify: Callable[[pa.Table, int], pa.Table],
        schema: str,
    ) -> DataFrame:
        percent = self._percent
        return (
            assignments.join(self._sets, "key")
            .withColumn("partner", explode("partners"))
            .select(
                least("block", "partner").alias("low_block"),
                greatest("block", "partner").alias("high_block"),
                *("block", "key", "copies", "signatures", "shingles"),
            )
            .groupBy("low_block", "high_block")
            .applyInArrow(lambda tile: verify(tile.sort_by("key"), percent), schema)
        )

    def _with_id(self, df: DataFrame, key_col: str, id_col: str) -> DataFrame:
        id_lookup = self._members.select(
            col("key").alias(key_col), col("doc_id").alias(id_col)
        )
        return df.join(id_lookup, key_col)


def _deduplicate_sets(keyed_df: DataFrame, words: int) -> tuple[DataFrame, DataFrame]:
    """Return each document with its representative's `set_key`, and the distinct non-empty sets."""

    @arrow_udf("n_shingles bigint, digest binary")
    def summarize_sets(texts: pa.Array) -> pa.Array:
        sets = list(shingle_sets(texts, words))
        digests = [
            xxhash.xxh3_128_digest(shingles) if len(shingles) else None
            for shingles in sets
        ]
        columns = [pa.array(map(len, sets), pa.int64()), pa.array(digests, pa.binary())]
        return pa.StructArray.from_arrays(columns, ["n_shingles", "digest"])

    summaries = keyed_df.select(
        "key", "doc.doc_id", summarize_sets("doc.text").alias("set")
    )
    summaries = materialize(summaries.select("key", "doc_id", "set.*"))
    distinct_sets = materialize(
        summaries.where(col("digest").isNotNull())
        .groupBy("digest", "n_shingles")
        .agg(F.min("key").alias("set_key"), count("*").alias("copies"))
    )
    members = summaries.join(distinct_sets, ["digest", "n_shingles"], "left").select(
        "key",
        "doc_id",
        "n_shingles",
        coalesce("set_key", "key").alias("set_key"),
        coalesce("copies", lit(1)).alias("copies"),
    )
    return materialize(members), distinct_sets.select(
        col("set_key").alias("key"), "n_shingles", "copies"
    )


def _filter_candidate_sets(
    texts: DataFrame, distinct_sets: DataFrame, words: int, percent: int
) -> DataFrame:
    """Prune sets proven to have too many unshared shingles to meet the similarity threshold."""
    ceiling = min(2 * (100 - percent) + 1, 100) * (2**63 // 100)
    sampled_shingles = texts.mapInArrow(
        partial(_sample_shingles, words, ceiling),
        "shingle bigint, label bigint, key bigint",
    )
    unshared_counts = (
        sampled_shingles.groupBy("shingle")
        .agg(
            (F.min("label") == F.max("label")).alias("alone"), F.min("key").alias("key")
        )
        .where("alone")
        .groupBy("key")
        .agg(count("*").alias("own"))
    )
    max_overlap = col("n_shingles") - coalesce("own", lit(0))
    candidates = distinct_sets.join(unshared_counts, "key", "left").where(
        _can_meet_threshold(max_overlap, percent)
    )
    return materialize_and_cleanup(candidates.select("key", "copies"))


def _sample_shingles(
    words: int, ceiling: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield shingle hashes below `ceiling`, labeled by set hash so identical sets share a label."""
    for batch in batches:
        sets = list(shingle_sets(batch["text"], words))
        set_hashes = np.array(
            [xxhash.xxh3_64_intdigest(shingles) for shingles in sets], np.uint64
        )
        samples = [shingles[: np.searchsorted(shingles, ceiling)] for shingles in sets]
        sample_sizes = [len(sample) for sample in samples]
        yield pa.record_batch(
            {
                "shingle": np.concatenate(samples),
                "label": np.repeat(set_hashes.view(np.int64), sample_sizes),
                "key": np.repeat(batch["key"].to_numpy(), sample_sizes),
            }
        )


def _can_meet_threshold(max_overlap: Column, percent: int) -> Column:
    return 100 * max_overlap.cast("long") >= percent * col("n_shingles").cast("long")


def _with_signatures(shingles_df: DataFrame, percent: int) -> DataFrame:
    """Compute each candidate set's prefix `signatures` and `home` (smallest shared shingle hash)."""

    @arrow_udf("array<bigint>")
    def compute_signatures(sizes: pa.Array, shared_shingles: pa.Array) -> pa.Array:
        signatures = []
        for size, shingles in zip(sizes.to_pylist(), shared_shingles):
            frequencies, tokens = (
                column.to_numpy() for column in shingles.values.flatten()
            )
            order = np.lexsort((tokens, frequencies))
            signatures.append(
                prefix_signatures(size, tokens[order], frequencies[order], percent)
            )
        return pa.array(signatures, pa.list_(pa.int64()))

    postings = shingles_df.select(
        "key",
        F.size("shingles").alias("n_shingles"),
        explode("shingles").alias("shingle"),
    )
    frequencies = materialize_and_cleanup(
        postings.groupBy("shingle").count().where(col("count") > 1)
    )
    return materialize_and_cleanup(
        postings.join(frequencies, "shingle")
        .groupBy("key", "n_shingles")
        .agg(collect_list(struct("count", "shingle")).alias("shared"))
        .where(_can_meet_threshold(F.size("shared"), percent))
        .select(
            "key",
            greatest("n_shingles", lit(MIN_SET_WEIGHT)).alias("weight"),
            array_min("shared.shingle").alias("home"),
            compute_signatures("n_shingles", "shared").alias("signatures"),
        )
    )


def _to_bitsets(lists: pa.ChunkedArray) -> np.ndarray:
    """Encode each list as a bitset, with one bit per value that appears in multiple lists."""
    lists = lists.combine_chunks()
    _, value_ids, counts = np.unique(
        lists.flatten(), return_inverse=True, return_counts=True
    )
    is_shared = (counts > 1)[value_ids]
    bit_positions = (np.cumsum(counts > 1) - 1)[value_ids[is_shared]]
    bitsets = np.zeros((len(lists), bit_positions.max(initial=0) // 64 + 1), np.uint64)
    indices = lists.value_parent_indices().to_numpy()[is_shared], bit_positions // 64
    np.add.at(bitsets, indices, np.uint64(1) << (bit_positions % 64).astype(np.uint64))
    return bitsets


def _verify_pairs(
    tile: pa.Table, percent: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (row index, indices of earlier matches, intersection sizes) for each row in a tile."""
    blocks = tile["block"].to_numpy()
    sizes = _sizes(tile)
    is_single_block = tile["low_block"][0] == tile["high_block"][0]
    signatures = _to_bitsets(tile["signatures"])
    shingles = _to_bitsets(tile["shingles"])
    for row in range(len(tile)):
        shares_signature = (signatures[:row] & signatures[row]).any(axis=1)
        candidates = np.flatnonzero(
            shares_signature & (is_single_block | (blocks[:row] != blocks[row]))
        )
        n_shared = np.bitwise_count(shingles[candidates] & shingles[row]).sum(
            axis=1, dtype=np.int64
        )
        is_match = 100 * n_shared >= percent * (
            sizes[candidates] + sizes[row] - n_shared
        )
        yield row, candidates[is_match], n_shared[is_match]


def _sizes(tile: pa.Table) -> np.ndarray:
    return tile["shingles"].combine_chunks().value_lengths().to_numpy().astype(np.int64)


def _build_edges(tile: pa.Table, percent: int) -> pa.Table:
    keys, sizes = tile["key"].to_numpy(), _sizes(tile)
    rows, neighbors, n_shared = zip(*_verify_pairs(tile, percent))
    rows = np.repeat(rows, [len(indices) for indices in neighbors])
    neighbors, n_shared = np.concatenate(neighbors), np.concatenate(n_shared)
    n_union = sizes[rows] + sizes[neighbors] - n_shared
    return pa.table(
        {
            "low": keys[neighbors],
            "high": keys[rows],
            "n_shared": n_shared,
            "n_union": n_union,
        }
    )


def _build_spanning_forest(tile: pa.Table, percent: int) -> pa.Table:
    """Return each matched set's component root and matching document count within the tile."""
    keys = tile["key"].to_numpy()
    doc_counts = tile["copies"].to_numpy()
    roots = np.arange(len(tile))
    degrees = np.zeros(len(tile), np.int64)
    for row, neighbors, _ in _verify_pairs(tile, percent):
        if len(neighbors):
            degrees[row] += doc_counts[neighbors].sum()
            degrees[neighbors] += doc_counts[row]
            merge_mask = np.zeros(len(tile), bool)
            merge_mask[roots[neighbors]] = merge_mask[row] = True
            roots[merge_mask[roots]] = roots[neighbors].min()
    return pa.table({"high": keys, "low": keys[roots], "links": degrees}).filter(
        degrees > 0
    )
