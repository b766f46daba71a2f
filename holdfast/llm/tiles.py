"""Partition sets into bounded blocks and select the block pairs (tiles) to verify.

Finding all edges requires every tile whose blocks share a signature, which is quadratic in the size
of a near-duplicate cluster. Connected components need far fewer, since edges within a component are
redundant.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    arrays_overlap,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    explode,
    flatten,
    floor,
    inline,
    lit,
    log2,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from holdfast.llm.corpus import materialize_and_cleanup
from holdfast.runtime import materialize

# A block holds about BLOCK_SHINGLES shingles; each set counts as at least MIN_SET_WEIGHT.
BLOCK_SHINGLES = 1 << 18
MIN_SET_WEIGHT = 512

# A signature in more blocks than this is treated as a hot key.
CROWD_BLOCKS = 8

# Approximate number of blocks to which one task replicates a signature's hubs.
LANE_BLOCKS = 256


class Tiling:
    """Tile assignments for materialized sets with `key`, `weight`, `signatures` and `home` columns.

    Sets with the same `home` share a group of blocks. Each assignment row has a set's `key` and
    `block`, the blocks to compare it with (`partners`), and the `signatures` it may match on there.
    """

    def __init__(self, sets: DataFrame) -> None:
        self._weights = sets.select("key", "weight")
        signature = explode("signatures").alias("signature")
        self._postings = _assign_blocks(sets).select("key", "block", signature)

    def complete(self) -> DataFrame:
        """Return assignments that compare each pair of sets sharing a signature exactly once."""
        index = materialize(
            self._postings.groupBy("signature")
            .agg(collect_set("block").alias("blocks"), count("*").alias("holders"))
            .where(col("holders") > 1)
        )
        return (
            self._postings.join(index, "signature")
            .groupBy("key", "block")
            .agg(
                _merged("blocks").alias("partners"),
                collect_list("signature").alias("signatures"),
            )
        )

    def opening(self) -> DataFrame:
        """Like `complete`, but compare sets with a hot signature only against its fullest block."""
        is_hub = (col("blocks") <= CROWD_BLOCKS) | (col("block") == col("fullest"))
        return _assign_hub_tiles(
            self._shared.withColumn("hub", is_hub), only_hub=col("fullest")
        )

    def closing(self, roots: DataFrame) -> DataFrame | None:
        """Return assignments for pairs skipped by `opening` and unconnected in `roots`, or None.

        For each hot signature, sets outside its largest component are compared with every set that
        has it. Blocks are reassigned to pack the small components around a large one into few blocks.

        Near-duplicates share many signatures, so sets in the same component and block are assigned
        as one group (`party`) with deduplicated signatures.
        """
        hot_postings = self._shared.where(col("blocks") > CROWD_BLOCKS)
        if hot_postings.isEmpty():
            return None
        grouped_sets = _assign_groups(
            hot_postings, _with_component(self._weights, roots)
        )
        postings = materialize_and_cleanup(
            grouped_sets.groupBy(col("party").alias("key"), "block", "component")
            .agg(F.sum("weight").alias("weight"), _merged("own").alias("signature"))
            .withColumn("signature", explode("signature"))
        )
        cross_component_signatures = materialize(
            postings.groupBy("signature")
            .agg(
                F.max("component").alias("largest"),
                F.min("component").alias("smallest"),
                count_distinct("block").alias("blocks"),
            )
            .where(col("largest") != col("smallest"))
        )
        if cross_component_signatures.isEmpty():
            return None
        # Blocks are assigned by hash, so isolate large groups to avoid oversized blocks.
        large_group_key = when(col("weight") > BLOCK_SHINGLES / 4, col("key"))
        regrouped = materialize_and_cleanup(
            postings.join(cross_component_signatures, "signature")
            .withColumn("hub", col("component") != col("largest"))
            .groupBy("key", "weight")
            .agg(
                xxhash64(F.max("largest"), F.max("hub"), large_group_key).alias("home"),
                collect_list(struct("signature", "blocks", "hub")).alias("signatures"),
            )
        )
        assignments = _assign_hub_tiles(
            _assign_blocks(regrouped).select("key", "block", inline("signatures"))
        )
        matching_signatures = array_intersect("signatures", "own").alias("signatures")
        return materialize_and_cleanup(
            assignments.withColumnRenamed("key", "party")
            .join(grouped_sets.select("party", "key", "own"), "party")
            .where(arrays_overlap("signatures", "own"))
            .select("key", "block", "partners", matching_signatures)
        )

    @cached_property
    def _shared(self) -> DataFrame:
        """The postings of shared signatures, with the number of `blocks` and the `fullest` one."""
        # Bucket counts by log2 so that the signatures of one cluster pick the same block.
        fullest = F.max(struct(floor(log2("count")), "block"))["block"].alias("fullest")
        signature_stats = materialize_and_cleanup(
            self._postings.groupBy("signature", "block")
            .count()
            .groupBy("signature")
            .agg(count("*").alias("blocks"), F.sum("count").alias("holders"), fullest)
            .where(col("holders") > 1)
            .drop("holders")
        )
        return materialize_and_cleanup(
            self._postings.join(signature_stats, "signature")
        )


def _assign_blocks(sets: DataFrame) -> DataFrame:
    """Hash-partition the sets of each `home` into as many blocks as their total weight requires."""
    num_blocks = ceil(F.sum("weight") / BLOCK_SHINGLES).alias("parts")
    block = xxhash64("home", pmod(xxhash64("key"), "parts")).alias("block")
    with_block_counts = sets.join(
        materialize(sets.groupBy("home").agg(num_blocks)), "home"
    )
    return materialize(with_block_counts.select("key", block, "signatures"))


def _with_component(sets: DataFrame, roots: DataFrame) -> DataFrame:
    """Add each set's `component` as a struct that sorts by component size."""
    with_roots = sets.join(roots, col("key") == col("node"), "left")
    with_roots = with_roots.select(*sets.columns, coalesce("root", "key").alias("root"))
    with_sizes = with_roots.join(
        materialize(roots.groupBy("root").count()), "root", "left"
    )
    component = struct(coalesce("count", lit(0)).alias("size"), "root")
    return materialize(with_sizes.select(*sets.columns, component.alias("component")))


def _assign_groups(postings: DataFrame, sets: DataFrame) -> DataFrame:
    """Return one row per set with its signatures (`own`) and its group's minimum key (`party`)."""
    group_key = F.min("key").over(Window.partitionBy("block", "component"))
    signatures = postings.groupBy("key", "block").agg(
        collect_list("signature").alias("own")
    )
    return materialize_and_cleanup(
        signatures.join(sets, "key").withColumn("party", group_key)
    )


def _assign_hub_tiles(postings: DataFrame, only_hub: Column | None = None) -> DataFrame:
    """Return assignments that compare each `hub` of a signature with all sets that share it.

    A signature's block list is split into bounded shards (`lane`), and each set's lists are merged
    before being exploded. If the `only_hub` block is given, non-hub postings skip the index join.
    """
    is_hub = col("hub")
    num_shards = ceil(col("blocks") / LANE_BLOCKS)
    index = materialize_and_cleanup(
        postings.groupBy("signature", pmod("block", num_shards).alias("lane")).agg(
            collect_set("block").alias("all_blocks"),
            collect_set(when(is_hub, col("block"))).alias("hub_blocks"),
        )
    )
    hubs = postings.where(is_hub).withColumn(
        "lane", explode(sequence(lit(0), num_shards - 1))
    )
    hub_rows = hubs.join(index, ["signature", "lane"])
    non_hub_rows = postings.where(~is_hub)
    if only_hub is None:
        non_hub_rows = non_hub_rows.join(
            index.where(size("hub_blocks") > 0), "signature"
        )
    else:
        non_hub_rows = non_hub_rows.withColumns(
            {"lane": lit(0), "hub_blocks": array(only_hub)}
        )
    group_cols = ["key", "block", "lane"]
    return materialize_and_cleanup(
        hub_rows.select(*group_cols, "signature", col("all_blocks").alias("met"))
        .union(non_hub_rows.select(*group_cols, "signature", "hub_blocks"))
        .groupBy(group_cols)
        .agg(
            _merged("met").alias("partners"),
            collect_list("signature").alias("signatures"),
        )
        .withColumn("partner", explode("partners"))
        .groupBy("key", "block", "partner")
        .agg(_merged("signatures").alias("signatures"))
        .select("key", "block", array("partner").alias("partners"), "signatures")
    )


def _merged(array_col: str) -> Column:
    """Aggregate a group's arrays into one array of distinct elements."""
    return array_distinct(flatten(collect_set(array_col)))
