"""Document fingerprints: bottom-k sketches of shingle hashes.

A sketch is the sorted array of a set's `k` smallest hashes. The `k` smallest hashes across several
sketches form the sketch of their union, which provides the uniform sample the estimators need.
Estimates are exact for sets with fewer than `k` shingles; otherwise the error is about `1 / sqrt(k)`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_union,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    conv,
    explode_outer,
    get,
    least,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    row_number,
    size,
    sort_array,
    transform,
    try_divide,
    when,
)

from holdfast.llm.shingles import DEFAULT_SHINGLE_WORDS, shingle_hashes

_MAX_HASH = 2**63 - 1


@dataclass(frozen=True)
class BottomKSketcher:
    """Builds bottom-k sketches of `words`-word shingles and estimates cardinality and similarity.

    Null text or text with no words yields an empty sketch. Two empty sketches have similarity 1.0,
    and an empty sketch is contained in any other. Identical texts yield identical sketches.
    """

    k: int = 128
    words: int = DEFAULT_SHINGLE_WORDS

    def __post_init__(self) -> None:
        if self.k < 2:
            raise ValueError("A sketch needs at least two hashes")

    def sketch(self, text: Column | str) -> Column:
        """Compute the sketch of a full text."""
        return shingle_hashes(text, self.words, self.k)

    def union(self, left: Column | str, right: Column | str) -> Column:
        """Combine two sketches into the sketch of the union of their shingle sets."""
        return F.slice(sort_array(array_union(left, right)), 1, self.k)

    def merge(
        self, df: DataFrame, group_col: str, sketch_col: str = "sketch"
    ) -> DataFrame:
        """Merge partial sketches into one sketch per value of `group_col`, including null.

        Merging chunks of a text gives the full text's sketch if they overlap by `words - 1` words.
        Each task emits at most `k` hashes per group, so groups can be arbitrarily large.
        """
        hashes = df.select(
            col(group_col).alias("group"), explode_outer(sketch_col).alias("hash")
        )
        rank = row_number().over(
            Window.partitionBy("group").orderBy(asc_nulls_last("hash"))
        )
        bottom_k = (
            hashes.distinct().withColumn("rank", rank).where(col("rank") <= self.k)
        )
        return (
            bottom_k.groupBy("group")
            .agg(sort_array(collect_list("hash")))
            .toDF(group_col, sketch_col)
        )

    def distinct_count(self, sketch: Column | str) -> Column:
        """Return an unbiased estimate of the number of distinct shingles."""
        estimate = (self.k - 1.0) * _MAX_HASH / self._ceiling(sketch)
        return coalesce(estimate, size(sketch).cast("double"))

    def resemblance(self, left: Column | str, right: Column | str) -> Column:
        """Estimate the Jaccard similarity of two shingle sets from their sketches."""
        sample_size = self._decided(array_union(left, right), left, right)
        return coalesce(
            try_divide(size(array_intersect(left, right)), sample_size), lit(1.0)
        )

    def containment(self, query: Column | str, reference: Column | str) -> Column:
        """Estimate the fraction of shingles in `query` that also appear in `reference`.

        Returns null when `reference` is so much larger that no `query` hash is in its sampled range.
        """
        intersection_size = size(array_intersect(query, reference))
        estimate = try_divide(intersection_size, self._decided(query, query, reference))
        return when(size(query) == 0, 1.0).otherwise(estimate)

    def _ceiling(self, sketch: Column | str) -> Column:
        """Return the sampling threshold (k-th smallest hash), or null if there are fewer than `k`."""
        return get(sketch, self.k - 1)

    def _decided(
        self, hashes: Column | str, left: Column | str, right: Column | str
    ) -> Column:
        """Count the hashes at or below the sampling thresholds of both sketches."""
        threshold = least(self._ceiling(left), self._ceiling(right), lit(_MAX_HASH))
        return size(F.filter(hashes, lambda value: value <= threshold))


def to_hex(sketch: Column | str) -> Column:
    """Encode a sketch as a string with 16 hexadecimal digits per hash."""
    return lower(array_join(transform(sketch, lambda h: lpad(F.hex(h), 16, "0")), ""))


def from_hex(fingerprint: Column | str) -> Column:
    """Decode a string produced by `to_hex` into a sketch."""
    hex_hashes = regexp_extract_all(fingerprint, lit(".{16}"), 0)
    return transform(hex_hashes, lambda h: conv(h, 16, 10).cast("long"))
