"""Deduplicate visit texts and build lookups keyed by text fingerprint.

There are far more visits than distinct texts, so expensive operations (encoding, term matching)
run once per distinct text and their results are looked up by fingerprint. This avoids shuffling
the full text with each visit.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count_distinct, floor, lit, log2

from holdfast.functions.text import fingerprint, visit_text
from holdfast.runtime import materialize

TEXT_KEY = ["text_high", "text_low"]

BROADCAST_BYTES_SETTING = "spark.holdfast.textBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 2**20

# Each Python worker holds its own copy of a lookup, whereas a broadcast join uses one per executor.
MAX_TEXTS_PER_WORKER = 2**15

_BYTES_PER_KEY = 64
_POPULARITY_LEVELS_PER_DOUBLING = 4


def max_broadcast_rows(spark: SparkSession, value_bytes: int) -> int:
    """Return the maximum number of lookup rows to broadcast for the given value size."""
    setting = spark.conf.get(BROADCAST_BYTES_SETTING, None)
    return int(setting or DEFAULT_BROADCAST_BYTES) // (_BYTES_PER_KEY + value_bytes)


def text_key(text: Column | str | None = None) -> list[Column]:
    """Return the `TEXT_KEY` fingerprint columns for `text`, which defaults to the visit text."""
    hash_parts = fingerprint(visit_text() if text is None else text)
    return [part.alias(name) for part, name in zip(hash_parts, TEXT_KEY)]


def aggregate_distinct_texts(visits: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return each distinct `visit_text` with its key, `visit_count` and any extra aggregates."""
    return (
        visits.groupBy(visit_text().alias("visit_text"))
        .agg(F.count("*").alias("visit_count"), *extra_aggs)
        .select("*", *text_key("visit_text"))
    )


def build_text_dictionary(visits: DataFrame) -> DataFrame:
    """Return each distinct text with its visit count and distinct member count."""
    counts = visits.groupBy(text_key()).agg(
        count_distinct("member_id").alias("member_count")
    )
    texts = aggregate_distinct_texts(visits).join(counts, TEXT_KEY)
    return texts.select("visit_text", "visit_count", "member_count")


@dataclass(frozen=True)
class TextLookup:
    """A lookup by text key, split into popular texts that fit in a broadcast and any rare ones.

    A few texts account for most visits, so most visits are joined without a shuffle. This also
    keeps hot keys out of the shuffle join: a rare text has at most about as many visits as the
    least visited of the many popular texts.

    If the popular texts exceed a Python worker's limit, `tiers` splits them into the most visited
    texts that fit within the limit and the remainder.
    """

    popular: DataFrame
    rare: DataFrame | None = None
    tiers: tuple[DataFrame, DataFrame] | None = None

    @classmethod
    def of(cls, df: DataFrame, value_bytes: int) -> TextLookup:
        """Materialize a lookup of text keys, `visit_count` and values up to `value_bytes` a row."""
        max_rows = max_broadcast_rows(df.sparkSession, value_bytes)
        popularity = floor(log2("visit_count") * _POPULARITY_LEVELS_PER_DOUBLING)
        df = materialize(df)
        # Safe to collect: a 64-bit count yields at most 256 popularity levels.
        histogram = sorted(df.groupBy(popularity).count().collect(), reverse=True)

        def build_top_levels_filter(limit: int) -> tuple[Column, int]:
            """Return a predicate and row count for the top levels that fit entirely in `limit`."""
            total = 0
            for level, count in histogram:
                if total + count > limit:
                    return popularity > level, total
                total += count
            return lit(True), total

        def filter_texts(condition: Column) -> DataFrame:
            return df.where(condition).drop("visit_count")

        is_popular, n_popular = build_top_levels_filter(max_rows)
        is_top, n_top = build_top_levels_filter(min(max_rows, MAX_TEXTS_PER_WORKER))
        return cls(
            filter_texts(is_popular),
            (
                filter_texts(~is_popular)
                if n_popular < sum(count for _, count in histogram)
                else None
            ),
            (
                (filter_texts(is_top), filter_texts(is_popular & ~is_top))
                if n_top < n_popular
                else None
            ),
        )

    def attach(self, visits: DataFrame, popular_values: bool = True) -> DataFrame:
        """Join the lookup values to `visits` on the text key.

        Callers that look up popular texts themselves can pass `popular_values=False` to leave
        those values null.
        """
        popular_keys = self.popular.select(TEXT_KEY)
        popular_df = visits.join(
            broadcast(self.popular if popular_values else popular_keys), TEXT_KEY
        )
        if self.rare is None:
            return popular_df
        unmatched_df = visits.join(broadcast(popular_keys), TEXT_KEY, "left_anti")
        rare_df = unmatched_df.join(self.rare.hint("merge"), TEXT_KEY)
        return popular_df.unionByName(rare_df, allowMissingColumns=True)
