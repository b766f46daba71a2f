"""Handle data skew caused by shared and automated accounts.

Nearly all members have only a few rows, and the cheapest plan for them is one shuffle by member.
A kiosk or a bot can account for a third of a table. `split_heavy_members` separates these heavy
members so that an operator can distribute each one's rows across many tasks. The split only
chooses between two exact plans; it never changes a result.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, concat_ws, desc, octet_length

from holdfast.functions.numbers import sum_or_zero
from holdfast.programme import SEED
from holdfast.runtime import materialize, get_shuffle_partitions

# A member is heavy if their row count reaches the average shuffle partition size, clamped to these
# bounds. The setting overrides that threshold with a fixed row count.
HEAVY_ROWS_SETTING = "spark.holdfast.heavyMemberRows"
NEVER_HEAVY_BELOW = 100_000
ALWAYS_HEAVY_FROM = 5_000_000

# Only the largest members are collected. Any member beyond this cap has at most 1/50,000 of a table.
MAX_HEAVY_MEMBERS = 50_000

MAX_BROADCAST_KEY_BYTES = 128 * 2**20

_OVERHEAD_BYTES_PER_KEY = 24
_SAMPLED_ROWS_PER_HEAVY_MEMBER = 200

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class SkewSplit:
    """A DataFrame split into the rows of light members and, if there are any, heavy members."""

    light: DataFrame
    heavy: DataFrame | None = None
    heavy_members: tuple[int, ...] = ()

    def map(
        self, transform: Transform, heavy_transform: Transform | None = None
    ) -> SkewSplit:
        """Apply a transform to both parts, optionally using a different one for the heavy part."""
        heavy_df = (
            None if self.heavy is None else (heavy_transform or transform)(self.heavy)
        )
        return SkewSplit(transform(self.light), heavy_df, self.heavy_members)

    def join(self, members: DataFrame, how: str = "inner") -> SkewSplit:
        """Join a table with one row per member, without shuffling the heavy members' rows.

        The broadcast side has at most one row per heavy member.
        """

        def join_heavy(rows: DataFrame) -> DataFrame:
            heavy_members_df = members.where(col("member_id").isin(*self.heavy_members))
            return rows.join(broadcast(heavy_members_df), "member_id", how)

        return self.map(lambda rows: rows.join(members, "member_id", how), join_heavy)

    def union(self) -> DataFrame:
        """Union the light and heavy parts into one DataFrame."""
        return self.light if self.heavy is None else self.light.unionByName(self.heavy)


def split_heavy_members(rows: DataFrame | SkewSplit, costly: bool = False) -> SkewSplit:
    """Split rows into light and heavy members, dropping null IDs. A `SkewSplit` is returned as is.

    If the input is `costly` to compute and has heavy members, it is materialized for both parts.
    The heavy part is then also materialized, so its consumers do not each scan the full input.
    """
    if isinstance(rows, SkewSplit):
        return rows
    rows = drop_null_members(rows)
    heavy_ids = find_heavy_members(rows)
    if not heavy_ids:
        return SkewSplit(rows)
    rows = materialize(rows) if costly else rows
    is_heavy = col("member_id").isin(*heavy_ids)
    heavy = rows.where(is_heavy)
    return SkewSplit(
        rows.where(~is_heavy), materialize(heavy) if costly else heavy, heavy_ids
    )


def drop_null_members(rows: DataFrame) -> DataFrame:
    """Drop rows with a null `member_id`."""
    return rows.where(col("member_id").isNotNull())


def filter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join rows to materialized, distinct keys, avoiding a shuffle if they fit a broadcast."""
    nbytes = sum_or_zero(
        octet_length(concat_ws("", *keys.columns)) + _OVERHEAD_BYTES_PER_KEY
    )
    if keys.agg(nbytes).first()[0] <= MAX_BROADCAST_KEY_BYTES:
        return rows.join(broadcast(keys), keys.columns, "left_semi")
    if keys.columns == ["member_id"]:
        return split_heavy_members(rows).join(keys, "left_semi").union()
    return rows.join(keys, keys.columns, "left_semi")


def find_heavy_members(rows: DataFrame) -> tuple[int, ...]:
    """Return the IDs of heavy members, estimated from a small sample of `member_id`."""
    spark = rows.sparkSession
    fixed = spark.conf.get(HEAVY_ROWS_SETTING, None)
    lower, upper = (
        (int(fixed), int(fixed)) if fixed else (NEVER_HEAVY_BELOW, ALWAYS_HEAVY_FROM)
    )
    fraction = min(1.0, _SAMPLED_ROWS_PER_HEAVY_MEMBER / lower)
    candidates = (
        drop_null_members(rows.select("member_id"))
        .sample(fraction, SEED)
        .rollup("member_id")
        .agg((F.count("*") / fraction).alias("size"))
        .where(col("size") >= lower)
        .orderBy(desc("size"), "member_id")
        .limit(MAX_HEAVY_MEMBERS + 1)
    )
    row_counts = dict(candidates.collect())
    total_rows = row_counts.pop(None, 0)
    threshold = min(upper, total_rows / get_shuffle_partitions(spark))
    return tuple(
        member_id for member_id, count in row_counts.items() if count >= threshold
    )
