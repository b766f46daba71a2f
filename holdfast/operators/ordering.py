"""Distributed ranks and running sums for data too large to sort in a single task.

Rows are split into range partitions (slices) at sampled boundary keys. Each partition is sorted by
its own task, then offset by the totals of the preceding partitions, stored as one row per
partition. Boundaries are embedded in the plan as a literal, so they are stable across task
retries. The result does not depend on which boundaries are chosen.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    from_json,
    get,
    lit,
    struct,
    to_json,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from holdfast.functions.numbers import sum_or_zero
from holdfast.programme import SEED
from holdfast.runtime import (
    collect_bounded,
    create_local_dataframe,
    get_shuffle_partitions,
)

SLICE = "_slice"

# Use one range partition per shuffle partition, provided their sizes stay within these limits.
MIN_SLICE_ROWS = 5_000
MAX_SLICE_ROWS = 20_000_000
MAX_SLICES = 20_000

MAX_GROUPS = 500_000
_MAX_FILTERED_RANGES = 64
_SAMPLED_KEYS_PER_SLICE = 25


class _RankRange(NamedTuple):
    """The range of ranks for one group within one partition."""

    slice: int
    group: tuple
    ranks: range


@dataclass(frozen=True)
class RangePartitions:
    """Range partitions of a sort key. Partition `i` ends at `cuts[i]`; the last is unbounded.

    `cuts` holds the inclusive upper bounds as JSON-encoded keys. `has_large_tie` indicates key
    skew: the rows of a single key would fill at least half a partition.
    """

    key: Column
    key_type: StructType
    cuts: Sequence[str]
    has_large_tie: bool

    @property
    def count(self) -> int:
        """The number of partitions."""
        return len(self.cuts) + 1

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the partition ID as `SLICE`, using a binary search that resolves one bit per step.

        Filter partitions with `between` before calling this. A predicate on the new column would
        be pushed down through every step, doubling in size each time.
        """
        df = df.withColumn(SLICE, lit(0))
        partition_id = col(SLICE)
        for bit in reversed(range(len(self.cuts).bit_length())):
            candidates = ",".join(self.cuts[2**bit - 1 :: 2 ** (bit + 1)])
            boundary = get(
                from_json(lit(f"[{candidates}]"), ArrayType(self.key_type)),
                partition_id,
            )
            df = df.withColumn(
                SLICE, 2 * partition_id + when(boundary < self.key, 1).otherwise(0)
            )
        return df

    def between(self, first: int, last: int) -> Column:
        """Return a predicate matching rows in partitions `first` to `last`, inclusive."""
        after_start = self._cut(first - 1) < self.key if first > 0 else lit(True)
        before_end = self.key <= self._cut(last) if last < len(self.cuts) else lit(True)
        return after_start & before_end

    def _cut(self, index: int) -> Column:
        return from_json(lit(self.cuts[index]), self.key_type)


def plan_range_partitions(
    df: DataFrame, order: Sequence[Column | str]
) -> RangePartitions:
    """Plan ascending range partitions of similar size. Equal keys share a partition."""
    row_count = df.count()
    num_partitions = min(
        get_shuffle_partitions(df.sparkSession), row_count // MIN_SLICE_ROWS
    )
    num_partitions = min(
        max(num_partitions, math.ceil(row_count / MAX_SLICE_ROWS), 2), MAX_SLICES
    )
    sample_size = num_partitions * _SAMPLED_KEYS_PER_SLICE

    key = struct(
        *[_to_column(column).alias(f"part_{i}") for i, column in enumerate(order)]
    )
    keys_df = df.select(key.alias("key"))
    sample = (
        keys_df.sample(sample_size / max(row_count, sample_size), SEED)
        .orderBy("key")
        .limit(2 * sample_size)
        .select(to_json("key"))
        .collect()
    )
    boundaries = [
        sample[len(sample) * i // num_partitions][0]
        for i in range(1, num_partitions)
        if sample
    ]
    has_large_tie = (
        2 * max(Counter(sample).values(), default=0) >= _SAMPLED_KEYS_PER_SLICE
    )
    return RangePartitions(
        key,
        keys_df.schema["key"].dataType,
        list(dict.fromkeys(boundaries)),
        has_large_tie,
    )


class OrderedRows:
    """A DataFrame ranked in ascending order, globally or within a few large groups.

    Adds a 1-based `rank` and an inclusive running sum for each entry in `sums`. Each has a matching
    `<name>_total` column with its final value in the group. If `lag` names the only sort column,
    `previous` holds that column's value from the preceding row.

    Tied rows get consecutive ranks in arbitrary order. Grouping columns must be non-null, and
    summed values must be integers. The input is scanned several times, so materialise it first if
    it is expensive to compute.
    """

    def __init__(
        self,
        df: DataFrame,
        order: Sequence[Column | str],
        by: Sequence[str] = (),
        sums: Mapping[str, Column | str] | None = None,
        lag: str | None = None,
    ) -> None:
        self._frame = df
        self._order = list(order)
        self._by = list(by)
        self._sums = {"rank": lit(1), **(sums or {})}
        self._lag = lag
        self._slices = plan_range_partitions(df, [*by, *order])
        self._totals = defaultdict(lambda: dict.fromkeys(self._sums, 0))
        self._spans: list[_RankRange] = []
        self._carried = self._carry_between_slices()

    @property
    def has_large_tie(self) -> bool:
        """Whether one key has enough rows to skew its partition unless pre-aggregated."""
        return self._slices.has_large_tie

    def total(self, name: str = "rank", group: tuple = ()) -> int:
        """Return a group's total for the named sum, or its row count by default."""
        return self._totals[group][name]

    def rows(self) -> DataFrame:
        """Return all rows with their ranks and running sums."""
        return self._numbered(self._frame, self._sums)

    def merged(self) -> DataFrame:
        """Return one row per distinct key, with its last rank and per-key sums as `<name>_here`.

        Tied rows are aggregated before the shuffle, so a key can have any number of rows.
        """
        return self._merged(self._frame)

    def first(self, count: int) -> DataFrame:
        """Return the rows with a rank of at most `count`."""
        pruned_df = self._within(
            span for span in self._spans if span.ranks.start <= count
        )
        return self._numbered(pruned_df, self._sums).where(col("rank") <= count)

    def at(self, ranks: Collection[int]) -> DataFrame:
        """Return the rows at a small set of ranks."""
        pruned_df = self._within(
            span for span in self._spans if any(r in span.ranks for r in ranks)
        )
        return self._numbered(pruned_df, self._sums).where(
            col("rank").isin(list(ranks))
        )

    def middle(self) -> DataFrame:
        """Return the rows of `merged` that cover each group's one or two median ranks."""
        pruned_df = self._within(
            span
            for span in self._spans
            if 2 * (span.ranks[0] - 1)
            <= self.total(group=span.group)
            <= 2 * span.ranks[-1]
        )
        previous_rank = col("rank") - col("rank_here")
        last_rank = col("rank")
        return self._merged(pruned_df).where(
            col("rank_total").between(2 * previous_rank, 2 * last_rank)
        )

    def _within(self, spans: Iterable[_RankRange]) -> DataFrame:
        """Prune to the partitions containing `spans` to avoid shuffling and sorting the rest."""
        partition_ids = {span.slice for span in spans}
        starts = sorted(
            index for index in partition_ids if index - 1 not in partition_ids
        )
        ends = sorted(
            index for index in partition_ids if index + 1 not in partition_ids
        )
        if len(starts) > _MAX_FILTERED_RANGES:
            return self._frame
        return self._frame.where(
            reduce(or_, map(self._slices.between, starts, ends), lit(False))
        )

    def _carry_between_slices(self) -> DataFrame:
        """Compute running-sum offsets and group totals for each partition of each group."""
        agg_exprs = [
            sum_or_zero(value).alias(name) for name, value in self._sums.items()
        ]
        last_value = F.max(self._lag or lit(0)).alias("_last")
        summary_df = (
            self._slices.assign(self._frame)
            .groupBy(SLICE, *self._by)
            .agg(last_value, *agg_exprs)
        )
        summary_rows = collect_bounded(
            summary_df, MAX_SLICES + MAX_GROUPS, "slices of ordered groups"
        )

        partition_offsets, last_values = [], {}
        for row in sorted(summary_rows, key=lambda row: row[SLICE]):
            group = tuple(row[column] for column in self._by)
            offsets = self._totals[group]
            running_totals = {
                name: total + row[name] for name, total in offsets.items()
            }
            ranks = range(offsets["rank"] + 1, running_totals["rank"] + 1)
            partition_offsets.append(
                (row[SLICE], group, last_values.get(group), offsets)
            )
            self._spans.append(_RankRange(row[SLICE], group, ranks))
            self._totals[group], last_values[group] = running_totals, row["_last"]

        sum_columns = [f"_before_{name}" for name in self._sums] + [
            f"{n}_total" for n in self._sums
        ]
        fields = [summary_df.schema[column] for column in (SLICE, *self._by, "_last")]
        return create_local_dataframe(
            summary_df.sparkSession,
            [
                (
                    index,
                    *group,
                    previous,
                    *offsets.values(),
                    *self._totals[group].values(),
                )
                for index, group, previous, offsets in partition_offsets
            ],
            StructType(
                fields + [StructField(name, LongType()) for name in sum_columns]
            ),
        )

    def _merged(self, df: DataFrame) -> DataFrame:
        per_key_columns = {name: f"{name}_here" for name in self._sums}
        agg_exprs = [
            sum_or_zero(value).alias(per_key_columns[name])
            for name, value in self._sums.items()
        ]
        return self._numbered(
            df.groupBy(*self._by, *self._order).agg(*agg_exprs), per_key_columns
        )

    def _numbered(self, df: DataFrame, sums: Mapping[str, Column | str]) -> DataFrame:
        partition_window = Window.partitionBy(SLICE, *self._by).orderBy(*self._order)
        running_window = partition_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        local_exprs = {
            name: F.sum(value).over(running_window) for name, value in sums.items()
        }
        global_exprs = {
            name: zeroifnull(name) + col(f"_before_{name}") for name in sums
        }
        if self._lag:
            local_exprs["previous"] = F.lag(self._lag).over(partition_window)
            global_exprs["previous"] = coalesce("previous", "_last")
        added_columns = [*global_exprs, *(f"{name}_total" for name in sums)]
        return (
            self._slices.assign(df)
            .repartitionById(self._slices.count, SLICE)
            .withColumns(local_exprs)
            .join(broadcast(self._carried), [SLICE, *self._by], "left")
            .withColumns(global_exprs)
            .select(
                *[name for name in df.columns if name not in added_columns],
                *added_columns,
            )
        )


def compute_exact_medians(
    df: DataFrame, value: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute a column's exact `median`, ignoring nulls, globally or for a few large groups."""
    ordered = OrderedRows(df.where(col(value).isNotNull()), [value], by)
    return ordered.middle().groupBy(*by).agg(avg(value).alias("median"))


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value
