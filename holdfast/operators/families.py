"""Rolling families of columns up to a key."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    stddev_samp,
    zeroifnull,
)

AGGREGATES = {
    "count": count,
    "max": F.max,
    "mean": avg,
    "min": F.min,
    "nunique": count_distinct,
    "std": stddev_samp,
    "sum": lambda column: zeroifnull(F.sum(column)),
}


def aggregate_by_prefix(
    rows: DataFrame, key: str, aggregates_by_prefix: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Per non-null key, `<column>_<aggregate>` for every aggregate of a column's prefixes.

    Aggregates are named as in `AGGREGATES`, and skip nulls. Counts and sums are never null.
    """
    if unknown := set().union(*aggregates_by_prefix.values()) - set(AGGREGATES):
        raise ValueError(
            f"Expected aggregates among {sorted(AGGREGATES)}, not {sorted(unknown)}"
        )
    wanted = {
        f"{name}_{aggregate}": (_quoted_column(name), aggregate)
        for prefix, aggregates in aggregates_by_prefix.items()
        for name in rows.columns
        if name.startswith(prefix)
        for aggregate in aggregates
    }
    keyed = rows.where(_quoted_column(key).isNotNull())
    if not wanted:
        return keyed.select(_quoted_column(key)).distinct()

    # Beside a distinct count, every other aggregate would be kept once per key and distinct value.
    passes = defaultdict(list)
    for name, (column, aggregate) in wanted.items():
        measure = AGGREGATES[aggregate](column).alias(name)
        passes[name if aggregate == "nunique" else None].append(measure)
    groups = keyed.groupBy(_quoted_column(key).alias("key"))
    parts = [groups.agg(*measures) for measures in passes.values()]
    joined = reduce(lambda left, right: left.join(right.hint("merge"), "key"), parts)
    return joined.select(col("key").alias(key), *map(_quoted_column, wanted))


def _quoted_column(name: str) -> Column:
    return col("`" + name.replace("`", "``") + "`")
