"""Page titles and diagnosis codes: counts per member, vocabularies and distributions.

Values are matched exactly: comparisons are sensitive to case, whitespace and Unicode
normalization form, and the empty string is a valid category.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_repeat,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    flatten,
    get,
    lit,
    nullif,
    regexp_replace,
    struct,
    transform,
    try_element_at,
    zeroifnull,
)

from holdfast.dataset import union_tagged
from holdfast.functions.text import fingerprint
from holdfast.operators.batches import map_members
from holdfast.operators.ordering import OrderedRows
from holdfast.operators.texts import max_broadcast_rows
from holdfast.runtime import materialize

PAGE, CODE = "page", "icd_code"
CATEGORY_KEY = ["category_high", "category_low"]

_NAME_STEM_LENGTH = 40

_MEMBER_COUNTS_SCHEMA = (
    "member_id bigint, slot_counts array<struct<slot: int, rows: bigint>>, "
    "total bigint, `distinct` bigint"
)


def category_rows(
    visits: DataFrame | None = None, claims: DataFrame | None = None
) -> DataFrame:
    """Union visits and claims into rows of `kind`, `member_id` and non-null `category`.

    Supports streaming DataFrames.
    """
    dfs_by_kind = {
        kind: df.select("member_id", col(column).alias("category"))
        for kind, df, column in ((PAGE, visits, "title"), (CODE, claims, "icd_code"))
        if df is not None
    }
    return union_tagged("kind", dfs_by_kind).where(col("category").isNotNull())


def count_per_member(df: DataFrame, columns: list[str], count_col: str) -> DataFrame:
    """Count rows per member and non-null value, in long format. Supports streaming DataFrames."""
    group_keys = ["member_id", *columns]
    for key in group_keys:
        df = df.where(col(key).isNotNull())
    return df.groupBy(group_keys).agg(F.count("*").alias(count_col))


def value_counts(df: DataFrame, column: str, count_col: str = "row_count") -> DataFrame:
    """Return the count and percentage share of each non-null value, ranked by descending count."""
    non_null_df = df.where(col(column).isNotNull())
    counts_df = materialize(
        non_null_df.groupBy(column).agg(F.count("*").alias(count_col))
    )
    ranked_df = OrderedRows(
        counts_df, [-col(count_col), column], sums={"rows": count_col}
    ).rows()
    share_pct = 100.0 * col(count_col) / col("rows_total")
    return ranked_df.select(column, count_col, share_pct.alias("share_pct"), "rank")


def vocabulary_table(categories_df: DataFrame) -> DataFrame:
    """Assign each value from `category_rows` a slot index and a sanitized column name.

    Slots follow code-point order within each kind. Column names are suffixed with the slot to
    avoid collisions between values that differ only in case or punctuation.
    """
    grouped = categories_df.groupBy("kind", "category")
    counts_df = materialize(grouped.agg(F.count("*").alias("row_count")))
    slot = (col("rank") - 1).cast("int")
    stem = regexp_replace("category", "[^A-Za-z0-9]+", "_").substr(1, _NAME_STEM_LENGTH)
    name = concat_ws("_", "kind", nullif(btrim(stem, lit("_")), lit("")), slot)
    return (
        OrderedRows(counts_df, ["category"], by=["kind"])
        .rows()
        .select(
            "kind",
            "category",
            slot.alias("slot"),
            "row_count",
            name.alias("column_name"),
        )
    )


def category_key(value: Column | str) -> list[Column]:
    """Hash a title, code or null into the fixed-width `CATEGORY_KEY` columns."""
    return [
        hash_part.alias(name)
        for hash_part, name in zip(fingerprint(value), CATEGORY_KEY)
    ]


def category_counts(df: DataFrame) -> DataFrame:
    """Count rows per member and category key. The null category gets a count of 0."""
    is_null_category = array(*CATEGORY_KEY) == array(*fingerprint(lit(None)))
    return df.groupBy("member_id", *CATEGORY_KEY).agg(
        count_if(~is_null_category).alias("rows")
    )


def category_totals() -> list[Column]:
    """Return aggregates over `category_counts` for the `total` and `distinct` non-null counts."""
    return [F.sum("rows").alias("total"), count_if(col("rows") > 0).alias("distinct")]


@dataclass(frozen=True)
class Vocabulary:
    """Materialized vocabulary for one category kind. Values are not collected to the driver."""

    table: DataFrame
    size: int

    def __len__(self) -> int:
        return self.size

    @cached_property
    def column_names(self) -> list[str]:
        """Sanitized names in slot order, used to label per-slot columns or weights."""
        names = self.table.select("slot", "column_name").toArrow().sort_by("slot")
        return names["column_name"].to_pylist()

    def with_indicators(self, df: DataFrame, column: str) -> DataFrame:
        """Append one-hot indicators for `column`. Null and unknown values encode as all zeros."""
        exprs = [
            f"int(slot <=> {slot}) AS {name}"
            for slot, name in enumerate(self.column_names)
        ]
        keyed_df = df.select(struct("*").alias("original"), *category_key(column))
        return self._with_slots(keyed_df).selectExpr("original.*", *exprs)

    def count(self, df: DataFrame) -> DataFrame:
        """Compute sparse `slot_counts` and `category_totals` for each member.

        `df` must have the `CATEGORY_KEY` columns. Out-of-vocabulary values are excluded from
        `slot_counts` but included in the totals.
        """
        counts_df = self._with_slots(category_counts(df))
        slot = coalesce("slot", lit(-1)).alias("slot")
        return map_members(
            counts_df.select("member_id", slot, "rows"),
            _collect_slot_counts,
            _MEMBER_COUNTS_SCHEMA,
        )

    def _with_slots(self, df: DataFrame) -> DataFrame:
        can_broadcast = self.size <= max_broadcast_rows(df.sparkSession, value_bytes=8)
        slots_df = self.table.select(*category_key("category"), "slot")
        return df.join(
            slots_df.hint("broadcast" if can_broadcast else "merge"),
            CATEGORY_KEY,
            "left",
        )

    def dense(self, slot_counts_col: str) -> Column:
        """Convert sparse counts to a dense array indexed by slot. Null input yields all zeros."""
        entries = col(slot_counts_col)

        def build_zero_padding(previous: Column, slot: Column | int) -> Column:
            return array_repeat(
                lit(0).cast("long"), slot - zeroifnull(previous["slot"] + 1)
            )

        segments = transform(
            entries,
            lambda entry, i: array_append(
                build_zero_padding(get(entries, i - 1), entry["slot"]), entry["rows"]
            ),
        )
        trailing_zeros = build_zero_padding(try_element_at(entries, lit(-1)), len(self))
        return coalesce(concat(flatten(segments), trailing_zeros), trailing_zeros)


def _collect_slot_counts(counts: pa.Table) -> pa.RecordBatch:
    """Aggregate per-slot row counts into one row per member.

    A negative slot marks a null or out-of-vocabulary value.
    """
    ids, slots, row_counts = (
        counts[name].to_numpy() for name in ("member_id", "slot", "rows")
    )
    unique_ids, group_starts = np.unique(ids, return_index=True)
    sort_idx = np.lexsort((slots, ids))
    in_vocab_idx = sort_idx[slots[sort_idx] >= 0]
    offsets = np.append(
        ids[in_vocab_idx].searchsorted(unique_ids), len(in_vocab_idx)
    ).astype(np.int32)
    entries = pa.StructArray.from_arrays(
        [slots[in_vocab_idx], row_counts[in_vocab_idx]], ["slot", "rows"]
    )
    return pa.record_batch(
        {
            "member_id": unique_ids.astype(np.int64),
            "slot_counts": pa.ListArray.from_arrays(offsets, entries),
            "total": np.add.reduceat(row_counts, group_starts),
            "distinct": np.add.reduceat(row_counts > 0, group_starts, dtype=np.int64),
        }
    )


def store_vocabularies(vocabulary_df: DataFrame) -> tuple[Vocabulary, Vocabulary]:
    """Materialize a vocabulary table and split it into the page and code vocabularies."""
    materialized_df = materialize(
        vocabulary_df.select("kind", "category", "slot", "column_name")
    )
    kind_filters = [col("kind") == kind for kind in (PAGE, CODE)]
    sizes = materialized_df.agg(*map(count_if, kind_filters)).first()
    page_vocab, code_vocab = map(
        Vocabulary, map(materialized_df.where, kind_filters), sizes
    )
    return page_vocab, code_vocab
