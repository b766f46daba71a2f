"""Data drift metrics between the training and holdout datasets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, try_divide, when

from holdfast.dataset import union_tagged
from holdfast.operators.ordering import OrderedRows
from holdfast.runtime import materialize

_SPLITS = ("train", "test")


def category_drift(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Compare each value's row count, share and presence across two `category_rows` DataFrames."""
    counts_df = materialize(_count_by_split(train_df, test_df, ["kind", "category"]))
    totals_df = counts_df.groupBy("kind").agg(
        *[F.sum(f"{split}_rows").alias(split) for split in _SPLITS]
    )
    presence = (
        when(col("test_rows") == 0, "train_only")
        .when(col("train_rows") == 0, "test_only")
        .otherwise("both")
    )
    # The totals are safe to broadcast: there are two kinds, so at most two rows.
    return counts_df.join(broadcast(totals_df), "kind").select(
        *counts_df.columns,
        *[
            try_divide(f"{split}_rows", split).alias(f"{split}_share")
            for split in _SPLITS
        ],
        presence.alias("presence"),
    )


def feature_drift(
    train_df: DataFrame, test_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute means and the exact two-sample Kolmogorov-Smirnov statistic per non-null feature."""
    long_dfs = [
        df.unpivot([], list(features), "feature", "value") for df in (train_df, test_df)
    ]
    counts_df = materialize(_count_by_split(*long_dfs, ["feature", "value"]))
    ordered = OrderedRows(
        counts_df, ["value"], ["feature"], {s: f"{s}_rows" for s in _SPLITS}
    )

    def share(count_col: Column | str, split: str) -> Column:
        return try_divide(count_col, f"{split}_total")

    return (
        ordered.rows()
        .groupBy("feature")
        .agg(
            *[
                F.sum(col("value") * share(f"{s}_rows", s)).alias(f"{s}_mean")
                for s in _SPLITS
            ],
            F.max(F.abs(share("train", "train") - share("test", "test"))).alias("ks"),
        )
    )


def _count_by_split(
    train_df: DataFrame, test_df: DataFrame, keys: list[str]
) -> DataFrame:
    counts = [
        count_if(col("side") == split).alias(f"{split}_rows") for split in _SPLITS
    ]
    return (
        union_tagged("side", dict(zip(_SPLITS, (train_df, test_df))))
        .groupBy(keys)
        .agg(*counts)
    )
