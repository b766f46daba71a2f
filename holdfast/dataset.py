"""Container for the three activity tables and the churn labels, all keyed by `member_id`."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

ACTIVITY_TABLES = ("web_visits", "app_usage", "claims")


@dataclass(frozen=True)
class Dataset:
    """The tables for one cohort. Scoring cohorts have no labels."""

    web_visits: DataFrame
    app_usage: DataFrame
    claims: DataFrame
    churn_labels: DataFrame | None = None

    @property
    def activity(self) -> dict[str, DataFrame]:
        """The three activity tables, keyed by name."""
        return {name: getattr(self, name) for name in ACTIVITY_TABLES}

    @property
    def tables(self) -> dict[str, DataFrame]:
        """All tables keyed by name, including the labels if present."""
        labels = (
            {} if self.churn_labels is None else {"churn_labels": self.churn_labels}
        )
        return {**self.activity, **labels}


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_tagged(tag_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Like `union_all`, but add a leading column that names each row's source DataFrame."""
    return union_all(
        df.select(lit(name).alias(tag_col), "*") for name, df in dfs.items()
    )
