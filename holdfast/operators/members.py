"""Member-level summaries and the train/validation split."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    greatest,
    lit,
    try_divide,
    when,
)

from holdfast.dataset import Dataset, union_all
from holdfast.functions.draws import member_draw
from holdfast.functions.numbers import rows_for_fraction
from holdfast.functions.times import utc_date
from holdfast.operators.ordering import OrderedRows
from holdfast.operators.skew import drop_null_members
from holdfast.programme import SEED, TRAIN_SHARE, WINDOW_END
from holdfast.runtime import materialize

TRAIN, VALIDATION = "train", "validation"


def distinct_members(*tables: DataFrame) -> DataFrame:
    """Return the distinct non-null member IDs across the tables."""
    return drop_null_members(
        union_all(table.select("member_id") for table in tables)
    ).distinct()


def rows_per_member(
    tables: Mapping[str, DataFrame], by: tuple[str, ...] = ()
) -> DataFrame:
    """Count rows per member in a single shuffle, with one count column named after each table."""
    keys = ["member_id", *by]
    combined_df = union_all(
        table.select(*keys, lit(source).alias("source"))
        for source, table in enumerate(tables.values())
    )
    counts = [count_if(col("source") == i).alias(name) for i, name in enumerate(tables)]
    return drop_null_members(combined_df).groupBy(keys).agg(*counts)


def source_coverage(dataset: Dataset) -> DataFrame:
    """Flag the tables each member appears in. `in_universe` is false for label-only members."""
    tables_by_flag = dict(
        zip(
            ("in_visits", "in_usage", "in_claims", "in_labels"), dataset.tables.values()
        )
    )
    coverage_df = rows_per_member(tables_by_flag).withColumns(
        {flag: col(flag) > 0 for flag in tables_by_flag}
    )
    return coverage_df.withColumn(
        "in_universe", greatest("in_visits", "in_usage", "in_claims")
    )


def label_balance(dataset: Dataset) -> DataFrame:
    """Summarise class balance, counting unlabelled active members as non-churners as models do."""
    member_dfs = [table.select("member_id") for table in dataset.activity.values()]
    member_dfs.append(dataset.churn_labels.select("member_id", "churn"))
    labels_df = (
        drop_null_members(union_all(member_dfs))
        .groupBy("member_id")
        .agg(F.max("churn").alias("churn"))
    )
    member_count = count("*")
    churner_count = count_if(col("churn") == 1)
    return labels_df.agg(
        member_count.alias("members"),
        count_if(col("churn").isNull()).alias("unlabelled"),
        churner_count.alias("churners"),
        (member_count - churner_count).alias("non_churners"),
        try_divide(churner_count, member_count).alias("churn_rate"),
        try_divide(member_count - churner_count, churner_count).alias(
            "positive_weight"
        ),
    )


def tenure_and_recency(dataset: Dataset, as_of: date = WINDOW_END) -> DataFrame:
    """Compute each labelled member's tenure and recency in days, using activity before `as_of`."""
    recency_sources = {
        "days_since_claim": (dataset.claims, col("diagnosis_date")),
        "days_since_visit": (dataset.web_visits, utc_date("event_time")),
        "days_since_session": (dataset.app_usage, utc_date("event_time")),
    }
    event_ages_df = union_all(
        table.where(event_date < lit(as_of)).select(
            "member_id", datediff(lit(as_of), event_date).alias(name)
        )
        for name, (table, event_date) in recency_sources.items()
    )
    recency_df = event_ages_df.groupBy("member_id").agg(
        *[F.min(name).alias(name) for name in recency_sources]
    )
    tenure = datediff(lit(as_of), "signup_date").alias("tenure_days")
    return dataset.churn_labels.select("member_id", tenure).join(
        recency_df, "member_id", "left"
    )


@dataclass(frozen=True)
class MemberSplit:
    """A random train/validation split of active members with an exact training set size.

    Members are sorted by a seeded random key, and those up to a cutoff go to training. The
    assignment depends only on `member_id`, so activity tables need no join or shuffle.
    """

    active_members: DataFrame
    is_drawn: Column

    @classmethod
    def draw(
        cls, dataset: Dataset, fraction: float = TRAIN_SHARE, seed: int = SEED
    ) -> MemberSplit:
        """Sample `floor(fraction * N)` of the N active members for training."""
        active_df = materialize(distinct_members(*dataset.activity.values()))
        random_key = member_draw("split", seed)
        member_id = col("member_id")
        ordered = OrderedRows(active_df, [random_key, member_id])
        cutoff_rows = (
            ordered.at([rows_for_fraction(fraction, ordered.total())])
            .select(random_key, member_id)
            .collect()
        )
        if not cutoff_rows:
            return cls(active_df, lit(False))
        cutoff_key, cutoff_id = cutoff_rows[0]
        return cls(
            active_df,
            (random_key < cutoff_key)
            | ((random_key == cutoff_key) & (member_id <= cutoff_id)),
        )

    def tag(self, dataset: Dataset) -> Dataset:
        """Add a `subset` column to all four tables, dropping rows with a null `member_id`.

        Label-only members are not eligible for sampling and are assigned to validation.
        """

        def assign_subset(df: DataFrame, in_training: Column) -> DataFrame:
            subset = when(in_training, TRAIN).otherwise(VALIDATION)
            return drop_null_members(df).withColumn("subset", subset)

        assignments_df = self.active_members.withColumn("drawn", self.is_drawn)
        labels_df = dataset.churn_labels.join(assignments_df, "member_id", "left")
        return Dataset(
            **{
                name: assign_subset(df, self.is_drawn)
                for name, df in dataset.activity.items()
            },
            churn_labels=assign_subset(labels_df, col("drawn")).drop("drawn"),
        )


def count_members_by_class(tagged_dataset: Dataset) -> DataFrame:
    """Count labelled members by subset and churn class."""
    return tagged_dataset.churn_labels.groupBy("subset", "churn").agg(
        count("*").alias("members")
    )
