"""Impute missing features from training data, so missing values are not mistaken for zeros."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, isnull, lit

from holdfast.operators.gaps import mean_gaps
from holdfast.operators.ordering import compute_exact_medians
from holdfast.runtime import run_concurrently, materialize


def typical_mean_gap(events: DataFrame) -> float:
    """Return the exact median of the per-member mean gaps, or 0 if no member has a gap."""
    return (
        compute_exact_medians(materialize(mean_gaps(events)), "gap_mean").first().median
        or 0.0
    )


def impute_mean_gaps(
    members: DataFrame,
    events: Mapping[str, DataFrame],
    training_events: Mapping[str, DataFrame],
) -> DataFrame:
    """Add `<source>_gap_mean` and `<source>_gap_missing` for each event source.

    Members with fewer than two timestamped events are flagged as missing and imputed with the
    median of the per-member mean gaps in that source's training events.
    """
    fit_tasks = [
        partial(typical_mean_gap, training_events[source]) for source in events
    ]
    for (source, df), fill_value in zip(
        events.items(), run_concurrently(members.sparkSession, *fit_tasks)
    ):
        members = members.join(mean_gaps(df), "member_id", "left").select(
            *members.columns,
            coalesce("gap_mean", lit(fill_value)).alias(f"{source}_gap_mean"),
            isnull("gap_mean").alias(f"{source}_gap_missing"),
        )
    return members
