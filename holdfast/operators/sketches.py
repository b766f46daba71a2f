"""Approximate aggregations with known error bounds, using fixed-size sketches instead of sorts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    udf,
    when,
    zeroifnull,
)

from holdfast.functions.numbers import rows_for_fraction
from holdfast.functions.times import seconds, utc_date, week_start
from holdfast.operators.gaps import timeline
from holdfast.operators.ranking import SCORE
from holdfast.operators.skew import split_heavy_members, drop_null_members
from holdfast.programme import OUTREACH_SHARE
from holdfast.runtime import typed_literal

GAP_QUANTILES = (0.25, 0.5, 0.75, 0.9, 0.99)
HEAVY_MEMBER_SHARE = 0.002

# A quantile sketch with accuracy A has a relative rank error of at most 1/A.
_FINE_ACCURACY = 10_000
_MEDIAN_ACCURACY = 1_000

# Quantiles at the midpoints of this many equal steps approximate the CDF to within 1/4,000.
_GRID_STEPS = 2_000

# 2**14 HyperLogLog registers give a distinct count with a standard error of 0.8%.
_HLL_PRECISION = 14


def estimate_gap_medians(events: DataFrame) -> DataFrame:
    """Return each member's exact gap count and median gap (0.1% rank error, or 0 if no gaps)."""
    median = seconds(percentile_approx("gap", 0.5, _MEDIAN_ACCURACY))
    agg_exprs = count("gap").alias("gap_count"), zeroifnull(median).alias("gap_median")
    gaps = timeline(split_heavy_members(events))
    return gaps.map(lambda df: df.groupBy("member_id").agg(*agg_exprs)).union()


def estimate_gap_quantiles(
    events: DataFrame, labels: DataFrame, quantiles: Sequence[float] = GAP_QUANTILES
) -> DataFrame:
    """Estimate quantiles of labelled members' pooled gaps for each `churn` class."""
    gaps_df = (
        timeline(split_heavy_members(events))
        .join(labels.select("member_id", "churn"))
        .union()
    )
    probabilities = lit([float(quantile) for quantile in quantiles])
    return (
        gaps_df.where(col("gap").isNotNull())
        .groupBy("churn")
        .agg(
            count("*").alias("gap_count"),
            percentile_approx(seconds(col("gap")), probabilities, _FINE_ACCURACY).alias(
                "gaps"
            ),
        )
        .select(
            "*",
            explode(map_from_arrays(probabilities, "gaps")).alias(
                "quantile", "gap_seconds"
            ),
        )
        .select("churn", "quantile", "gap_count", "gap_seconds")
    )


def estimate_heavy_members(
    df: DataFrame, min_fraction: float = HEAVY_MEMBER_SHARE
) -> DataFrame:
    """Find all members with at least `min_fraction` of the rows, and none with under half that.

    Uses one frequent-items sketch per task to avoid shuffling by member. The sketch tracks enough
    members to estimate each one's frequency to within `min_fraction / 5`.
    """
    k = int(2 / min_fraction)
    max_items_tracked = int(20 / min_fraction)
    frequent_items = call_function(
        "approx_top_k", col("member_id"), lit(k), lit(max_items_tracked)
    )
    return (
        drop_null_members(df)
        .agg(frequent_items.alias("frequent"), count("*").alias("total_rows"))
        .select(inline("frequent").alias("member_id", "row_count"), "total_rows")
        .where(col("row_count") >= 0.75 * min_fraction * col("total_rows"))
    )


def build_weekly_reach_sketches(visits_df: DataFrame) -> DataFrame:
    """Compute the visit count and a HyperLogLog sketch of member IDs per title and UTC week."""
    return (
        visits_df.dropna(subset=["member_id", "title", "event_time"])
        .groupBy("title", week_start(utc_date("event_time")).alias("week_start"))
        .agg(
            count("*").alias("visit_count"),
            hll_sketch_agg("member_id", _HLL_PRECISION).alias("readers"),
        )
    )


def estimate_weekly_reach(sketches_df: DataFrame) -> DataFrame:
    """Return the visit count and estimated distinct `members` per title and week."""
    member_count = hll_sketch_estimate("readers").alias("members")
    return sketches_df.select("title", "week_start", "visit_count", member_count)


def estimate_combined_reach(
    sketches_df: DataFrame, weeks: Sequence[date] | None = None
) -> DataFrame:
    """Return visits and estimated distinct `members` per title across `weeks` (all by default)."""
    if weeks is not None:
        sketches_df = sketches_df.where(col("week_start").isin(list(weeks)))
    return sketches_df.groupBy("title").agg(
        F.sum("visit_count").alias("visit_count"),
        hll_sketch_estimate(hll_union_agg("readers")).alias("members"),
    )


def estimate_roc_auc(scored_df: DataFrame) -> DataFrame:
    """Estimate ROC AUC to within 0.001 in a single pass that shuffles only sketches.

    Each class's score distribution is approximated by a quantile grid. Unlike equal-width bins,
    quantiles stay accurate when scores are tied or tightly clustered.
    """

    @udf("double", useArrow=True)
    def compute_auc(
        positive_scores: list[float] | None, negative_scores: list[float] | None
    ) -> float | None:
        if positive_scores is None or negative_scores is None:
            return None
        negatives_below = np.searchsorted(negative_scores, positive_scores, "left")
        negatives_at_or_below = np.searchsorted(
            negative_scores, positive_scores, "right"
        )
        return float(
            (negatives_below + negatives_at_or_below).mean()
            / (2 * len(negative_scores))
        )

    is_positive = col("churn") == 1
    is_negative = col("churn") == 0
    return scored_df.agg(
        count_if(is_positive).alias("positives"),
        count_if(is_negative).alias("negatives"),
        compute_auc(
            _quantile_grid(when(is_positive, col(SCORE))),
            _quantile_grid(when(is_negative, col(SCORE))),
        ).alias("roc_auc"),
    )


def estimate_top_share(
    scored_df: DataFrame, fraction: float = OUTREACH_SHARE
) -> DataFrame:
    """Flag the top `fraction` of members as `listed`, with a rank error of at most 0.1%.

    The first pass finds the cutoff score. The second finds a `member_id` cutoff to break ties at
    that score, however many there are. No member rows are shuffled.
    """
    score = col(SCORE)
    member_id = col("member_id")
    member_count, cutoff = scored_df.agg(
        count("*"), percentile_approx(score, 1 - fraction, _FINE_ACCURACY)
    ).first()
    target_count = rows_for_fraction(fraction, member_count)
    if not target_count:
        return scored_df.withColumn("listed", lit(False))
    above_count, tied_count, tied_id_quantiles = scored_df.agg(
        count_if(score > cutoff),
        count_if(score == cutoff),
        _quantile_grid(when(score == cutoff, member_id)),
    ).first()
    steps = min(_GRID_STEPS * (target_count - above_count) // tied_count, _GRID_STEPS)
    passes_tiebreak = (
        member_id <= tied_id_quantiles[steps - 1] if steps > 0 else lit(False)
    )
    return scored_df.withColumn(
        "listed", (score > cutoff) | ((score == cutoff) & passes_tiebreak)
    )


def _quantile_grid(values: Column) -> Column:
    midpoints = [(step + 0.5) / _GRID_STEPS for step in range(_GRID_STEPS)]
    return percentile_approx(
        values, typed_literal(midpoints, "array<double>"), _FINE_ACCURACY
    )
