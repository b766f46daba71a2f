"""Bootstrap confidence intervals for ROC AUC, precision and lift, in one pass over a ranking.

Resamples are represented as per-member weights and never materialized. The ranking is split into
blocks of bounded size. Using shared seeds, each block independently computes how many of a
resample's draws fall before and inside it, then emits partial aggregates per resample.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    lit,
    percentile,
    struct,
    try_divide,
    when,
)

from holdfast.functions.numbers import floor_div, rows_for_fraction
from holdfast.operators.ranking import SCORE, Ranking
from holdfast.programme import OUTREACH_SHARE, SEED
from holdfast.runtime import get_shuffle_partitions

RESAMPLES = 400
METRICS = ("roc_auc", "precision_at_k", "lift_at_k")

MIN_BLOCK_ROWS = 5_000
MAX_BLOCK_ROWS = 2_000_000
_TARGET_BLOCKS = 4_000

_SUMS_SCHEMA = (
    "resample bigint, score double, positives bigint, negatives bigint, "
    "extra_wins double, captured bigint"
)


def bootstrap_intervals(
    ranking: Ranking,
    share: float = OUTREACH_SHARE,
    confidence: float = 0.95,
    resamples: int = RESAMPLES,
    seed: int = SEED,
    block_rows: int | None = None,
) -> DataFrame:
    """Return each metric's exact `estimate` and percentile interval from resampling members.

    Resamples in which a metric is undefined are skipped for that metric.
    """
    num_members = ranking.members
    top_k = rows_for_fraction(share, ranking.members)
    block_rows = block_rows or min(
        max(num_members // _TARGET_BLOCKS, MIN_BLOCK_ROWS), MAX_BLOCK_ROWS
    )
    resampling = _Resampling(num_members, top_k, block_rows, resamples, seed)
    sums_df = (
        ranking.rows()
        .select(floor_div(col("rank") - 1, block_rows).cast("int").alias("block"), "*")
        .select("block", "rank", SCORE, "churn")
        .repartitionById(get_shuffle_partitions(ranking.scored.sparkSession), "block")
        .groupBy("block")
        .applyInPandas(lambda pdf: resampling.block_sums(pdf), _SUMS_SCHEMA)
    )
    metrics_df = _metrics_per_resample(sums_df, num_members, top_k)

    is_original = col("resample") == 0
    tail = (1 - confidence) / 2
    intervals = [
        struct(
            lit(name).alias("metric"),
            F.max(when(is_original, col(name))).alias("estimate"),
            percentile(when(~is_original, col(name)), tail).alias("lower_bound"),
            percentile(when(~is_original, col(name)), 1 - tail).alias("upper_bound"),
        )
        for name in METRICS
    ]
    return metrics_df.agg(array(*intervals).alias("intervals")).select(
        inline("intervals")
    )


def _metrics_per_resample(
    sums_df: DataFrame, num_members: int, top_k: int
) -> DataFrame:
    """Merge tied scores across blocks, then count concordant pairs and compute the metrics."""
    totals = [F.sum(name).alias(name) for name in sums_df.columns[2:]]
    positives = col("positives")
    negatives = col("negatives")
    negatives_below = (
        F.sum(negatives).over(Window.partitionBy("resample").orderBy("score"))
        - negatives / 2
    )
    total_pairs = F.sum(positives).cast("double") * F.sum(negatives)
    precision = try_divide(F.sum("captured"), lit(top_k))
    return (
        sums_df.groupBy("resample", "score")
        .agg(*totals)
        .withColumn("wins", positives * negatives_below + col("extra_wins"))
        .groupBy("resample")
        .agg(
            try_divide(F.sum("wins"), total_pairs).alias("roc_auc"),
            precision.alias("precision_at_k"),
            try_divide(precision * num_members, F.sum(positives)).alias("lift_at_k"),
        )
    )


@dataclass(frozen=True)
class _Resampling:
    """Bootstrap resampling plan for one ranking. Resample 0 is the original sample."""

    members: int
    listed: int
    block_rows: int
    resamples: int
    seed: int

    def block_sums(self, pdf: pd.DataFrame) -> pd.DataFrame:
        """Aggregate a block per resample into segments: first score, interior scores, last score.

        The first and last scores may have ties in other blocks. Interior scores are collapsed into
        one segment keyed by their highest score, and `extra_wins` corrects the concordant pair
        count for treating them as tied.
        """
        pdf = pdf.sort_values("rank")
        block = int(pdf["block"].iloc[0])
        churn = pdf["churn"].to_numpy()
        negated_scores, tie_starts = np.unique(
            -pdf[SCORE].to_numpy(), return_index=True
        )
        segment_starts = np.unique(
            [0, min(1, len(negated_scores) - 1), len(negated_scores) - 1]
        )
        rng = np.random.default_rng([self.seed, block])
        draws_before, draws_inside = self._draws(block)

        sums = []
        for resample in range(self.resamples + 1):
            if resample == 0:
                offset = block * self.block_rows
                weights = np.ones(len(pdf), dtype=np.int64)
            else:
                indices = rng.integers(len(pdf), size=draws_inside[resample - 1])
                offset = draws_before[resample - 1]
                weights = np.bincount(indices, None, len(pdf))
            remaining_k = self.listed - offset - (weights.cumsum() - weights)
            captured = np.add.reduceat(
                churn * remaining_k.clip(0, weights), tie_starts[segment_starts]
            )
            positives = np.add.reduceat(weights * churn, tie_starts)
            negatives = np.add.reduceat(weights, tie_starts) - positives
            concordant_pairs = np.add.reduceat(
                _count_concordant_pairs(positives, negatives), segment_starts
            )
            positives, negatives = (
                np.add.reduceat(n, segment_starts) for n in (positives, negatives)
            )
            pair_correction = concordant_pairs - _count_concordant_pairs(
                positives, negatives
            )
            segments = zip(
                -negated_scores[segment_starts],
                positives,
                negatives,
                pair_correction,
                captured,
            )
            sums += [(resample, *segment) for segment in segments]
        return pd.DataFrame(sums)

    def _draws(self, block: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the number of draws before and inside a block for each resample.

        Draws are split binomially down a binary tree over the blocks. Each split is seeded by its
        position in the tree, so all blocks agree and every resample has exactly `members` draws.
        """
        before = np.zeros(self.resamples, dtype=np.int64)
        inside = np.full(self.resamples, self.members)
        low, high = 0, -(-self.members // self.block_rows)
        while high - low > 1:
            middle = (low + high) // 2
            num_rows = min(high * self.block_rows, self.members) - low * self.block_rows
            rng = np.random.default_rng([self.seed, low, high])
            left = rng.binomial(inside, (middle - low) * self.block_rows / num_rows)
            if block < middle:
                high, inside = middle, left
            else:
                low = middle
                before = before + left
                inside = inside - left
        return before, inside


def _count_concordant_pairs(positives: np.ndarray, negatives: np.ndarray) -> np.ndarray:
    """Count concordant pairs per score, with ties as half. Scores must be in descending order."""
    return positives * (negatives.sum() - negatives.cumsum() + negatives / 2)
