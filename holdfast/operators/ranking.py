"""Rank members by descending `prioritization_score`, breaking ties by ascending `member_id`."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, try_divide, when

from holdfast.functions.numbers import floor_div, rows_for_fraction, sum_or_zero
from holdfast.operators.ordering import OrderedRows
from holdfast.programme import CHURN_THRESHOLD, OUTREACH_SHARE

SCORE = "prioritization_score"


def predicted(threshold: float = CHURN_THRESHOLD) -> Column:
    """Return 1 where the score is strictly above the threshold, otherwise 0."""
    return (col(SCORE) > threshold).cast("int").alias("predicted")


def with_rank(
    members_df: DataFrame, score_col: str = SCORE, by: Sequence[str] = ()
) -> DataFrame:
    """Add a unique, consecutive, 1-based `rank`, globally or within each of a few groups."""
    return (
        OrderedRows(members_df, _ranking_order(score_col), by)
        .rows()
        .select(*members_df.columns, "rank")
    )


class Ranking:
    """A ranking of scored, labelled members with top-k evaluation metrics."""

    def __init__(self, scored_df: DataFrame) -> None:
        self.scored = scored_df
        self._ordered = OrderedRows(
            scored_df, _ranking_order(SCORE), sums={"captured": "churn"}
        )
        self.members = self._ordered.total()
        self.churners = self._ordered.total("captured")

    def rows(self) -> DataFrame:
        """Return all members with their `rank`."""
        return self._ordered.rows().select(*self.scored.columns, "rank")

    def top(self, count: int) -> DataFrame:
        """Return the top `count` members with their `rank`."""
        return self._ordered.first(count).select(*self.scored.columns, "rank")

    def top_share(self, fraction: float = OUTREACH_SHARE) -> DataFrame:
        """Return the top `floor(fraction * members)` members with their `rank`."""
        return self.top(rows_for_fraction(fraction, self.members))

    def captured_at(self, cutoffs: Sequence[int]) -> DataFrame:
        """Return `rank` and the cumulative churner count `captured` at each 1-based cutoff."""
        return self._ordered.at(set(cutoffs)).select("rank", "captured")

    def capture_curve(self) -> DataFrame:
        """Return the cumulative gains curve: churners captured and missed at every rank."""
        captured = col("captured")
        total_churners = col("captured_total")
        return self._ordered.rows().select(
            "rank",
            "member_id",
            "churn",
            "captured",
            (total_churners - captured).alias("missed"),
            try_divide(captured, total_churners).alias("capture_rate"),
        )

    def precision_and_lift(self, fraction: float = OUTREACH_SHARE) -> DataFrame:
        """Compute precision and lift over the base churn rate for the top `fraction` of members."""
        k = rows_for_fraction(fraction, self.members)
        counts = {"members": self.members, "churners": self.churners, "k": k}
        precision = try_divide("captured", "k")
        base_rate = try_divide("churners", "members")
        return (
            self.captured_at([k])
            .agg(sum_or_zero("captured").alias("captured"))
            .select(
                *[
                    lit(count).cast("long").alias(name)
                    for name, count in counts.items()
                ],
                "*",
            )
            .withColumns(
                {
                    "precision_at_k": precision,
                    "base_rate": base_rate,
                    "lift_at_k": try_divide(precision, base_rate),
                }
            )
        )

    def deciles(self) -> DataFrame:
        """Compute lift, capture rate and churn rate (overall and by outreach arm) per decile."""
        decile = floor_div(10 * (col("rank") - 1), col("rank_total")) + 1
        base_rate = try_divide(lit(self.churners), lit(self.members))

        def arm_churn_rate(outreach: int) -> Column:
            return avg(when(col("outreach") == outreach, col("churn")))

        return (
            self._ordered.rows()
            .groupBy(decile.cast("int").alias("decile"))
            .agg(
                F.count("*").alias("members"),
                F.sum("churn").alias("churners"),
                avg(SCORE).alias("mean_score"),
                avg("churn").alias("churn_rate"),
                try_divide(avg("churn"), base_rate).alias("lift"),
                try_divide(F.max("captured"), lit(self.churners)).alias("capture_rate"),
                arm_churn_rate(0).alias("rate_no"),
                arm_churn_rate(1).alias("rate_yes"),
            )
        )


def _ranking_order(score_col: str) -> list[Column | str]:
    return [-col(score_col), "member_id"]
