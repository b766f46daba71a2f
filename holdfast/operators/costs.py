"""Cost analysis for sizing an outreach campaign.

Contacting the top `n` members and missing `fn` churners costs `n * cost_ratio + fn`, in units of
one lost member. This assumes that a contacted churner is always retained.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    count,
    explode,
    greatest,
    lit,
    row_number,
    try_divide,
    zeroifnull,
)

from holdfast.dataset import union_tagged
from holdfast.functions.numbers import sum_or_zero
from holdfast.operators.ranking import Ranking, with_rank
from holdfast.programme import COST_RATIOS, OUTREACH_PERCENTS
from holdfast.runtime import create_local_dataframe


def campaign_costs(
    ranking: Ranking,
    ratios: Sequence[float] = COST_RATIOS,
    percents: Sequence[int] = OUTREACH_PERCENTS,
) -> DataFrame:
    """Compute the cost of contacting each top percentage of a ranking, at each cost ratio."""
    sizes = _campaign_sizes(ranking.members, percents)
    captured_df = ranking.captured_at(list(sizes.values())).withColumnRenamed(
        "rank", "n"
    )
    campaigns_df = _campaign_sizes_to_df(captured_df.sparkSession, sizes).join(
        captured_df, "n", "left"
    )
    return _with_cost(
        campaigns_df.withColumn("fn", ranking.churners - zeroifnull("captured")), ratios
    )


def perfect_campaign_costs(
    members: DataFrame,
    ratios: Sequence[float] = COST_RATIOS,
    percents: Sequence[int] = OUTREACH_PERCENTS,
) -> DataFrame:
    """Compute lower-bound campaign costs, assuming all churners rank first. No sort is needed."""
    num_members, churners = members.agg(count("*"), sum_or_zero("churn")).first()
    campaigns_df = _campaign_sizes_to_df(
        members.sparkSession, _campaign_sizes(num_members, percents)
    )
    return _with_cost(
        campaigns_df.withColumn("fn", greatest(churners - col("n"), lit(0))), ratios
    )


def uplift_campaign_costs(
    members: DataFrame,
    ratios: Sequence[float] = COST_RATIOS,
    percents: Sequence[int] = OUTREACH_PERCENTS,
) -> DataFrame:
    """Compute costs assuming outreach lowers a member's `risk_without` only by their `uplift`.

    Campaigns target the top of a `ranking` by risk and of one by uplift. `observed_saved` checks
    the estimate against the churn rates of the two outreach arms among the targeted members.
    """
    num_members, baseline_churners = members.agg(
        count("*"), F.sum("risk_without")
    ).first()
    sizes = _campaign_sizes(num_members, percents)
    sort_cols = {"risk": "risk_without", "uplift": "uplift"}
    dfs_by_ranking = {
        name: members.withColumn("priority", col(by)) for name, by in sort_cols.items()
    }
    ranked_df = with_rank(
        union_tagged("ranking", dfs_by_ranking), "priority", by=["ranking"]
    )

    # Aggregate members by the smallest cutoff that includes them, then roll up to larger cutoffs.
    cutoffs = lit(sorted(set(sizes.values())))
    min_cutoff = array_min(F.filter(cutoffs, lambda n: n >= col("rank"))).alias(
        "shortest"
    )
    sums = {"saved": col("uplift")}
    for arm in (0, 1):
        in_arm = (col("outreach") == arm).cast("long")
        sums |= {f"members_{arm}": in_arm, f"churners_{arm}": in_arm * col("churn")}
    totals_df = (
        ranked_df.groupBy("ranking", min_cutoff)
        .agg(*[F.sum(value).alias(name) for name, value in sums.items()])
        .withColumn("n", explode(F.filter(cutoffs, lambda n: n >= col("shortest"))))
        .groupBy("ranking", "n")
        .agg(*[F.sum(name).alias(name) for name in sums])
    )
    grid = [
        (name, float(r), *cutoff)
        for name in sort_cols
        for r in ratios
        for cutoff in sizes.items()
    ]
    schema = "ranking string, cost_ratio double, pct int, n bigint"
    campaigns_df = create_local_dataframe(members.sparkSession, grid, schema).join(
        totals_df, ["ranking", "n"], "left"
    )
    expected_churners = (baseline_churners or 0.0) - zeroifnull("saved")
    rate_without, rate_with = (
        try_divide(f"churners_{arm}", f"members_{arm}") for arm in (0, 1)
    )
    costs_df = campaigns_df.withColumn(
        "cost", col("n") * col("cost_ratio") + expected_churners
    )
    return mark_cheapest(costs_df, by=["ranking"]).select(
        *("ranking", "cost_ratio", "pct", "n"),
        zeroifnull("saved").alias("expected_saved"),
        expected_churners.alias("expected_churners"),
        *("cost", "is_best"),
        (col("n") * (rate_without - rate_with)).alias("observed_saved"),
    )


def mark_cheapest(costs_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Flag the lowest-cost row per ratio as `is_best`, breaking ties by smallest percentage."""
    cost_window = Window.partitionBy(*by, "cost_ratio").orderBy("cost", "pct")
    return costs_df.withColumn("is_best", row_number().over(cost_window) == 1)


def cheapest_campaigns(costs_df: DataFrame) -> DataFrame:
    """Return the lowest-cost campaign per ratio, with its percentage as `best_pct`."""
    best_df = mark_cheapest(costs_df).where("is_best")
    return best_df.drop("is_best").withColumnRenamed("pct", "best_pct")


def _campaign_sizes(num_members: int, percents: Sequence[int]) -> dict[int, int]:
    if not all(0 <= percent <= 100 for percent in percents):
        raise ValueError("Percentages lie between 0 and 100")
    return {percent: num_members * percent // 100 for percent in percents}


def _campaign_sizes_to_df(spark: SparkSession, sizes: dict[int, int]) -> DataFrame:
    return create_local_dataframe(spark, sizes.items(), "pct int, n bigint")


def _with_cost(campaigns_df: DataFrame, ratios: Sequence[float]) -> DataFrame:
    cost_ratio = explode(lit([float(ratio) for ratio in ratios])).alias("cost_ratio")
    cost = col("n") * col("cost_ratio") + col("fn")
    return campaigns_df.select(cost_ratio, "pct", "n", "fn").withColumn("cost", cost)
