"""Jobs that build rankings, campaign costs and outreach lists from scored members."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from holdfast.models.calibration import fit_calibration
from holdfast.operators.costs import (
    campaign_costs,
    cheapest_campaigns,
    mark_cheapest,
    perfect_campaign_costs,
)
from holdfast.operators.ranking import SCORE, Ranking, predicted, with_rank
from holdfast.programme import CHURN_THRESHOLD, COST_RATIO, COST_RATIOS, OUTREACH_SHARE
from holdfast.runtime import resolve_output_folder
from holdfast.sources.folders import reserve_output_path
from holdfast.sources.outreach_lists import write_outreach_list
from holdfast.sources.tables import read_table


def rank_members(
    spark: SparkSession, data_dir: str, threshold: float = CHURN_THRESHOLD
) -> DataFrame:
    """Rank scored members by churn risk and flag predicted churners."""
    ranked = with_rank(read_table(spark, data_dir, "scored_members"))
    return ranked.select("*", predicted(threshold))


def publish_outreach_list(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    share: float = OUTREACH_SHARE,
) -> DataFrame:
    """Write the top-ranked `share` of members to the outreach CSV and return the written rows."""
    top_members = Ranking(read_table(spark, data_dir, "scored_members")).top_share(
        share
    )
    return write_outreach_list(
        top_members, resolve_output_folder(spark, output_dir, "outreach")
    )


def cost_curve(
    spark: SparkSession, data_dir: str, cost_ratios: Sequence[float] = COST_RATIOS
) -> DataFrame:
    """Compute the campaign cost for the top 1%, 3%, ..., 99% of members at each cost ratio."""
    return campaign_costs(
        Ranking(read_table(spark, data_dir, "scored_members")), cost_ratios
    )


def cost_curve_perfect(
    spark: SparkSession, data_dir: str, cost_ratios: Sequence[float] = COST_RATIOS
) -> DataFrame:
    """Compute the cost curve of a perfect ranking, which is a lower bound for any model."""
    scored = read_table(spark, data_dir, "scored_members")
    return mark_cheapest(perfect_campaign_costs(scored, cost_ratios))


def cost_analysis(
    spark: SparkSession, data_dir: str, cost_ratios: Sequence[float] = COST_RATIOS
) -> DataFrame:
    """Find the cost-optimal percentage of members to contact at each cost ratio."""
    return cheapest_campaigns(cost_curve(spark, data_dir, cost_ratios))


def cost_optimal_outreach_list(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cost_ratio: float = COST_RATIO,
) -> DataFrame:
    """Write the outreach list of cost-optimal size and return it with a `best_pct` column."""
    ranking = Ranking(read_table(spark, data_dir, "scored_members"))
    best = cheapest_campaigns(campaign_costs(ranking, [cost_ratio])).first()
    outreach_list = write_outreach_list(
        ranking.top(best.n), resolve_output_folder(spark, output_dir, "outreach")
    )
    return outreach_list.withColumn("best_pct", lit(best.best_pct))


def calibrate_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Map scores monotonically to churn probabilities and save the calibration model."""
    scored = read_table(spark, data_dir, "scored_members")
    calibration = fit_calibration(scored)
    folder = resolve_output_folder(spark, output_dir, "calibration")
    calibration.write().session(spark).overwrite().save(
        reserve_output_path(spark, f"{folder}/calibration")
    )
    return calibration.transform(scored.select("member_id", SCORE))
