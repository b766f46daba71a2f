"""Churn rates by member group and significance tests for the effect of outreach."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    count_if,
    lit,
    nullifzero,
    sqrt,
    try_divide,
    when,
)

from holdfast.functions.numbers import sum_or_zero, two_sided_p_value

SIGNIFICANCE_LEVEL = 0.05


def preview(df: DataFrame, num_rows: int = 5) -> DataFrame:
    """Return the first `num_rows` rows, sorted by all columns for a deterministic result."""
    return df.orderBy(*[asc_nulls_last(name) for name in df.columns]).limit(num_rows)


def base_rate(labels: DataFrame) -> Column:
    """Return the overall churn rate as a scalar subquery usable in any DataFrame."""
    return labels.agg(avg("churn")).scalar()


def churn_by(labels: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Compute the total, churned and contacted member counts and the churn rate per group."""
    return labels.groupBy(*group_cols).agg(
        count("*").alias("members"),
        F.sum("churn").alias("churners"),
        F.sum("outreach").alias("contacted"),
        avg("churn").alias("churn_rate"),
    )


def arm_proportions(labels: DataFrame) -> DataFrame:
    """Compute the retained and churned shares per outreach arm. A zero share is null."""

    def outcome_share(churn: int) -> Column:
        return nullifzero(count_if(col("churn") == churn)) / count("*")

    return labels.groupBy("outreach").agg(
        count("*").alias("members"),
        outcome_share(0).alias("share_stayed"),
        outcome_share(1).alias("share_churned"),
    )


def arm_counts(labels: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count members and churners without outreach (`n_no`, `churn_no`) and with it (`..._yes`)."""
    count_exprs = []
    for outreach, arm in enumerate(("no", "yes")):
        in_arm = col("outreach") == outreach
        count_exprs.append(count_if(in_arm).alias(f"n_{arm}"))
        count_exprs.append(count_if(in_arm & (col("churn") == 1)).alias(f"churn_{arm}"))
    return labels.groupBy(*by).agg(*count_exprs)


def outreach_effect(
    labels: DataFrame, by: Sequence[str] = (), alpha: float = SIGNIFICANCE_LEVEL
) -> DataFrame:
    """Compare the two arms' churn rates with a pooled two-sided z-test and add a text `verdict`.

    A positive `z` means lower churn with outreach. Statistics that are undefined because of an
    empty arm or a constant column are null. `verdict` is based on the p-value before it is rounded
    to three decimals.
    """
    n_total = col("n_no") + col("n_yes")
    z = col("z")
    rate_no = try_divide("churn_no", "n_no")
    rate_yes = try_divide("churn_yes", "n_yes")
    pooled_rate = try_divide(col("churn_no") + col("churn_yes"), n_total)
    inverse_sizes = try_divide(lit(1), "n_no") + try_divide(lit(1), "n_yes")
    standard_error = sqrt(pooled_rate * (1 - pooled_rate) * inverse_sizes)
    counts = arm_counts(labels, by)
    test_stats = counts.withColumn(
        "z", try_divide(rate_no - rate_yes, standard_error)
    ).select(
        *counts.columns,
        rate_no.alias("rate_no"),
        rate_yes.alias("rate_yes"),
        # For two binary variables, Pearson's correlation follows directly from the pooled z-score.
        try_divide(0 - z, sqrt(n_total)).alias("correlation"),
        "z",
    )
    return _with_verdict(test_stats, alpha)


def stratified_outreach_effect(
    labels: DataFrame, strata_cols: Sequence[str], alpha: float = SIGNIFICANCE_LEVEL
) -> DataFrame:
    """Test the outreach effect within strata using the Cochran-Mantel-Haenszel test.

    `churn_reduction` is the weighted mean of the per-stratum differences in churn rate, and
    `odds_ratio` is the common odds ratio of churn with versus without outreach. Strata that lack
    either arm cannot be compared and are excluded, also from the `strata` and `members` counts.
    """
    n_no, churn_no, n_yes, churn_yes = (
        col(name).cast("double") for name in ("n_no", "churn_no", "n_yes", "churn_yes")
    )
    n_total = n_no + n_yes
    n_churned = churn_no + churn_yes
    weight = n_no * n_yes / n_total
    weighted_diff = F.sum(weight * (churn_no / n_no - churn_yes / n_yes))
    variance = F.sum(
        weight * n_churned * (n_total - n_churned) / (n_total * (n_total - 1))
    )
    odds_ratio_numerator = F.sum(churn_yes * (n_no - churn_no) / n_total)
    odds_ratio_denominator = F.sum(churn_no * (n_yes - churn_yes) / n_total)
    valid_strata = arm_counts(labels, strata_cols).where((n_no > 0) & (n_yes > 0))
    test_stats = valid_strata.agg(
        count("*").alias("strata"),
        sum_or_zero(col("n_no") + col("n_yes")).alias("members"),
        try_divide(weighted_diff, F.sum(weight)).alias("churn_reduction"),
        try_divide(odds_ratio_numerator, odds_ratio_denominator).alias("odds_ratio"),
        try_divide(weighted_diff, sqrt(variance)).alias("z"),
    )
    return _with_verdict(test_stats, alpha)


def _with_verdict(test_stats: DataFrame, alpha: float) -> DataFrame:
    direction = when(col("z") > 0, "reduces").otherwise("increases")
    verdict = when(col("p") < alpha, direction).otherwise("no significant difference")
    return test_stats.withColumn("p", two_sided_p_value(col("z"))).select(
        *test_stats.columns, F.round("p", 3).alias("p_value"), verdict.alias("verdict")
    )
