"""Univariate screening of page and diagnosis counts as churn predictors."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, sqrt, try_divide


def screen_categories(categories_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Compute class means, churn correlation and ROC AUC for each category in `category_rows`.

    The member-by-category matrix is never built. Each category is reduced to a per-class histogram
    of counts, and the zero bin is derived from the class sizes. R rows produce fewer than sqrt(2R)
    distinct counts, so each category's window stays small.
    """
    class_counts = [
        count_if(col("churn") == 1).alias("churned"),
        count_if(col("churn") == 0).alias("stayed"),
    ]
    num_positives, num_negatives = labels_df.agg(*class_counts).first()
    num_members = lit(num_positives + num_negatives)
    num_pairs = float(num_positives * num_negatives)
    histogram_df = (
        categories_df.groupBy("kind", "category", "member_id")
        .agg(count("*").alias("value"))
        .join(labels_df.select("member_id", "churn"), "member_id", "left")
        .groupBy("kind", "category", "value")
        .agg(*class_counts)
    )

    value = col("value")
    churned = col("churned")
    stayed = col("stayed")
    category_window = Window.partitionBy("kind", "category")
    negatives_at_or_above = F.sum(stayed).over(category_window.orderBy(value.desc()))
    bin_stats_df = histogram_df.withColumns(
        {
            "mean": try_divide(
                F.sum(value * (churned + stayed)).over(category_window), num_members
            ),
            "wins": churned * (num_negatives - negatives_at_or_above + stayed / 2),
        }
    )

    num_nonzero = F.sum(churned + stayed)
    mean_churned = try_divide(F.sum(value * churned), lit(num_positives))
    mean_stayed = try_divide(F.sum(value * stayed), lit(num_negatives))
    sum_squares = F.sum((churned + stayed) * (value - col("mean")) ** 2)
    zero_bin_sum_squares = (num_members - num_nonzero) * F.max("mean") ** 2
    zero_bin_u_statistic = (
        (num_positives - F.sum(churned)) / 2 * (num_negatives - F.sum(stayed))
    )
    correlation = try_divide(
        (mean_churned - mean_stayed) * math.sqrt(num_pairs),
        sqrt((sum_squares + zero_bin_sum_squares) * num_members),
    )
    return bin_stats_df.groupBy("kind", "category").agg(
        num_nonzero.alias("members_with"),
        mean_churned.alias("mean_churned"),
        mean_stayed.alias("mean_stayed"),
        correlation.alias("correlation"),
        try_divide(F.sum("wins") + zero_bin_u_statistic, lit(num_pairs)).alias(
            "roc_auc"
        ),
    )
