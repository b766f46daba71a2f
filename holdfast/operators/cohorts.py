"""Frequent itemset mining over members' diagnosis codes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    avg,
    col,
    collect_set,
    count,
    lit,
    posexplode,
    size,
    sort_array,
    try_divide,
)

from holdfast.dataset import union_all
from holdfast.operators.ordering import OrderedRows
from holdfast.runtime import materialize


def frequent_code_sets(
    claims: DataFrame, labels: DataFrame, min_members: int, support_denominator: int
) -> DataFrame:
    """Return the frequent sets of diagnosis codes, ranked by churn rate.

    A set's support must reach both `min_members` and `1 / support_denominator` of all members.
    Each iteration extends only a member's frequent sets, by one code, so the rows generated for a
    member with many codes are limited by the frequent sets available to extend.
    """
    population, base_rate = labels.agg(count("*"), avg("churn")).first()
    baskets_df = claims.groupBy("member_id").agg(
        sort_array(collect_set("icd_code")).alias("rest")
    )
    empty_itemset = array().cast("array<string>").alias("codes")
    prefixes_df = materialize(
        baskets_df.join(labels, "member_id").select("churn", empty_itemset, "rest")
    )
    support, frequent_dfs = col("members"), []
    while True:
        candidates_df = prefixes_df.select(
            "*", posexplode("rest").alias("at", "code")
        ).select(
            "churn",
            array_append("codes", col("code")).alias("codes"),
            F.slice("rest", col("at") + 2, size("rest")).alias("rest"),
        )
        counts_df = candidates_df.groupBy("codes").agg(
            count("*").alias("members"), F.sum("churn").alias("churners")
        )
        is_frequent = (support >= min_members) & (
            support * support_denominator >= population
        )
        frequent_dfs.append(materialize(counts_df.where(is_frequent)))
        if frequent_dfs[-1].isEmpty():
            break
        prefixes_df = materialize(
            candidates_df.where(size("rest") > 0).join(
                frequent_dfs[-1], "codes", "left_semi"
            )
        )

    rate = col("churners") / support
    itemsets_df = union_all(frequent_dfs).withColumns(
        {"churn_rate": rate, "lift": try_divide(rate, lit(base_rate).cast("double"))}
    )
    ranked_df = OrderedRows(itemsets_df, [-col("churn_rate"), -support, "codes"]).rows()
    return ranked_df.select("rank", *itemsets_df.columns)
