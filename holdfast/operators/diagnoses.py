"""Priority condition flags, and web activity before and after a diagnosis."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, isnull, unix_date

from holdfast.dataset import union_all
from holdfast.functions.numbers import sum_or_zero
from holdfast.functions.times import utc_date


def with_code_flags(
    members: DataFrame, claims: DataFrame, flags: Mapping[str, str]
) -> DataFrame:
    """Add a non-null flag per code, true if the member has a claim with that exact code."""
    code = col("icd_code")
    flags_df = (
        claims.where(code.isin(list(flags)))
        .groupBy("member_id")
        .agg(
            *[
                bool_or(code == target_code).alias(flag)
                for target_code, flag in flags.items()
            ]
        )
    )
    return members.join(flags_df, "member_id", "left").fillna(
        False, list(flags.values())
    )


def members_by_code(members: DataFrame, claims: DataFrame) -> DataFrame:
    """Return one row per member and distinct non-null code in their claims."""
    return (
        claims.select("member_id", "icd_code")
        .dropna()
        .distinct()
        .join(members, "member_id")
    )


def activity_around_diagnoses(
    claims: DataFrame, visits: DataFrame, days: int = 7
) -> DataFrame:
    """Count distinct diagnoses per code, and the members' visits in the `days` before and after.

    Visits are pre-aggregated by member and day, so the window has at most one row per member per
    calendar day and diagnoses are never joined to individual visits.
    """
    claim_day = unix_date("diagnosis_date").alias("day")
    visit_day = unix_date(utc_date("event_time")).alias("day")
    diagnoses_df = claims.select("member_id", claim_day, "icd_code").dropna()
    event_dfs = [diagnoses_df, visits.select("member_id", visit_day).dropna()]
    daily_counts_df = (
        union_all(event_dfs)
        .groupBy("member_id", "day")
        .agg(
            count_if(isnull("icd_code")).alias("visits"),
            count("icd_code").alias("claims"),
        )
    )
    day_window = Window.partitionBy("member_id").orderBy("day")
    windowed_df = daily_counts_df.withColumns(
        {
            "before": F.sum("visits").over(day_window.rangeBetween(-days, -1)),
            "after": F.sum("visits").over(day_window.rangeBetween(1, days)),
        }
    )
    return (
        diagnoses_df.distinct()
        .join(windowed_df.where(col("claims") > 0), ["member_id", "day"])
        .groupBy("icd_code")
        .agg(
            count("*").alias("diagnoses"),
            sum_or_zero("before").alias("visits_before"),
            sum_or_zero("after").alias("visits_after"),
            count_if(col("after") > 0).alias("diagnoses_followed"),
        )
    )
