"""Test that approximate aggregates stay within their documented error bounds."""

import math
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, floor, lit, pmod, xxhash64

from holdfast.operators.ranking import SCORE
from holdfast.operators.sketches import (
    estimate_combined_reach,
    estimate_roc_auc,
    estimate_top_share,
)
from holdfast.plans import estimates
from tests.support import collect, load, pairwise_auc

SOURCES = {"visits": "web_visits", "usage": "app_usage"}

SCORE_DISTRIBUTIONS = {
    "spread": lambda risk: risk,
    "crowded": lambda risk: 0.5 + risk * 1e-9,
    "five_values": lambda risk: floor(risk * 5) / 5,
    "all_equal": lambda risk: lit(0.5),
}


@pytest.fixture(params=["awkward_data", "large_data"])
def folder(request):
    if request.param == "awkward_data":
        request.getfixturevalue("large_scale_plans")
    return request.getfixturevalue(request.param)


def with_gaps(events):
    events = events.dropna(subset="member_id").sort_values("event_time")
    return events.assign(
        gap=events.groupby("member_id").event_time.diff() / pd.Timedelta("1s")
    )


def assert_near_quantile(estimate, values, quantile, rank_error):
    sorted_values, size = np.sort(values), len(values)
    lower_bound = sorted_values[max(1, math.floor((quantile - rank_error) * size)) - 1]
    upper_bound = sorted_values[
        min(size, math.ceil((quantile + rank_error) * size) + 1) - 1
    ]
    assert lower_bound <= estimate <= upper_bound


def make_scored_members(spark, size, score_fn):
    risk = pmod(xxhash64("id"), lit(10**6)) / 10**6
    churn = (
        (pmod(xxhash64("id", "id"), lit(200)) < 100 * risk).cast("int").alias("churn")
    )
    return spark.range(size).select(
        col("id").alias("member_id"), score_fn(risk).alias(SCORE), churn
    )


def test_gap_medians_within_error_bounds(spark, folder):
    gaps = with_gaps(load(folder, "web_visits")).groupby("member_id").gap
    result = collect(estimates.approx_member_gap_medians(spark, folder), "member_id")
    assert result.gap_count.tolist() == gaps.count().tolist()
    for median, (_, values) in zip(result.gap_median, gaps):
        assert_near_quantile(median, values.dropna().tolist() or [0], 0.5, 0.001)


def test_gap_quantiles_within_error_bounds(spark, folder):
    result = estimates.approx_gap_quantiles(spark, folder).collect()
    labels = load(folder, "churn_labels")
    events_by_source = {
        s: with_gaps(load(folder, table)).merge(labels) for s, table in SOURCES.items()
    }
    assert len(result) == 20
    for source, churn, quantile, count, estimate in result:
        gaps = (
            events_by_source[source]
            .gap[events_by_source[source].churn == churn]
            .dropna()
        )
        assert count == len(gaps)
        assert_near_quantile(estimate, gaps, quantile, 0.001)


def test_heavy_hitters_within_error_bounds(spark, folder):
    result = collect(estimates.approx_heavy_members(spark, folder), "member_id")
    for source, table in SOURCES.items():
        exact_counts = load(folder, table).member_id.value_counts()
        heavy_hitters = result[result.source == source].set_index("member_id")
        total = exact_counts.sum()
        assert set(exact_counts.index[exact_counts >= 0.002 * total]) <= set(
            heavy_hitters.index
        )
        assert set(heavy_hitters.index) <= set(
            exact_counts.index[exact_counts >= 0.001 * total]
        )
        assert (
            abs(heavy_hitters.row_count - exact_counts[heavy_hitters.index])
            <= 0.001 * total
        ).all()
        assert (heavy_hitters.total_rows == total).all()


def test_weekly_overall_and_combined_page_reach_within_error_bounds(
    spark, folder, tmp_path
):
    visits = load(folder, "web_visits").dropna(
        subset=["member_id", "title", "event_time"]
    )
    week_start = visits.event_time - pd.to_timedelta(visits.event_time.dt.weekday, "D")
    visits["period"] = week_start.dt.strftime("%Y-%m-%d")

    def assert_reach_close(result_df, visits_pdf, keys):
        exact = visits_pdf.groupby(keys).member_id.agg(["size", "nunique"])
        estimated = collect(result_df, *keys).set_index(keys)
        assert estimated.visit_count.to_dict() == exact["size"].to_dict()
        errors = abs(estimated.members - exact["nunique"])
        assert (errors <= np.maximum(2, 0.05 * exact["nunique"])).all()

    reach_df = estimates.approx_page_reach(spark, folder, str(tmp_path))
    assert_reach_close(
        reach_df, pd.concat([visits, visits.assign(period="all")]), ["title", "period"]
    )
    weeks = [date(2025, 6, 2), date(2025, 7, 21)]
    sketches_df = spark.read.parquet(f"{tmp_path}/weekly_reach.parquet")
    selected_visits = visits[visits.period.isin([str(week) for week in weeks])]
    assert_reach_close(
        estimate_combined_reach(sketches_df, weeks), selected_visits, ["title"]
    )


@pytest.mark.parametrize("size", [23, 2_500, 150_000])
@pytest.mark.parametrize("shape", SCORE_DISTRIBUTIONS)
def test_roc_auc_and_top_share_across_score_distributions(spark, size, shape):
    members_df = make_scored_members(spark, size, SCORE_DISTRIBUTIONS[shape])
    result = collect(estimate_top_share(members_df), "member_id")
    ranked = result.sort_values([SCORE, "member_id"], ascending=[False, True])
    assert ranked.listed.is_monotonic_decreasing
    assert abs(ranked.listed.sum() - math.floor(0.29 * size)) <= 0.001 * size + 1

    positives, negatives, auc = estimate_roc_auc(members_df).first()
    assert (positives, negatives) == (result.churn.sum(), size - result.churn.sum())
    assert auc == pytest.approx(pairwise_auc(result[SCORE], result.churn), abs=0.001)


def test_roc_auc_and_outreach_list_jobs_within_error_bounds(spark, folder):
    members = load(folder, "scored_members")
    auc = estimates.approx_roc_auc(spark, folder).first().roc_auc
    assert auc == pytest.approx(pairwise_auc(members[SCORE], members.churn), abs=0.001)
    listed_count = estimates.approx_outreach_list(spark, folder).where("listed").count()
    assert (
        abs(listed_count - math.floor(0.29 * len(members))) <= 0.001 * len(members) + 1
    )


def test_roc_auc_is_null_for_single_class(spark):
    non_churners_df = make_scored_members(
        spark, 50, SCORE_DISTRIBUTIONS["spread"]
    ).where("churn = 0")
    assert estimate_roc_auc(non_churners_df).first().roc_auc is None
