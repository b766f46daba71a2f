"""Test rankings, metrics, costs, confidence intervals and calibration of precomputed scores."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.regression import IsotonicRegressionModel
from pyspark.sql.functions import col

from holdfast.functions.numbers import (
    format_metric,
    rows_for_fraction,
    two_sided_p_value,
)
from holdfast.operators.bootstrap import bootstrap_intervals
from holdfast.operators.costs import (
    campaign_costs,
    cheapest_campaigns,
    perfect_campaign_costs,
)
from holdfast.operators.effects import outreach_effect, stratified_outreach_effect
from holdfast.operators.ranking import SCORE, Ranking
from holdfast.plans import evaluation, outreach
from holdfast.runtime import create_local_dataframe
from tests.support import collect, load, pairwise_auc, make_table_df


def scored(spark, scores, churn):
    rows = [
        (member_id, s, c, 0, None)
        for member_id, (s, c) in enumerate(zip(scores, churn), start=1)
    ]
    return make_table_df(spark, "scored_members", rows)


def make_outreach_arms_df(spark, *cells):
    """Build a DataFrame with one row per member from (stratum, outreach, churners, members) counts."""
    rows = [
        (s, arm, int(n < churners))
        for s, arm, churners, size in cells
        for n in range(size)
    ]
    return create_local_dataframe(
        spark, rows, "stratum string, outreach int, churn int"
    )


@pytest.fixture
def ten_members(spark):
    scores = [0.9, 0.8, 0.8, 0.7, 0.6, 0.5, 0.4, 0.4, 0.2, 0.1]
    return scored(spark, scores, [1, 0, 1, 1, 0, 1, 0, 0, 0, 0])


def test_lift_is_relative_to_overall_churn_rate(ten_members):
    ranking = Ranking(ten_members)
    assert ranking.precision_and_lift().first() == (10, 4, 2, 1, 0.5, 0.4, 1.25)
    assert ranking.precision_and_lift(1).first().lift_at_k == 1
    assert ranking.precision_and_lift(0).first() == (10, 4, 0, 0, None, 0.4, None)


def test_cost_ties_resolve_to_smallest_percentage(ten_members):
    def get_best_pcts(costs_df):
        return [row.best_pct for row in sorted(cheapest_campaigns(costs_df).collect())]

    cost_ratios = [0.1, 0.4, 0.5, 0.8]
    assert get_best_pcts(campaign_costs(Ranking(ten_members), cost_ratios)) == [
        61,
        61,
        41,
        11,
    ]
    assert get_best_pcts(perfect_campaign_costs(ten_members, cost_ratios)) == [
        41,
        41,
        41,
        41,
    ]


def test_rows_for_fraction_uses_double_precision():
    assert (
        rows_for_fraction(0.29, 100),
        rows_for_fraction(0.29, 1000),
        rows_for_fraction(0.9, 7),
    ) == (28, 290, 6)
    with pytest.raises(ValueError):
        rows_for_fraction(29, 100)


def test_shorter_outreach_list_overwrites_previous_in_rank_order(
    spark, large_data, tmp_path
):
    for fraction in (0.9, 0.5):
        outreach.publish_outreach_list(spark, large_data, str(tmp_path), fraction)
    files = sorted((tmp_path / "outreach_list.csv").glob("*.csv"))
    outreach_list = pd.concat(pd.read_csv(path) for path in files)
    assert outreach_list["rank"].tolist() == list(range(1, 20_001))
    assert list(outreach_list.columns) == [
        "member_id",
        SCORE,
        "churn",
        "outreach",
        "signup_date",
        "rank",
    ]
    assert (
        outreach.publish_outreach_list(spark, large_data, str(tmp_path), 0).count() == 0
    )


def test_republishing_metrics_does_not_duplicate_rows(spark, awkward_data, tmp_path):
    for _ in range(2):
        assert (
            evaluation.publish_metrics(spark, awkward_data, str(tmp_path)).count() == 18
        )


def test_random_baseline_performs_at_chance_level(spark, medium_data):
    report, same_seed_report, other_seed_report = (
        collect(evaluation.random_baseline(spark, medium_data, seed), "label")
        for seed in (1, 1, 2)
    )
    assert (
        report.equals(same_seed_report)
        and report.roc_auc[0] != other_seed_report.roc_auc[0]
    )
    class_metrics = report.set_index("label").loc[["no_churn", "churn"]]
    non_churners, churners = (
        load(medium_data, "test_churn_labels").churn.value_counts().sort_index()
    )
    assert (
        class_metrics.support.tolist() == [non_churners, churners] and len(report) == 5
    )
    auc_std_error = math.sqrt(
        (churners + non_churners + 1) / (12 * churners * non_churners)
    )
    assert (abs(report.roc_auc - 0.5) < 5 * auc_std_error).all()
    assert (
        abs(class_metrics.recall - 0.5) < 2.5 / np.sqrt(class_metrics.support)
    ).all()


@pytest.mark.parametrize("block_rows", [37, 5_000])
def test_bootstrap_intervals_match_numpy_resampling(spark, small_data, block_rows):
    members = load(small_data, "scored_members")
    members = members.sort_values([SCORE, "member_id"], ascending=[False, True])
    scores = members[SCORE].to_numpy()
    churn = members.churn.to_numpy()

    def compute_metrics(indices):
        precision = churn[indices][: rows_for_fraction(0.29, len(indices))].mean()
        return (
            precision / churn[indices].mean(),
            precision,
            pairwise_auc(scores[indices], churn[indices]),
        )

    resamples = np.sort(
        np.random.default_rng(0).integers(len(churn), size=(3_000, len(churn)))
    )
    bounds = np.percentile(
        [compute_metrics(indices) for indices in resamples], [2.5, 97.5], axis=0
    )
    ranking = Ranking(spark.read.parquet(f"{small_data}/scored_members.parquet"))
    result, rerun = (
        collect(bootstrap_intervals(ranking, block_rows=block_rows), "metric")
        for _ in range(2)
    )
    np.testing.assert_allclose(
        result.estimate, compute_metrics(np.arange(len(churn))), rtol=1e-12
    )
    errors = abs(result[["lower_bound", "upper_bound"]].to_numpy().T - bounds)
    assert (errors < 0.15 * (bounds[1] - bounds[0])).all()
    assert result.equals(rerun)


def test_calibration_matches_isotonic_regression_and_saves_model(
    spark, medium_data, tmp_path
):
    members = load(medium_data, "scored_members").sort_values("member_id")
    pools = []
    for score, churn in members.groupby(SCORE).churn:
        pools.append((churn.sum(), len(churn), [score]))
        while (
            len(pools) > 1
            and pools[-2][0] / pools[-2][1] >= pools[-1][0] / pools[-1][1]
        ):
            pools[-2:] = [tuple(left + right for left, right in zip(*pools[-2:]))]
    expected = {
        score: churners / size for churners, size, scores in pools for score in scores
    }

    result = collect(
        outreach.calibrate_scores(spark, medium_data, str(tmp_path)), "member_id"
    )
    np.testing.assert_allclose(
        result.churn_probability, members[SCORE].map(expected), atol=1e-12
    )
    saved_model = IsotonicRegressionModel.load(f"{tmp_path}/calibration")
    assert saved_model.predict(0.5) == pytest.approx(expected[0.5])


@pytest.mark.parametrize(
    "without, contacted, expected",
    [
        ((150, 600), (72, 400), (-0.082516, 2.609380, 0.009, "reduces")),
        ((72, 400), (150, 600), (0.082516, -2.609380, 0.009, "increases")),
        (
            (120, 600),
            (76, 400),
            (-0.012341, 0.390256, 0.696, "no significant difference"),
        ),
        ((3, 10), (0, 0), (None, None, None, "no significant difference")),
        ((0, 10), (0, 10), (None, None, None, "no significant difference")),
    ],
)
def test_outreach_effect(spark, without, contacted, expected):
    report = outreach_effect(
        make_outreach_arms_df(spark, ("all", 0, *without), ("all", 1, *contacted))
    ).first()
    assert report[-4:] == pytest.approx(expected, abs=1e-6)


def test_stratification_corrects_outreach_selection_bias(spark):
    cells = [
        ("low", 0, 90, 900),
        ("low", 1, 5, 100),
        ("high", 0, 60, 100),
        ("high", 1, 405, 900),
    ]
    assert (
        outreach_effect(make_outreach_arms_df(spark, *cells)).first().verdict
        == "increases"
    )
    adjusted_df = stratified_outreach_effect(
        make_outreach_arms_df(spark, *cells, ("lone", 1, 1, 5)), ["stratum"]
    )
    row = adjusted_df.first()
    assert (row.strata, row.members, row.verdict) == (2, 2000, "reduces")
    assert row.churn_reduction == pytest.approx(0.1)


def test_two_sided_p_value_matches_math_erfc(spark):
    z_scores = [0.0, -0.01, 0.5, 1.959964, -3.0, 5.0, 8.4, 40.0]
    rows = (
        create_local_dataframe(spark, zip(z_scores), "z double")
        .select(two_sided_p_value(col("z")))
        .collect()
    )
    expected = [math.erfc(abs(z) / math.sqrt(2)) for z in z_scores]
    assert [row[0] for row in rows] == pytest.approx(expected, rel=0, abs=1e-14)


def test_metrics_are_formatted_with_fixed_decimals(spark):
    df = create_local_dataframe(spark, zip([0.0625, 0.5, None]), "value double")
    rows = df.select(format_metric("value")).collect()
    assert [row[0] for row in rows] == ["0.062", "0.500", None]
