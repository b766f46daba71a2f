"""Test model reports, backtests, uplift costs, cohorts and recommendations against pandas."""

from collections import Counter
from datetime import date
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from holdfast.models.boosting import BoostingParams, learning_curve, stumps
from holdfast.models.training import TrainingSet
from holdfast.operators.costs import uplift_campaign_costs
from holdfast.operators.families import aggregate_by_prefix
from holdfast.operators.ranking import SCORE
from holdfast.plans import campaigns, exploration
from holdfast.plans.steps import build_holdout_experiment
from holdfast.runtime import create_local_dataframe
from tests.support import collect, load, pairwise_auc, write_rows


def test_final_model_report_covers_train_and_test_datasets(
    spark, medium_data, tmp_path
):
    report = collect(
        campaigns.final_model_report(spark, medium_data, str(tmp_path), 0.55), "rank"
    )
    for (dataset, members), min_auc in zip(
        report.groupby("dataset"), (0.65, 0.70), strict=True
    ):
        assert members["rank"].tolist() == list(range(1, len(members) + 1))
        assert (members.predicted == (members[SCORE] > 0.55)).all()
        is_correct = members.predicted == members.churn
        precision, recall = (
            is_correct.groupby(members[c]).mean() for c in ("predicted", "churn")
        )
        expected = {
            "roc_auc": pairwise_auc(members[SCORE], members.churn),
            "churn_rate": members.churn.mean(),
            "accuracy": is_correct.mean(),
            "class_precision": members.churn.map(precision),
            "class_recall": members.churn.map(recall),
            "class_f1": members.churn.map(2 / (1 / precision + 1 / recall)),
        }
        for column, value in expected.items():
            np.testing.assert_allclose(
                members[column], value, err_msg=f"{dataset} {column}"
            )
        assert expected["roc_auc"] >= min_auc
    assert set(load(tmp_path, "metrics").dataset) == {"train", "test"}


def test_validation_auc_and_holdout_loss_on_large_dataset(spark, large_data):
    report = collect(campaigns.validation_report(spark, large_data), "subset")
    metrics = report.groupby(["metric", "subset"]).metric_value.sum()
    assert metrics["roc_auc", "validation"] >= 0.65
    assert metrics["labelled_members"].sum() == len(load(large_data, "churn_labels"))
    run = build_holdout_experiment(spark, large_data, None)
    losses = collect(
        learning_curve(run.model, run.training, run.holdout), "trees"
    ).holdout_loss
    assert losses.iloc[-1] < min(losses[0], 0.65)


def test_learning_rate_scales_all_trees_except_first(spark):
    rows = [
        (member_id, int(member_id % 5 > member_id % 2), [member_id % 2])
        for member_id in range(40)
    ]
    schema = "member_id bigint, churn int, features array<float>"
    training_set = TrainingSet.of(create_local_dataframe(spark, rows, schema))
    low_lr_stumps, high_lr_stumps = (
        np.array(stumps(BoostingParams(1, lr, 2).fit(training_set)))
        for lr in (0.01, 0.2)
    )
    np.testing.assert_allclose(
        high_lr_stumps[:, 2:], low_lr_stumps[:, 2:] * [[1], [20]]
    )


@pytest.mark.parametrize("size", [0, 7, 250])
def test_uplift_costs_aggregate_top_ranked_members(spark, size):
    rng = np.random.default_rng(size)
    members = pd.DataFrame({"member_id": range(size)})
    members[["churn", "outreach"]] = rng.integers(0, 2, (size, 2))
    members[["risk_without", "uplift"]] = rng.random((size, 2)).round(1) - [0, 0.33]
    schema = (
        "member_id long, churn int, outreach int, risk_without double, uplift double"
    )
    df = create_local_dataframe(spark, members.itertuples(index=False), schema)
    costs = collect(
        uplift_campaign_costs(df, [0.1, 0.3]), "ranking", "cost_ratio", "pct"
    )
    assert len(costs) == 200
    for row in costs.itertuples():
        sort_col = {"risk": "risk_without", "uplift": "uplift"}[row.ranking]
        top_members = members.sort_values(sort_col, ascending=False, kind="stable")[
            : size * row.pct // 100
        ]
        rates = [
            top_members.churn[top_members.outreach == arm].mean() for arm in (0, 1)
        ]
        residual_risk = members.risk_without.sum() - top_members.uplift.sum()
        assert (row.n, row.cost, row.observed_saved) == pytest.approx(
            (
                len(top_members),
                row.n * row.cost_ratio + residual_risk,
                row.n * (rates[0] - rates[1]),
            ),
            nan_ok=True,
        )
    min_cost_indices = costs.groupby(["ranking", "cost_ratio"]).cost.idxmin()
    assert costs.index[costs.is_best].tolist() == min_cost_indices.tolist()


def test_frequent_itemsets_match_brute_force_counts(spark, tmp_path):
    rng = np.random.default_rng(1)
    codes = np.array(["", "A", "B ", "a", "b", "é"])
    baskets = [codes[rng.random(6) < 0.45].tolist() for _ in range(150)]
    claims = [
        (m, code, None)
        for m, basket in enumerate(baskets)
        for code in [*basket, *basket, None]
    ]
    write_rows(tmp_path, "claims", [*claims, (None, "A", None), (999, "A", None)])
    write_rows(
        tmp_path, "churn_labels", [(m, None, int(m % 3 == 0), 0) for m in range(180)]
    )
    itemsets = [
        [s for n in range(6) for s in combinations(basket, n + 1)] for basket in baskets
    ]
    member_counts = Counter(sum(itemsets, []))
    churner_counts = Counter(sum(itemsets[::3], []))
    ranked_itemsets = sorted(
        (-churner_counts[s] / n, -n, s) for s, n in member_counts.items() if n >= 10
    )
    assert sorted(
        exploration.frequent_diagnosis_sets(spark, str(tmp_path)).collect()
    ) == [
        (rank, list(s), -n, churner_counts[s], -rate, pytest.approx(-3 * rate))
        for rank, (rate, n, s) in enumerate(ranked_itemsets, 1)
    ]


def test_aggregate_by_prefix_matches_columns_and_appends_aggregate_name(spark):
    rows = [(1, 1, None, "a"), (1, 3, None, "a"), (2, None, 5, "A"), (None, 9, 9, "b")]
    df = create_local_dataframe(spark, rows, "id int, `x.one` int, x_two int, X string")
    aggs_by_prefix = {"x": ["sum"], "x.": ["sum", "mean"], "X": ["nunique"]}
    result_df = aggregate_by_prefix(df, "id", aggs_by_prefix)
    assert result_df.columns == [
        "id",
        "x.one_sum",
        "x_two_sum",
        "x.one_mean",
        "X_nunique",
    ]
    assert sorted(result_df.collect()) == [(1, 4, 0, 2.0, 1), (2, 0, 5, None, 1)]
