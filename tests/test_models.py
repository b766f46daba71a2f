"""Test ML jobs for holdout accuracy, agreement with NumPy, reproducibility and label leakage."""

import math
import shutil

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from holdfast.models.boosting import BoostingParams, top_risk_contributions, rule_table
from holdfast.models.segments import content_segments
from holdfast.models.training import SingleClassError, TrainingSet, score
from holdfast.operators.ranking import SCORE
from holdfast.plans import campaigns
from holdfast.plans.steps import build_holdout_experiment
from holdfast.runtime import create_local_dataframe
from tests.support import assert_same_rows, collect, load, pairwise_auc


def logistic(log_odds):
    return 1 / (1 + np.exp(-log_odds))


def rule_log_odds(rules, members):
    """Return each rule's log-odds contribution for each member."""
    feature_values = np.stack(members.features)[:, rules.feature_index].astype(float)
    return np.where(
        feature_values <= rules.threshold.to_numpy(),
        rules.left_value,
        rules.right_value,
    )


def assert_ranked(members, score_col=SCORE):
    sorted_members = members.sort_values(
        [score_col, "member_id"], ascending=[False, True]
    )
    assert sorted_members["rank"].tolist() == list(range(1, len(members) + 1))


def read_outreach_list(output_dir):
    return pd.concat(
        map(pd.read_csv, sorted((output_dir / "outreach_list.csv").glob("*.csv")))
    )


def copy_with_flipped_labels(source_dir, target_dir, label_table, flipped_ids):
    """Copy the tables in reverse row order and flip the churn label of the given members."""
    shutil.copytree(source_dir, target_dir, copy_function=shutil.copyfile)
    for path in target_dir.glob("*.parquet"):
        pq.write_table(pq.read_table(path)[::-1], path)
    labels = load(target_dir, label_table)
    labels["churn"] ^= labels.member_id.isin(flipped_ids).astype("int32")
    pq.write_table(pa.Table.from_pandas(labels), target_dir / f"{label_table}.parquet")
    return str(target_dir)


@pytest.fixture(scope="module")
def experiment(spark, medium_data):
    return build_holdout_experiment(spark, medium_data, None)


@pytest.fixture(scope="module")
def holdout_scores(experiment):
    return collect(score(experiment.holdout, experiment.model), "member_id")


@pytest.fixture(scope="module")
def validation(spark, medium_data):
    return collect(campaigns.validation_run(spark, medium_data), "member_id")


def test_validation_ranks_both_subsets(validation):
    subsets = dict(list(validation.groupby("subset")))
    for members in subsets.values():
        assert_ranked(members)
    assert pairwise_auc(subsets["train"][SCORE], subsets["train"].churn) >= 0.70
    assert (
        pairwise_auc(subsets["validation"][SCORE], subsets["validation"].churn) >= 0.62
    )


def test_validation_scores_ignore_validation_labels_and_row_order(
    spark, medium_data, validation, tmp_path, caplog
):
    validation_ids = validation.member_id[validation.subset == "validation"]
    flipped_dir = copy_with_flipped_labels(
        medium_data, tmp_path / "data", "churn_labels", validation_ids
    )
    with caplog.at_level("INFO", "holdfast"):
        rerun = collect(campaigns.validation_run(spark, flipped_dir), "member_id")
    assert not rerun.churn.equals(validation.churn)
    np.testing.assert_allclose(rerun[SCORE], validation[SCORE], atol=1e-9)
    for message in (
        "subset=train, churn=1",
        "subset=validation, metric=roc_auc",
        "metric=recall",
    ):
        assert message in caplog.text


def test_holdout_run_writes_overall_metrics_and_top_ranked_outreach_list(
    spark, medium_data, holdout_scores, tmp_path
):
    result = collect(
        campaigns.holdout_run(spark, medium_data, str(tmp_path), 0.6), "member_id"
    )
    np.testing.assert_allclose(result[SCORE], holdout_scores[SCORE], atol=1e-12)
    assert_ranked(result)
    listed_members = result[result.listed].sort_values("rank")
    assert listed_members["rank"].tolist() == list(
        range(1, math.floor(0.29 * len(result)) + 1)
    )
    assert (
        read_outreach_list(tmp_path).member_id.tolist()
        == listed_members.member_id.tolist()
    )
    metrics = load(tmp_path, "metrics").set_index(["metric", "label"]).metric_value
    assert metrics["roc_auc", "all"] == pytest.approx(
        pairwise_auc(result[SCORE], result.churn)
    )
    assert metrics["roc_auc", "all"] >= 0.65
    assert metrics["accuracy", "all"] == ((result[SCORE] > 0.6) == result.churn).mean()


def test_campaign_plan_uses_percentage_with_lowest_validation_cost(
    spark, medium_data, validation, holdout_scores, tmp_path
):
    validation_labels = (
        validation[validation.subset == "validation"]
        .sort_values("rank")
        .churn.to_numpy()
    )
    list_sizes = {pct: len(validation_labels) * pct // 100 for pct in range(1, 100, 2)}
    costs = {
        pct: n * 0.2 + validation_labels[n:].sum() for pct, n in list_sizes.items()
    }
    best_pct = min(costs, key=costs.get)

    flipped_ids = holdout_scores.member_id[::50]
    flipped_dir = copy_with_flipped_labels(
        medium_data, tmp_path / "data", "test_churn_labels", flipped_ids
    )
    plan = collect(
        campaigns.outreach_campaign_plan(spark, flipped_dir, str(tmp_path)), "member_id"
    )
    np.testing.assert_allclose(plan[SCORE], holdout_scores[SCORE], atol=1e-9)
    assert load(tmp_path, "validation_costs").set_index("pct").cost.to_dict() == costs
    assert set(plan.best_pct) == {best_pct}
    assert (
        plan.listed.sum()
        == len(read_outreach_list(tmp_path))
        == math.floor(best_pct / 100 * len(plan))
    )
    precision = plan.churn[plan.listed].mean()
    np.testing.assert_allclose(plan.precision_at_k, precision)
    np.testing.assert_allclose(plan.lift_at_k, precision / plan.churn.mean())
    assert plan.lift_at_k[0] > 1


def test_saved_model_reproduces_scores_without_labels(
    spark, medium_data, holdout_scores, tmp_path
):
    result = campaigns.score_with_saved_model(
        spark, medium_data, str(tmp_path)
    ).toArrow()
    merged = result.to_pandas().merge(
        holdout_scores, on="member_id", suffixes=("", "_before")
    )
    np.testing.assert_allclose(merged[SCORE], merged[f"{SCORE}_before"], atol=1e-12)
    assert (merged.predicted == (merged[SCORE] > 0.5)).all()

    activity_dir = tmp_path / "activity"
    activity_dir.mkdir()
    for table in ("web_visits", "app_usage", "claims"):
        shutil.copy(f"{medium_data}/test_{table}.parquet", activity_dir)
    rescored_df = campaigns.score_new_members(
        spark, str(activity_dir), f"{tmp_path}/model", str(tmp_path)
    )
    assert_same_rows(rescored_df, result)


def test_tree_without_split_has_equal_left_and_right_values(spark):
    rows = [(member_id, member_id % 2, [1.0]) for member_id in range(10)]
    input_df = create_local_dataframe(
        spark, rows, "member_id bigint, churn int, features array<float>"
    )
    rules = rule_table(
        spark, BoostingParams(trees=2).fit(TrainingSet.of(input_df))
    ).collect()
    assert [rule.left_value == rule.right_value for rule in rules] == [True, True]


def test_risk_contributions_require_depth_one_trees(experiment):
    depth_two_model = BoostingParams(max_depth=2, trees=1).fit(experiment.training)
    with pytest.raises(ValueError, match="depth one"):
        top_risk_contributions(
            experiment.holdout, depth_two_model, [], experiment.holdout, 1
        )


@pytest.mark.parametrize("distinct", [0, 1, 3, 8, 9])
def test_segment_count_is_capped_by_distinct_embeddings(spark, distinct):
    embeddings = [[0.0]] * (300 * bool(distinct)) + [
        [0.01**n] for n in range(1, distinct)
    ]
    rows = [(member_id, 1, embedding) for member_id, embedding in enumerate(embeddings)]
    schema = "member_id bigint, visit_count bigint, emb_mean array<double>"
    segments = content_segments(create_local_dataframe(spark, rows, schema)).collect()
    assert {row.segment for row in segments} == set(range(min(distinct, 8)))
