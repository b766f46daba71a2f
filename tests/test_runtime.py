"""Test shared folder resolution, the CLI, and query plan properties that matter at scale."""

from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext

from holdfast import cli
from holdfast.plans import evaluation, exploration, features, outreach
from holdfast.runtime import collect_bounded, run_concurrently, get_shared_folder
from tests.support import LengthEncoder, assert_same_rows


def make_session_stub(master, conf_value):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    conf = SimpleNamespace(get=lambda name, default: conf_value)
    return SimpleNamespace(sparkContext=context, conf=conf), checkpoint_dirs


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def test_shared_folder_is_read_from_session_config():
    session, checkpoint_dirs = make_session_stub("yarn", "hdfs:///shared/")
    assert (get_shared_folder(session), checkpoint_dirs) == (
        "hdfs:///shared",
        ["hdfs:///shared/"],
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_session_stub("yarn", None)[0])


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="at most 3 rows"):
        collect_bounded(spark.range(4), 3, "rows")


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(5).count, spark.range(2).count) == [5, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(5).count, lambda: 1 / 0)


def test_results_are_unchanged_after_task_retries_and_cache_eviction(
    spark, awkward_data
):
    base_encoder = LengthEncoder()

    def encode_on_retry(batch):
        task_context = TaskContext.get()
        if task_context and task_context.attemptNumber() == 0:
            raise OSError("made to fail by the test")
        return base_encoder.encode(batch)

    expected = features.training_matrix(
        spark, awkward_data, encoder=base_encoder
    ).toArrow()
    flaky_encoder = SimpleNamespace(encode=encode_on_retry)
    matrix_df = features.training_matrix(spark, awkward_data, encoder=flaky_encoder)
    for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    assert_same_rows(matrix_df, expected)


def test_cli_runs_job_with_options(spark, small_data, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    result_path = tmp_path / "result"
    cli.main(
        [
            "cost_analysis",
            small_data,
            "--cost-ratios",
            "0.15",
            "0.5",
            f"--result={result_path}",
        ]
    )
    assert sorted(pq.read_table(result_path)["cost_ratio"].to_pylist()) == [0.15, 0.5]


def test_cli_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in cli.get_jobs())


def test_gap_features_use_single_shuffle_column_pruning_and_no_python_udfs(
    spark, medium_data, capsys
):
    plan = get_query_plan(features.usage_gap_features(spark, medium_data), capsys)
    assert (
        plan.count(") Exchange") == 1 and "Python" not in plan and "Arrow" not in plan
    )
    assert "ReadSchema: struct<member_id:bigint,event_time:timestamp>" in plan
    assert "PushedFilters: [IsNotNull(member_id)]" in plan


@pytest.mark.parametrize(
    "job",
    [
        features.member_features,
        features.visit_gaps,
        outreach.rank_members,
        outreach.cost_curve,
        evaluation.threshold_curve,
        exploration.visits_around_diagnosis,
    ],
)
def test_query_plans_avoid_cross_joins_and_single_partition_shuffles(
    spark, awkward_data, either_plan, capsys, job
):
    plan = get_query_plan(job(spark, awkward_data), capsys)
    for forbidden in (
        "SinglePartition",
        "CartesianProduct",
        "NestedLoopJoin",
        "url:string",
    ):
        assert forbidden not in plan
