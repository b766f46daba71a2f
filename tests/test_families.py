"""Test that distinct counts do not replicate the aggregation state of other aggregates."""

from holdfast.operators.families import aggregate_by_prefix
from tests.work import recorded_work


def test_distinct_count_shuffles_only_its_own_values(spark, tmp_path):
    numeric_exprs = [f"sin(id + {i}) AS x_{i}" for i in range(10)]
    input_df = spark.range(20_000).selectExpr(
        "id % 5 AS key", "id AS value", *numeric_exprs
    )
    with recorded_work(spark, tmp_path) as metrics:
        result_df = aggregate_by_prefix(
            input_df, "key", {"value": ["nunique"], "x_": ["mean", "count"]}
        )
        counts = sorted(
            (row.key, row.value_nunique, row.x_9_count) for row in result_df.collect()
        )
    assert counts == [(key, 4_000, 4_000) for key in range(5)]
    assert result_df.columns[:4] == ["key", "value_nunique", "x_0_mean", "x_0_count"]
    assert metrics.shuffled_bytes < 15 * 20_000
