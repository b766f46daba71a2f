"""Test ranks, running sums and medians across range partitions against an in-memory sort."""

import random
import statistics
from itertools import accumulate

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, when, xxhash64

from holdfast.operators import ordering
from holdfast.operators.ordering import (
    SLICE,
    OrderedRows,
    compute_exact_medians,
    plan_range_partitions,
)
from holdfast.runtime import create_local_dataframe

pytestmark = pytest.mark.usefixtures("large_scale_plans")

FEW_EXAMPLES = settings(
    max_examples=12,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)


@pytest.fixture
def grouped_rows():
    rng = random.Random(1)
    return [
        (rng.choice("aaab"), rng.randrange(6) / 2, n, rng.randrange(9))
        for n in range(300)
    ]


@pytest.mark.parametrize("partitions", [1, 4, 17])
def test_ranks_and_running_sums_are_independent_of_partitioning(
    spark, grouped_rows, partitions
):
    df = create_local_dataframe(
        spark, grouped_rows, "g string, score double, id bigint, n bigint"
    )
    ordered = OrderedRows(
        df.repartition(partitions), ["score", "id"], ["g"], {"seen": "n"}
    )
    expected = []
    for group in "ab":
        rows = sorted(row for row in grouped_rows if row[0] == group)
        sums = list(accumulate(row[3] for row in rows))
        expected += [
            (*row, i + 1, sums[i], len(rows), sums[-1]) for i, row in enumerate(rows)
        ]
    assert sorted(ordered.rows().collect()) == expected
    assert sorted(ordered.first(40).collect()) == [
        row for row in expected if row[4] <= 40
    ]
    assert sorted(ordered.at([0, 1, 200]).collect()) == [
        r for r in expected if r[4] in (1, 200)
    ]


def test_ranks_are_correct_across_hundreds_of_range_partitions(spark, monkeypatch):
    monkeypatch.setattr(ordering, "MAX_SLICE_ROWS", 100)
    ordered = OrderedRows(spark.range(55_000), [-col("id")])
    selected_df = ordered.at([1, 30_000, 55_000]).select("rank", "id")
    assert sorted(selected_df.collect()) == [(1, 54_999), (30_000, 25_000), (55_000, 0)]


def test_string_keys_sort_by_code_point_with_nulls_first(spark):
    texts = [
        None,
        "",
        " ",
        '"',
        "Z",
        "\\",
        "a",
        "a\n",
        "\N{FULLWIDTH TILDE}",
        "\N{GREEN SALAD}",
    ]
    df = create_local_dataframe(spark, zip(reversed(texts)), "text string")
    rows = OrderedRows(df, ["text"], lag="text").rows().orderBy("rank").collect()
    assert [row.text for row in rows] == texts
    assert [row.previous for row in rows] == [None, *texts[:-1]]


def test_partition_boundaries_support_extreme_doubles(spark):
    values = [
        float("-inf"),
        -1e308,
        -5e-324,
        0.0,
        5e-324,
        0.1,
        0.1 + 2e-17,
        1e308,
        float("inf"),
    ]
    df = create_local_dataframe(spark, zip(reversed(values)), "value double")
    rows = OrderedRows(df, ["value"]).rows().orderBy("rank").collect()
    assert [row.value for row in rows] == values


def test_empty_dataframe_returns_no_rows_and_null_median(spark):
    df = create_local_dataframe(spark, [], "value double")
    ordered = OrderedRows(df, ["value"])
    assert (ordered.total(), ordered.rows().count(), ordered.first(3).count()) == (
        0,
        0,
        0,
    )
    assert compute_exact_medians(df, "value").first().median is None


def test_skewed_score_is_distributed_across_range_partitions(spark):
    score = when(col("id") % 3 == 0, 0.5).otherwise(xxhash64("id") % 1000 / 1000)
    df = spark.range(60_000).withColumn("score", score)
    partition_plan = plan_range_partitions(df, ["score", "id"])
    sizes = [
        row["count"]
        for row in partition_plan.assign(df).groupBy(SLICE).count().collect()
    ]
    assert len(sizes) == 8 and max(sizes) < 60_000 / 5
    assert not partition_plan.has_large_tie
    assert plan_range_partitions(df, ["score"]).has_large_tie


@FEW_EXAMPLES
@given(
    st.lists(
        st.tuples(st.sampled_from("ab"), st.none() | st.integers(0, 9)), max_size=60
    )
)
def test_medians_are_exact(spark, rows):
    df = create_local_dataframe(spark, rows, "g string, value bigint")
    values_by_group = {
        g: [v for group, v in rows if group == g and v is not None] for g in "ab"
    }
    expected = {
        group: statistics.median(values)
        for group, values in values_by_group.items()
        if values
    }
    assert dict(compute_exact_medians(df, "value", ["g"]).collect()) == expected
