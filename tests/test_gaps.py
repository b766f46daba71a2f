"""Test gap statistics against hand-computed values and pandas, and skew handling for heavy members."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    lit,
    spark_partition_id,
    timestamp_seconds,
    when,
)

from holdfast.operators import gaps
from holdfast.operators.custom import MemberCalculation, member_statistics
from holdfast.operators.gaps import event_gaps, gap_features, heavy_timeline
from holdfast.operators.skew import (
    HEAVY_ROWS_SETTING,
    find_heavy_members,
    split_heavy_members,
)
from tests.awkward import START
from tests.support import collect, make_table_df


def make_sessions_df(spark, seconds_by_member):
    rows = [
        (
            member_id,
            "session",
            None if offset is None else START + timedelta(seconds=offset),
        )
        for member_id, offsets in seconds_by_member.items()
        for offset in offsets
    ]
    return make_table_df(spark, "app_usage", rows)


def test_gap_features_match_hand_computed_values(spark):
    usage_df = make_sessions_df(
        spark,
        {
            1: [4080, 0, 60, 60, 480, 180],
            2: [0],
            3: [0, None, 90.5],
            4: [0, 600, 1200, 1800, 2400],
            5: [0, 10, 30, 90],
            6: [None, None],
            None: [0, 5],
        },
    )
    expected = [
        [1, 816, 120, 0, 3600, 2.207617, 4.894668],
        [2, 0, 0, 0, 0, 0, 0],
        [3, 90.5, 90.5, 90.5, 90.5, 0, 0],
        [4, 600, 600, 600, 600, 0, 0],
        [5, 30, 20, 10, 60, 1.457863, 0],
        [6, 0, 0, 0, 0, 0, 0],
    ]
    features = collect(gap_features(usage_df, "usage"), "member_id")
    np.testing.assert_allclose(features.to_numpy(), expected, atol=1e-6)


def test_gap_moments_are_accurate_with_microsecond_jitter(spark, either_plan):
    jitter_us = pd.Series([0, 1, 0, 0, 3, 0, 1, 0, 0, 0, 2, 0, 0, 1, 0])
    offsets = [0, *(86_400 * 30 + jitter_us / 1e6).cumsum()]
    row = gap_features(make_sessions_df(spark, {1: offsets}), "usage").first()
    assert row.usage_gap_skew == pytest.approx(jitter_us.skew(), abs=1e-9)
    assert row.usage_gap_kurt == pytest.approx(jitter_us.kurt(), abs=1e-9)


def test_duplicate_timestamps_are_numbered_across_chunks(
    spark, large_scale_plans, monkeypatch
):
    monkeypatch.setattr(gaps, "_COPIES_PER_CHUNK", 7)
    result = collect(
        event_gaps(make_sessions_df(spark, {1: [0, *[5] * 50, 9, None]})), "seq"
    )
    assert result.seq.tolist() == list(range(1, 53))
    assert result.gap_seconds.fillna(-1).tolist() == [-1, 5, *[0] * 49, 4]


def test_only_members_exceeding_partition_size_are_heavy(spark):
    member_id = when(col("id") % 3 == 0, -1).when(col("id") % 3 == 1, col("id") % 1000)
    df = spark.range(900_000).select(member_id.alias("member_id"))
    assert find_heavy_members(df) == (-1,)
    assert find_heavy_members(df.limit(30_000)) == ()
    split = split_heavy_members(df)
    assert (split.light.count(), split.heavy.count()) == (300_000, 300_000)


@pytest.mark.parametrize("distinct_times", [1, 200_000])
def test_heavy_member_events_are_distributed_across_partitions(spark, distinct_times):
    event_time = timestamp_seconds(col("id") % distinct_times).alias("event_time")
    timeline_df = heavy_timeline(
        spark.range(200_000).select(lit(1).alias("member_id"), event_time)
    )
    max_partition_rows = (
        timeline_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
    )
    assert max_partition_rows <= 200_000 / 2.5
    assert timeline_df.agg(count_distinct("seq"), F.max("seq")).first() == (
        200_000,
        200_000,
    )


SPAN = MemberCalculation(
    "events int, hours double, kind string",
    lambda times: {
        "events": len(times),
        "hours": (
            (times[-1] - times[0]) / np.timedelta64(1, "h") if len(times) else None
        ),
        "kind": str(times.dtype),
    },
)


def test_custom_calculation_receives_sorted_timestamps_and_defines_output_schema(spark):
    usage_df = make_sessions_df(spark, {1: [7200, 0, 0, None], 2: [None], None: [1]})
    assert sorted(member_statistics(usage_df, SPAN).collect()) == [
        (1, 3, 2.0, "datetime64[us]"),
        (2, 0, None, "datetime64[us]"),
    ]


@pytest.mark.parametrize("heavy_rows, partitions", [(None, 8), (None, 3), (10**9, 8)])
def test_custom_calculation_handles_member_with_one_million_events(
    spark, heavy_rows, partitions
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", partitions)
    if heavy_rows:
        session.conf.set(HEAVY_ROWS_SETTING, heavy_rows)
    usage_df = session.range(1_000_002).selectExpr(
        "id div 1000001 AS member_id",
        "timestamp_seconds(-36 * nullif(id, 7)) AS event_time",
    )
    assert find_heavy_members(usage_df) == (() if heavy_rows else (0,))
    assert sorted(member_statistics(usage_df, SPAN).collect()) == [
        (0, 1_000_000, 10_000.0, "datetime64[us]"),
        (1, 1, 0.0, "datetime64[us]"),
    ]
