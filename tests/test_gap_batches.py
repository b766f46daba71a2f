"""Test that batched gap features match the timeline results regardless of batch boundaries."""

import random

import pytest

from holdfast.operators.gaps import batched_gap_features, summarize_timeline, timeline
from holdfast.operators.skew import split_heavy_members
from holdfast.runtime import create_local_dataframe
from tests.support import assert_same_rows


@pytest.mark.parametrize("batch_rows", [1, 7, 10_000])
def test_non_skewed_members_use_single_sort_and_no_window(spark, capsys, batch_rows):
    session = spark.newSession()
    rng = random.Random(1)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    timestamps = [None, None, 0, *(rng.randrange(-(10**15), 10**15) for _ in range(20))]
    rows = [
        (member, rng.choice(timestamps))
        for member in range(60)
        for _ in range(member % 30)
    ]
    rows += [(-1, None), (None, 5), *((2**63 - 1, 9 * step) for step in range(6))]
    events_df = create_local_dataframe(session, rows, "member_id long, micros long")
    events_df = events_df.selectExpr(
        "member_id", "timestamp_micros(micros) AS event_time"
    )
    features_df = batched_gap_features(events_df, "usage")
    features_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("Sort [") == 1 and "Window" not in plan
    assert_same_rows(
        features_df,
        summarize_timeline(timeline(split_heavy_members(events_df)), "usage"),
    )
