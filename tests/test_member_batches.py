"""Test that per-member aggregations sort only by member_id and heavy members are read separately."""

import re

import pytest

from holdfast.operators.categories import Vocabulary, category_key
from holdfast.operators.gaps import batched_gap_features
from holdfast.operators.skew import HEAVY_ROWS_SETTING, split_heavy_members
from holdfast.runtime import create_local_dataframe


@pytest.mark.parametrize("batch_rows", [1, 3, 10_000])
def test_category_counts_are_independent_of_arrow_batch_size(spark, capsys, batch_rows):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    slots_df = create_local_dataframe(
        session, [("", 0), ("a", 1), ("b", 2)], "category string, slot int"
    )
    titles_by_member = {
        -1: [None],
        2: ["b", "", "b", "x", "y", None, "a"],
        3: ["x", "x"],
        4: ["a"],
    }
    rows = [
        (member_id, title)
        for member_id, titles in titles_by_member.items()
        for title in titles
    ]
    visits_df = create_local_dataframe(session, rows, "member_id bigint, title string")
    counts_df = Vocabulary(slots_df, 3).count(
        visits_df.select("member_id", *category_key("title"))
    )
    counts_df.explain()
    assert "ObjectHashAggregate" not in capsys.readouterr().out
    assert sorted(counts_df.collect()) == [
        (-1, [], 0, 0),
        (2, [(0, 1), (1, 1), (2, 2)], 6, 5),
        (3, [], 2, 1),
        (4, [(1, 1)], 1, 1),
    ]


def test_batched_gap_features_plan_sorts_only_by_member_id(spark, capsys):
    events_df = spark.range(9).selectExpr(
        "id % 2 AS member_id", "timestamp_seconds(-id) event_time"
    )
    features_df = batched_gap_features(events_df, "usage")
    features_df.explain()
    assert re.search(r"Sort \[member_id#\w+ ASC NULLS FIRST\]", capsys.readouterr().out)
    assert [row.usage_gap_min for row in features_df.collect()] == [2, 2]


def test_heavy_split_of_costly_input_is_read_without_filter(spark, capsys):
    session = spark.newSession()
    session.conf.set(HEAVY_ROWS_SETTING, 20)
    split = split_heavy_members(
        session.range(100).selectExpr("least(id, 70) member_id"), costly=True
    )
    split.heavy.explain()
    assert "Filter" not in capsys.readouterr().out
    assert (split.light.count(), split.heavy.count()) == (70, 30)
