"""Tests that bound feature job scans and shuffles, and small-batch reads from a large store."""

import pytest
from pyspark.sql.functions import col, format_string, timestamp_seconds
from holdfast.operators.skew import HEAVY_ROWS_SETTING, find_heavy_members
from holdfast.plans import features
from holdfast.sources.tables import read_table
from holdfast.streaming.sessions import VisitSessions
from holdfast.streaming.store import MAX_LOOKED_UP_KEYS, PAGE_ROWS
from tests.work import recorded_work

STORED_MEMBERS = 50_000


@pytest.mark.parametrize(
    "job", [features.member_features, features.visit_features, features.visit_gaps]
)
def test_visits_are_scanned_at_most_three_times_and_shuffled_once(
    spark, medium_data, tmp_path, job
):
    session = spark.newSession()
    session.conf.set(HEAVY_ROWS_SETTING, "2000")
    visits_df = read_table(session, medium_data, "web_visits")
    assert find_heavy_members(visits_df)
    with recorded_work(session, tmp_path) as metrics:
        job(session, medium_data).collect()
    visit_count = visits_df.count()
    usage_count = read_table(session, medium_data, "app_usage").count()
    assert 1 <= list(metrics.read.values()).count(visit_count) <= 3
    assert (
        sum(shuffled_rows > usage_count for shuffled_rows in metrics.shuffled.values())
        == 1
    )


def create_sample_df(spark, num_members):
    """Return one row per member, with activity table columns and a raw CSV label line."""
    member_id = col("id")
    return spark.range(num_members).select(
        member_id.alias("member_id"),
        *[
            member_id.cast("string").alias(name)
            for name in ("title", "description", "icd_code")
        ],
        timestamp_seconds(1_749_000_000 + num_members + member_id).alias("event_time"),
        format_string("delivery_%06d/train/churn_labels.csv", member_id % 999).alias(
            "file_name"
        ),
        (member_id + num_members).alias("line_no"),
        format_string("%d,2024-01-01,0,1", member_id).alias("line_text"),
    )


@pytest.mark.parametrize("keys", [30, MAX_LOOKED_UP_KEYS])
def test_batch_reads_about_one_page_per_key(spark, tmp_path, keys):
    store = VisitSessions(spark, f"{tmp_path}/store")
    store.apply("large", create_sample_df(spark, 2 * PAGE_ROWS * keys))
    with recorded_work(spark, tmp_path) as metrics:
        store.apply("small", create_sample_df(spark, keys))
    assert metrics.read.total() < 1.6 * PAGE_ROWS * keys
