"""Incremental member features, refreshed only for the members in each batch.

Counts are additive. Gap statistics are not, because a late-arriving session splits a gap and shifts
the median, so session timestamps are stored and gaps are recomputed for the affected members.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from holdfast.dataset import Dataset, union_all
from holdfast.functions.numbers import not_null_indicator, sum_or_zero
from holdfast.operators.gaps import gap_columns, gap_features
from holdfast.operators.members import distinct_members
from holdfast.operators.skew import drop_null_members
from holdfast.runtime import run_concurrently
from holdfast.streaming.store import BY_MEMBER, BatchStore, StoredTable, StreamStore

_GAP_COLUMNS = gap_columns("usage")
_GAP_SCHEMA = ", ".join(f"{name} double" for name in _GAP_COLUMNS)
_SESSION_TIMES = StoredTable(
    "session_times", "member_id bigint, event_time timestamp", found_by=BY_MEMBER
)


class UsageFeatures(StreamStore):
    """Per-member session count, last session time and gap features, from app sessions."""

    _FEATURES = StoredTable(
        "usage_features",
        f"member_id bigint, session_count bigint, last_session timestamp, {_GAP_SCHEMA}",
        key=BY_MEMBER,
        found_by=BY_MEMBER,
    )

    def current(self) -> DataFrame:
        return self._read(self._FEATURES)

    def _update(self, batch: DataFrame) -> None:
        sessions = self._extend_histories(_SESSION_TIMES, batch)
        agg_exprs = count("*").alias("session_count"), F.max("event_time").alias(
            "last_session"
        )
        counts = sessions.map(
            lambda df: df.groupBy("member_id").agg(*agg_exprs)
        ).union()
        self._upsert(
            self._FEATURES, counts.join(gap_features(sessions, "usage"), "member_id")
        )


class ActivityFeatures(BatchStore[Dataset]):
    """Per-member title counts, claim counts and usage gaps, from batches of the activity tables."""

    _COUNT_COLUMNS = ("title_count", "title_nunique", "claim_count")
    _TITLES_READ = StoredTable(
        "titles_read", "member_id bigint, title string", found_by=BY_MEMBER
    )
    _FEATURES = StoredTable(
        "activity_features",
        "member_id bigint, title_count bigint, title_nunique bigint, claim_count bigint, "
        + _GAP_SCHEMA,
        key=BY_MEMBER,
        found_by=BY_MEMBER,
    )

    def current(self) -> DataFrame:
        return self._read(self._FEATURES)

    def _update(self, batch: Dataset) -> None:
        stored_features, new_titles, gaps = run_concurrently(
            self.spark,
            lambda: self._read(
                self._FEATURES, among=distinct_members(*batch.activity.values())
            ),
            lambda: self._add_titles(batch.web_visits),
            lambda: gap_features(
                self._extend_histories(_SESSION_TIMES, batch.app_usage), "usage"
            ),
        )
        partial_features = [
            stored_features,
            batch.web_visits.select(
                "member_id", not_null_indicator("title").alias("title_count")
            ),
            new_titles.select(
                "member_id", not_null_indicator("title").alias("title_nunique")
            ),
            batch.claims.select(
                "member_id", not_null_indicator("icd_code").alias("claim_count")
            ),
            gaps.toDF("member_id", *[f"new_{name}" for name in _GAP_COLUMNS]),
        ]
        count_exprs = [sum_or_zero(name).alias(name) for name in self._COUNT_COLUMNS]
        latest_gap_exprs = [
            coalesce(F.max(f"new_{name}"), F.max(name), lit(0.0)).alias(name)
            for name in _GAP_COLUMNS
        ]
        by_member = drop_null_members(union_all(partial_features)).groupBy("member_id")
        self._upsert(self._FEATURES, by_member.agg(*count_exprs, *latest_gap_exprs))

    def _add_titles(self, visits: DataFrame) -> DataFrame:
        """Append and return the (member, title) pairs that are not yet stored."""
        join_keys = self._TITLES_READ.columns
        incoming = visits.select(join_keys).dropna().distinct()
        stored = self._read(self._TITLES_READ, among=visits.select("member_id"))
        return self._append(
            self._TITLES_READ, incoming.join(stored, join_keys, "left_anti")
        )
