"""Incremental sessionization and inactivity detection that handle arbitrarily late data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, collect_list, explode, isnull

from holdfast.dataset import union_all
from holdfast.operators.sessions import (
    aggregate_activity_bounds,
    merge_sessions,
    build_partial_sessions,
    find_inactivity_spells,
)
from holdfast.runtime import materialize
from holdfast.streaming.store import BY_MEMBER, StoredTable, StreamStore


class VisitSessions(StreamStore):
    """Maintain each member's browsing sessions from a stream of visits.

    The sessions table is the only state. New visits extend, merge or create sessions. When a
    session's start time changes, the row with the old key is deleted.
    """

    _SESSIONS = StoredTable(
        "visit_sessions",
        "member_id bigint, session_start timestamp, session_end timestamp, visit_count bigint",
        key=("member_id", "session_start"),
        found_by=BY_MEMBER,
    )

    def current(self) -> DataFrame:
        return self._read(self._SESSIONS)

    def _update(self, batch: DataFrame) -> None:
        stored_df = self._read(self._SESSIONS, among=batch.select("member_id"))
        stored_df = stored_df.withColumn("stored_start", col("session_start"))
        sessions_df = merge_sessions(
            union_all([stored_df, build_partial_sessions(batch)]),
            bool_or(isnull("stored_start")).alias("has_new_visits"),
            collect_list("stored_start").alias("absorbed"),
        )
        changed_df = materialize(sessions_df.where("has_new_visits"))
        superseded_df = changed_df.select(
            "member_id", explode("absorbed").alias("session_start")
        )
        self._upsert(self._SESSIONS, changed_df, replacing=superseded_df)


class InactivitySpells(StreamStore):
    """Maintain inactivity spells of a week or more from a stream of app sessions.

    Spark's state store holds a fixed-size aggregate of each member's activity bounds. When it
    changes, the member's spells are recomputed and any that are no longer valid are deleted.
    """

    _SPELLS = StoredTable(
        "inactivity_spells",
        "member_id bigint, silent_from timestamp, returned_at timestamp, silent_seconds double",
        key=("member_id", "silent_from"),
        found_by=BY_MEMBER,
    )

    def current(self) -> DataFrame:
        return self._read(self._SPELLS)

    def _aggregate(self, stream: DataFrame) -> DataFrame:
        return aggregate_activity_bounds(stream)

    def _update(self, batch: DataFrame) -> None:
        bounds_df = materialize(batch)
        stored_df = self._read(self._SPELLS, among=bounds_df.select("member_id"))
        self._upsert(
            self._SPELLS, find_inactivity_spells(bounds_df), replacing=stored_df
        )
