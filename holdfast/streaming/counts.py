"""Incremental counts over the activity streams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, date_from_unix_date, lit, unix_date

from holdfast.dataset import union_all, union_tagged
from holdfast.functions.numbers import sum_or_zero
from holdfast.functions.times import utc_date
from holdfast.operators.categories import count_per_member
from holdfast.operators.skew import drop_null_members
from holdfast.runtime import materialize
from holdfast.streaming.store import StoredTable, StreamStore

# Reads of stored (date, member) pairs are pruned by date for batches with up to this many dates.
_MAX_PRUNING_DAYS = 1_000


class MemberCounts(StreamStore):
    """Per-member counts of visits by title and claims by code, from a stream of `category_rows`."""

    _COUNTS = StoredTable(
        "member_counts",
        "member_id bigint, kind string, category string, row_count bigint",
        key=("member_id", "kind", "category"),
    )

    def current(self) -> DataFrame:
        return self._read(self._COUNTS)

    def _aggregate(self, stream: DataFrame) -> DataFrame:
        return count_per_member(stream, ["kind", "category"], "row_count")

    def _update(self, batch: DataFrame) -> None:
        self._upsert(self._COUNTS, batch)


def engagement_rows(visits: DataFrame, usage: DataFrame) -> DataFrame:
    """Union timestamped visits and sessions into `source`, `member_id` and `event_date` rows.

    Supports both batch and streaming DataFrames.
    """
    columns = ["member_id", utc_date("event_time").alias("event_date")]
    sources = {"visits": visits.select(columns), "usage": usage.select(columns)}
    return union_tagged("source", sources).where(col("event_date").isNotNull())


class DailyEngagement(StreamStore):
    """Daily visit, session and exact active member counts, from `engagement_rows`.

    Each batch increments the totals for its dates. A member is counted only once per date.
    """

    _SEEN = StoredTable("active_members", "event_date date, member_id bigint")
    _DAYS = StoredTable(
        "daily_engagement",
        "event_date date, visit_count bigint, session_count bigint, active_members bigint",
        key=("event_date",),
    )

    def current(self) -> DataFrame:
        return self._read(self._DAYS)

    def _update(self, batch: DataFrame) -> None:
        counts = materialize(
            batch.groupBy("event_date", "member_id").agg(
                count_if(col("source") == "visits").alias("visit_count"),
                count_if(col("source") == "usage").alias("session_count"),
            )
        )
        days = counts.select("event_date").distinct()
        unseen = drop_null_members(counts).join(
            self._seen_on(days), self._SEEN.columns, "left_anti"
        )
        newly_active = self._append(
            self._SEEN, unseen.sortWithinPartitions("event_date")
        )
        partial_counts = [
            self._read(self._DAYS, among=days),
            counts.drop("member_id"),
            newly_active.select("event_date", lit(1).alias("active_members")),
        ]
        agg_exprs = [sum_or_zero(name).alias(name) for name in self._DAYS.columns[1:]]
        self._upsert(
            self._DAYS, union_all(partial_counts).groupBy("event_date").agg(*agg_exprs)
        )

    def _seen_on(self, days: DataFrame) -> DataFrame:
        """Return the stored (date, member) pairs for at least the given days.

        Files are sorted by date, so a date filter enables data skipping.
        """
        seen = self._read(self._SEEN)
        if not self.batches:
            return seen
        epoch_days = (
            days.select(unix_date("event_date")).limit(_MAX_PRUNING_DAYS + 1).collect()
        )
        if len(epoch_days) > _MAX_PRUNING_DAYS:
            return seen
        dates = [date_from_unix_date(lit(day)) for (day,) in epoch_days]
        return seen.where(col("event_date").isin(dates))
