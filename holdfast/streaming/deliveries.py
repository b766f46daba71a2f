"""Incrementally ingest raw CSV deliveries into typed tables and current labels."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct, when

from holdfast.dataset import Dataset, union_all
from holdfast.functions.numbers import sum_or_zero
from holdfast.runtime import run_concurrently, materialize
from holdfast.sources.deliveries import (
    BAD_VALUE,
    DESTINATION_SCHEMAS,
    MALFORMED,
    OK,
    QUARANTINE,
    parse_lines,
    select_destination_rows,
    stage_records,
)
from holdfast.sources.schemas import DATASET_PREFIXES, DATASET_SCHEMAS
from holdfast.streaming.store import BY_MEMBER, StoredTable, StreamStore

NO_MEMBER = "no_member"

_TABLES = {
    name: StoredTable(name, schema) for name, schema in DESTINATION_SCHEMAS.items()
}


class CsvIngest(StreamStore):
    """Ingest CSV lines into typed tables and a quarantine table, with a receipt per file.

    Lines may arrive in any order and be split across batches.
    """

    _RECEIPTS = StoredTable(
        "receipts",
        "file_name string, ok_rows bigint, malformed_rows bigint, bad_value_rows bigint",
        key=("file_name",),
        found_by=("file_name",),
    )

    def current(self) -> DataFrame:
        """Return the receipts: counts of accepted and quarantined lines per file."""
        return self._read(self._RECEIPTS)

    def dataset(self, name: str = "train") -> Dataset:
        """Return the records accepted so far for the 'train' or 'test' dataset."""
        tables = {
            table: self._read(_TABLES[DATASET_PREFIXES[name] + table]).select(
                schema.names
            )
            for table, schema in DATASET_SCHEMAS.items()
        }
        return Dataset(**tables)

    def quarantine(self) -> DataFrame:
        """Return the lines quarantined so far."""
        return self._read(_TABLES[QUARANTINE])

    def _update(self, batch: DataFrame) -> None:
        records = stage_records(parse_lines(batch), self.folder)
        receipts = self._receipts(batch.select("file_name").distinct(), records)
        run_concurrently(
            self.spark,
            partial(self._upsert, self._RECEIPTS, receipts),
            *[
                partial(self._append, t, select_destination_rows(name, records))
                for name, t in _TABLES.items()
            ],
        )

    def _receipts(self, files: DataFrame, records: DataFrame) -> DataFrame:
        """Compute updated receipts for a batch's files, even those with only a header so far."""
        status_flags = {
            f"{status}_rows": (col("status") == status).cast("long")
            for status in (OK, MALFORMED, BAD_VALUE)
        }
        parts = [
            self._read(self._RECEIPTS, among=files),
            files,
            records.withColumns(status_flags),
        ]
        agg_exprs = [sum_or_zero(name).alias(name) for name in status_flags]
        return union_all(parts).groupBy("file_name").agg(*agg_exprs)


class CurrentLabels(StreamStore):
    """Maintain the latest label per dataset and member from delivery lines in any order.

    The record with the greatest file name and line number is kept in full, regardless of arrival
    order. Ingestion is idempotent: a previously processed line is ignored in any later batch.
    """

    _TAKEN = StoredTable(
        "lines_taken", "file_name string, line_no bigint", found_by=("file_name",)
    )
    _LABELS = StoredTable(
        "current_labels",
        "dataset string, member_id bigint, signup_date date, churn int, outreach int, "
        "file_name string, line_no bigint, versions bigint",
        key=("dataset", "member_id"),
        found_by=BY_MEMBER,
    )

    def current(self) -> DataFrame:
        return self._read(self._LABELS)

    def quarantine(self) -> DataFrame:
        """Return the label lines that failed validation or have no member ID."""
        return self._read(_TABLES[QUARANTINE])

    def _update(self, batch: DataFrame) -> None:
        processed_lines = self._read(self._TAKEN, among=batch.select("file_name"))
        new_lines = batch.join(processed_lines, processed_lines.columns, "left_anti")
        lacks_member_id = (col("status") == OK) & isnull("member_id")
        records = materialize(
            parse_lines(new_lines)
            .where(col("table_name") == "churn_labels")
            .withColumn(
                "status", when(lacks_member_id, NO_MEMBER).otherwise(col("status"))
            )
        )
        is_valid = col("status") == OK
        run_concurrently(
            self.spark,
            lambda: self._upsert(self._LABELS, self._merged(records.where(is_valid))),
            lambda: self._append(_TABLES[QUARANTINE], records.where(~is_valid)),
            lambda: self._append(self._TAKEN, records),
        )

    def _merged(self, records: DataFrame) -> DataFrame:
        key_columns = list(self._LABELS.key)
        stored_labels = self._read(self._LABELS, among=records.select(key_columns))
        incoming_labels = records.withColumn("versions", lit(1)).select(
            self._LABELS.columns
        )
        latest = F.max(
            struct("file_name", "line_no", "signup_date", "churn", "outreach")
        )
        return (
            stored_labels.unionByName(incoming_labels)
            .groupBy(key_columns)
            .agg(latest.alias("latest"), F.sum("versions").alias("versions"))
            .select(*key_columns, "latest.*", "versions")
        )
