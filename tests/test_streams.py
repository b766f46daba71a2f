"""Tests that stored results are independent of input order, batching, restarts and replays."""

import shutil
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from holdfast.dataset import ACTIVITY_TABLES, Dataset
from holdfast.plans import streams, streams_sql
from holdfast.runtime import create_local_dataframe
from holdfast.sources.tables import read_dataset, read_table
from holdfast.streaming import store
from holdfast.streaming.deliveries import CsvIngest, CurrentLabels
from holdfast.streaming.embeddings import TextVectorStore
from holdfast.streaming.features import ActivityFeatures
from holdfast.streaming.store import BatchStore, StoredTable
from tests.support import LengthEncoder, assert_same_rows, load, run_sql

STREAMED_TABLES = {
    "stream_csv_ingest": ["csv_lines"],
    "stream_daily_engagement": ["web_visits", "app_usage"],
    "stream_inactivity_spells": ["app_usage"],
    "stream_member_counts": ["web_visits", "claims"],
    "stream_usage_gap_features": ["app_usage"],
    "stream_visit_sessions": ["web_visits"],
}
PARTS = 4


@pytest.fixture(autouse=True)
def frequent_merges(monkeypatch):
    monkeypatch.setattr(store, "MERGE_INTERVAL", 2)


def deliver_files(source_dir, target_dir, tables, parts):
    """Write the given parts of each table, split round-robin so each spans the full time range."""
    for table in tables:
        rows = pq.read_table(f"{source_dir}/{table}.parquet")
        table_dir = Path(target_dir, f"{table}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        for part in parts:
            pq.write_table(
                rows.take(np.arange(part, len(rows), PARTS)),
                table_dir / f"{part}.parquet",
            )


def inject_commit_failure(monkeypatch, after_leaving_it):
    """Make the next batch fail at commit, after all of its tables have been written."""
    write_marker = store.leave_marker

    def fail_once(*args):
        monkeypatch.setattr(store, "leave_marker", write_marker)
        if after_leaving_it:
            write_marker(*args)
        raise InterruptedError("stopped by the test")

    monkeypatch.setattr(store, "leave_marker", fail_once)


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_stream_handles_late_data_and_restarts(
    spark, awkward_data, tmp_path, monkeypatch, name
):
    data_dir = str(tmp_path / "data")
    output_dir = str(tmp_path / "output")
    tables = STREAMED_TABLES[name]
    job = getattr(streams, name)
    reference_sql = getattr(streams_sql, name.upper())

    deliver_files(awkward_data, data_dir, tables, [0])
    assert_same_rows(job(spark, data_dir, output_dir), run_sql(data_dir, reference_sql))

    deliver_files(awkward_data, data_dir, tables, range(1, PARTS))
    for fail_after_commit in (False, True):
        inject_commit_failure(monkeypatch, fail_after_commit)
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            job(spark, data_dir, output_dir, files_per_batch=1)
    assert_same_rows(
        job(spark, data_dir, output_dir, files_per_batch=1),
        run_sql(awkward_data, reference_sql),
    )
    assert len(list(Path(output_dir, "applied").glob("batch-*"))) == PARTS


def test_ingested_tables_and_quarantine_match_reported_counts(
    spark, awkward_data, tmp_path
):
    data_dir = str(tmp_path / "data")
    output_dir = str(tmp_path / "output")
    deliver_files(awkward_data, data_dir, ["csv_lines"], range(PARTS))
    ingest_counts_df = streams.stream_csv_ingest(
        spark, data_dir, output_dir, files_per_batch=2
    )
    accepted, malformed, bad_values = ingest_counts_df.groupBy().sum().first()
    ingest = CsvIngest(spark, output_dir)
    tables = [
        df for name in ("train", "test") for df in ingest.dataset(name).tables.values()
    ]
    assert sum(df.count() for df in tables) == accepted
    status_counts = dict(ingest.quarantine().groupBy("status").count().collect())
    assert status_counts == {"malformed": malformed, "bad_value": bad_values}


def test_feature_refresh_updates_only_members_in_batch(
    spark, awkward_data, tmp_path, monkeypatch
):
    monkeypatch.setattr(store, "MERGE_INTERVAL", PARTS - 1)
    output_dir = str(tmp_path / "output")
    batch_dirs = [str(tmp_path / str(part)) for part in range(PARTS)]
    for part, batch_dir in enumerate(batch_dirs):
        deliver_files(awkward_data, batch_dir, ACTIVITY_TABLES, [part])

    streams.refresh_features(spark, batch_dirs[0], output_dir, batch_dirs[0])
    inject_commit_failure(monkeypatch, after_leaving_it=False)
    with pytest.raises(InterruptedError):
        streams.refresh_features(spark, batch_dirs[2], output_dir, batch_dirs[2])
    for batch_dir in [*batch_dirs, batch_dirs[1]]:
        result_df = streams.refresh_features(spark, batch_dir, output_dir, batch_dir)
    assert_same_rows(result_df, run_sql(awkward_data, streams_sql.REFRESH_FEATURES))

    feature_store = ActivityFeatures(spark, output_dir)
    activity_dfs = read_dataset(spark, awkward_data).activity.values()
    feature_store.apply(
        "one member", Dataset(*[df.where("member_id = 1") for df in activity_dfs])
    )
    assert (
        pq.read_table(f"{output_dir}/activity_features.parquet/batch={PARTS}").num_rows
        == 1
    )
    assert [
        row.member_id for row in feature_store.current().exceptAll(result_df).collect()
    ] == [1]


def test_late_and_duplicate_deliveries_do_not_overwrite_newer_labels(
    spark, awkward_data, tmp_path
):
    lines_df = read_table(spark, awkward_data, "csv_lines")
    label_store = CurrentLabels(spark, str(tmp_path))
    for name, pattern in {"newest": "3", "oldest": "1", "all, resent": "[123]"}.items():
        label_store.apply(
            name, lines_df.where(col("file_name").rlike(f"^delivery_0+{pattern}/"))
        )
    assert_same_rows(
        label_store.current(), run_sql(awkward_data, streams_sql.MERGE_LABELS)
    )

    label_line_count = lines_df.where(
        "file_name LIKE '%churn_labels.csv' AND line_no > 1"
    ).count()
    version_count = label_store.current().agg(F.sum("versions")).first()[0]
    status_counts = dict(label_store.quarantine().groupBy("status").count().collect())
    assert set(status_counts) == {"malformed", "bad_value", "no_member"}
    assert version_count + sum(status_counts.values()) == label_line_count


def test_each_text_is_encoded_only_once(spark, awkward_data, tmp_path):
    encoded_count = spark.sparkContext.accumulator(0)

    def encode(batch):
        encoded_count.add(sum(text != " " for text in batch))
        return np.ones((len(batch), 2))

    encoder = SimpleNamespace(encode=encode)
    for _ in range(2):
        streams.incremental_text_embeddings(spark, awkward_data, str(tmp_path), encoder)
    stored_df = TextVectorStore(spark, str(tmp_path), encoder).current()
    assert encoded_count.value == stored_df.where("visit_text <> ' '").count()
    visit_count = len(load(awkward_data, "web_visits")) + len(
        load(awkward_data, "test_web_visits")
    )
    assert stored_df.agg(F.sum("visit_count")).first()[0] == visit_count


def test_rerun_loads_texts_from_new_files(spark, awkward_data, tmp_path):
    data_dir = str(tmp_path / "data")
    output_dir = str(tmp_path / "output")
    tables = ["web_visits", "test_web_visits"]
    for parts in ([0], [1, 2, 3]):
        deliver_files(awkward_data, data_dir, tables, parts)
        stored_df = streams.incremental_text_embeddings(
            spark, data_dir, output_dir, LengthEncoder()
        )
        visit_count = sum(len(load(data_dir, table)) for table in tables)
        assert stored_df.agg(F.sum("visit_count")).first()[0] == visit_count


def test_stream_fails_when_store_checkpoint_is_missing(spark, awkward_data, tmp_path):
    data_dir, output_dir, restored_dir = (
        str(tmp_path / name) for name in ("data", "output", "restored")
    )
    deliver_files(awkward_data, data_dir, ["app_usage"], [0])
    streams.stream_usage_gap_features(spark, data_dir, output_dir)
    shutil.copytree(output_dir, restored_dir, ignore=shutil.ignore_patterns("progress"))
    deliver_files(awkward_data, data_dir, ["app_usage"], [1])
    with pytest.raises(StreamingQueryException, match="lost the progress"):
        streams.stream_usage_gap_features(spark, data_dir, restored_dir)


class SettingsStore(BatchStore):
    """Key-value store in which a null value deletes the key."""

    TABLE = StoredTable("settings", "name string, value int", key=("name",))

    def current(self):
        return self._read(self.TABLE)

    def _update(self, batch):
        updates_df = create_local_dataframe(
            self.spark, batch.items(), self.TABLE.schema
        )
        self._upsert(self.TABLE, updates_df.dropna(), replacing=updates_df)


def test_keyed_table_does_not_require_batches_before_latest_snapshot(spark, tmp_path):
    assert SettingsStore(spark, str(tmp_path)).current().count() == 0
    expected = {}
    for batch_id, batch in enumerate(
        [{"a": 1, "b": 2}, {"a": None}, {"c": 3}, {}, {"b": None}]
    ):
        SettingsStore(spark, str(tmp_path)).apply(f"day/{batch_id}", batch)
        expected = {
            name: v for name, v in {**expected, **batch}.items() if v is not None
        }
        assert dict(SettingsStore(spark, str(tmp_path)).current().collect()) == expected
    for batch_id in range(4):
        shutil.rmtree(tmp_path / "settings.parquet" / f"batch={batch_id}")
    assert dict(SettingsStore(spark, str(tmp_path)).current().collect()) == expected


def test_partial_compaction_preserves_tombstones(spark, tmp_path):
    settings = SettingsStore(spark, str(tmp_path))
    for batch_id, batch in enumerate(
        [{"a": 1, "b": 2}, {}, {}, {}, {}, {"a": None}, {"c": 3}]
    ):
        settings.apply(str(batch_id), batch)
    assert dict(settings.current().collect()) == {"b": 2, "c": 3}
    compacted = pq.read_table(tmp_path / "settings.parquet" / "batch=6")
    assert sorted(compacted["name"].to_pylist()) == ["a", "c"]
