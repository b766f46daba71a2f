"""Tests for CSV import and export, delivery parsing, table writes, and the member split."""

import csv
import math
import random
import shutil
from datetime import date

import pytest
from pyspark.sql.functions import (
    col,
    lit,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    xxhash64,
)

from holdfast.dataset import Dataset
from holdfast.functions.times import utc_date
from holdfast.operators.members import MemberSplit
from holdfast.plans import datasets, exploration, features
from holdfast.sources.csv_files import read_csv_dataset, write_csv_dataset
from holdfast.sources.deliveries import DESTINATION_SCHEMAS, parse_lines
from holdfast.sources.schemas import DATASET_SCHEMAS
from holdfast.sources.tables import read_dataset, overwrite_day_partition, write_table
from tests.support import assert_same_rows, collect, load, make_table_df

HEADERS = {
    "web_visits": "member_id,url,title,description,timestamp",
    "app_usage": "member_id,event_type,timestamp",
    "claims": "member_id,icd_code,diagnosis_date",
    "churn_labels": "member_id,signup_date,churn,outreach",
}


def write_csv_files(base_dir, **lines_by_table):
    """Write synthetic train and test datasets as one CSV file per table, with CRLF line endings."""
    for prefix in ("train/", "test/test_"):
        for table, header in HEADERS.items():
            path = base_dir / f"{prefix}{table}.csv"
            path.parent.mkdir(exist_ok=True)
            path.write_bytes(
                "\r\n".join([header, *lines_by_table.get(table, []), ""]).encode()
            )
    return str(base_dir)


def test_parse_lines_assigns_statuses(spark):
    # Synthetic claim lines, most of them intentionally invalid.
    cases = {
        "7,I10,2024-02-29": ("ok", 7, "I10"),
        '"7","a,""b""",': ("ok", 7, 'a,"b"'),
        'NA, I"10,"null"': ("ok", None, ' I"10'),
        "7,I10,2025-02-29": ("bad_value", None, None),
        "+7,I10,": ("bad_value", None, None),
        "9223372036854775808,I10,": ("bad_value", None, None),
        "member_id,icd_code,diagnosis_date": ("bad_value", None, None),
        '7,"I10,': ("malformed", None, None),
        '7,"I1"0,': ("malformed", None, None),
        "7,I10": ("malformed", None, None),
        "7,I10,,": ("malformed", None, None),
        "": ("malformed", None, None),
        '7,"' + 'a""' * 50_000 + '",': ("ok", 7, 'a"' * 50_000),
    }
    lines = [
        ("d/train/claims.csv", line_no, line)
        for line_no, line in enumerate(cases, start=2)
    ]
    parsed_df = parse_lines(make_table_df(spark, "csv_lines", lines)).orderBy("line_no")
    assert parsed_df.select("status", "member_id", "icd_code").collect() == list(
        cases.values()
    )


def test_load_overwrites_typed_tables_and_quarantine(spark, awkward_data, tmp_path):
    for _ in range(2):
        lines = collect(
            datasets.load_csv_dataset(spark, awkward_data, str(tmp_path)), "line_no"
        )
    accepted = lines[lines.status == "ok"]
    table_names = (
        accepted.dataset.map({"train": "", "test": "test_"}) + accepted.table_name
    )
    expected = {
        **table_names.value_counts().to_dict(),
        "quarantine": len(lines) - len(accepted),
    }
    assert {name: len(load(tmp_path, name)) for name in DESTINATION_SCHEMAS} == expected
    quarantine = load(tmp_path, "quarantine")
    assert len(quarantine.merge(load(awkward_data, "csv_lines"))) == len(quarantine)
    assert (
        read_dataset(spark, str(tmp_path), "test").claims.count()
        == expected["test_claims"]
    )


def test_export_writes_standard_csv(spark, awkward_data, tmp_path):
    datasets.export_and_reload_dataset(spark, awkward_data, str(tmp_path))
    records = []
    for path in (tmp_path / "test" / "test_web_visits.csv").glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            header, *rows = csv.reader(file)
        assert ",".join(header) == HEADERS["web_visits"]
        records += rows
    visits = load(awkward_data, "test_web_visits")
    timestamps = visits.event_time.dt.strftime("%Y-%m-%d %H:%M:%S.%f")
    expected = zip(visits.description.fillna(""), timestamps.fillna(""))
    assert sorted((record[3], record[4]) for record in records) == sorted(expected)


def test_csv_round_trip_preserves_values(spark, tmp_path):
    # Random strings built from characters that CSV writers and readers treat specially.
    rng, alphabet = random.Random(3), "\"\\,'#a \t\r\n\0\x1a\x85\u2028\ufeff\uffff"
    strings = [
        "".join(rng.choices(alphabet, k=rng.randint(1, 6))) for _ in range(6_000)
    ]
    ids = [-(2**63), -1, 0, 2**63 - 1]
    visits = [
        (rng.choice(ids), *strings[i : i + 3], None) for i in range(0, len(strings), 3)
    ]
    micros = xxhash64("url", "title") % 10**18
    visits_df = make_table_df(spark, "web_visits", visits)
    visits_df = visits_df.withColumn("event_time", timestamp_micros(micros))
    claims_df = visits_df.select("member_id", "url", utc_date("event_time"))
    original = Dataset(
        visits_df,
        make_table_df(spark, "app_usage", [(None, None, None)]),
        claims_df.toDF(*DATASET_SCHEMAS["claims"].names),
        make_table_df(spark, "churn_labels", []),
    )
    write_csv_dataset(original, str(tmp_path))
    for name, df in read_csv_dataset(
        spark, str(tmp_path), line_ending="\n"
    ).tables.items():
        assert df.count() == original.tables[name].count()
        assert df.exceptAll(original.tables[name]).count() == 0


def test_imports_csv_from_external_tools(spark, tmp_path):
    csv_dir = write_csv_files(
        tmp_path,
        web_visits=['1,/a,NA,"two\r\nlines, ""quoted""",2025-06-02 23:59:59.5'],
        app_usage=["1,,2025-06-02T02:00:00+02:00", "1,,2025-06-02T00:00:00Z"],
        churn_labels=["1,2024-01-31,1,0", "2,N/A,0,1"],
    )
    output_dir = str(tmp_path / "tables")
    counts = dict(datasets.import_csv_dataset(spark, csv_dir, output_dir).collect())
    assert (counts["web_visits"], counts["claims"], counts["test_churn_labels"]) == (
        1,
        0,
        2,
    )
    loaded = read_dataset(spark, output_dir)
    visit = loaded.web_visits.select(
        "title", "description", unix_micros("event_time")
    ).first()
    assert visit == (None, 'two\nlines, "quoted"', 1_748_908_799_500_000)
    usage_times_df = loaded.app_usage.select(unix_seconds("event_time")).distinct()
    assert usage_times_df.collect() == [(1_748_822_400,)]
    assert sorted(loaded.churn_labels.collect()) == [
        (1, date(2024, 1, 31), 1, 0),
        (2, None, 0, 1),
    ]


def test_missing_file_fails_fast(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="train/web_visits.csv"):
        read_csv_dataset(spark, str(tmp_path))


# Synthetic claim lines, all intentionally invalid.
@pytest.mark.parametrize(
    "line, complaint",
    [
        (
            "1,I10,31/01/2025",
            "Unreadable value in diagnosis_date of .*claims.csv: 31/01/2025",
        ),
        ("x,I10,2025-01-31", "Unreadable value in member_id"),
        ("1,I10", "MALFORMED_RECORD"),
    ],
)
def test_invalid_record_raises_descriptive_error(spark, tmp_path, line, complaint):
    with pytest.raises(Exception, match=complaint):
        read_csv_dataset(
            spark, write_csv_files(tmp_path, claims=[line])
        ).claims.collect()


def test_split_has_exact_size_and_groups_rows_by_member(
    spark, awkward_data, tmp_path, caplog
):
    with caplog.at_level("INFO", "holdfast"):
        split = collect(
            datasets.split_dataset(spark, awkward_data, str(tmp_path)), "member_id"
        )
    active = split[split.visit_rows + split.usage_rows + split.claim_rows > 0]
    train = split[split.subset == "train"]
    assert len(train) == math.floor(0.9 * len(active)) and len(active) < len(split)
    assert set(train.member_id) <= set(active.member_id)
    assert "subset=validation, churn=0" in caplog.text

    for (table, schema), column in zip(DATASET_SCHEMAS.items(), split.columns[2:]):
        row_counts = load(awkward_data, table).member_id.value_counts()
        assert split[column].tolist() == [
            row_counts.get(member, 0) for member in split.member_id
        ]
        written_df = spark.read.parquet(f"{tmp_path}/{table}.parquet/subset=train")
        assert written_df.schema == schema and written_df.count() == train[column].sum()


def test_job_refuses_to_overwrite_external_data(spark, awkward_data, tmp_path):
    data_dir = str(shutil.copytree(awkward_data, tmp_path / "data"))
    with pytest.raises(FileExistsError, match="not written by a job"):
        datasets.split_dataset(spark, data_dir, output_dir=data_dir)
    assert all(
        load(data_dir, name).equals(load(awkward_data, name))
        for name in DATASET_SCHEMAS
    )


def test_split_depends_on_seed_not_row_order(spark, medium_data):
    def get_train_mask(dataset, seed):
        labels_df = MemberSplit.draw(dataset, seed=seed).tag(dataset).churn_labels
        return collect(labels_df, "member_id").subset == "train"

    dataset = read_dataset(spark, medium_data)
    mask = get_train_mask(dataset, 42)
    assert mask.equals(
        get_train_mask(
            Dataset(*[df.repartition(5) for df in dataset.tables.values()]), 42
        )
    )
    assert not mask.equals(get_train_mask(dataset, 43))
    midpoint = len(mask) // 2
    assert mask[:midpoint].mean() == pytest.approx(mask[midpoint:].mean(), abs=0.05)


def test_snapshot_overwrite_replaces_only_target_partition(
    spark, awkward_data, tmp_path
):
    before_df = features.weekly_feature_snapshots(
        spark, awkward_data, str(tmp_path)
    ).checkpoint()
    is_target_week = col("as_of") == lit(date(2025, 6, 16))
    corrected_df = before_df.where(is_target_week & (col("member_id") == 1))
    after_df = overwrite_day_partition(
        corrected_df, str(tmp_path), "feature_snapshots", "as_of", date(2025, 6, 16)
    )
    assert_same_rows(after_df, before_df.where(~is_target_week).union(corrected_df))

    other_partition = tmp_path / "feature_snapshots.parquet" / "as_of=2025-06-23"
    files_before = set(other_partition.iterdir())
    rebuilt_df = features.weekly_feature_snapshots(
        spark, awkward_data, str(tmp_path), "2025-06-16"
    )
    assert_same_rows(rebuilt_df, before_df)
    assert set(other_partition.iterdir()) == files_before


@pytest.mark.parametrize("as_of", [None, "2025-06-09"])
def test_empty_snapshot_overwrites_existing_partition(
    spark, awkward_data, tmp_path, as_of
):
    data_dir = f"{tmp_path}/data"
    output_dir = f"{tmp_path}/output"
    week_filter = "as_of = '2025-06-09'"
    assert (
        features.weekly_feature_snapshots(spark, awkward_data, output_dir)
        .where(week_filter)
        .count()
    )
    for name, df in read_dataset(spark, awkward_data).activity.items():
        write_table(df.limit(0), data_dir, name)
    assert (
        features.weekly_feature_snapshots(spark, data_dir, output_dir, as_of)
        .where(week_filter)
        .isEmpty()
    )
    with pytest.raises(ValueError, match="Monday"):
        features.weekly_feature_snapshots(spark, data_dir, output_dir, "2025-06-10")


def test_large_csv_without_multiline_records_is_imported_in_parallel(
    spark, small_data, tmp_path
):
    for dataset, prefix in {"train": "", "test": "test_"}.items():
        (tmp_path / dataset).mkdir()
        for name in DATASET_SCHEMAS:
            pdf = load(small_data, prefix + name).rename(
                columns={"event_time": "timestamp"}
            )
            pdf = pdf.replace("[\r\n]", " ", regex=True)
            pdf.to_csv(tmp_path / dataset / f"{prefix}{name}.csv", index=False)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    datasets.import_csv_dataset(
        session, str(tmp_path), f"{tmp_path}/out", tuple(DATASET_SCHEMAS)
    )
    assert len(list(tmp_path.glob("out/web_visits.parquet/*.parquet"))) > 3
    imported, original = (
        load(path, "web_visits") for path in (f"{tmp_path}/out", small_data)
    )
    assert imported.member_id.equals(original.member_id)


def test_exploration_job_writes_auxiliary_tables(spark, awkward_data, tmp_path):
    exploration.outreach_effect_report(spark, awkward_data, str(tmp_path))
    assert (
        len(load(tmp_path, "claims_preview"))
        == len(load(tmp_path, "labels_preview"))
        == 5
    )
    assert load(tmp_path, "code_shares").share_pct.sum() == pytest.approx(100)
    assert sorted(load(tmp_path, "arm_proportions").outreach) == [0, 1]
