"""Jobs that load, export, validate and split whole datasets."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from holdfast.dataset import Dataset, union_tagged
from holdfast.operators.members import (
    MemberSplit,
    count_members_by_class,
    label_balance,
    rows_per_member,
    source_coverage,
)
from holdfast.operators.quality import run_quality_checks
from holdfast.programme import SEED, TRAIN_SHARE
from holdfast.runtime import run_concurrently, resolve_output_folder, log_summary
from holdfast.sources.csv_files import read_csv_dataset, write_csv_dataset
from holdfast.sources.deliveries import (
    DESTINATION_SCHEMAS,
    parse_lines,
    select_destination_rows,
    stage_records,
)
from holdfast.sources.schemas import DATASET_PREFIXES, RECORD_SCHEMA
from holdfast.sources.tables import read_dataset, read_table, write_table

log = logging.getLogger(__name__)


def load_csv_dataset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load raw CSV lines into typed tables and quarantine invalid lines.

    Returns every line with its status and values. The output directory can be used as the
    `data_dir` of other jobs, and a rerun overwrites its tables.
    """
    folder = resolve_output_folder(spark, output_dir, "loaded")
    records = stage_records(
        parse_lines(read_table(spark, data_dir, "csv_lines")), folder
    )
    writes = [
        partial(write_table, select_destination_rows(name, records), folder, name)
        for name in DESTINATION_SCHEMAS
    ]
    run_concurrently(spark, *writes)
    return records.drop("line_text", "destination")


def import_csv_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    one_line_tables: Sequence[str] = ("app_usage", "claims", "churn_labels"),
) -> DataFrame:
    """Convert the `train` and `test` CSV directories to the Parquet tables that other jobs read.

    Large files of `one_line_tables` are read in parallel; include `web_visits` if none of its
    values contains a line break. Any unparseable value fails the job.

    Returns the row count of each table.
    """
    tables = {
        prefix + name: df
        for dataset, prefix in DATASET_PREFIXES.items()
        for name, df in read_csv_dataset(
            spark, data_dir, dataset, one_line_tables
        ).tables.items()
    }
    writes = [partial(write_table, df, output_dir, name) for name, df in tables.items()]
    row_counts = [df.groupBy().count() for df in run_concurrently(spark, *writes)]
    return union_tagged("table_name", dict(zip(tables, row_counts)))


def export_and_reload_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    compression: str | None = None,
) -> DataFrame:
    """Export both datasets in the CSV directory layout, then reload and return all rows.

    Large tables are gzipped by default. Set `compression` to a codec or 'none' to apply it to all.
    """
    folder = resolve_output_folder(spark, output_dir, "exported")

    def round_trip(dataset: str) -> DataFrame:
        write_csv_dataset(
            read_dataset(spark, data_dir, dataset), folder, dataset, compression
        )
        reloaded = read_csv_dataset(spark, folder, dataset, line_ending="\n")
        return union_tagged("table_name", reloaded.tables)

    exported = run_concurrently(
        spark, *[partial(round_trip, name) for name in DATASET_PREFIXES]
    )
    combined_df = union_tagged("dataset", dict(zip(DATASET_PREFIXES, exported)))
    return combined_df.select("dataset", "table_name", *RECORD_SCHEMA.names)


def dataset_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, duplicates, out-of-window rows, missing labels and train/test member leakage."""
    return run_quality_checks(
        {
            prefix: read_dataset(spark, data_dir, name)
            for name, prefix in DATASET_PREFIXES.items()
        }
    )


def member_source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every known member with the source tables they appear in."""
    return source_coverage(read_dataset(spark, data_dir))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report churn rate and class weight per dataset; unlabelled members count as non-churners."""
    datasets = {name: read_dataset(spark, data_dir, name) for name in DATASET_PREFIXES}
    return union_tagged(
        "dataset", {name: label_balance(d) for name, d in datasets.items()}
    )


def split_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    share: float = TRAIN_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Split the four training tables by member into a training and a validation subset.

    One scan writes both partitions of a table, `subset=train` and `subset=validation`. Returns each
    member's subset and row counts as written. Also writes and logs the `class_counts` table.
    """
    folder = resolve_output_folder(spark, output_dir, "split")
    dataset = read_dataset(spark, data_dir)
    tagged = MemberSplit.draw(dataset, share, seed).tag(dataset).tables
    writes = [
        partial(write_table, df, folder, name, ["subset"])
        for name, df in tagged.items()
    ]
    outputs = run_concurrently(spark, *writes)
    class_counts = write_table(
        count_members_by_class(Dataset(*outputs)), folder, "class_counts"
    )
    log_summary(log, "Labelled members", class_counts)
    count_columns = ("visit_rows", "usage_rows", "claim_rows", "label_rows")
    return rows_per_member(dict(zip(count_columns, outputs)), by=("subset",))
