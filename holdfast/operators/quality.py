"""Data-quality checks over whole datasets, with one scan of each table.

Row-level check results are packed into a bitmask, so only the bitmask, source table, member ID and
fingerprint of each row are shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    col,
    concat,
    count,
    getbit,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    transform,
    when,
)

from holdfast.dataset import Dataset, union_all
from holdfast.functions.text import fingerprint
from holdfast.functions.times import utc_date
from holdfast.programme import WINDOW_END, WINDOW_START
from holdfast.runtime import create_local_dataframe

# Cross-row and cross-table checks. The order must match `_flag_member_failures`.
_ACTIVITY_CHECKS = ("repeated_row", "no_label")
_LABEL_CHECKS = ("no_activity", "in_both_datasets")

_ORIGIN_COLUMNS = ("table", "dataset", "is_label")


def run_quality_checks(
    datasets: Mapping[str, Dataset], start: date = WINDOW_START, end: date = WINDOW_END
) -> DataFrame:
    """Return total and failed row counts for each table and applicable check.

    `datasets` maps each table name prefix to its dataset.
    """
    catalogue, compact_dfs, max_row_checks = [], [], 0
    for dataset_id, (prefix, dataset) in enumerate(datasets.items()):
        for name, df in dataset.tables.items():
            table_id, is_label = len(compact_dfs), name == "churn_labels"
            row_checks = _build_row_checks(df, start, end)
            check_names = [
                *(_LABEL_CHECKS if is_label else _ACTIVITY_CHECKS),
                *row_checks,
            ]
            catalogue += [
                (table_id, i, prefix + name, check)
                for i, check in enumerate(check_names)
            ]
            compact_dfs.append(
                _compact_rows(df, row_checks, (table_id, dataset_id, is_label))
            )
            max_row_checks = max(max_row_checks, len(row_checks))

    totals_df = _count_failures(union_all(compact_dfs), max_row_checks)
    schema = "table int, position int, table_name string, check_name string"
    checks_df = create_local_dataframe(totals_df.sparkSession, catalogue, schema)
    return (
        checks_df.join(totals_df, ["table", "position"], "left")
        .drop("table", "position")
        .fillna(0)
    )


def _build_row_checks(df: DataFrame, start: date, end: date) -> dict[str, Column]:
    checks = {f"null_{name}": isnull(name) for name in df.columns}
    if {"event_time", "diagnosis_date"} & set(df.columns):
        event_date = (
            utc_date("event_time")
            if "event_time" in df.columns
            else col("diagnosis_date")
        )
        checks["outside_window"] = (event_date < lit(start)) | (event_date >= lit(end))
    if "event_type" in df.columns:
        checks["not_session"] = col("event_type") != "session"
    return checks


def _compact_rows(df: DataFrame, checks: dict[str, Column], origin: tuple) -> DataFrame:
    """Reduce rows to a fingerprint and bitmask. The mask encodes nulls to preserve row equality."""
    bitmask = sum(
        when(check, 2**i).otherwise(0) for i, check in enumerate(checks.values())
    )
    columns = [*map(lit, origin), "member_id", bitmask, *fingerprint(*df.columns)]
    return df.select(columns).toDF(*_ORIGIN_COLUMNS, "member_id", "bits", "high", "low")


def _count_failures(compact_df: DataFrame, num_row_checks: int) -> DataFrame:
    """Count total and failed rows per table and check position."""
    bit_positions = lit(list(range(num_row_checks)))
    row_failures = transform(
        bit_positions, lambda bit: getbit("bits", bit) * col("rows")
    )
    return (
        compact_df.groupBy(compact_df.columns)
        .agg(count("*").alias("copies"))
        .groupBy(*_ORIGIN_COLUMNS, "member_id", "bits")
        .agg(F.sum("copies").alias("rows"), count("*").alias("distinct_rows"))
        .withColumn("failures", concat(_flag_member_failures(), row_failures))
        .select(
            "table", "rows", posexplode_outer("failures").alias("position", "failed")
        )
        .groupBy("table", "position")
        .agg(F.sum("rows").alias("total_rows"), F.sum("failed").alias("failed_rows"))
    )


def _flag_member_failures() -> Column:
    """Return an array of failed row counts for the cross-row and cross-table checks.

    The input has one row per member, table and bitmask, so each member's window is small.
    """
    row_count = col("rows")
    is_label = col("is_label")
    member_window = Window.partitionBy("member_id")
    dataset_bit = call_function("shiftleft", lit(1), col("dataset"))
    label_mask = bit_or(when(is_label, dataset_bit).otherwise(0)).over(member_window)
    activity_mask = bit_or(when(is_label, 0).otherwise(dataset_bit)).over(member_window)

    def count_rows_if(condition: Column) -> Column:
        return when(isnotnull("member_id") & condition, row_count).otherwise(0)

    no_label = count_rows_if(label_mask.bitwiseAND(dataset_bit) == 0)
    no_activity = count_rows_if(activity_mask.bitwiseAND(dataset_bit) == 0)
    label_failures = array(no_activity, count_rows_if(label_mask != dataset_bit))
    return when(is_label, label_failures).otherwise(
        array(row_count - col("distinct_rows"), no_label)
    )
