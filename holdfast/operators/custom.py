"""User-defined per-member aggregations written in Python."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, collect_list, sort_array, unix_micros
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from holdfast.operators.skew import split_heavy_members


@dataclass(frozen=True)
class MemberCalculation:
    """A user-defined aggregation over event timestamps.

    `results` is the output schema in DDL, such as "active_days bigint, gap_mad double". `calculate`
    receives one member's non-null timestamps, including duplicates, as a sorted and possibly empty
    `datetime64[us]` array in UTC, and returns the results by name.

    For heavy (skewed) members, timestamps are sorted and packed across many tasks, then passed to
    `calculate` in a single task, which needs about 24 bytes per event. To distribute that step too,
    provide `calculate_heavy`: it receives a DataFrame of all heavy members' events and returns
    `member_id` and the result columns.
    """

    results: str
    calculate: Callable[[np.ndarray], Mapping[str, object]]
    calculate_heavy: Callable[[DataFrame], DataFrame] | None = None


def member_statistics(events: DataFrame, calculation: MemberCalculation) -> DataFrame:
    """Run a calculation for every member with an event and expand its results into columns."""
    schema = StructType.fromDDL(calculation.results)
    result_type = to_arrow_type(schema)
    calculate = calculation.calculate

    @arrow_udf(schema)
    def calculate_udf(histories: pa.Array) -> pa.Array:
        times = histories.flatten().to_numpy().astype("datetime64[us]")
        ends = histories.value_lengths().to_numpy().cumsum()
        return pa.array(
            [calculate(history) for history in np.split(times, ends[:-1])], result_type
        )

    def aggregate_regular_members(df: DataFrame) -> DataFrame:
        history = sort_array(collect_list(unix_micros("event_time")))
        return (
            df.repartition("member_id")
            .groupBy("member_id")
            .agg(calculate_udf(history).alias("results"))
            .select("member_id", "results.*")
        )

    def aggregate_chunks(chunks: pa.Table) -> pa.Table:
        times = np.concatenate(
            [np.frombuffer(c.as_buffer(), "M8[us]") for c in chunks["times"]]
        )
        times.sort(kind="stable")
        results = pa.array([calculate(times)], result_type)
        return pa.table({"member_id": chunks["member_id"][:1], "results": results})

    def aggregate_heavy_members(df: DataFrame) -> DataFrame:
        return (
            df.select("member_id", unix_micros("event_time").alias("micros"))
            .mapInArrow(_pack_event_times, "member_id bigint, times binary")
            .groupBy("member_id")
            .applyInArrow(
                aggregate_chunks,
                StructType().add("member_id", "long").add("results", schema),
            )
            .select("member_id", "results.*")
        )

    split = split_heavy_members(events.select("member_id", "event_time"))
    return split.map(
        aggregate_regular_members,
        calculation.calculate_heavy or aggregate_heavy_members,
    ).union()


def _pack_event_times(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sort and serialize each member's timestamps within a batch, at eight bytes each."""
    for batch in batches:
        grouped = pa.table(batch).group_by("member_id").aggregate([("micros", "list")])
        times = [
            np.sort(micros.values.drop_null()).tobytes()
            for micros in grouped["micros_list"]
        ]
        ids = grouped["member_id"].combine_chunks().cast(pa.int64())
        yield pa.record_batch({"member_id": ids, "times": pa.array(times, pa.binary())})
