"""Timestamp, UTC date and week helpers based on integer microseconds."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    date_sub,
    datediff,
    lit,
    unix_micros,
    weekday,
)

from holdfast.functions.numbers import floor_div

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def seconds(micros: Column) -> Column:
    """Convert microseconds to fractional seconds."""
    return micros / float(MICROS_PER_SECOND)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to integer microseconds."""
    return duration // timedelta(microseconds=1)


def midnight_micros(day: date) -> int:
    """Return the start of a UTC day in microseconds since the Unix epoch."""
    return to_micros(day - date(1970, 1, 1))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor_div(unix_micros(timestamp), MICROS_PER_DAY).cast("int")
    )


def week_start(day: Column) -> Column:
    """Return the Monday on or before a date."""
    return date_sub(day, weekday(day))


def week_number(day: Column, start_date: date) -> Column:
    """Return the zero-based week index relative to `start_date`, negative for earlier dates."""
    return floor_div(datediff(day, lit(start_date)), 7).cast("int")
