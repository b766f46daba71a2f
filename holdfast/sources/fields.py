"""Parse CSV field strings into their declared data types."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit, raise_error, substring, when
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    TimestampType,
)

# Strings that are treated as null.
NULL_TOKENS = ("", "NA", "N/A", "NaN", "null", "NULL")

_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?"
_TIMEZONE_PATTERN = "(Z|[+-][0-9]{2}:[0-9]{2})"

# Required formats for delivery fields: IDs are digits, flags are 0 or 1, and timestamps are UTC.
# Spark's casts alone would also accept padding and partial dates.
STRICT_PATTERNS = {
    LongType(): "[0-9]+",
    IntegerType(): "[01]",
    DateType(): f"(?!0000){_DATE_PATTERN}",
    TimestampType(): f"(?!0000){_DATE_PATTERN} {_TIME_PATTERN}",
}

# CSV files also allow any ID or year a table can store, and ISO 8601 timestamps with a time zone.
FILE_PATTERNS = {
    **STRICT_PATTERNS,
    LongType(): "-?[0-9]+",
    DateType(): f"([+-][0-9]*)?{_DATE_PATTERN}",
    TimestampType(): f"([+-][0-9]*)?{_DATE_PATTERN}[ T]{_TIME_PATTERN}{_TIMEZONE_PATTERN}?",
}


def null_if_missing(text: Column) -> Column:
    """Replace any of the `NULL_TOKENS` with null."""
    return when(~text.isin(*NULL_TOKENS), text)


def parse_field(
    text: Column,
    data_type: DataType,
    patterns: Mapping[DataType, str] = STRICT_PATTERNS,
) -> Column:
    """Parse a non-missing field as `data_type`, returning null if it is invalid."""
    if data_type == StringType():
        return text
    normalized = text
    if data_type == TimestampType():
        has_timezone = text.endswith("Z") | substring(text, -6, 1).isin("+", "-")
        normalized = when(has_timezone, text).otherwise(concat(text, lit("Z")))
    return when(
        text.rlike(rf"\A{patterns[data_type]}\z"), normalized.try_cast(data_type)
    )


def parse_field_or_fail(text: Column, data_type: DataType, field_name: str) -> Column:
    """Parse a CSV file field. An invalid value fails the job with an error naming the field."""
    parse_error = raise_error(concat(lit(f"Unreadable value in {field_name}: "), text))
    value = parse_field(text, data_type, FILE_PATTERNS)
    return when(~text.isin(*NULL_TOKENS), coalesce(value, parse_error))
