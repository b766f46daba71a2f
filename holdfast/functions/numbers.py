"""Numeric helpers that safely handle empty classes, treatment arms and lists."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bround,
    call_function,
    coalesce,
    col,
    exp,
    format_string,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    try_divide,
    when,
)

# erfc(x) is below 1e-16 above _ERF_LIMIT. Up to it, the series converges within _ERF_TERMS terms.
_ERF_LIMIT = 6.0
_ERF_TERMS = 150


def rows_for_fraction(fraction: float, total: int) -> int:
    """Return `floor(fraction * total)`. Uses floating point, so 0.29 of 100 rows is 28."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"A share lies between 0 and 1, not at {fraction}")
    return math.floor(fraction * total)


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, rounding towards negative infinity. Exact over the full 64-bit range."""
    divisor = lit(divisor)
    return call_function("div", dividend - pmod(dividend, divisor), divisor)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def sum_or_zero(values: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty input."""
    return coalesce(F.sum(values), lit(0))


def not_null_indicator(column: str) -> Column:
    """Return 1 for non-null values and 0 for nulls, so the sum is the non-null count."""
    return col(column).isNotNull().cast("long")


def two_sided_p_value(z: Column) -> Column:
    """Return the two-sided p-value of a standard normal z-score, accurate to 1e-14.

    Evaluates erf(x) = 2 / sqrt(pi) * exp(-x^2) * (x + 2x^3/3 + 4x^5/15 + ...), whose terms are all
    positive, from the last term to the first (Horner's method).
    """
    x = least(F.abs(z) / math.sqrt(2), lit(_ERF_LIMIT))
    series = aggregate(
        sequence(lit(_ERF_TERMS), lit(1)),
        lit(1.0),
        lambda acc, n: 1 + acc * 2 * x * x / (2 * n + 1),
    )
    erf = 2 / math.sqrt(math.pi) * exp(-x * x) * x * series
    return when(z.isNotNull(), greatest(1 - erf, lit(0.0)))


def format_metric(value: Column | str, decimals: int = 3) -> Column:
    """Format a metric with fixed decimals, using half-even rounding. Nulls are preserved."""
    rounded = bround(value, decimals)
    return when(rounded.isNotNull(), format_string(f"%.{decimals}f", rounded))
