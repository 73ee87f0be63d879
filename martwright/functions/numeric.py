"""Arithmetic with explicit handling of missing values, division by zero and rounding."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, lit, when

_WIDE_INTEGER = "decimal(32,0)"


def finite(value: Column | str) -> Column:
    """Replace NaN and infinite values in a double column with null.

    Spark orders NaN above every number, so it would pass ``> 0`` filters and propagate through sums.
    """
    value = col(value) if isinstance(value, str) else value
    return when(F.abs(value) < math.inf, value)


def divide_truncated(numerator: Column, denominator: Column | int) -> Column:
    """Perform exact integer division, truncating towards zero."""
    return call_function("div", numerator, lit(denominator))


def divide_rounded(numerator: Column, denominator: Column | int) -> Column:
    """Divide integers exactly and round half away from zero. Return null for a zero divisor."""
    denominator = lit(denominator)
    doubled_quotient = divide_truncated(
        numerator * 2, when(denominator != 0, denominator)
    )
    return doubled_quotient - divide_truncated(doubled_quotient, 2)


def rounded_ratio(numerator: Column, denominator: Column, places: int = 2) -> Column:
    """Return the ratio of two integers to ``places`` decimals, avoiding floating-point rounding error."""
    scale = 10**places
    return divide_rounded(numerator.cast(_WIDE_INTEGER) * scale, denominator) / scale


def percentage(part: Column, total: Column, places: int = 2) -> Column:
    """Return the integer ``part`` as a percentage of the integer ``total``, or null if ``total`` is zero."""
    return rounded_ratio(part.cast(_WIDE_INTEGER) * 100, total, places)


def per_unit(amount: Column, units: Column) -> Column:
    """Return ``amount / units`` if ``units`` is positive, otherwise null."""
    return when(units > 0, amount / units)
