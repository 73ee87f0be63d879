"""Monetary arithmetic in integer cents.

Input amounts are doubles, whose sums depend on the order of addition. Integer sums are exact, so
ties between totals are deterministic, and they are much cheaper than decimal sums. The maximum total
is about 9 * 10**16 currency units; beyond that Spark's ANSI mode raises an overflow error.
"""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    pmod,
    regexp_replace,
    signum,
    try_divide,
)

from martwright.functions.numeric import divide_rounded, divide_truncated, finite


def to_cents(amount: Column | str) -> Column:
    """Convert an amount to cents, rounding half away from zero. NaN and infinities become null."""
    amount = col(amount) if isinstance(amount, str) else amount
    return finite(amount * 100.0 + signum(amount) * 0.5).cast("bigint")


def from_cents(cents: Column | str) -> Column:
    """Convert cents to currency units for output."""
    return (col(cents) if isinstance(cents, str) else cents) / 100


def cents_of(amount: float) -> int:
    """Convert a scalar amount, such as a limit or an opening balance, to cents."""
    return int((Decimal(str(amount)) * 100).to_integral_value(ROUND_HALF_UP))


def rate_to_fraction(rate: float) -> Fraction:
    """Convert a rate's decimal representation to an exact fraction: 0.05 is 1/20, not the nearest double."""
    return Fraction(str(rate))


def multiply_rounded(cents: Column, factor: Fraction) -> Column:
    """Multiply exactly, then round half away from zero to whole cents."""
    return divide_rounded(cents * factor.numerator, factor.denominator)


def multiply_floored(cents: Column, factor: Fraction) -> Column:
    """Multiply exactly, then floor to whole cents (towards negative infinity)."""
    product = cents * factor.numerator
    return divide_truncated(
        product - pmod(product, factor.denominator), factor.denominator
    )


def sum_money(cents: Column | str) -> Column:
    """Aggregate cents to an exact total in currency units, or null if there are no non-null values."""
    return from_cents(F.sum(cents))


def mean_money(cents: Column | str) -> Column:
    """Aggregate cents to an unrounded mean in currency units, or null if there are no non-null values."""
    return try_divide(F.sum(cents), count(cents) * 100)


def format_money(cents: Column, thousands: bool = False) -> Column:
    """Format cents with two decimal places, as ``1249.50`` or, with ``thousands``, ``1,249.50``."""
    text = (cents * lit(Decimal("0.01"))).cast("string")
    return regexp_replace(text, r"(?<=\d)(?=(?:\d{3})+\.)", ",") if thousands else text
