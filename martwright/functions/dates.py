"""Calendar arithmetic on dates and timezone-naive UTC timestamps.

``date_trunc``, ``date_format`` and ``timestamp_diff`` use the session time zone and shift timestamps
around daylight saving transitions. The functions here are independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    dayofweek,
    expr,
    floor,
    lit,
    month,
    substring_index,
    to_date,
    trunc,
    try_element_at,
    unix_date,
    year,
)

# Ordered to match Spark's ``dayofweek``, where Sunday is 1.
DAY_NAMES = (
    "Sunday",
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
)


def week_index(time: Column | str) -> Column:
    """Return a sequential week index. Weeks start on Monday, and week 0 contains 1970-01-01."""
    return floor((unix_date(to_date(time)) + 3) / 7).cast("int")


def month_start(time: Column | str) -> Column:
    """Return the first day of the month."""
    return trunc(to_date(time), "month")


def month_label(day: Column | str) -> Column:
    """Return the month as ``yyyy-MM``."""
    return substring_index(to_date(day).cast("string"), "-", 2)


def month_index(day: Column | str) -> Column:
    """Return a month index that increases by one each month, including across year boundaries."""
    return year(day) * 12 + month(day)


def day_name(day_of_week: Column) -> Column:
    """Return the English day name for a ``dayofweek`` value."""
    # On a literal array, plain ``element_at`` returns the last element for a null index.
    return try_element_at(lit(list(DAY_NAMES)), day_of_week)


def is_weekend(time: Column | str) -> Column:
    """Return whether the date falls on a Saturday or Sunday."""
    return dayofweek(to_date(time)).isin(1, 7)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds between two timestamps, each truncated to whole seconds."""
    return _to_whole_seconds(end) - _to_whole_seconds(start)


def minutes_between(start: Column, end: Column) -> Column:
    """Return the fractional minutes between two timestamps, each truncated to whole seconds."""
    return seconds_between(start, end) / 60


def _to_whole_seconds(time: Column) -> Column:
    # The cast truncates towards zero, so use year 1 as the epoch to ensure it always rounds down.
    return (time - expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'")).cast("bigint")
