"""Strict parsers for string columns. Unparseable values become null.

Each parser validates the format before casting. Spark's casts alone are too permissive
(``2026-3-4``, zone offsets, ``1f``), and its pattern parsers throw an exception per mismatch, which
is slow on feeds with mixed formats.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    octet_length,
    substring,
    substring_index,
    when,
)
from pyspark.sql.types import DataType, DateType, DoubleType, IntegralType

from martwright.functions.labels import first_match
from martwright.functions.numeric import finite

# Web event timestamp formats. All are UTC, and slash-separated dates are day-first.
EVENT_TIME_FORMATS = ("yyyy-MM-ddTHH:mm:ssZ", "yyyy-MM-dd HH:mm:ss", "dd/MM/yyyy HH:mm")

_ID_PATTERN = r"\A *-?\d{1,18}(?:\.0)? *\z"
_INTEGER_PATTERN = r"\A[+-]?\d+\z"
_NUMBER_PATTERN = r"\A *[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)? *\z"
_SCORE_PATTERN = r"\A\d+(?:\.\d+)?\z"
_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d(?:[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)?\z"

_TIME_FIELD_PATTERN = re.compile("yyyy|MM|dd|HH|mm|ss")
_ISO_FORMAT_PATTERN = re.compile("yyyy-MM-dd([ T]HH:mm(:ssZ?)?)?")


def parse_id(text: Column) -> Column:
    """Parse an id of up to 18 digits, allowing space padding and a float suffix (``' 42.0 '``)."""
    return when(text.rlike(_ID_PATTERN), substring_index(text, ".", 1).cast("bigint"))


def is_integer(text: Column) -> Column:
    """Return whether the string is an optionally signed integer that fits in a ``bigint``."""
    return text.rlike(_INTEGER_PATTERN) & text.try_cast("bigint").isNotNull()


def is_number(text: Column) -> Column:
    """Return whether the string is a decimal number, allowing an exponent and surrounding spaces."""
    return text.rlike(_NUMBER_PATTERN)


def parse_score(text: Column, max_score: int = 100) -> Column:
    """Parse a manually entered score from 0 to ``max_score`` as a decimal, rounded half up to one place."""
    score = when(text.rlike(_SCORE_PATTERN), text.try_cast("decimal(38,28)"))
    return when(score <= max_score, F.round(score, 1))


def parse_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date, discarding an optional time component."""
    return when(text.rlike(_DATE_PATTERN), substring(text, 1, 10).try_cast("date"))


def parse_timestamp(
    text: Column, layouts: Sequence[str] = EVENT_TIME_FORMATS
) -> Column:
    """Parse a string as ``timestamp_ntz`` if it exactly matches a fixed-width format in ``layouts``.

    Each format must contain ``yyyy``, ``MM`` and ``dd``, and may contain ``HH``, ``mm`` and ``ss``.
    All other characters are literals. The first matching format is used.
    """
    candidates = [
        when(_matches_format(text, fmt), _to_iso_format(text, fmt)) for fmt in layouts
    ]
    return coalesce(*candidates).try_cast("timestamp_ntz")


def detect_time_format(
    text: Column, layouts: Sequence[str] = EVENT_TIME_FORMATS
) -> Column:
    """Return the first matching format in ``layouts``, without checking that the timestamp is valid."""
    return first_match({fmt: _matches_format(text, fmt) for fmt in layouts})


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse a string column as ``data_type``."""
    if isinstance(data_type, IntegralType):
        parsed_int = when(text.contains("."), parse_id(text)).otherwise(
            text.try_cast("bigint")
        )
        return parsed_int.try_cast(data_type)
    if isinstance(data_type, DoubleType):
        return when(is_number(text), finite(text.cast(data_type)))
    if isinstance(data_type, DateType):
        return parse_date(text)
    return text.try_cast(data_type)


def _matches_format(text: Column, fmt: str) -> Column:
    def field_to_regex(field: re.Match[str]) -> str:
        return ("(?!0000)" if field[0] == "yyyy" else "") + "[0-9]" * len(field[0])

    # Check the length first: it rules out most formats and is much cheaper than a regex match.
    pattern = _TIME_FIELD_PATTERN.sub(field_to_regex, re.escape(fmt))
    return (octet_length(text) == len(fmt.encode())) & text.rlike(rf"\A{pattern}")


def _to_iso_format(text: Column, fmt: str) -> Column:
    if _ISO_FORMAT_PATTERN.fullmatch(fmt):
        return text

    def extract(field: str) -> Column:
        return (
            substring(text, fmt.index(field) + 1, len(field))
            if field in fmt
            else lit("00")
        )

    dash, colon = lit("-"), lit(":")
    hh_mm = (
        extract("HH:mm")
        if "HH:mm" in fmt
        else concat(extract("HH"), colon, extract("mm"))
    )
    return concat(
        extract("yyyy"),
        dash,
        extract("MM"),
        dash,
        extract("dd"),
        lit(" "),
        hh_mm,
        colon,
        extract("ss"),
    )
