"""Normalization of names, addresses and labels. Nulls are preserved."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    substr,
    substring,
    transform,
    translate,
    trim,
    upper,
    when,
)

# Unicode whitespace, plus the four separator control characters that Python's ``str.strip`` also removes.
_WHITESPACE_PATTERN = r"[\p{IsWhite_Space}\x1c-\x1f]"


def empty_to_null(text: Column) -> Column:
    """Convert empty strings to null. Whitespace-only strings are preserved."""
    return when(text != "", text)


def strip_whitespace(text: Column) -> Column:
    """Remove all leading and trailing whitespace; Spark's ``trim`` removes only spaces."""
    return regexp_replace(
        text,
        rf"\A{_WHITESPACE_PATTERN}++|(?<!{_WHITESPACE_PATTERN}){_WHITESPACE_PATTERN}++\z",
        "",
    )


def replace_all(text: Column, replacements: Mapping[str, str]) -> Column:
    """Apply literal replacements in order."""
    for old, new in replacements.items():
        text = replace(text, lit(old), lit(new))
    return text


def capitalize(text: Column) -> Column:
    """Uppercase the first character and lowercase the rest."""
    return concat(upper(substring(text, 1, 1)), lower(substr(text, lit(2))))


def normalize_name(name: Column) -> Column:
    """Strip whitespace and capitalize each sequence of letters: ``o'vel-ÅNOR`` becomes ``O'Vel-Ånor``.

    Spark's ``initcap`` would capitalize only after spaces.
    """
    tokens = regexp_extract_all(strip_whitespace(name), lit(r"\p{L}+|\P{L}+"), 0)
    capitalized = transform(
        tokens,
        lambda token: when(token.rlike(r"\A\p{L}"), capitalize(token)).otherwise(token),
    )
    return array_join(capitalized, "")


def normalize_email(email: Column) -> Column:
    """Trim, lowercase and remove all digits. Distinct addresses can collide, so do not use the result as a key."""
    return translate(lower(trim(email)), "0123456789", "")


def normalize_city(city: Column) -> Column:
    """Trim and convert to sentence case, so all case variants of ``PORT VELMORA`` become ``Port velmora``."""
    return capitalize(trim(city))


def normalize_label(label: Column, corrections: Mapping[str, str]) -> Column:
    """Lowercase, remove spaces, underscores and hyphens, then correct misspelled substrings."""
    normalized = replace_all(lower(label), {" ": "", "_": "", "-": ""})
    return replace_all(normalized, corrections)
