"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    length,
    lit,
    regexp_count,
    size,
    transform,
    when,
    xxhash64,
    zip_with,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Sorted, non-overlapping UTF-8 byte ranges of a text. Offsets are zero-based and end-exclusive.
SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"

_MAX_ID = 2**63 - 1


def document_keys() -> dict[str, Column]:
    """Return two non-null key columns that distinguish documents even when ids are null or duplicated.

    ``doc`` is the id, with nulls sorting last. ``version`` is a hash of the text.
    """
    return {
        "doc": coalesce(col("doc_id").cast("bigint"), lit(_MAX_ID)),
        "version": xxhash64("text"),
    }


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each column to its keyword argument name."""
    return [column.alias(name) for name, column in columns.items()]


def pack(df: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest all columns in a ``row`` struct to avoid name collisions with ``temp_columns``."""
    return df.select(F.struct("*").alias("row"), *alias_columns(**temp_columns))


def unpack(packed_df: DataFrame, **added: Column) -> DataFrame:
    """Reverse ``pack`` and append the ``added`` columns, replacing existing columns of the same name."""
    names = (
        name
        for name in packed_df.schema["row"].dataType.names
        if name.lower() not in added
    )
    return packed_df.select("row", *alias_columns(**added)).select(
        *(col("row")[name].alias(name) for name in names), *added
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns."""
    packed_df = pack(df, added=struct)
    return unpack(
        packed_df,
        **{
            name: col("added")[name]
            for name in packed_df.schema["added"].dataType.names
        },
    )


def word_count(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace. Return 0 for null text."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("bigint")


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)`` without Spark re-evaluating ``value`` per element inside a higher-order function."""
    return transform(array(value), func)[0]


def remove_spans(text: Column, spans: Column) -> Column:
    """Remove byte ranges from a text. Cast the result to binary if a range may split a multi-byte character."""

    def extract_remaining_segments(text_bytes: Column) -> Column:
        starts = array_prepend(spans["end"], lit(0).cast("bigint"))
        ends = array_append(spans["start"], length(text_bytes).cast("bigint"))
        return zip_with(
            starts,
            ends,
            lambda start, end: text_bytes.substr(start + 1, end - start).cast("string"),
        )

    return when(
        size(spans) > 0,
        array_join(evaluate_once(text.cast("binary"), extract_remaining_segments), ""),
    ).otherwise(text)
