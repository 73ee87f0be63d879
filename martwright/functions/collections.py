"""Array and map operations with no built-in Spark equivalent."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, coalesce, lit, map_values, transform, when


def replace_element(values: Column, index: int, replacement: Column) -> Column:
    """Replace the element at a zero-based index. The array is unchanged if the index is out of bounds."""
    return transform(
        values, lambda value, i: when(i == index, replacement).otherwise(value)
    )


def array_total(values: Column) -> Column:
    """Sum an array of integers, skipping nulls. Return 0 for an empty array."""
    return aggregate(
        values, lit(0).cast("bigint"), lambda acc, value: coalesce(acc + value, acc)
    )


def sum_map_values(map_col: Column) -> Column:
    """Sum a map's integer values. Return 0 for an empty map."""
    return array_total(map_values(map_col))
