"""Row-level operators for updates, deletes, imputation, unions and deduplication."""

from __future__ import annotations

import functools
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, col, explode, lit, when

from martwright.functions.numeric import finite


def update_where(
    df: DataFrame, condition: Column, assignments: Mapping[str, Column]
) -> DataFrame:
    """Apply a SQL-style ``UPDATE``, preserving column types. Rows where the condition is null are unchanged."""
    return df.withColumns(
        {
            name: when(condition, value.cast(df.schema[name].dataType)).otherwise(
                col(name)
            )
            for name, value in assignments.items()
        }
    )


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Apply a SQL-style ``DELETE``. Rows where the condition is null are kept."""
    return df.filter(~condition.eqNullSafe(True))


def drop_null_rows(df: DataFrame, column: str) -> DataFrame:
    """Drop rows where a parsed column is null, without evaluating the parse expression twice.

    Predicate pushdown inlines a column's expression into any filter on it. A single-element ``explode`` prevents that.
    """
    return df.withColumn(column, explode(array(column))).filter(col(column).isNotNull())


def explode_matching_labels(
    df: DataFrame, rules: Mapping[str, Column], output_col: str
) -> DataFrame:
    """Return each row once per matching rule, with that rule's label, in a single pass."""
    labels = array(*(when(condition, label) for label, condition in rules.items()))
    return df.withColumn(output_col, explode(labels)).filter(
        col(output_col).isNotNull()
    )


def fill_with_mean(df: DataFrame, column: str) -> DataFrame:
    """Impute null and NaN in a numeric column with the mean of its non-missing values."""
    mean = df.agg(avg(finite(column))).scalar()
    return df.withColumn(column, coalesce(finite(column), mean))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return functools.reduce(DataFrame.unionByName, dfs)


def union_with_source_label(
    dfs_by_source: Mapping[object, DataFrame], label_col: str
) -> DataFrame:
    """Union DataFrames, prepending a ``label_col`` column that identifies each row's source."""
    return union_all(
        df.select(lit(source).alias(label_col), "*")
        for source, df in dfs_by_source.items()
    )


def deduplicate_by_key(df: DataFrame, key: str, *columns: str) -> DataFrame:
    """Deduplicate to one row per key, taking the minimum non-null value of each column.

    The result is independent of row order and can be joined as a lookup table without fan-out.
    """
    return df.groupBy(key).agg(*(F.min(name).alias(name) for name in columns))
