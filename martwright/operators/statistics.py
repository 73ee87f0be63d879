"""Frequency tables, column profiles and summary statistics."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    covar_pop,
    floor,
    inline,
    lit,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import NumericType

from martwright.functions.numeric import finite, percentage
from martwright.operators.ordering import with_running_totals
from martwright.sources.schemas import (
    BIGINT,
    DOUBLE,
    TEXT,
    column_named,
    from_records,
    schema_of,
)
from martwright.sources.scratch import materialize

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def overall(df: DataFrame, aggregate: Column) -> Column:
    """Return a global aggregate as a scalar subquery.

    Equivalent to ``OVER ()`` without moving all rows to a single partition. When ``df`` is already
    aggregated, Spark reuses its shuffle rather than scanning the source again.
    """
    return df.agg(aggregate).scalar()


def count_frequencies(
    df: DataFrame, column: str, count_col: str, weight_col: str | None = None
) -> DataFrame:
    """Return the row count and ``pct`` per value, including null, optionally weighted by ``weight_col``."""
    counts = df.groupBy(column).agg(
        (F.sum(weight_col) if weight_col else F.count("*")).alias(count_col)
    )
    return counts.withColumn(
        "pct", percentage(col(count_col), overall(counts, F.sum(count_col)))
    )


def percent_of_max(df: DataFrame, count_col: str) -> Column:
    """Return each count as a percentage of the maximum, to one decimal place, for scaling chart bars."""
    return percentage(col(count_col), overall(df, F.max(count_col)), places=1)


def has_multiple_values(column: Column | str) -> Column:
    """Return whether a group has multiple distinct values. Rounding makes a zero-variance check unreliable."""
    return F.min(column) < F.max(column)


def correlation(x: Column, y: Column) -> Column:
    """Return the Pearson correlation aggregate over non-null pairs, or null if either column is constant.

    Spark's ``corr`` raises a division error on a constant column.
    """
    x, y = when(y.isNotNull(), x), when(x.isNotNull(), y)
    coefficient = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return when(has_multiple_values(x) & has_multiple_values(y), coefficient)


def profile_columns(
    df: DataFrame, cast_exprs: dict[str, Column] | None = None
) -> DataFrame:
    """Report each column's data type, row count and non-null counts in a single pass.

    ``cast_exprs`` maps raw column names to expressions that cast them. Comparing
    ``raw_non_null`` with ``typed_non_null`` then shows how many values fail to cast.
    """
    column_exprs = {name: column_named(name) for name in df.columns} | (
        cast_exprs or {}
    )
    data_types = dict(df.withColumns(column_exprs).dtypes)
    profiles = [
        struct(
            lit(name).alias("column_name"),
            lit(data_types[name]).alias("data_type"),
            F.count("*").alias("row_count"),
            F.count(column_named(name)).alias("raw_non_null"),
            F.count(expr).alias("typed_non_null"),
        )
        for name, expr in column_exprs.items()
    ]
    return df.agg(array(*profiles).alias("profiles")).select(inline("profiles"))


def describe_numeric(df: DataFrame) -> DataFrame:
    """Summarize each numeric column: count, mean, sample standard deviation, min, max and exact quartiles.

    Spark's exact ``percentile`` collects all distinct values of a column in one task. Here they stay
    in a distributed histogram, and a cumulative count locates the two values around each quartile.
    """
    histogram = materialize(_build_histogram(df))
    value = col("value")
    weight = col("weight")
    count = col("value_count")
    column_stats = histogram.groupBy("column_name").agg(
        F.sum(weight).alias("value_count"),
        try_divide(F.sum(value * weight), F.sum(weight)).alias("mean"),
    )

    def interpolate_quantile(probability: float) -> Column:
        position = (count - 1) * probability
        lower = F.min(when(col("reached") > floor(position), value))
        upper = F.min(when(col("reached") > ceil(position), value))
        return lower + (upper - lower) * (position - floor(position))

    sum_squared_deviations = F.sum(weight * (value - col("mean")) ** 2)
    return (
        with_running_totals(histogram, ["column_name"], ["value"], {"reached": weight})
        .join(broadcast(column_stats), "column_name")
        .groupBy("column_name", "value_count", "mean")
        .agg(
            when(count > 1, sqrt(sum_squared_deviations / (count - 1))).alias("stddev"),
            F.min(value).alias("min_value"),
            *(
                interpolate_quantile(probability).alias(name)
                for name, probability in QUARTILES.items()
            ),
            F.max(value).alias("max_value"),
        )
    )


def _build_histogram(df: DataFrame) -> DataFrame:
    """Return value counts for each numeric column. Zero-weight placeholder rows preserve empty columns."""
    numeric_cols = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    if not numeric_cols:
        raise ValueError("the table has no numeric column")
    numeric_df = df.select(
        *(
            finite(column_named(name).cast("double")).alias(name)
            for name in numeric_cols
        )
    )
    counts = (
        numeric_df.unpivot([], None, "column_name", "value")
        .dropna(subset="value")
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("weight"))
    )
    schema = schema_of(column_name=TEXT, value=DOUBLE, weight=BIGINT)
    return counts.unionByName(
        from_records(
            df.sparkSession, [(name, None, 0) for name in numeric_cols], schema
        )
    )


@dataclass(frozen=True)
class Moments:
    """The count, sum and sum of squares of integer values.

    These are exact, so outlier checks based on the standard deviation never depend on
    floating-point rounding or task completion order.
    """

    count: int
    total: int
    total_of_squares: int

    @classmethod
    def of(cls, histogram: DataFrame, value_col: str, weight_col: str) -> Moments:
        """Compute the moments of ``value_col``, using ``weight_col`` as each value's frequency."""
        weighted_value = col(value_col).cast("decimal(38,0)") * col(weight_col)
        sums = histogram.agg(
            F.sum(weight_col),
            F.sum(weighted_value),
            F.sum(weighted_value * col(value_col)),
        ).first()
        return cls(*(int(total or 0) for total in sums))

    @property
    def mean(self) -> float | None:
        """The mean, or None if there are no values."""
        return self.total / self.count if self.count else None

    @property
    def stddev(self) -> float | None:
        """The sample standard deviation, or None if there are fewer than two values."""
        return math.sqrt(self._variance) if self.count > 1 else None

    def within(self, num_stddevs: float) -> tuple[int, int]:
        """Return the smallest and largest integers within ``num_stddevs`` standard deviations of the mean."""
        if self.count < 2:
            return self.total, self.total
        # |x - mean| <= num_stddevs * stddev, scaled by the count so it can be compared using integers.
        scaled_margin = math.isqrt(
            math.floor((Fraction(str(num_stddevs)) * self.count) ** 2 * self._variance)
        )
        return (
            math.ceil(Fraction(self.total - scaled_margin, self.count)),
            math.floor(Fraction(self.total + scaled_margin, self.count)),
        )

    @property
    def _variance(self) -> Fraction:
        return Fraction(
            self.count * self.total_of_squares - self.total**2,
            self.count * (self.count - 1),
        )
