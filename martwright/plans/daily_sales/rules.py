"""Validation and alerting rules for daily sales files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, format_string, lit, when

from martwright.functions.labels import first_match
from martwright.operators.quality import blanks_to_null, null_cells

SALE_COLUMNS = ["order_id", "product", "quantity", "price", "city"]
PASSED = "passed"

# A daily sales total below this threshold triggers an alert.
LOW_SALES_THRESHOLD = 100_000


def line_total() -> Column:
    """Return a row's sales amount: quantity times price."""
    return col("quantity") * col("price")


def validate_sales_files(
    df: DataFrame, is_sale: Column | bool = True, **extra_aggregates: Column
) -> DataFrame:
    """Check each ``file_date``: it fails on ``null values``, then ``negative prices``, or passes.

    Rows for which ``is_sale`` is false, such as header lines, only show that the file exists.
    Each aggregate in ``also`` adds a column.
    """
    is_sale = lit(is_sale)
    validation_status = first_match(
        {
            "null values": col("null_cells") > 0,
            "negative prices": col("negative_prices") > 0,
        },
        PASSED,
    )
    return (
        blanks_to_null(df)
        .groupBy("file_date")
        .agg(
            count_if(is_sale).alias("row_count"),
            F.sum(when(is_sale, null_cells(SALE_COLUMNS)).otherwise(0)).alias(
                "null_cells"
            ),
            count_if(is_sale & (col("price") < 0)).alias("negative_prices"),
            *(aggregate.alias(name) for name, aggregate in extra_aggregates.items()),
        )
        .withColumn("verdict", validation_status)
    )


def is_below_threshold(
    total_sales: Column, threshold: int = LOW_SALES_THRESHOLD
) -> Column:
    """Return whether a daily total is non-null and below ``threshold``."""
    return coalesce(total_sales < threshold, lit(False))


def build_low_sales_alerts(
    daily_totals: DataFrame, threshold: int = LOW_SALES_THRESHOLD
) -> DataFrame:
    """Return an alert message for each ``file_date`` whose ``total_sales`` is below ``threshold``."""
    message = format_string("ALERT: Sales dropped to %d", "total_sales")
    low_sales_days = daily_totals.filter(
        is_below_threshold(col("total_sales"), threshold)
    )
    return low_sales_days.select("file_date", "total_sales", message.alias("message"))
