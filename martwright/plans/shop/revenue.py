"""Shared filters and revenue calculations for cleaned orders.

Reports aggregate orders before joining to avoid skew: a customer or product with a large share of
the orders enters the join as a single row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lower

from martwright.functions.money import to_cents
from martwright.operators.rows import drop_null_rows


def has_status(status: str) -> Column:
    """Check whether the lowercased payment status equals ``status``. Whitespace is not trimmed."""
    return lower("payment_status") == status


def paid_orders(orders: DataFrame) -> DataFrame:
    """Return the paid orders with their revenue in a ``cents`` column."""
    return orders.filter(has_status("paid")).withColumn(
        "cents", col("quantity") * to_cents("unit_price")
    )


def filter_dated_paid_orders(orders: DataFrame) -> DataFrame:
    """Return the paid orders with a non-null ``order_date``."""
    return drop_null_rows(paid_orders(orders), "order_date")


def sum_revenue_by(sales: DataFrame, key: Column | str) -> DataFrame:
    """Sum paid revenue (``cents``) by ``key``."""
    return sales.groupBy(key).agg(F.sum("cents").alias("cents"))
