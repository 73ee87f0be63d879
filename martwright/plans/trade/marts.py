"""Sales marts, grouped by the customer or product name on each order. All order statuses are included."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from martwright.functions.labels import band_label
from martwright.functions.money import mean_money, sum_money, to_cents
from martwright.operators.quality import key_test_failures


def customer_mart(orders: DataFrame) -> DataFrame:
    """Return total sales, order count and average order value per customer name."""
    return orders.groupBy("customer").agg(
        sum_money(to_cents("amount")).alias("total_sales"),
        count("order_id").alias("total_orders"),
        mean_money(to_cents("amount")).alias("mean_sales"),
    )


def product_mart(orders: DataFrame) -> DataFrame:
    """Return order count and revenue per product name."""
    return orders.groupBy("product").agg(
        count("order_id").alias("total_orders"),
        sum_money(to_cents("amount")).alias("product_revenue"),
    )


def customer_segments(
    customers: DataFrame,
    high_threshold: float = 300_000,
    medium_threshold: float = 150_000,
) -> DataFrame:
    """Add a ``high``, ``medium`` or ``low`` segment to the customer mart. Thresholds are inclusive."""
    segment = band_label(
        col("total_sales"), {"high": high_threshold, "medium": medium_threshold}, "low"
    )
    return customers.withColumn("customer_segment", segment)


def find_key_violations(
    orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Find duplicate and null keys in the order table and its two marts."""
    return key_test_failures(
        {
            "orders": (orders, "order_id"),
            "customer_mart": (customers, "customer"),
            "product_mart": (products, "product"),
        }
    )
