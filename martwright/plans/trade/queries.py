"""Report queries over the ``order_book`` table in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from martwright.plans.trade import accounts, marts, reports
from martwright.sources.datasets import load
from martwright.sources.warehouse import publish_view


def product_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ``product_mart`` view and return it sorted by descending revenue."""
    mart = publish_view("product_mart", marts.product_mart(_orders(spark, data_dir)))
    return mart.orderBy(desc("product_revenue"), "product")


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ``customer_mart`` view and segment its customers by total sales."""
    mart = publish_view("customer_mart", marts.customer_mart(_orders(spark, data_dir)))
    return marts.customer_segments(mart).orderBy(desc("total_sales"), "customer")


def mart_key_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate and null keys in the orders and their marts."""
    orders = _orders(spark, data_dir)
    return marts.find_key_violations(
        orders, marts.customer_mart(orders), marts.product_mart(orders)
    )


def order_book_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five, the last five and the three largest orders."""
    return reports.preview_orders(_orders(spark, data_dir))


def large_orders(spark: SparkSession, data_dir: str, above: float = 1000) -> DataFrame:
    """Return orders above the given amount, with their tax-inclusive amounts."""
    return reports.large_orders(_orders(spark, data_dir), above)


def customer_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total and average order amount per customer ID."""
    return reports.compute_customer_order_totals(_orders(spark, data_dir))


def delivered_orders_summary(
    spark: SparkSession, data_dir: str, status: str = "delivered"
) -> DataFrame:
    """Return the total amount and product IDs per customer for orders with the given status."""
    return reports.summarize_orders_with_status(_orders(spark, data_dir), status)


def discounted_sales_summary(
    spark: SparkSession, data_dir: str, threshold: float = 200, rate: float = 0.1
) -> DataFrame:
    """Summarize positive order amounts after discounting those above ``threshold``."""
    return reports.summarize_discounted_sales(_orders(spark, data_dir), threshold, rate)


def top_customer_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top customer by total order amount for each product."""
    return reports.get_top_customer_per_product(_orders(spark, data_dir))


def orders_until_limit(
    spark: SparkSession, data_dir: str, limit: float = 10_000
) -> DataFrame:
    """Return each customer's non-negative orders, stopping before the first whose amount exceeds ``limit``."""
    return accounts.take_orders_until_limit(_orders(spark, data_dir), limit)


def running_balance(
    spark: SparkSession, data_dir: str, opening: float = 500
) -> DataFrame:
    """Compute each customer's running balance up to and including the first overdraft."""
    return accounts.compute_running_balance(_orders(spark, data_dir), opening)


def customer_nested_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's flattened record with a summary of spend by order status."""
    records = accounts.build_customer_records(
        load(spark, data_dir, "shop_customers"), _orders(spark, data_dir)
    )
    return accounts.flatten_customer_records(records)


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "order_book")
