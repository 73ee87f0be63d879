"""Shop reports over the raw tables in a data directory."""

from __future__ import annotations

import operator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from martwright.functions.parsing import parse_date
from martwright.operators.rules import reduce_by_key
from martwright.plans.cleaning.events import clean_events
from martwright.plans.cleaning.records import clean_orders
from martwright.plans.shop import customers, invoices, products, reviews, trends
from martwright.sources.datasets import load


def top_customers(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return the customers with the highest paid revenue."""
    return customers.top_customers(
        _orders(spark, data_dir), load(spark, data_dir, "shop_customers"), limit
    )


def customer_revenue_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all paying customers by revenue."""
    return customers.rank_customers_by_revenue(
        _orders(spark, data_dir), load(spark, data_dir, "shop_customers")
    )


def consecutive_month_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the customers who bought in consecutive months."""
    shop_customers = load(spark, data_dir, "shop_customers")
    return customers.consecutive_month_buyers(_orders(spark, data_dir), shop_customers)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly retention for each cohort of first-time buyers."""
    return customers.compute_cohort_retention(
        _orders(spark, data_dir), load(spark, data_dir, "shop_customers")
    )


def customers_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per city."""
    return customers.count_customers_per_city(load(spark, data_dir, "shop_customers"))


def customer_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine each customer's web sessions and paid orders."""
    shop_customers = load(spark, data_dir, "shop_customers")
    events = clean_events(load(spark, data_dir, "clickstream"))
    return customers.build_activity_profile(
        shop_customers, _orders(spark, data_dir), events
    )


def never_ordered_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the products that were never ordered."""
    return products.find_never_ordered_products(
        load(spark, data_dir, "shop_products"), _orders(spark, data_dir)
    )


def category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's share of paid revenue."""
    return products.category_share(
        _orders(spark, data_dir), load(spark, data_dir, "shop_products")
    )


def best_product_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's top product by paid revenue."""
    shop_products = load(spark, data_dir, "shop_products")
    return products.best_product_per_category(_orders(spark, data_dir), shop_products)


def category_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gross margin per category."""
    return products.compute_category_margins(
        _orders(spark, data_dir), load(spark, data_dir, "shop_products")
    )


def product_refund_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by refund rate."""
    return products.compute_refund_rates(
        _orders(spark, data_dir), load(spark, data_dir, "shop_products")
    )


def high_refund_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the suppliers with an above-average refund rate."""
    return products.find_high_refund_suppliers(
        _orders(spark, data_dir), load(spark, data_dir, "shop_products")
    )


def buyers_without_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the customers with paid orders but no reviews."""
    tables = (
        load(spark, data_dir, name)
        for name in ("shop_customers", "shop_orders", "product_reviews")
    )
    return reviews.find_buyers_without_reviews(*tables)


def ratings_vs_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's average rating with its units sold."""
    tables = (
        load(spark, data_dir, name)
        for name in ("shop_products", "shop_orders", "product_reviews")
    )
    return reviews.compare_ratings_to_sales(*tables)


def product_quantities_by_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total and maximum order quantity per product using Python reducers."""
    reducers = {"total_quantity": operator.add, "largest_quantity": max}
    return reduce_by_key(
        load(spark, data_dir, "shop_orders"), ["product_id"], "quantity", reducers
    )


def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month-over-month growth in paid revenue."""
    return trends.monthly_growth(_orders(spark, data_dir))


def monthly_running_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly paid sales with a running total."""
    return trends.monthly_running_sales(_orders(spark, data_dir))


def rolling_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily paid sales with a rolling seven-day average and total."""
    return trends.rolling_daily_sales(_orders(spark, data_dir))


def all_channel_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly sales across channels: the shop, trade orders, the daily feed and franchises."""
    return trends.compute_monthly_sales_by_channel(
        _orders(spark, data_dir),
        load(spark, data_dir, "order_book").withColumn(
            "order_date", parse_date(col("order_date"))
        ),
        load(spark, data_dir, "daily_sales"),
        load(spark, data_dir, "franchise_transactions"),
    )


def order_invoices(
    spark: SparkSession,
    data_dir: str,
    tax_rate: float = 0.05,
    discount_rate: float = 0.125,
) -> DataFrame:
    """Compute invoice amounts for each order line."""
    return invoices.build_invoice_lines(
        load(spark, data_dir, "shop_orders"), tax_rate, discount_rate
    )


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_orders(load(spark, data_dir, "shop_orders"))
