"""Reports over the ``franchise_transactions`` table in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martwright.plans.franchise import baskets, reports
from martwright.sources.datasets import load


def product_quantities_and_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units sold and the average line amount per product."""
    return reports.summarize_product_sales(_load_transactions(spark, data_dir))


def top_franchises(spark: SparkSession, data_dir: str, limit: int = 5) -> DataFrame:
    """Return the franchises with the highest revenue."""
    return reports.top_franchises(
        _load_transactions(spark, data_dir), load(spark, data_dir, "franchises"), limit
    )


def monthly_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total franchise sales per month."""
    return reports.compute_monthly_sales(_load_transactions(spark, data_dir))


def top_products_per_franchise(
    spark: SparkSession, data_dir: str, limit: int = 3
) -> DataFrame:
    """Return each franchise's top products by revenue."""
    return reports.get_top_products_per_franchise(
        _load_transactions(spark, data_dir), limit
    )


def best_month_per_franchise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month with the highest sales for each franchise."""
    return reports.get_best_month_per_franchise(_load_transactions(spark, data_dir))


def franchise_running_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each franchise's running sales total by line item."""
    return reports.with_running_sales(_load_transactions(spark, data_dir))


def franchise_sales_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each franchise's running sales total by day."""
    return reports.sales_to_date(_load_transactions(spark, data_dir))


def spend_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split customers into three equal-sized tiers by lifetime spend."""
    return reports.assign_spend_tiers(_load_transactions(spark, data_dir))


def basket_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the line item prices in each basket."""
    return baskets.summarize_baskets(_load_transactions(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-occurrence counts and lift for product pairs bought in the same basket."""
    return baskets.count_product_pairs(_load_transactions(spark, data_dir))


def _load_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "franchise_transactions")
