"""Reports comparing product reviews with paid orders. Each table is reduced to one row per key before joining."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from martwright.operators.rows import deduplicate_by_key
from martwright.operators.statistics import correlation, overall
from martwright.plans.shop.revenue import has_status


def find_buyers_without_reviews(
    customers: DataFrame, orders: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Return known customers who have paid orders but no reviews, along with their paid order counts."""
    buyers = (
        orders.filter(has_status("paid"))
        .groupBy("customer_id")
        .agg(count("*").alias("paid_orders"))
    )
    non_reviewers = buyers.join(
        reviews.select("customer_id").distinct(), "customer_id", "left_anti"
    )
    return deduplicate_by_key(customers, "customer_id", "customer_name").join(
        non_reviewers, "customer_id"
    )


def compare_ratings_to_sales(
    products: DataFrame, orders: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Return each catalog product's average rating and paid units, and their correlation across rated products.

    Ratings outside the range 1 to 5 are ignored.
    """
    rating_stats = reviews.filter(col("rating").between(1, 5)).groupBy("product_id")
    rating_stats = rating_stats.agg(
        count("*").alias("ratings"), avg("rating").alias("avg_rating")
    )
    units_sold = (
        orders.filter(has_status("paid"))
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("units_sold"))
    )
    metrics = (
        deduplicate_by_key(products, "product_id", "product_name")
        .join(rating_stats, "product_id", "left")
        .join(units_sold, "product_id", "left")
        .fillna(0, ["ratings", "units_sold"])
    )
    return metrics.withColumn(
        "correlation",
        overall(metrics, correlation(col("avg_rating"), col("units_sold"))),
    )
