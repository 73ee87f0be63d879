"""Reports on point-of-sale transactions. Refunds are included as negative line items."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    asc_nulls_last,
    col,
    count,
    desc,
    element_at,
    lit,
    to_date,
)

from martwright.functions.dates import month_start
from martwright.functions.money import from_cents, sum_money, to_cents
from martwright.functions.numeric import divide_rounded, finite
from martwright.operators.ordering import (
    top_per_group,
    top_rows,
    with_running_totals,
    with_ntile,
)


def summarize_product_sales(transactions: DataFrame) -> DataFrame:
    """Return units sold and the average line amount per product, sorted by units sold descending."""
    cents = to_cents("total_price")
    product_sales = transactions.groupBy("product").agg(
        F.sum("quantity").alias("total_quantity_sold"),
        from_cents(divide_rounded(F.sum(cents), count(cents))).alias("avg_price"),
    )
    return product_sales.orderBy(desc("total_quantity_sold"), "product")


def top_franchises(
    transactions: DataFrame, franchises: DataFrame, limit: int = 5
) -> DataFrame:
    """Return the top franchises by revenue, excluding any missing from ``franchises``."""
    revenue = transactions.groupBy("franchise_id").agg(
        _sum_sales().alias("total_revenue")
    )
    revenue_with_names = franchises.select(
        "franchise_id", col("name").alias("franchise")
    ).join(revenue, "franchise_id")
    return top_rows(revenue_with_names, [desc("total_revenue"), "franchise_id"], limit)


def compute_monthly_sales(transactions: DataFrame) -> DataFrame:
    """Return total sales per month. Undated transactions fall under a null month, which sorts first."""
    by_month = transactions.groupBy(month_start("date_time").alias("month"))
    return by_month.agg(_sum_sales().alias("total_sales")).orderBy(
        asc_nulls_first("month")
    )


def get_top_products_per_franchise(
    transactions: DataFrame, limit: int = 3
) -> DataFrame:
    """Return each franchise's top products by revenue."""
    product_sales = transactions.groupBy("franchise_id", "product").agg(
        _sum_sales().alias("total_sales"), F.sum("quantity").alias("total_quantity")
    )
    sort_order = [desc("total_sales"), asc_nulls_last("product")]
    return top_per_group(
        product_sales, ["franchise_id"], sort_order, limit
    ).withColumnRenamed("rank", "sales_rank")


def get_best_month_per_franchise(transactions: DataFrame) -> DataFrame:
    """Return the month with the highest sales for each franchise, breaking ties by earliest month."""
    monthly_sales = transactions.groupBy(
        "franchise_id", month_start("date_time").alias("month")
    ).agg(_sum_sales().alias("monthly_sales"), count("*").alias("transaction_count"))
    best_months = top_per_group(
        monthly_sales,
        ["franchise_id"],
        [desc("monthly_sales"), asc_nulls_last("month")],
    )
    return best_months.drop("rank").orderBy(desc("monthly_sales"), "franchise_id")


def with_running_sales(transactions: DataFrame) -> DataFrame:
    """Add a running sales total per franchise, up to and including each line item."""
    lines = transactions.select(
        "franchise_id",
        "transaction_id",
        "date_time",
        finite("total_price").alias("total_price"),
    )
    sort_order = ["date_time", "transaction_id", "total_price"]
    running_totals = with_running_totals(
        lines, ["franchise_id"], sort_order, {"cents": to_cents("total_price")}
    )
    return running_totals.select(
        *lines.columns, from_cents("cents").alias("running_total_sales")
    )


def sales_to_date(transactions: DataFrame) -> DataFrame:
    """Return daily and cumulative sales per franchise. Undated line items are accumulated first."""
    daily_sales = transactions.groupBy(
        "franchise_id", to_date("date_time").alias("day")
    ).agg(F.sum(to_cents("total_price")).alias("cents"))
    running_total = F.sum("cents").over(
        Window.partitionBy("franchise_id").orderBy("day")
    )
    return daily_sales.select(
        "franchise_id",
        "day",
        from_cents("cents").alias("sales"),
        from_cents(running_total).alias("sales_to_date"),
    )


def assign_spend_tiers(
    transactions: DataFrame, tiers: Sequence[str] = ("High", "Medium", "Low")
) -> DataFrame:
    """Split customers into equal-sized tiers by lifetime spend. ``tiers`` is ordered highest to lowest."""
    spend = transactions.groupBy("customer_id").agg(
        _sum_sales().alias("total_lifetime_spend"),
        count("*").alias("transaction_count"),
    )
    sort_order = [desc("total_lifetime_spend"), asc_nulls_last("customer_id")]
    tiered = with_ntile(spend, sort_order, len(tiers), "tile")
    return tiered.select(
        *spend.columns, element_at(lit(list(tiers)), col("tile")).alias("spend_tier")
    )


def _sum_sales() -> Column:
    return sum_money(to_cents("total_price"))
