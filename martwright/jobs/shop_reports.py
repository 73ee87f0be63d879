"""Build the nine sales reports from the clean tables written by the shop load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martwright.jobs.parallel import replace_tables
from martwright.plans.shop import customers, products, trends
from martwright.sources.warehouse import Warehouse


def save_shop_reports(
    spark: SparkSession, load_dir: str, report_dir: str | None = None
) -> dict[str, DataFrame]:
    """Overwrite the report tables in ``report_dir`` (default: ``load_dir``), and return the stored tables by name."""
    source_warehouse = Warehouse(spark, load_dir)
    orders_df, customers_df, products_df = map(
        source_warehouse.read, ("orders_clean", "customers_clean", "products_clean")
    )
    return replace_tables(
        Warehouse(spark, report_dir or load_dir),
        {
            "top_customers": lambda: customers.top_customers(orders_df, customers_df),
            "customer_revenue_ranking": lambda: customers.rank_customers_by_revenue(
                orders_df, customers_df
            ),
            "consecutive_month_buyers": lambda: customers.consecutive_month_buyers(
                orders_df, customers_df
            ),
            "never_ordered_products": lambda: products.find_never_ordered_products(
                products_df, orders_df
            ),
            "category_share": lambda: products.category_share(orders_df, products_df),
            "best_product_per_category": lambda: products.best_product_per_category(
                orders_df, products_df
            ),
            "monthly_growth": lambda: trends.monthly_growth(orders_df),
            "monthly_running_sales": lambda: trends.monthly_running_sales(orders_df),
            "rolling_daily_sales": lambda: trends.rolling_daily_sales(orders_df),
        },
    )
