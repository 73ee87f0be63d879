"""Build the sales marts from the orders file."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from martwright.plans.trade import marts
from martwright.sources.csv_files import read_csv
from martwright.sources.datasets import SCHEMAS
from martwright.sources.warehouse import Warehouse, publish_view

MODELS = ("customer_mart", "product_mart", "customer_segments")


def build_marts(
    spark: SparkSession,
    orders_csv: str,
    output_dir: str,
    as_tables: Collection[str] = (),
) -> DataFrame:
    """Load orders into the ``sales_orders`` table, publish all ``MODELS``, and return the customer segments.

    Models listed in ``as_tables`` are materialized as tables; the rest are session-scoped views.
    """
    unknown_models = sorted(set(as_tables) - set(MODELS))
    if unknown_models:
        raise ValueError(f"no model is named {', '.join(unknown_models)}")
    warehouse = Warehouse(spark, output_dir)

    def publish(name: str, df: DataFrame) -> DataFrame:
        return (
            warehouse.publish_table(name, df)
            if name in as_tables
            else publish_view(name, df)
        )

    orders = warehouse.publish_table(
        "sales_orders", read_csv(spark, orders_csv, SCHEMAS["order_book"])
    )
    publish("product_mart", marts.product_mart(orders))
    customers = publish("customer_mart", marts.customer_mart(orders))
    segments = publish("customer_segments", marts.customer_segments(customers))
    return segments.orderBy(desc("total_sales"), "customer")
