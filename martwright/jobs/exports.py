"""File export jobs. Each overwrites its previous export and reads the new files back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, length, lit, zeroifnull

from martwright.jobs.parallel import run_in_parallel
from martwright.operators.quality import blanks_to_null
from martwright.operators.rows import union_with_source_label
from martwright.plans.trade.reports import (
    compute_city_category_sales,
    join_orders_to_customers,
)
from martwright.sources.csv_files import read_csv, write_csv
from martwright.sources.datasets import SCHEMAS
from martwright.sources.filesystem import data_size
from martwright.sources.json_files import read_json, write_json_lines
from martwright.sources.parquet_files import write_parquet
from martwright.sources.scratch import materialize


def export_city_category_report(
    spark: SparkSession,
    orders_csv: str,
    customers_csv: str,
    products_json: str,
    output_dir: str,
) -> DataFrame:
    """Write ``city_category_report.csv``: taxed sales per city and category, largest first."""
    report = compute_city_category_sales(
        read_csv(spark, orders_csv, SCHEMAS["order_book"]),
        read_csv(spark, customers_csv, SCHEMAS["shop_customers"]),
        blanks_to_null(read_json(spark, products_json, SCHEMAS["shop_products"])),
    )
    sort_order = [desc("total_sales"), "city", "category"]
    return write_csv(
        report.orderBy(*sort_order), f"{output_dir}/city_category_report.csv"
    ).orderBy(*sort_order)


def export_sales_report(
    orders: DataFrame, customers: DataFrame, output_dir: str
) -> DataFrame:
    """Join orders to customers, write ``sales_report.csv`` and ``.json``, and union both with a ``format`` label."""
    report = materialize(join_orders_to_customers(orders, customers))
    writers = {"csv": write_csv, "json": write_json_lines}

    def export(file_format: str) -> DataFrame:
        return writers[file_format](report, f"{output_dir}/sales_report.{file_format}")

    return union_with_source_label(
        run_in_parallel(report.sparkSession, writers, export), "format"
    )


def export_event_formats(events: DataFrame, output_dir: str) -> DataFrame:
    """Write clean events as ``events.parquet`` and ``events.csv``; return control totals and size per format."""
    parquet_df = write_parquet(events, f"{output_dir}/events.parquet")
    exports = {
        "csv": write_csv(parquet_df, f"{output_dir}/events.csv"),
        "parquet": parquet_df,
    }

    def compute_control_totals(file_format: str, df: DataFrame) -> DataFrame:
        size_bytes = data_size(
            events.sparkSession, f"{output_dir}/events.{file_format}"
        )
        return df.agg(
            count("*").alias("row_count"),
            count("customer_id").alias("identified_events"),
            zeroifnull(F.sum(length("page_url"))).alias("page_chars"),
            F.min("event_timestamp").alias("first_event"),
            F.max("event_timestamp").alias("last_event"),
            lit(size_bytes).cast("bigint").alias("size_bytes"),
        )

    return union_with_source_label(
        {name: compute_control_totals(name, df) for name, df in exports.items()},
        "format",
    )
