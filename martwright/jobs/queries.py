"""Export the raw tables in a directory. Files are written to ``output_dir``, or to a scratch directory by default."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martwright.jobs.exports import export_event_formats, export_sales_report
from martwright.plans.cleaning.events import clean_events
from martwright.sources.datasets import load
from martwright.sources.scratch import create_scratch_dir


def sales_report_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export trade orders joined to their customers as CSV and JSON."""
    orders = load(spark, data_dir, "order_book")
    customers = load(spark, data_dir, "shop_customers")
    return export_sales_report(
        orders, customers, output_dir or create_scratch_dir(spark)
    )


def clickstream_export_formats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export cleaned clickstream events as CSV and Parquet, and compare the two outputs."""
    events = clean_events(load(spark, data_dir, "clickstream"))
    return export_event_formats(events, output_dir or create_scratch_dir(spark))
