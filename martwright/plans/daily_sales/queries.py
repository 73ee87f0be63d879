"""Data quality checks for the ``daily_sales`` table in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martwright.plans.daily_sales.rules import validate_sales_files
from martwright.sources.datasets import load


def daily_sales_gates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result for each daily file, including the reason for any failure.

    To fail on an invalid file instead, use ``require_no_nulls`` and ``require_non_negative`` from
    ``martwright.operators.quality``.
    """
    return validate_sales_files(load(spark, data_dir, "daily_sales"))
