"""Validation queries over the raw shop tables in a data directory.

Findings are logged to ``output_dir``, or to scratch space if it is not set.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from martwright.plans.issues.log import MANUAL_RUN, IssueLog
from martwright.plans.validation import checks
from martwright.sources.datasets import load
from martwright.sources.feeds import FEEDS
from martwright.sources.scratch import materialize
from martwright.sources.warehouse import Warehouse

# Last day of the six months covered by the raw tables. Later orders count as future-dated.
DEFAULT_RUN_DATE = date(2026, 6, 30)


def validate_incoming_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str = MANUAL_RUN,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Find and log duplicate keys, invalid quantities, invalid or future dates and mixed timestamp formats."""
    findings = checks.validate_feeds(
        {feed: load(spark, data_dir, feed.dataset) for feed in FEEDS}, run_date
    )
    return IssueLog(Warehouse.at(spark, output_dir)).record(
        run_id, "validate", findings
    )


def invalid_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str = MANUAL_RUN,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Return the orders that fail a key or value check, and log the foreign key violations."""
    orders = load(spark, data_dir, "shop_orders")
    customers = load(spark, data_dir, "shop_customers")
    products = load(spark, data_dir, "shop_products")
    key_violations = materialize(
        checks.find_order_key_violations(orders, customers, products)
    )
    issue_log = IssueLog(Warehouse.at(spark, output_dir))
    issue_log.record(
        run_id, "check_keys", checks.summarize_foreign_key_violations(key_violations)
    )
    return checks.invalid_orders(orders, key_violations, run_date)
