"""Data quality checks for each incoming file. Findings are reported but never fail a load or drop rows."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, when

from martwright.functions.parsing import parse_date
from martwright.operators import quality
from martwright.operators.rows import union_with_source_label, explode_matching_labels
from martwright.operators.skew import join_lookup
from martwright.sources.feeds import CLICKSTREAM, ORDERS, Feed

# Maps each type of key violation to the orders column it applies to.
_KEY_COLUMNS = {
    "unknown customer": "customer_id",
    "unknown product": "product_id",
    "repeated id": "order_id",
}


def validate_feeds(feed_dfs: Mapping[Feed, DataFrame], run_date: date) -> DataFrame:
    """Return the findings for all feeds, with the file name as ``target``. Each feed is scanned once."""
    value_checks = {
        ORDERS: [
            quality.nonpositive("quantity"),
            quality.unparseable_dates("order_date"),
            quality.future_dates("order_date", run_date),
        ],
        CLICKSTREAM: [quality.mixed_formats("event_timestamp")],
    }

    def validate_feed(feed: Feed, df: DataFrame) -> DataFrame:
        checks = [quality.duplicate_keys(feed.key), *value_checks.get(feed, [])]
        header_findings = quality.check_required_columns(df, feed.required_columns)
        return header_findings.unionByName(
            quality.run_checks(quality.blanks_to_null(df), checks)
        )

    return union_with_source_label(
        {feed.file_name: validate_feed(feed, df) for feed, df in feed_dfs.items()},
        "target",
    )


def validate_headers(feed_dfs: Mapping[Feed, DataFrame]) -> DataFrame:
    """Report the missing required columns, row count and distinct key count for each file."""

    def validate_header(feed: Feed, df: DataFrame) -> DataFrame:
        missing = quality.missing_columns(df, feed.required_columns)
        key = lit(None) if feed.key in missing else col(feed.key)
        return df.agg(
            lit(quality.ERROR if missing else None).cast("string").alias("severity"),
            lit(",".join(missing) or None).cast("string").alias("missing_columns"),
            count("*").alias("rows_read"),
            count_distinct(key).alias("distinct_keys"),
        )

    return union_with_source_label(
        {feed.file_name: validate_header(feed, df) for feed, df in feed_dfs.items()},
        "target",
    )


def find_order_key_violations(
    orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the foreign and primary key violations in orders as ``problem``, ``key`` and ``row_count``."""
    violations = {
        "unknown customer": quality.find_orphan_keys(orders, customers, "customer_id"),
        "unknown product": quality.find_orphan_keys(orders, products, "product_id"),
        "repeated id": quality.find_duplicate_keys(orders, "order_id"),
    }
    return union_with_source_label(
        {
            problem: keys.toDF("key", "row_count")
            for problem, keys in violations.items()
        },
        "problem",
    )


def summarize_foreign_key_violations(key_violations: DataFrame) -> DataFrame:
    """Return one finding per violated foreign key, with the number of affected orders."""

    def build_check(problem: str) -> quality.Check:
        order_count = F.sum(when(col("problem") == problem, col("row_count")))
        return quality.Check(
            problem, quality.ERROR, "problem", order_count, f"orders name an {problem}"
        )

    findings = quality.run_checks(
        key_violations,
        [build_check("unknown customer"), build_check("unknown product")],
    )
    return findings.withColumn("target", lit(ORDERS.file_name))


def invalid_orders(
    orders: DataFrame, key_violations: DataFrame, run_date: date
) -> DataFrame:
    """Return one row per raw order and failed check, with the failure reason in ``problem``.

    Orders are joined to the key violations rather than to the full customer and product tables. Once
    the violations are materialized, Spark knows their size and can broadcast a small set to avoid a shuffle.
    """
    columns = ["order_id", "customer_id", "product_id", "order_date", "quantity"]
    flagged = orders.select(*columns)
    for problem, column in _KEY_COLUMNS.items():
        keys = key_violations.filter(col("problem") == problem).select(
            col("key").alias(column)
        )
        flagged = join_lookup(flagged, keys.withColumn(problem, lit(True)), [column])

    order_date = parse_date(col("order_date"))
    problem_conditions = {
        "nonpositive quantity": col("quantity") <= 0,
        "unparseable date": order_date.isNull(),
        "future date": order_date > run_date,
        **{problem: col(problem) for problem in _KEY_COLUMNS},
    }
    return explode_matching_labels(flagged, problem_conditions, "problem").select(
        *columns, "problem"
    )
