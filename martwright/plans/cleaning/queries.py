"""Build the clean tables from a directory of raw tables.

Tables are written to ``output_dir``, or to scratch storage if it is not set.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from martwright.operators.ordering import with_surrogate_key
from martwright.operators.rows import union_with_source_label
from martwright.operators.rules import apply_rule
from martwright.operators.statistics import profile_columns
from martwright.plans.cleaning import events, records
from martwright.plans.issues.log import MANUAL_RUN, IssueLog
from martwright.sources.datasets import load
from martwright.sources.feeds import CUSTOMERS, ORDERS, PRODUCTS
from martwright.sources.schemas import TEXT
from martwright.sources.scratch import working_tables
from martwright.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def clean_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the clean customer table and log how many cities were corrected."""
    customers = records.clean_customers(load(spark, data_dir, "shop_customers"))
    stored_customers = Warehouse.at(spark, output_dir).replace(
        "customers_clean", customers
    )
    logger.info(
        "corrected the city of %d customers",
        records.count_corrected_cities(stored_customers),
    )
    return stored_customers


def clean_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the clean order table."""
    orders = records.clean_orders(load(spark, data_dir, "shop_orders"))
    return Warehouse.at(spark, output_dir).replace("orders_clean", orders)


def clean_clickstream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the clean event table. Event IDs are not unique, so ``event_key`` is added as a surrogate key."""
    with working_tables(spark) as store:
        keyed_df = with_surrogate_key(
            events.clean_events(load(spark, data_dir, "clickstream")),
            "event_key",
            store=store,
        )
        return Warehouse.at(spark, output_dir).replace("clickstream_clean", keyed_df)


def quarantine_clickstream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the quarantine table with web events that lack a valid timestamp or a page URL."""
    rejected_events = events.get_quarantined_events(
        load(spark, data_dir, "clickstream")
    )
    return Warehouse.at(spark, output_dir).replace(
        "clickstream_rejected", rejected_events
    )


def cleaning_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str = MANUAL_RUN,
) -> DataFrame:
    """Return the findings from cleaning web events and log them as the run's ``transform`` issues."""
    findings = events.audit_events(
        events.classify_events(load(spark, data_dir, "clickstream"))
    )
    logged_issues = IssueLog(Warehouse.at(spark, output_dir)).record(
        run_id, "transform", findings
    )
    return logged_issues.select(
        col("check_name").alias("finding"), "severity", "row_count", "issue"
    )


def profile_clickstream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-null values in each raw event column, before and after casting."""
    return profile_columns(
        load(spark, data_dir, "clickstream"), events.typed_event_columns()
    )


def profile_shop_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-null values in each customer, product and order column, before and after casting."""
    feeds = (CUSTOMERS, PRODUCTS, ORDERS)
    profiles = {
        feed.name: records.profile_records(load(spark, data_dir, feed.dataset))
        for feed in feeds
    }
    return union_with_source_label(profiles, "table_name")


def event_time_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw event timestamps per format and check whether slash-separated dates are day-first."""
    return events.profile_timestamp_formats(load(spark, data_dir, "clickstream"))


def city_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw city values that are corrected during cleaning."""
    return records.list_city_corrections(load(spark, data_dir, "shop_customers"))


def fill_customer_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize customer names and impute missing cities and loyalty points."""
    return records.impute_customer_fields(load(spark, data_dir, "shop_customers"))


def event_types_by_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw event type with its normalized value, using a Python rule that also strips tabs."""
    replacements = {"_": "", "-": "", " ": ""} | events.EVENT_TYPE_FIXES

    def normalize_event_type(event_type: str) -> str:
        label = event_type.lower().strip()
        for old, new in replacements.items():
            label = label.replace(old, new)
        return label

    raw = load(spark, data_dir, "clickstream").select("event_id", "event_type")
    return apply_rule(raw, "event_type", normalize_event_type, TEXT, "result")
