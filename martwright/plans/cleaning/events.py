"""Normalize web events and split them into clean and quarantined records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, isnull, lit, lower

from martwright.functions.labels import first_match
from martwright.functions.parsing import parse_id, parse_timestamp, detect_time_format
from martwright.functions.text import normalize_label
from martwright.operators.quality import INFO, WARNING, Check, run_checks
from martwright.operators.rows import drop_null_rows

# Known misspellings from the shop's trackers, mapped to their canonical event types.
EVENT_TYPE_FIXES = {"serach": "search", "clik": "click"}

UNKNOWN_DEVICE = "unknown"
REASON_INVALID_TIMESTAMP = "unparseable event_timestamp"
REASON_MISSING_PAGE_URL = "missing page_url"


def typed_event_columns() -> dict[str, Column]:
    """Return the parsing expressions for the ID and timestamp columns."""
    return {
        "event_id": parse_id(col("event_id")),
        "customer_id": parse_id(col("customer_id")),
        "event_timestamp": parse_timestamp(col("event_timestamp")),
    }


def normalize_events(raw: DataFrame) -> DataFrame:
    """Parse IDs and timestamps and standardize event and device types, keeping all rows."""
    label_exprs = {
        "event_type": normalize_label(col("event_type"), EVENT_TYPE_FIXES),
        "device_type": coalesce(lower("device_type"), lit(UNKNOWN_DEVICE)),
    }
    return raw.withColumns(typed_event_columns() | label_exprs)


def classify_events(raw: DataFrame) -> DataFrame:
    """Normalize events and add the first matching ``reject_reason``, or null for a clean event."""
    reason = first_match(
        {
            REASON_INVALID_TIMESTAMP: isnull("event_timestamp"),
            REASON_MISSING_PAGE_URL: isnull("page_url"),
        }
    )
    return normalize_events(raw).withColumn("reject_reason", reason)


def clean_events(raw: DataFrame) -> DataFrame:
    """Return normalized events with a valid timestamp and a page URL, keeping duplicate and anonymous events."""
    events_with_url = normalize_events(raw).filter(col("page_url").isNotNull())
    return drop_null_rows(events_with_url, "event_timestamp")


def get_quarantined_events(raw: DataFrame) -> DataFrame:
    """Return rejected events with their ``reject_reason`` for auditing."""
    return classify_events(raw).filter(col("reject_reason").isNotNull())


def audit_events(classified_events: DataFrame) -> DataFrame:
    """Return data quality findings for quarantined rows, unknown devices and anonymous events."""
    reason = col("reject_reason")

    def build_quarantine_check(name: str) -> Check:
        return Check(
            name,
            WARNING,
            "reject_reason",
            count_if(reason == name),
            f"events set aside: {name}",
        )

    def build_clean_event_check(
        name: str, column: str, condition: Column, message: str
    ) -> Check:
        return Check(name, INFO, column, count_if(reason.isNull() & condition), message)

    is_unknown_device = col("device_type") == UNKNOWN_DEVICE
    checks = [
        build_quarantine_check(REASON_INVALID_TIMESTAMP),
        build_quarantine_check(REASON_MISSING_PAGE_URL),
        build_clean_event_check(
            "unknown device",
            "device_type",
            is_unknown_device,
            "clean events name no device",
        ),
        build_clean_event_check(
            "anonymous",
            "customer_id",
            isnull("customer_id"),
            "clean events name no customer",
        ),
    ]
    return run_checks(classified_events, checks).withColumn(
        "target", lit("clickstream")
    )


def profile_timestamp_formats(raw: DataFrame) -> DataFrame:
    """Count raw timestamps per format (``layout``, null if unrecognized) and check the day-first assumption.

    ``day_first_only`` and ``month_first_only`` count slash-separated dates that are valid in only one
    of the two orders. A high ``month_first_only`` count means a producer is sending month-first dates.
    """
    raw_timestamp = col("event_timestamp")
    parse_results = raw.select(
        detect_time_format(raw_timestamp).alias("layout"),
        parse_timestamp(raw_timestamp).isNotNull().alias("is_readable"),
        parse_timestamp(raw_timestamp, ["MM/dd/yyyy HH:mm"])
        .isNotNull()
        .alias("fits_month_first"),
    )
    fits_day_first = col("is_readable") & col("layout").contains("/")
    fits_month_first = col("fits_month_first")
    return parse_results.groupBy("layout").agg(
        count("*").alias("events"),
        count_if("is_readable").alias("readable"),
        count_if(fits_day_first & ~fits_month_first).alias("day_first_only"),
        count_if(fits_month_first & ~fits_day_first).alias("month_first_only"),
    )
