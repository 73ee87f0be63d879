"""Traffic reports over the ``clickstream`` table in a data directory."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from martwright.operators.rows import drop_null_rows
from martwright.operators.skew import HotKeys
from martwright.plans.cleaning.events import (
    classify_events,
    clean_events,
    normalize_events,
)
from martwright.plans.traffic import reports
from martwright.plans.traffic.reports import SESSION_GAP
from martwright.sources.datasets import load
from martwright.sources.warehouse import Warehouse


def top_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank pages by view count."""
    return reports.top_pages(_load_clean_events(spark, data_dir))


def device_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down traffic by device type."""
    return reports.device_split(_load_clean_events(spark, data_dir))


def event_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down traffic by event type."""
    return reports.event_mix(_load_clean_events(spark, data_dir))


def dashboard_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data for the dashboard's page, device and event type bar charts."""
    return reports.build_dashboard_charts(_load_clean_events(spark, data_dir))


def daily_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each page's views per day and device."""
    return reports.daily_page_views(_load_clean_events(spark, data_dir))


def session_kpis(
    spark: SparkSession, data_dir: str, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Compute the session count, bounce rate and mean events per session."""
    return reports.session_kpis(_load_clean_events(spark, data_dir), gap)


def customer_sessions(
    spark: SparkSession, data_dir: str, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Return each session with its start time, end time and event count."""
    return reports.customer_sessions(_load_clean_events(spark, data_dir), gap)


def sessionize_events(
    spark: SparkSession, data_dir: str, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Assign a session number to each clean event that has a customer ID."""
    raw_events = load(spark, data_dir, "clickstream")
    # Detect hot keys on all events, not just the clean ones, to avoid parsing timestamps.
    hot_keys = HotKeys.find(
        drop_null_rows(normalize_events(raw_events), "customer_id"), ["customer_id"]
    )
    return reports.assign_session_numbers(clean_events(raw_events), gap, hot_keys)


def page_flow(
    spark: SparkSession, data_dir: str, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Count page transitions within sessions, including entries and exits."""
    return reports.count_page_transitions(_load_clean_events(spark, data_dir), gap)


def purchase_funnel(
    spark: SparkSession, data_dir: str, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Count sessions per month at each funnel stage: page view, add to cart and purchase."""
    return reports.compute_purchase_funnel(_load_clean_events(spark, data_dir), gap)


def gold_dashboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the dashboard KPI table in ``output_dir``, or in scratch space by default."""
    kpis = reports.dashboard(
        reports.compute_traffic_totals(
            classify_events(load(spark, data_dir, "clickstream"))
        )
    )
    return Warehouse.at(spark, output_dir).replace("dashboard", kpis)


def approx_daily_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of active customers per day, per month and overall."""
    return reports.estimate_active_customers(_load_clean_events(spark, data_dir))


def events_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by raw event count."""
    return reports.count_events_per_customer(load(spark, data_dir, "clickstream"))


def raw_traffic_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute traffic shares by page and by device before any events are quarantined."""
    return reports.compute_raw_traffic_shares(load(spark, data_dir, "clickstream"))


def _load_clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_events(load(spark, data_dir, "clickstream"))
