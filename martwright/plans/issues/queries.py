"""Issue reports over the ``data_issues`` table in a data directory. A missing log is treated as empty."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martwright.plans.issues import reports
from martwright.plans.issues.log import ISSUES_SCHEMA
from martwright.sources.datasets import load, table_path
from martwright.sources.filesystem import exists
from martwright.sources.schemas import from_records


def run_alert_summary(
    spark: SparkSession, data_dir: str, run_id: str | None = None
) -> DataFrame:
    """Return error and warning counts and a subject line for each run, or only for ``run_id`` if given."""
    return reports.summarize_run_alerts(_load_issues(spark, data_dir), run_id)


def run_issue_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each run's issues, ranked by severity."""
    return reports.build_issue_report(_load_issues(spark, data_dir))


def recent_issues(spark: SparkSession, data_dir: str, limit: int = 50) -> DataFrame:
    """Return the latest logged issues."""
    return reports.get_recent_issues(_load_issues(spark, data_dir), limit)


def recent_alert_summary(
    spark: SparkSession, data_dir: str, limit: int = 50
) -> DataFrame:
    """Summarize the latest issues. Used as the alert when no run is specified."""
    return reports.alert_summary(recent_issues(spark, data_dir, limit))


def _load_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    if exists(spark, table_path(data_dir, "data_issues")):
        return load(spark, data_dir, "data_issues")
    return from_records(spark, [], ISSUES_SCHEMA)
