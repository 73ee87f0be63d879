"""Reports and alert summaries over logged issues. Sending the alerts is left to the caller."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, desc, format_string, lit, when

from martwright.functions.labels import first_match
from martwright.operators.ordering import top_rows, with_running_totals
from martwright.operators.quality import ERROR, INFO, WARNING


def build_issue_report(issues: DataFrame) -> DataFrame:
    """Number each run's issues by severity (errors, warnings, others), then by stage."""
    severity_rank = (
        when(col("severity") == ERROR, 0)
        .when(col("severity") == WARNING, 1)
        .otherwise(2)
    )
    detail_columns = ["stage", "target", "issue", "row_count"]
    numbered = with_running_totals(
        issues.drop("detected_at"),
        ["run_id"],
        [severity_rank, *detail_columns, "severity"],
        {"position": lit(1)},
    )
    return numbered.select("run_id", "position", "severity", *detail_columns)


def get_recent_issues(issues: DataFrame, limit: int = 50) -> DataFrame:
    """Return the latest issues across all runs."""
    sort_order = [
        desc("detected_at"),
        "run_id",
        "stage",
        "severity",
        "target",
        "issue",
        "row_count",
    ]
    return top_rows(issues, sort_order, limit)


def alert_summary(issues: DataFrame, *keys: str) -> DataFrame:
    """Count errors and warnings and build a subject line, grouped by ``keys`` or globally if none are given."""
    errors = col("errors")
    warnings = col("warnings")
    counts_text = format_string("%d error(s), %d warning(s)", errors, warnings)
    return (
        issues.groupBy(*keys)
        .agg(
            count_if(col("severity") == ERROR).alias("errors"),
            count_if(col("severity") == WARNING).alias("warnings"),
        )
        .withColumn(
            "worst_severity",
            first_match({ERROR: errors > 0, WARNING: warnings > 0}, INFO),
        )
        .withColumn(
            "subject", when(errors + warnings > 0, counts_text).otherwise("clean run")
        )
    )


def summarize_run_alerts(issues: DataFrame, run_id: str | None = None) -> DataFrame:
    """Summarize each run, or only ``run_id`` if given. A ``run_id`` with no issues is reported as a clean run."""
    if run_id is None:
        return alert_summary(issues, "run_id")
    summary = alert_summary(issues.filter(col("run_id") == run_id))
    return summary.select(lit(run_id).alias("run_id"), "*")
