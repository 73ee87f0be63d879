"""DuckDB SQL equivalents of the issue reports."""

_SUMMARY = """
count(*) FILTER (severity = 'ERROR') AS errors,
count(*) FILTER (severity = 'WARNING') AS warnings,
CASE WHEN errors > 0 THEN 'ERROR' WHEN warnings > 0 THEN 'WARNING' ELSE 'INFO' END AS worst_severity,
CASE WHEN errors + warnings = 0 THEN 'clean run'
     ELSE errors || ' error(s), ' || warnings || ' warning(s)' END AS subject
"""

RUN_ALERTS = f"SELECT run_id, {_SUMMARY} FROM data_issues GROUP BY run_id"

ISSUE_REPORT = """
SELECT run_id,
       row_number() OVER (
           PARTITION BY run_id
           ORDER BY severity <> 'ERROR', severity <> 'WARNING', stage, target, issue, row_count, severity
       ) AS position,
       severity, stage, target, issue, row_count
FROM data_issues
"""

RECENT_ISSUES = """
SELECT CAST(row_number() OVER latest_first AS INTEGER) AS position, *
FROM data_issues
WINDOW latest_first AS (ORDER BY detected_at DESC, run_id, stage, severity, target, issue, row_count)
ORDER BY position LIMIT 50
"""

RECENT_ALERT = f"SELECT {_SUMMARY} FROM ({RECENT_ISSUES})"
