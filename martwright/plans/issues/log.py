"""Persistent log of data quality issues, tracking the latest findings for each run and stage."""

from __future__ import annotations

import hashlib
import time
import uuid
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from martwright.operators.skew import join_lookup
from martwright.sources.datasets import SCHEMAS
from martwright.sources.filesystem import glob_paths
from martwright.sources.schemas import BOOLEAN, TEXT, from_records, with_types
from martwright.sources.warehouse import Warehouse

# Run ID for checks that are triggered manually rather than as part of a load.
MANUAL_RUN = "manual"

ISSUES_SCHEMA = SCHEMAS["data_issues"]

# A row with ``clears`` set is a tombstone: it invalidates issues in earlier entries for its run and stage.
_LOG_ENTRY_SCHEMA = with_types(ISSUES_SCHEMA, clears=BOOLEAN)
_STAGE_KEYS = ["run_id", "stage"]
_MANY_RUNS, _HISTORY = "many-runs", "history"


class IssueLog:
    """The append-only ``data_issues`` log of a warehouse.

    Each write creates an immutable entry, a timestamped directory that becomes visible once committed.
    Runs can therefore write concurrently, and a crash does not affect previously committed entries.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self._spark = warehouse.spark
        self._folder = f"{warehouse.folder}/data_issues"

    def read(self, run_id: str | None = None) -> DataFrame:
        """Return the current issues for one run or all runs. The result is empty if the log does not exist."""
        if run_id is None:
            return self._current(self._lines(self._entries("*")))
        run_entries = self._entries(
            f"{{{_HISTORY},{_MANY_RUNS},{_run_dir_name(run_id)}}}"
        )
        return self._current(self._lines(run_entries).filter(col("run_id") == run_id))

    def append(self, issues: DataFrame) -> None:
        """Append issues without replacing existing ones, e.g. to backfill from an older log."""
        self._write(_MANY_RUNS, issues.withColumn("clears", lit(False)))

    def replace(self, stages: DataFrame, issues: DataFrame) -> None:
        """Replace the issues for the ``(run_id, stage)`` pairs in ``stages`` with ``issues``.

        Pairs with no new issues are cleared. Pairs not in ``stages`` keep their existing issues.
        """
        tombstones = (
            stages.select(*_STAGE_KEYS).distinct().withColumn("clears", lit(True))
        )
        self._write(
            _MANY_RUNS,
            issues.withColumn("clears", lit(False)).unionByName(tombstones, True),
        )

    def clear(self, run_id: str, stages: Sequence[str]) -> None:
        """Clear previously logged issues for the given stages of a run."""
        self._replace_in_run(run_id, stages, [])

    def record(
        self,
        run_id: str,
        stage: str,
        findings: DataFrame,
        detected_at: datetime | None = None,
    ) -> DataFrame:
        """Replace a stage's issues with ``findings``, which has at most one row per check.

        ``findings`` must contain ``severity``, ``target``, ``issue`` and ``row_count``. The rows are
        collected once and returned as a new DataFrame, so displaying them does not rerun the checks.
        """
        rows = findings.collect()
        detected_at = detected_at or datetime.now(UTC).replace(tzinfo=None)
        issues = [
            (
                run_id,
                detected_at,
                stage,
                row.severity,
                row.target,
                row.issue,
                row.row_count,
            )
            for row in rows
        ]
        self._replace_in_run(run_id, [stage], issues)
        return from_records(self._spark, rows, findings.schema)

    def compact(self, older_than: timedelta = timedelta(days=1)) -> None:
        """Compact old entries into a snapshot that supersedes them. Writes must finish within ``older_than``."""
        snapshot_name = _entry_name(
            time.time_ns() - int(older_than.total_seconds() * 1e9)
        )
        old_entries = {
            entry: path
            for entry, path in self._entries("*").items()
            if entry < snapshot_name
        }
        issues = self._current(self._lines(old_entries)).hint("rebalance")
        self._write(_HISTORY, issues.withColumn("clears", lit(False)), snapshot_name)

    def _replace_in_run(
        self, run_id: str, stages: Sequence[str], issues: Sequence[tuple]
    ) -> None:
        records = [
            (run_id, None, stage, None, None, None, None, True) for stage in stages
        ]
        records += [(*issue, False) for issue in issues]
        self._write(
            _run_dir_name(run_id),
            from_records(self._spark, records, _LOG_ENTRY_SCHEMA).coalesce(1),
        )

    def _write(self, subdir: str, records: DataFrame, name: str | None = None) -> None:
        name = name or _entry_name(time.time_ns())
        records.select(
            *_LOG_ENTRY_SCHEMA.names, lit(name).alias("entry")
        ).write.parquet(f"{self._folder}/{subdir}/{name}")

    def _entries(self, subdir_glob: str) -> dict[str, str]:
        """Map committed entry names under ``subdir_glob`` to their paths, starting at the latest snapshot."""
        markers = glob_paths(self._spark, self._folder, f"{subdir_glob}/*/_SUCCESS")
        committed = [marker.split("/")[-3:-1] for marker in markers]
        latest_snapshot = max(
            (name for subdir, name in committed if subdir == _HISTORY), default=""
        )
        return {
            name: f"{self._folder}/{subdir}/{name}"
            for subdir, name in committed
            if name >= latest_snapshot
        }

    def _lines(self, entries: dict[str, str]) -> DataFrame:
        schema = with_types(_LOG_ENTRY_SCHEMA, entry=TEXT)
        if not entries:
            return from_records(self._spark, [], schema)
        return self._spark.read.schema(schema).parquet(*entries.values())

    @staticmethod
    def _current(records: DataFrame) -> DataFrame:
        latest_tombstones = (
            records.filter("clears")
            .groupBy(*_STAGE_KEYS)
            .agg(F.max("entry").alias("cleared_by"))
        )
        issues = join_lookup(
            records.filter(~col("clears")), latest_tombstones, _STAGE_KEYS
        )
        return issues.filter(col("entry") >= coalesce("cleared_by", lit(""))).select(
            *ISSUES_SCHEMA.names
        )


def _run_dir_name(run_id: str) -> str:
    return f"run-{hashlib.sha256(run_id.encode()).hexdigest()[:16]}"


def _entry_name(timestamp_ns: int) -> str:
    return f"{timestamp_ns:020}-{uuid.uuid4().hex[:8]}"
