"""The issue log under concurrent runs, crashes and compaction."""

from datetime import timedelta

import pytest
from pyspark.sql.functions import raise_error

from martwright.jobs.parallel import run_in_parallel
from martwright.plans.issues.log import IssueLog
from martwright.sources.warehouse import Warehouse
from tests.support import rows_of, table


@pytest.fixture
def log(spark, tmp_path):
    return IssueLog(Warehouse(spark, str(tmp_path)))


def findings(spark, *issues):
    return table(
        spark,
        "data_issues",
        [{"severity": "ERROR", "issue": issue} for issue in issues],
    )


def read_logged_issues(log, run_id=None):
    return rows_of(log.read(run_id).select("run_id", "issue"))


def test_concurrent_runs_preserve_all_issues(spark, log):
    run_ids = [f"run/{i}*" for i in range(6)]
    run_in_parallel(
        spark,
        run_ids,
        lambda run_id: log.record(run_id, "validate", findings(spark, f"of {run_id}")),
    )
    assert read_logged_issues(log) == [(run_id, f"of {run_id}") for run_id in run_ids]
    assert len(log.read(run_ids[0]).inputFiles()) == 1


def test_failed_and_uncommitted_writes_leave_log_unchanged(spark, tmp_path, log):
    log.record("monday", "validate", findings(spark, "old"))
    existing_markers = set(tmp_path.rglob("_SUCCESS"))
    with pytest.raises(Exception, match="crashed"):
        log.replace(
            log.read(),
            log.read().withColumn("issue", raise_error("crashed").cast("string")),
        )
    log.record("monday", "validate", findings(spark, "half written"))
    (new_marker,) = set(tmp_path.rglob("_SUCCESS")) - existing_markers
    new_marker.unlink()
    assert read_logged_issues(log) == [("monday", "old")]


def test_compaction_preserves_issues_and_reruns_still_overwrite_them(spark, log):
    for run_id, issue in [("monday", "old"), ("monday", "new"), ("tuesday", "kept")]:
        log.record(run_id, "validate", findings(spark, issue))
    log.compact(older_than=timedelta(0))
    assert read_logged_issues(log) == [("monday", "new"), ("tuesday", "kept")]
    assert all("/history/" in file for file in log.read().inputFiles())
    log.record("monday", "validate", findings(spark))
    log.compact()
    assert (
        read_logged_issues(log)
        == read_logged_issues(log, "tuesday")
        == [("tuesday", "kept")]
    )
