"""Tests for data quality checks, assertions, key constraints and the issue log."""

import math
from datetime import date, datetime

import pytest

from martwright.operators import quality
from martwright.plans.cleaning.queries import cleaning_audit
from martwright.plans.issues import queries as issue_queries
from martwright.plans.issues.log import ISSUES_SCHEMA, IssueLog
from martwright.plans.validation import queries as validation
from martwright.plans.validation.checks import validate_headers, validate_feeds
from martwright.sources.feeds import ORDERS
from martwright.sources.schemas import BIGINT, DOUBLE, TEXT, from_records, schema_of
from martwright.sources.warehouse import Warehouse
from tests.support import rows_of, table, write_tables

RUN_DATE = date(2026, 6, 30)
NOON = datetime(2026, 6, 30, 12)


def findings(spark, *severities):
    rows = [(severity, "orders.csv", "something is off", 1) for severity in severities]
    return from_records(
        spark, rows, schema_of(severity=TEXT, target=TEXT, issue=TEXT, row_count=BIGINT)
    )


@pytest.fixture
def log(spark, tmp_path):
    return IssueLog(Warehouse(spark, str(tmp_path)))


def test_key_occurring_three_times_counts_as_two_duplicates_and_one_violation(spark):
    keys = from_records(
        spark, [(1,), (1,), (1,), (2,), (None,), (None,)], schema_of(id=BIGINT)
    )
    assert (
        quality.run_checks(keys, [quality.duplicate_keys("id")]).first().row_count
        == 2 + 1
    )
    assert rows_of(quality.find_duplicate_keys(keys, "id")) == [(1, 3)]
    failures = quality.key_test_failures(
        {"keys": (keys, "id"), "sound": (spark.range(3), "id")}
    )
    assert rows_of(failures) == [
        ("keys", "not_null", None, 2),
        ("keys", "unique", "1", 3),
    ]


def test_valid_orders_on_run_date_pass_validation(spark):
    orders = table(
        spark,
        "shop_orders",
        [{"order_id": 1, "order_date": "2026-06-30 23:59:59", "unit_price": 0.0}],
    )
    assert validate_feeds({ORDERS: orders}, RUN_DATE).isEmpty()


def test_missing_column_is_reported_and_only_its_checks_are_skipped(spark):
    orders = table(spark, "shop_orders", [{"order_date": "2027-01-02"}] * 2).drop(
        "quantity", "order_id"
    )
    future_dates, missing_cols = (
        validate_feeds({ORDERS: orders}, RUN_DATE).orderBy("check_name").collect()
    )
    assert (missing_cols.check_name, missing_cols.severity, missing_cols.row_count) == (
        "missing_columns",
        "ERROR",
        0,
    )
    assert missing_cols.issue.endswith("order_id, quantity")
    assert (future_dates.row_count, future_dates.latest_date) == (2, date(2027, 1, 2))
    assert (
        future_dates.issue == "2 rows are dated later than 2026-06-30, up to 2027-01-02"
    )
    assert rows_of(validate_headers({ORDERS: orders})) == [
        ("orders.csv", "ERROR", "order_id,quantity", 2, 0)
    ]


@pytest.mark.parametrize("row", [(None, 1.0), ("", 1.0), ("tea", math.nan)])
def test_require_no_nulls_rejects_null_empty_string_and_nan(spark, row):
    with pytest.raises(quality.DataQualityError, match="1 cells"):
        quality.require_no_nulls(
            from_records(
                spark, [(" ", 0.0), row], schema_of(product=TEXT, price=DOUBLE)
            )
        )


def test_require_non_negative_allows_zero(spark):
    schema = schema_of(price=BIGINT)
    quality.require_no_nulls(from_records(spark, [], schema))
    quality.require_non_negative(from_records(spark, [(0,), (None,)], schema), "price")
    with pytest.raises(quality.DataQualityError, match="below zero"):
        quality.require_non_negative(from_records(spark, [(-1,)], schema), "price")


def test_recording_stage_again_overwrites_only_that_stage(spark, log):
    assert log.read().isEmpty()
    log.record("monday", "validate", findings(spark, "ERROR", "ERROR"))
    log.record("monday", "transform", findings(spark, "INFO"))
    log.record("a/b=c", "validate", findings(spark, "ERROR"))
    log.record("monday", "validate", findings(spark, "WARNING"), detected_at=NOON)

    assert rows_of(log.read("monday").select("stage", "severity")) == [
        ("transform", "INFO"),
        ("validate", "WARNING"),
    ]
    assert log.read("monday").filter("stage = 'validate'").first().detected_at == NOON
    assert log.read("a/b=c").count() == 1


def test_recording_no_findings_clears_previous_stage_issues(spark, log):
    log.record("monday", "validate", findings(spark, "ERROR"))
    log.record("monday", "validate", findings(spark))
    assert log.read().isEmpty()


def test_clear_preserves_other_runs_including_duplicates(spark, log):
    history = [
        (run, NOON, "validate", "ERROR", "orders.csv", "old", 1)
        for run in ("monday", "sunday", "sunday")
    ]
    log.append(from_records(spark, history, ISSUES_SCHEMA))
    log.clear("monday", ["validate", "transform"])
    assert rows_of(log.read()) == history[1:]


def test_checks_log_issues_idempotently_per_stage(spark, tmp_path):
    order = {"order_id": 1, "customer_id": 5, "order_date": "2026-01-01"}
    data_dir = write_tables(
        tmp_path, shop_orders=[order, order], clickstream=[{"event_id": "1"}]
    )
    output_dir = str(tmp_path / "output")
    for check in (
        validation.validate_incoming_files,
        validation.invalid_orders,
        cleaning_audit,
        cleaning_audit,
    ):
        check(spark, data_dir, output_dir, "monday")

    issues = IssueLog(Warehouse(spark, output_dir)).read("monday")
    assert rows_of(issues.select("stage", "target", "issue")) == [
        ("check_keys", "orders.csv", "2 orders name an unknown customer"),
        ("transform", "clickstream", "1 events set aside: unparseable event_timestamp"),
        ("validate", "orders.csv", "1 rows repeat an earlier order_id"),
    ]


def test_missing_log_or_unknown_run_id_reports_clean_run(
    spark, tmp_path, awkward_tables
):
    for data_dir in (str(tmp_path), awkward_tables):
        summary = issue_queries.run_alert_summary(spark, data_dir, "never ran")
        assert rows_of(summary) == [("never ran", 0, 0, "INFO", "clean run")]
