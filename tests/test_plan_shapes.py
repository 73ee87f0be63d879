"""Tests for the physical plan properties that reports need to scale on a large cluster."""

import re

import pytest

from martwright.catalog import reports
from martwright.plans.cleaning.events import classify_events
from martwright.plans.traffic.reports import compute_traffic_totals
from martwright.sources.datasets import load
from tests.support import settings

REPORTS = reports()


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df):
        capsys.readouterr()
        with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
            df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_cross_joins_single_partitions_and_needless_udfs(
    spark, plan_of, awkward_tables, name
):
    plan = plan_of(REPORTS[name](spark, awkward_tables))
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )
    assert bool(re.search("ArrowEvalPython|MapInArrow", plan)) == name.endswith(
        "_by_rule"
    )
    exchange_inputs = re.findall(
        r"Exchange SinglePartition.*\n(?:\W+Project.*\n)*\W+(\w+)", plan
    )
    assert all(
        node.endswith("Aggregate") for node in exchange_inputs
    ), "only aggregates may be gathered in one task"


@pytest.mark.parametrize(
    ("name", "pushed", "columns"),
    [
        (
            "session_kpis",
            "IsNotNull(page_url)",
            ["customer_id", "page_url", "event_timestamp"],
        ),
        (
            "rolling_fare_revenue",
            "GreaterThan(fare_amount,0.0)",
            ["tpep_pickup_datetime", "fare_amount"],
        ),
        (
            "large_orders",
            "GreaterThan(amount,1000.0)",
            ["order_id", "customer_id", "amount"],
        ),
    ],
)
def test_scan_uses_predicate_pushdown_and_column_pruning(
    spark, plan_of, sample_tables, name, pushed, columns
):
    (scan,) = [
        line
        for line in plan_of(REPORTS[name](spark, sample_tables)).splitlines()
        if "FileScan" in line
    ]
    assert pushed in scan
    assert re.findall(r"(\w+):\w+[,>]", scan.split("ReadSchema")[1]) == columns


def test_timestamp_parsing_and_rule_udfs_are_evaluated_once(
    spark, plan_of, sample_tables
):
    assert (
        plan_of(REPORTS["session_kpis"](spark, sample_tables)).count("as timestamp_ntz")
        == 1
    )
    assert (
        plan_of(REPORTS["document_lines_by_rule"](spark, sample_tables)).count(
            "ArrowEvalPython"
        )
        == 1
    )


def test_share_of_total_reuses_count_exchange(spark, plan_of, sample_tables):
    pages = REPORTS["top_pages"](spark, sample_tables)
    pages.collect()
    assert plan_of(pages).count("ReusedExchange") >= 2


def test_dashboard_and_invalid_orders_each_scan_source_once(
    spark, plan_of, sample_tables
):
    totals = compute_traffic_totals(
        classify_events(load(spark, sample_tables, "clickstream"))
    )
    assert plan_of(totals).count("FileScan") == 1
    assert (
        plan_of(REPORTS["invalid_orders"](spark, sample_tables)).count(
            "shop_orders.parquet"
        )
        == 1
    )
