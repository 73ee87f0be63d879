"""End-to-end tests for the daily shop load, using four small synthetic CSV files."""

import threading
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import count

from martwright.jobs import shop_load
from martwright.jobs.shop_load import (
    CLEAN_TABLES,
    GOLD_TABLES,
    STAGING_TABLES,
    run_shop_load,
)
from martwright.jobs.shop_reports import save_shop_reports
from martwright.jobs.staging import load_staging, run_staging, staging_report
from martwright.plans.issues.log import IssueLog
from martwright.plans.shop import queries as shop_queries
from martwright.sources.warehouse import Warehouse
from tests.support import rows_of, write_file

RUN_DATE = date(2026, 6, 30)

FILES = {
    "customers.csv": """\
customer_id,customer_name,email,city,signup_date
1,"Ada
Vel", Ada9@Post.Example ,PORT VELMORA,2025-01-02
x2,NA,,Varnholt,tbd
""",
    "products.csv": """\
selling_price,product_id,product_name,category,supplier_id
9.5,10,Kettle,Kitchenware,500
""",
    "orders.csv": """\
order_id,customer_id,product_id,order_date,quantity,unit_price,payment_status
100,1,10,2026-07-01,2,9.5,Paid
100,1,10,2026-02-30,0,9.5,Paid
""",
    "clickstream.csv": """\
event_id,customer_id,event_type,page_url,event_timestamp,device_type
1,1.0,Page View,/home,2026-04-03T10:00:00Z,Mobile
2,1,clik,/home,03/04/2026 10:30,mobile
3,1.0,serach,/find,2026-04-03 11:00:01,
4,,logout,/bye,2026-04-03 12:00:00,DESKTOP
5,1.0,click,,2026-04-03 12:00:00,mobile
6,1.0,click,,pending,mobile
""",
}


def deliver(folder, names=FILES):
    for name in names:
        write_file(folder / name, FILES[name])
    return str(folder)


def snapshot_warehouse(warehouse):
    table_names = (*STAGING_TABLES, *CLEAN_TABLES, *GOLD_TABLES, "dashboard")
    return {
        name: rows_of(warehouse.read(name).drop("event_key")) for name in table_names
    }


def read_logged_issues(warehouse, run_id):
    return rows_of(
        IssueLog(warehouse)
        .read(run_id)
        .select("stage", "severity", "target", "issue", "row_count")
    )


def run_with_transform_failure(spark, monkeypatch, input_dir, warehouse, run_id):
    def fail_transform(_orders):
        raise OSError("disk " + "very " * 100 + "full")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk"):
        patch.setattr(shop_load.records, "clean_orders", fail_transform)
        run_shop_load(spark, input_dir, warehouse.folder, run_id, RUN_DATE)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "output"))


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    """Run the load to completion once and return the warehouse and per-table row counts."""
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("output")))
    counts = run_shop_load(
        spark,
        deliver(tmp_path_factory.mktemp("incoming")),
        warehouse.folder,
        "monday",
        RUN_DATE,
    )
    return warehouse, dict(counts.collect())


def test_every_event_is_routed_to_clean_or_rejected_table(loaded):
    warehouse, counts = loaded
    assert tuple(counts) == STAGING_TABLES + CLEAN_TABLES + GOLD_TABLES
    assert (
        counts["clickstream"],
        counts["clickstream_clean"],
        counts["clickstream_rejected"],
    ) == (6, 4, 2)
    assert rows_of(warehouse.read("clickstream_clean").select("event_key")) == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]
    reasons = warehouse.read("clickstream_rejected").select("event_id", "reject_reason")
    assert rows_of(reasons) == [
        (5, "missing page_url"),
        (6, "unparseable event_timestamp"),
    ]


def test_staging_keeps_raw_values_and_clean_tables_are_typed(loaded):
    tables = snapshot_warehouse(loaded[0])
    assert tables["customers"][1] == ("x2", "NA", None, "Varnholt", "tbd", None)
    assert tables["customers_clean"] == [
        (None, "NA", None, "Varnholt", None, False),
        (1, "Ada\nVel", "ada@post.example", "Port velmora", date(2025, 1, 2), True),
    ]
    assert tables["products_clean"] == [(10, "Kettle", "Kitchenware", 500, None, 9.5)]
    assert tables["session_kpis"] == [(2, 1, 1, 50.0, 1.5)]
    assert tables["dashboard"] == [(4, 2, 50.0, 50.0, 25.0, 2)]


def test_issues_are_logged_and_summarized_without_failing_run(loaded):
    warehouse, _ = loaded
    assert [issue[:3] for issue in read_logged_issues(warehouse, "monday")] == [
        *[("transform", "INFO", "clickstream")] * 2,
        *[("transform", "WARNING", "clickstream")] * 2,
        *[("validate", "ERROR", "orders.csv")] * 2,
        ("validate", "ERROR", "products.csv"),
        ("validate", "WARNING", "clickstream.csv"),
        *[("validate", "WARNING", "orders.csv")] * 2,
    ]
    assert rows_of(warehouse.read("alert_summary")) == [
        ("monday", 3, 5, "ERROR", "3 error(s), 5 warning(s)")
    ]


def test_failed_run_alerts_and_resumes_from_persisted_state(
    spark, tmp_path, monkeypatch, warehouse, loaded
):
    run_with_transform_failure(
        spark, monkeypatch, deliver(tmp_path / "incoming"), warehouse, "monday"
    )
    stage, severity, _, issue, row_count = read_logged_issues(warehouse, "monday")[0]
    assert (stage, severity, row_count) == ("transform", "ERROR", 0)
    assert issue.startswith("task failed: disk very")
    assert len(issue) == len("task failed: ") + 300
    assert warehouse.read("alert_summary").first().subject == "4 error(s), 3 warning(s)"

    run_shop_load(
        spark,
        str(tmp_path / "no longer there"),
        warehouse.folder,
        "monday",
        RUN_DATE,
        resume=True,
    )
    assert snapshot_warehouse(warehouse) == snapshot_warehouse(loaded[0])
    assert read_logged_issues(warehouse, "monday") == read_logged_issues(
        loaded[0], "monday"
    )


def test_resume_restarts_if_another_run_wrote_to_warehouse(
    spark, tmp_path, monkeypatch, warehouse, loaded
):
    monday_dir = deliver(tmp_path / "monday")
    tuesday_dir = deliver(tmp_path / "tuesday")
    write_file(tmp_path / "tuesday" / "orders.csv", "order_id\n1\n")
    run_with_transform_failure(spark, monkeypatch, monday_dir, warehouse, "monday")
    run_with_transform_failure(spark, monkeypatch, tuesday_dir, warehouse, "tuesday")
    tuesday_issues = read_logged_issues(warehouse, "tuesday")

    run_shop_load(spark, monday_dir, warehouse.folder, "monday", RUN_DATE, resume=True)
    assert snapshot_warehouse(warehouse) == snapshot_warehouse(loaded[0])
    assert read_logged_issues(warehouse, "monday") == read_logged_issues(
        loaded[0], "monday"
    )
    assert read_logged_issues(warehouse, "tuesday") == tuesday_issues


def test_incomplete_clickstream_blocks_load(spark, tmp_path, warehouse):
    input_dir = deliver(
        tmp_path / "incoming", ["customers.csv", "products.csv", "orders.csv"]
    )
    write_file(
        tmp_path / "incoming" / "clickstream.csv" / "part-0.csv",
        FILES["clickstream.csv"],
    )
    with pytest.raises(TimeoutError, match="clickstream.csv"):
        run_shop_load(spark, input_dir, warehouse.folder, "monday", RUN_DATE)
    assert not warehouse.has("orders")
    assert warehouse.read("alert_summary").first().subject == "1 error(s), 0 warning(s)"


def test_load_waits_for_late_arriving_files(spark, tmp_path, warehouse):
    threading.Timer(0.2, deliver, [tmp_path / "incoming"]).start()
    timeout = timedelta(seconds=2)
    shop_load.ShopLoad(
        spark, str(tmp_path / "incoming"), warehouse.folder, "late", RUN_DATE, timeout
    ).wait_for_files()


def test_staging_load_is_idempotent(tmp_path, warehouse):
    input_dir = deliver(tmp_path / "incoming")
    load_staging(input_dir, warehouse)
    totals = {
        row[:2]: row[2:]
        for row in staging_report(load_staging(input_dir, warehouse)).collect()
    }
    assert totals["customers", "customer_name"] == (2, 2, len("Ada\nVel") + len("NA"))
    assert totals["clickstream", "page_url"] == (6, 4, 19)
    assert totals["products", "cost_price"] == (1, 0, None)


def test_malformed_records_are_quarantined_and_reported_once(tmp_path, warehouse):
    # These synthetic records are intentionally malformed.
    input_dir = deliver(tmp_path / "incoming")
    header, event = FILES["clickstream.csv"].splitlines()[:2]
    write_file(
        tmp_path / "incoming" / "clickstream.csv",
        "\n".join([header, f'"{event}', *[event] * 99]),
    )
    bad_orders = ["1,1,10,,-2.5,1,Paid", "2,1,10,,1,$9.99,Paid", "3,1,10,,1,1,Paid,x"]
    write_file(
        tmp_path / "incoming" / "orders.csv",
        FILES["orders.csv"] + "\n".join([*bad_orders, "4,,,,2.0,NaN,"]),
    )
    run_staging(input_dir, warehouse, "monday")
    assert (
        run_staging(input_dir, warehouse, "monday").first().subject
        == "3 error(s), 0 warning(s)"
    )
    assert (
        warehouse.read("clickstream").count(),
        warehouse.read("orders").count(),
    ) == (99, 3)
    assert rows_of(warehouse.read("broken_records").select("raw_record", "reason")) == [
        (f'"{event}', "unclosed quote"),
        *zip(
            bad_orders,
            ["unreadable number", "unreadable number", "surplus fields"],
            strict=True,
        ),
    ]
    assert read_logged_issues(warehouse, "monday")[-1][2:] == (
        "orders.csv",
        "2 records set aside: unreadable number",
        2,
    )


def test_events_are_parsed_once_and_checkpoints_are_cleaned_up(
    spark, loaded, monkeypatch
):
    observation = Observation()
    classify = shop_load.events.classify_events
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.iterdir())
    # An Observation can only be attached once, so a second parse would raise an error.
    monkeypatch.setattr(
        shop_load.events,
        "classify_events",
        lambda df: classify(df.observe(observation, count("*"))),
    )
    monkeypatch.delattr(shop_load.events, "clean_events")
    job = shop_load.ShopLoad(spark, "unused", loaded[0].folder, "monday", RUN_DATE)
    job.transform()
    job.build_gold()
    assert list(observation.get.values()) == [6]
    assert set(checkpoint_dir.iterdir()) == existing_checkpoints


def test_reports_run_on_loaded_tables(spark, loaded):
    reports = save_shop_reports(spark, loaded[0].folder)
    assert len(reports) == 9
    assert rows_of(reports["category_share"]) == [("Kitchenware", 19.0, 100.0)]
    assert (
        rows_of(shop_queries.top_customers(spark, loaded[0].folder))
        == rows_of(reports["top_customers"])
        != []
    )
