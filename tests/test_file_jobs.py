"""The mart build, file exports and CLI, tested on small synthetic files."""

from datetime import date, timedelta

import pytest

from martwright import catalog, cli
from martwright.jobs.exports import export_city_category_report, export_event_formats
from martwright.jobs.marts import build_marts
from martwright.plans.cleaning.events import clean_events
from martwright.sources.datasets import load
from martwright.streaming.sessions import session_table
from tests.support import rows_of, write_file
from tests.test_shop_load import deliver


@pytest.fixture
def orders_csv(tmp_path):
    header = "amount,order_id,customer_id,customer,product\n"
    return write_file(
        tmp_path / "orders.csv",
        header + "350.5,1,1,Ada,Mouse\n300000,2,1,Ada,Oven\n9,,2,,Mouse\n",
    )


@pytest.fixture
def report_inputs(tmp_path, orders_csv):
    customers_csv = write_file(
        tmp_path / "customers.csv", "customer_id,city\n1,Varnholt\n1,Ostrevane\n2,\n"
    )
    products_json = write_file(
        tmp_path / "products.json",
        '[\n  {"product_name": "Mouse", "category": "Accessories"}\n]',
    )
    return orders_csv, customers_csv, products_json


def test_marts_are_views_unless_requested_as_tables(spark, tmp_path, orders_csv):
    output_dir = str(tmp_path / "marts")
    for as_tables in ([], ["customer_mart"], ["customer_mart"], []):
        segments_df = build_marts(spark, orders_csv, output_dir, as_tables)
        assert segments_df.collect() == [
            ("Ada", 300_350.5, 2, 150_175.25, "high"),
            (None, 9, 0, 9, "low"),
        ]
        assert spark.catalog.getTable("customer_mart").isTemporary == (not as_tables)
    assert rows_of(spark.sql("SELECT * FROM product_mart")) == [
        ("Mouse", 1, 359.5),
        ("Oven", 1, 300_000),
    ]
    with pytest.raises(ValueError, match="no model is named cube"):
        build_marts(spark, orders_csv, output_dir, ["cube"])


def test_city_report_counts_each_order_once_and_is_written_as_csv(
    spark, tmp_path, report_inputs
):
    report_df = export_city_category_report(spark, *report_inputs, str(tmp_path))
    assert report_df.collect() == [
        ("Ostrevane", "Unknown", 354_000, 354_000, 1),
        ("Ostrevane", "Accessories", 413.59, 413.59, 1),
        ("Unknown", "Accessories", 10.62, 10.62, 0),
    ]
    assert (
        spark.read.csv(str(tmp_path / "city_category_report.csv"), header=True).columns
        == report_df.columns
    )


def test_export_sizes_match_data_file_sizes(spark, tmp_path, awkward_tables):
    formats_df = export_event_formats(
        clean_events(load(spark, awkward_tables, "clickstream")), str(tmp_path)
    )
    for row in formats_df.collect():
        assert row.size_bytes == sum(
            part.stat().st_size
            for part in (tmp_path / f"events.{row.format}").glob("part-*")
        )


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args, status=0):
        assert cli.main([str(arg) for arg in args], spark) == status
        return capsys.readouterr().out

    return run_cli


def test_cli_runs_shop_load_then_shows_alert_and_queries_tables(run, tmp_path):
    output = run(
        "shop-load",
        deliver(tmp_path / "in"),
        tmp_path / "out",
        "--run-id",
        "r1",
        "--run-date",
        "2026-06-30",
    )
    assert "clickstream_rejected" in output
    assert "3 error(s), 5 warning(s)" in run(
        "alert", tmp_path / "out", "--run-id", "r1"
    )
    assert "3 error(s), 5 warning(s)" in run("alert", tmp_path / "out")
    assert "clean run" in run("alert", tmp_path / "out", "--run-id", "r2")
    query = "SELECT DISTINCT city, category FROM orders_clean NATURAL JOIN customers_clean NATURAL JOIN products_clean"
    assert "|Port velmora|Kitchenware|" in run("sql", tmp_path / "out", query)


def test_cli_fails_when_sales_file_is_rejected(run, tmp_path):
    header = "order_id,product,quantity,price,city\n"
    write_file(
        tmp_path / "raw" / "file_date=2026-05-01" / "sales.csv",
        header + "1,Tea,2,5,Varnholt\n",
    )
    write_file(
        tmp_path / "raw" / "file_date=2026-05-02" / "sales.csv",
        header + "2,Tea,2,-5,Varnholt\n",
    )
    assert "ALERT: Sales dropped to 10" in run(
        "daily-sales", tmp_path / "raw", tmp_path / "done", status=1
    )
    assert "ALERT" not in run(
        "daily-sales",
        tmp_path / "raw",
        tmp_path / "done",
        "--day",
        "2026-05-01",
        "--floor",
        10,
    )
    sales_csv = write_file(tmp_path / "today.csv", header + "3,Tea,3,5,Varnholt\n")
    assert "|2026-05-03|         15|" in run(
        "daily-sales", sales_csv, tmp_path / "done", "--file-date", "2026-05-03"
    )


def test_cli_runs_batch_and_streaming_jobs(spark, run, tmp_path, report_inputs):
    assert "high" in run("marts", report_inputs[0], tmp_path / "marts")
    assert "413.59" in run("city-report", *report_inputs, tmp_path / "reports")
    assert "kettle" in run("words", write_file(tmp_path / "text.txt", "The Kettle"))
    input_dir = deliver(tmp_path / "in", ["clickstream.csv"])
    run("stream", "--job", "sessions", input_dir, tmp_path / "out", tmp_path / "state")
    assert session_table(spark, str(tmp_path / "out")).read().count() == 2


def test_cli_saves_full_report(spark, run, tmp_path, sample_tables):
    run("report", "top_routes", sample_tables, "--save-in", tmp_path)
    saved_df = spark.read.parquet(str(tmp_path / "table=top_routes"))
    assert rows_of(saved_df) == rows_of(
        catalog.reports()["top_routes"](spark, sample_tables)
    )


def test_cli_words_and_sql_commands_save_untruncated_results(spark, run, tmp_path):
    text_path = write_file(
        tmp_path / "text.txt", " ".join(f"{i}{'x' * 200}" for i in range(80))
    )
    run("words", text_path, "--save-in", tmp_path / "saved")
    run(
        "sql",
        tmp_path / "saved",
        "SELECT * FROM words WHERE length(word) > 200",
        "--save-in",
        tmp_path / "saved",
    )
    assert spark.read.parquet(str(tmp_path / "saved" / "table=result")).count() == 80


def test_cli_imports_files_as_report_inputs(run, tmp_path):
    transactions_csv = write_file(
        tmp_path / "till.csv",
        "franchiseID,totalPrice,Date Time\n1,2.5,2026-01-01 10:00:00\n1,4,\n",
    )
    franchises_json = write_file(
        tmp_path / "outlets.json", '[{"franchise_id": "1", "name": "Crumb"}]'
    )
    output = run(
        "import",
        transactions_csv,
        tmp_path / "tables",
        "--table",
        "franchise_transactions",
    )
    assert "date_time|timestamp_ntz|2|1|" in output.replace(" ", "")
    run(
        "import",
        franchises_json,
        tmp_path / "tables",
        "--table",
        "franchises",
        "--format",
        "json",
    )
    assert "|1|1|Crumb|6.5|" in run(
        "report", "top_franchises", tmp_path / "tables"
    ).replace(" ", "")


def test_cli_passes_parameters_to_report(spark, run, tmp_path, sample_tables):
    run(
        "report",
        "top_pickup_zones",
        sample_tables,
        "--set",
        "limit=3",
        "--save-in",
        tmp_path,
    )
    assert spark.read.parquet(str(tmp_path / "table=top_pickup_zones")).count() == 3


@pytest.mark.parametrize(
    ("assignment", "complaint"),
    [("size=3", "it takes: limit"), ("limit=few", "'few' is not a valid limit")],
)
def test_cli_prints_error_for_invalid_parameter(run, capsys, assignment, complaint):
    with pytest.raises(SystemExit):
        run("report", "top_pickup_zones", "anywhere", "--set", assignment)
    assert complaint in capsys.readouterr().err


def test_parameters_are_parsed_as_declared_types():
    def parse_argument(report_name, assignment):
        return catalog.parse_report_arguments(
            catalog.reports()[report_name], [assignment]
        )

    assert parse_argument("session_kpis", "gap=7.5") == {"gap": timedelta(seconds=450)}
    assert parse_argument("invalid_orders", "run_date=2026-01-31") == {
        "run_date": date(2026, 1, 31)
    }
    assert parse_argument("clean_orders", "output_dir=a=b") == {"output_dir": "a=b"}
    assert parse_argument("employee_name_search", "ignore_case=False") == {
        "ignore_case": False
    }
