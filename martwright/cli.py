"""Run martwright batch jobs, streaming jobs and reports."""

from __future__ import annotations

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from martwright import catalog
from martwright.jobs import daily_sales
from martwright.jobs.exports import export_city_category_report
from martwright.jobs.imports import FORMATS, import_table
from martwright.jobs.marts import MODELS, build_marts
from martwright.jobs.order_updates import current_orders, upsert_order_batch
from martwright.jobs.shop_load import run_shop_load
from martwright.jobs.shop_reports import save_shop_reports
from martwright.jobs.staging import row_counts, run_staging
from martwright.plans.daily_sales.rules import PASSED, LOW_SALES_THRESHOLD
from martwright.plans.issues import reports as issue_reports
from martwright.plans.issues.log import IssueLog
from martwright.plans.words.counting import count_words_in_files
from martwright.session import get_session
from martwright.sources.csv_files import read_csv
from martwright.sources.datasets import SCHEMAS
from martwright.sources.feeds import FEEDS
from martwright.sources.warehouse import Warehouse, publish_view
from martwright.streaming.clickstream import ingest_events
from martwright.streaming.daily_sales import watch_daily_sales
from martwright.streaming.event_files import EventFileSource
from martwright.streaming.sessions import maintain_sessions, session_table
from martwright.streaming.traffic import maintain_traffic, traffic_table

_EVENT_STREAMS = {
    "events": ingest_events,
    "traffic": maintain_traffic,
    "sessions": maintain_sessions,
}
_STREAMED_TABLES = {"traffic": traffic_table, "sessions": session_table}
_MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    parser = _parser()
    args = parser.parse_args(argv)
    if args.command is _report:
        try:
            args.arguments = catalog.parse_report_arguments(
                catalog.reports()[args.name], args.set
            )
        except ValueError as exc:
            parser.error(str(exc))
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("martwright").setLevel(logging.INFO)
    return args.command(spark or get_session(args.master), args) or 0


def _shop_load(spark: SparkSession, args: Namespace) -> None:
    """Load the four shop feeds into staging, clean, quarantine and gold tables."""
    timeout = timedelta(minutes=args.wait_minutes)
    counts = run_shop_load(
        spark,
        args.input_dir,
        args.output_dir,
        args.run_id,
        args.run_date,
        args.resume,
        timeout,
    )
    _output_result(args, "row_counts", counts)


def _stage(spark: SparkSession, args: Namespace) -> int:
    """Only stage the shop's files, setting broken records aside. Exits with 1 if there are any."""
    feeds = [feed for feed in FEEDS if not args.only or feed.name in args.only]
    alert = run_staging(
        args.input_dir, Warehouse(spark, args.output_dir), args.run_id, feeds
    )
    _output_result(args, "alert", alert)
    return int(alert.first().errors > 0)


def _shop_reports(spark: SparkSession, args: Namespace) -> None:
    """Write the nine sales reports to the output directory of a shop load."""
    _output_result(
        args, "row_counts", row_counts(save_shop_reports(spark, args.output_dir))
    )


def _merge_orders(spark: SparkSession, args: Namespace) -> None:
    """Upsert a numbered batch of orders into a table with one current row per order, and show that table."""
    orders = read_csv(spark, args.orders_csv, SCHEMAS["shop_orders"])
    table = current_orders(spark, args.table_dir)
    upsert_order_batch(table, orders, args.delivery)
    _output_result(args, "current_orders", table.read())


def _alert(spark: SparkSession, args: Namespace) -> None:
    """Show the alert summary and issues for one shop load, or the most recent issues across all runs."""
    issues = IssueLog(Warehouse(spark, args.output_dir)).read(args.run_id)
    if args.run_id is None:
        issues = issue_reports.get_recent_issues(issues).drop("position")
    _output_result(args, "alert", issue_reports.alert_summary(issues))
    _output_result(
        args,
        "issues",
        issue_reports.build_issue_report(issues).orderBy("run_id", "position"),
    )


def _daily_sales(spark: SparkSession, args: Namespace) -> int:
    """Process daily sales files and show their low-sales alerts. Exits with 1 if any file fails validation."""
    if args.file_date:
        validation_df = daily_sales.ingest_sales_file(
            spark, args.raw_dir, args.file_date, args.processed_dir
        )
    else:
        validation_df = daily_sales.ingest_daily_sales(
            spark, args.raw_dir, args.processed_dir, args.day
        )
    status_by_date = dict(validation_df.select("file_date", "verdict").collect())
    alerts = daily_sales.sales_alerts(spark, args.processed_dir, args.floor)
    _output_result(
        args,
        "sales_alerts",
        alerts.filter(alerts.file_date.isin(list(status_by_date))).sort(
            alerts.file_date.desc()
        ),
    )
    return int(any(status != PASSED for status in status_by_date.values()))


def _marts(spark: SparkSession, args: Namespace) -> None:
    """Build and save the customer, product and segment marts from the orders file."""
    _output_result(
        args,
        "customer_segments",
        build_marts(spark, args.orders_csv, args.output_dir, as_tables=MODELS),
    )


def _city_report(spark: SparkSession, args: Namespace) -> None:
    """Export tax-inclusive sales per city and category as CSV."""
    inputs = args.orders_csv, args.customers_csv, args.products_json
    _output_result(
        args,
        "city_report",
        export_city_category_report(spark, *inputs, args.output_dir),
    )


def _words(spark: SparkSession, args: Namespace) -> None:
    """Show the most frequent words in the given text files."""
    _output_result(args, "words", count_words_in_files(spark, args.path))


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job once over the available files, or on a trigger interval with --every-seconds."""
    interval = timedelta(seconds=args.every_seconds) if args.every_seconds else None
    if args.job in _EVENT_STREAMS:
        source = EventFileSource(
            spark, args.input_dir, max_files_per_batch=args.files_per_batch
        )
        query = _EVENT_STREAMS[args.job](
            source, args.output_dir, args.checkpoint_dir, interval
        )
    else:
        query = watch_daily_sales(
            spark, args.input_dir, args.output_dir, args.checkpoint_dir, interval
        )
    query.awaitTermination()


def _streamed(spark: SparkSession, args: Namespace) -> None:
    """Show the current rows of a streaming job's output table."""
    _output_result(
        args, args.job, _STREAMED_TABLES[args.job](spark, args.output_dir).read()
    )


def _import(spark: SparkSession, args: Namespace) -> None:
    """Import CSV, JSON or Excel files into one of the raw tables used by the reports."""
    _output_result(
        args,
        "filled_columns",
        import_table(
            spark, args.table, args.source, args.data_dir, args.format, args.sheet
        ),
    )


def _report(spark: SparkSession, args: Namespace) -> None:
    """Run one report on a directory of raw Parquet tables, or on the output of a shop load."""
    _output_result(
        args,
        args.name,
        catalog.reports()[args.name](spark, args.data_dir, **args.arguments),
    )


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run a Spark SQL query over the tables in a job's output directory."""
    warehouse = Warehouse(spark, args.output_dir)
    warehouse.publish_views()
    publish_view("data_issues", IssueLog(warehouse).read())
    _output_result(args, "result", spark.sql(args.query))


def _output_result(args: Namespace, name: str, df: DataFrame) -> None:
    """Print the start of a result, after storing all of it as the table ``name`` if that was asked for."""
    if args.save_in:
        df = Warehouse(df.sparkSession, args.save_in).replace(name, df)
    df.show(_MAX_DISPLAY_ROWS, truncate=100)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="martwright", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master URL, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command: Callable, *positional_args: str, **options: object
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__, **options
        )
        subparser.set_defaults(command=command)
        if command is not _stream:
            subparser.add_argument(
                "--save-in",
                metavar="FOLDER",
                help="store the whole of what is shown there, as Parquet",
            )
        for arg_name in positional_args:
            subparser.add_argument(arg_name)
        return subparser

    load_cmd = add_command("shop-load", _shop_load, "input_dir", "output_dir")
    load_cmd.add_argument(
        "--run-id", required=True, help="the name under which issues are logged"
    )
    load_cmd.add_argument(
        "--run-date",
        required=True,
        type=date.fromisoformat,
        help="later orders are reported",
    )
    load_cmd.add_argument(
        "--resume",
        action="store_true",
        help="go on from the stage that this run had reached",
    )
    load_cmd.add_argument(
        "--wait-minutes",
        type=float,
        default=0,
        help="how long to wait for the clickstream file",
    )

    stage_cmd = add_command("stage", _stage, "input_dir", "output_dir")
    stage_cmd.add_argument(
        "--run-id", required=True, help="the name under which issues are logged"
    )
    stage_cmd.add_argument(
        "--only",
        action="append",
        choices=[feed.name for feed in FEEDS],
        help="stage only these files",
    )

    add_command("shop-reports", _shop_reports, "output_dir")
    merge_cmd = add_command("merge-orders", _merge_orders, "orders_csv", "table_dir")
    merge_cmd.add_argument(
        "--delivery",
        required=True,
        type=int,
        help="rows of a higher number replace those of a lower",
    )

    add_command("alert", _alert, "output_dir").add_argument("--run-id")

    sales_cmd = add_command("daily-sales", _daily_sales, "raw_dir", "processed_dir")
    date_group = sales_cmd.add_mutually_exclusive_group()
    date_group.add_argument(
        "--day",
        action="append",
        type=date.fromisoformat,
        help="process only these days",
    )
    date_group.add_argument(
        "--file-date",
        type=date.fromisoformat,
        help="raw_dir is a single file, that of this day",
    )
    sales_cmd.add_argument(
        "--floor",
        type=int,
        default=LOW_SALES_THRESHOLD,
        help="alert on days that sell less",
    )

    add_command("marts", _marts, "orders_csv", "output_dir")
    add_command(
        "city-report",
        _city_report,
        "orders_csv",
        "customers_csv",
        "products_json",
        "output_dir",
    )
    add_command("words", _words, "path")

    stream_cmd = add_command(
        "stream", _stream, "input_dir", "output_dir", "checkpoint_dir"
    )
    stream_cmd.add_argument(
        "--job", required=True, choices=[*_EVENT_STREAMS, "daily-sales"]
    )
    stream_cmd.add_argument("--every-seconds", type=float)
    stream_cmd.add_argument(
        "--files-per-batch", type=int, help="the most event files to take in one batch"
    )

    add_command("streamed", _streamed, "output_dir").add_argument(
        "--job", required=True, choices=_STREAMED_TABLES
    )

    import_cmd = add_command("import", _import, "source", "data_dir")
    import_cmd.add_argument("--table", required=True, choices=SCHEMAS)
    import_cmd.add_argument("--format", choices=FORMATS, default="csv")
    import_cmd.add_argument("--sheet", help="the sheet to read from each workbook")

    listing = "\n".join(
        _format_report_help(name, function)
        for name, function in catalog.reports().items()
    )
    report_cmd = add_command(
        "report",
        _report,
        epilog=f"reports:\n{listing}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    report_cmd.add_argument("name", choices=catalog.reports(), metavar="name")
    report_cmd.add_argument("data_dir")
    report_cmd.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter listed below",
    )

    add_command("sql", _sql, "output_dir", "query")
    return parser


def _format_report_help(name: str, report: catalog.ReportFunction) -> str:
    param_names = ", ".join(catalog.parameters(report))
    return f"  {name:32}{report.__doc__.splitlines()[0]}" + (
        f" [{param_names}]" if param_names else ""
    )
