"""Daily shop ETL job that loads four CSV files into staging, clean, quarantine and gold tables.

Data quality issues never fail the load. They are logged under the run ID and summarized in an alert.
Stage failures are also logged, and the alert is written whether the run succeeds or fails.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull

from martwright.jobs.parallel import run_in_parallel, replace_tables
from martwright.jobs.staging import (
    select_source_columns,
    load_staging,
    row_counts,
    write_alert,
)
from martwright.operators.ordering import with_surrogate_key
from martwright.operators.quality import ERROR
from martwright.plans.cleaning import events, records
from martwright.plans.issues.log import IssueLog
from martwright.plans.traffic import reports as traffic
from martwright.plans.validation.checks import validate_feeds
from martwright.sources.feeds import CLICKSTREAM, FEEDS, Feed
from martwright.sources.filesystem import has_arrived
from martwright.sources.schemas import BIGINT, TEXT, from_records, schema_of
from martwright.sources.scratch import working_tables
from martwright.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

STAGING_TABLES = tuple(feed.name for feed in FEEDS)
CLEAN_TABLES = (
    "customers_clean",
    "products_clean",
    "orders_clean",
    "clickstream_clean",
    "clickstream_rejected",
)
GOLD_TABLES = ("top_pages", "device_split", "event_mix", "session_kpis")

_PROGRESS_SCHEMA = schema_of(run_id=TEXT, stage=TEXT)
_FAILURE_SCHEMA = schema_of(severity=TEXT, target=TEXT, issue=TEXT, row_count=BIGINT)
_MAX_ERROR_LENGTH = 300
_POLL_SECONDS = 30


def run_shop_load(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    run_id: str,
    run_date: date,
    resume: bool = False,
    wait: timedelta = timedelta(0),
) -> DataFrame:
    """Run the load and return each data table's ``table_name`` and ``row_count``.

    ``wait`` is the timeout for the clickstream file, which arrives last. With ``resume``, an
    interrupted run restarts from the last stage it started instead of from the beginning.
    """
    return ShopLoad(spark, input_dir, output_dir, run_id, run_date, wait).run(resume)


class ShopLoad:
    """A single run of the shop load. Stages share data only through stored tables, so any stage can be rerun."""

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        output_dir: str,
        run_id: str,
        run_date: date,
        wait: timedelta = timedelta(0),
    ) -> None:
        self.spark = spark
        self.input_dir = input_dir
        self.run_id = run_id
        self.run_date = run_date
        self.wait = wait
        self.warehouse = Warehouse(spark, output_dir)
        self.issues = IssueLog(self.warehouse)

    def run(self, resume: bool = False) -> DataFrame:
        """Run the pending stages, write the alert, and return the row count of each table."""
        stages = [
            self.wait_for_files,
            self.load_staging,
            self.validate,
            self.transform,
            self.build_gold,
        ]
        stage_names = [stage.__name__ for stage in stages]
        start_index = (
            stage_names.index(self._stage_reached() or stage_names[0]) if resume else 0
        )
        self.issues.clear(self.run_id, stage_names[start_index:])
        for stage in stages[start_index:]:
            self._run_stage(stage)
        write_alert(self.warehouse, self.run_id)
        return row_counts(
            {
                name: self.warehouse.read(name)
                for name in STAGING_TABLES + CLEAN_TABLES + GOLD_TABLES
            }
        )

    def wait_for_files(self) -> None:
        """Poll until the clickstream file has fully arrived, or raise ``TimeoutError``."""
        deadline = time.monotonic() + self.wait.total_seconds()
        while not has_arrived(self.spark, self._file(CLICKSTREAM)):
            remaining = deadline - time.monotonic()
            if remaining <= 0:
                raise TimeoutError(f"{self._file(CLICKSTREAM)} has not arrived")
            time.sleep(min(_POLL_SECONDS, remaining))

    def load_staging(self) -> None:
        """Replace the staging tables with the raw values of the files, and set broken records aside."""
        load_staging(self.input_dir, self.warehouse, self.run_id)

    def validate(self) -> None:
        """Log data quality issues in the feeds. Checks run on the staging tables to avoid reparsing the CSV files."""
        source_dfs = {
            feed: select_source_columns(self.warehouse.read(feed.name))
            for feed in FEEDS
        }
        self.issues.record(
            self.run_id, "validate", validate_feeds(source_dfs, self.run_date)
        )

    def transform(self) -> None:
        """Overwrite the clean and quarantine tables, and log the cleaning results."""
        steps = {"events": self._clean_events, "records": self._clean_records}
        run_in_parallel(self.spark, steps, lambda name: steps[name]())

    def build_gold(self) -> None:
        """Rebuild the traffic tables and dashboard metrics from two shared event aggregates."""
        aggregates = {
            "totals": traffic.compute_traffic_totals(self._classified_events()),
            "kinds": traffic.count_events_by_dimensions(
                self.warehouse.read("clickstream_clean")
            ),
        }
        with working_tables(self.spark) as store:
            totals, event_counts = run_in_parallel(
                self.spark, aggregates, lambda name: store(aggregates[name])
            ).values()
            replace_tables(
                self.warehouse,
                {
                    "session_kpis": lambda: traffic.derive_session_kpis(totals),
                    "dashboard": lambda: traffic.dashboard(totals),
                    "top_pages": lambda: traffic.top_pages(event_counts, "count"),
                    "device_split": lambda: traffic.device_split(event_counts, "count"),
                    "event_mix": lambda: traffic.event_mix(event_counts, "count"),
                },
            )

    def _clean_events(self) -> None:
        """Parse events once into a working table reused for the surrogate keys, both output tables and the audit."""
        classified_df = events.classify_events(self.warehouse.read("clickstream"))
        is_clean = isnull("reject_reason")
        with working_tables(self.spark) as store:
            keyed_df = with_surrogate_key(classified_df, "event_key", is_clean, store)
            replace_tables(
                self.warehouse,
                {
                    "clickstream_clean": lambda: keyed_df.filter(is_clean).drop(
                        "reject_reason"
                    ),
                    "clickstream_rejected": lambda: keyed_df.filter(~is_clean).drop(
                        "event_key"
                    ),
                },
            )
            self.issues.record(self.run_id, "transform", events.audit_events(keyed_df))

    def _clean_records(self) -> None:
        read = self.warehouse.read
        clean_tables = replace_tables(
            self.warehouse,
            {
                "customers_clean": lambda: records.clean_customers(read("customers")),
                "products_clean": lambda: records.clean_products(read("products")),
                "orders_clean": lambda: records.clean_orders(read("orders")),
            },
        )
        logger.info(
            "corrected the city of %d customers",
            records.count_corrected_cities(clean_tables["customers_clean"]),
        )

    def _run_stage(self, stage: Callable[[], None]) -> None:
        logger.info("run %s: starting %s", self.run_id, stage.__name__)
        try:
            self.warehouse.replace(
                "progress",
                from_records(
                    self.spark, [(self.run_id, stage.__name__)], _PROGRESS_SCHEMA
                ),
            )
            stage()
        except Exception as error:
            try:
                self._log_failure(stage.__name__, error)
                write_alert(self.warehouse, self.run_id)
            except Exception:
                logger.exception(
                    "could not report the failure of stage %s", stage.__name__
                )
            raise

    def _stage_reached(self) -> str | None:
        """Return the last stage started in the output directory, or None if this run did not start it."""
        if not self.warehouse.has("progress"):
            return None
        run_id, stage = self.warehouse.read("progress").first()
        return stage if run_id == self.run_id else None

    def _log_failure(self, stage: str, error: Exception) -> None:
        failure = (ERROR, stage, f"task failed: {str(error)[:_MAX_ERROR_LENGTH]}", 0)
        self.issues.record(
            self.run_id, stage, from_records(self.spark, [failure], _FAILURE_SCHEMA)
        )

    def _classified_events(self) -> DataFrame:
        clean_df, rejected_df = map(
            self.warehouse.read, ("clickstream_clean", "clickstream_rejected")
        )
        return clean_df.unionByName(rejected_df, allowMissingColumns=True)

    def _file(self, feed: Feed) -> str:
        return f"{self.input_dir}/{feed.file_name}"
