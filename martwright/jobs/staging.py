"""Load the shop's source files into staging tables, preserving their raw values."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    format_string,
    inline,
    isnull,
    length,
    lit,
    struct,
    zeroifnull,
)
from pyspark.sql.types import StructField

from martwright.jobs.parallel import run_in_parallel
from martwright.operators.quality import ERROR
from martwright.operators.rows import union_with_source_label, union_all
from martwright.plans.issues.log import MANUAL_RUN, IssueLog
from martwright.plans.issues.reports import summarize_run_alerts
from martwright.sources.csv_files import validate_records
from martwright.sources.csv_records import read_records
from martwright.sources.datasets import SCHEMAS
from martwright.sources.feeds import FEEDS, Feed
from martwright.sources.schemas import TEXT, schema_of
from martwright.sources.scratch import Store, working_tables
from martwright.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

CORRUPT_RECORDS_TABLE = "broken_records"

_STAGE = "load_staging"
_CORRUPT_RECORDS_SCHEMA = schema_of(
    target=TEXT, file=TEXT, reason=TEXT, raw_record=TEXT
)
# Metadata key that flags a staging column as missing from every source file.
_ABSENT = "absent"


def load_staging(
    input_dir: str,
    warehouse: Warehouse,
    run_id: str = MANUAL_RUN,
    feeds: Sequence[Feed] = FEEDS,
) -> dict[str, DataFrame]:
    """Overwrite each staging table with the valid records from its file in ``input_dir``, and return the tables.

    The ``broken_records`` table is overwritten with the raw text and rejection reason of each corrupt
    record. One error per file and reason is logged under ``run_id``.
    """
    spark = warehouse.spark
    feeds_by_name = {feed.name: feed for feed in feeds}
    with working_tables(spark) as store:
        results = run_in_parallel(
            spark,
            feeds_by_name,
            lambda name: _stage_feed(feeds_by_name[name], input_dir, warehouse, store),
        )
        corrupt_dfs = [
            result.broken for result in results.values() if result.broken is not None
        ]
        if corrupt_dfs:
            _quarantine_records(union_all(corrupt_dfs), warehouse, run_id)
        else:
            warehouse.create(CORRUPT_RECORDS_TABLE, _CORRUPT_RECORDS_SCHEMA)
            IssueLog(warehouse).clear(run_id, [_STAGE])
    return {name: result.table for name, result in results.items()}


def run_staging(
    input_dir: str, warehouse: Warehouse, run_id: str, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Stage the given feeds as a standalone run, and return its alert summary."""
    load_staging(input_dir, warehouse, run_id, feeds)
    return write_alert(warehouse, run_id)


def write_alert(warehouse: Warehouse, run_id: str) -> DataFrame:
    """Overwrite ``alert_summary`` with the error and warning counts of a run, and return it."""
    alert = warehouse.replace(
        "alert_summary", summarize_run_alerts(IssueLog(warehouse).read(run_id), run_id)
    )
    logger.info("run %s: %s", run_id, alert.first().subject)
    return alert


def select_source_columns(staging_df: DataFrame) -> DataFrame:
    """Drop the staging columns that were missing from the source file."""
    return staging_df.drop(
        *(field.name for field in staging_df.schema if field.metadata.get(_ABSENT))
    )


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each ``table_name`` with its ``row_count``. Counting Parquet rows reads no column data."""
    return union_with_source_label(
        {name: df.agg(count("*").alias("row_count")) for name, df in tables.items()},
        "table_name",
    )


def staging_report(staging_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return control totals for source reconciliation: row, non-null and character counts per staging column.

    Character counts are computed only for string columns in the source schema.
    """

    def build_control_totals(field: StructField) -> Column:
        total_chars = (
            zeroifnull(F.sum(length(field.name)))
            if field.dataType == TEXT
            else lit(None)
        )
        return struct(
            lit(field.name).alias("column_name"),
            count("*").alias("row_count"),
            count(field.name).alias("filled_count"),
            total_chars.cast("bigint").alias("total_chars"),
        )

    def build_feed_report(feed: Feed) -> DataFrame:
        column_totals = array(*map(build_control_totals, SCHEMAS[feed.dataset]))
        return (
            staging_tables[feed.name]
            .agg(column_totals.alias("columns"))
            .select(inline("columns"))
        )

    return union_with_source_label(
        {feed.name: build_feed_report(feed) for feed in FEEDS}, "table_name"
    )


@dataclass(frozen=True)
class _StagingResult:
    table: DataFrame
    broken: DataFrame | None


def _stage_feed(
    feed: Feed, input_dir: str, warehouse: Warehouse, store: Store
) -> _StagingResult:
    """Stage one feed. Counts are observed during the write, so only files with corrupt records are parsed twice."""
    records = read_records(warehouse.spark, f"{input_dir}/{feed.file_name}", store)
    parsed_df = validate_records(records, feed.staging_schema).filter(~col("is_header"))
    observation = Observation()
    observed_df = parsed_df.observe(
        observation,
        count_if(isnull("problem")).alias("sound"),
        count("problem").alias("broken"),
    )
    column_names = feed.staging_schema.names
    columns = (
        col(name).alias(name, metadata={_ABSENT: name not in records.names})
        for name in column_names
    )
    staging_df = warehouse.replace(
        feed.name, observed_df.filter(isnull("problem")).select(*columns)
    )
    logger.info("staged %d rows in %s", observation.get["sound"], feed.name)
    corrupt_df = parsed_df.dropna(subset="problem").select(
        lit(feed.file_name), "file", "problem", "record"
    )
    return _StagingResult(
        staging_df,
        (
            corrupt_df.toDF(*_CORRUPT_RECORDS_SCHEMA.names)
            if observation.get["broken"]
            else None
        ),
    )


def _quarantine_records(
    corrupt_df: DataFrame, warehouse: Warehouse, run_id: str
) -> None:
    counts = (
        warehouse.replace(CORRUPT_RECORDS_TABLE, corrupt_df)
        .groupBy("target", "reason")
        .agg(count("*").alias("row_count"))
    )
    issue = format_string("%d records set aside: %s", "row_count", "reason")
    IssueLog(warehouse).record(
        run_id, _STAGE, counts.withColumns({"severity": lit(ERROR), "issue": issue})
    )
