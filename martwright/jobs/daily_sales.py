"""Daily sales job: reject invalid files, add line totals to valid ones, and monitor daily totals.

Input is partitioned by day, as in ``<raw_dir>/file_date=2026-05-01/``, with one or more files each. The
job writes a ``sales/file_date=.../`` CSV partition for each valid day, and a ``verdicts`` table with each
day's latest validation status. Columns are matched case-insensitively against each file's header.
Validation checks for missing columns, then corrupt records, then applies the data quality checks in
``rules``. If a day is rejected, its previous output is removed.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    lit,
    regexp_extract,
    when,
    year,
    zeroifnull,
)

from martwright.operators.upserts import replace_keys
from martwright.plans.daily_sales import rules
from martwright.plans.daily_sales.rules import PASSED, SALE_COLUMNS, LOW_SALES_THRESHOLD
from martwright.sources import csv_files
from martwright.sources.csv_records import read_records
from martwright.sources.datasets import SCHEMAS
from martwright.sources.filesystem import exists
from martwright.sources.partitioned import PartitionedTable, replace_partitions
from martwright.sources.schemas import (
    BIGINT,
    DATE,
    TEXT,
    from_records,
    schema_of,
    with_types,
)
from martwright.sources.scratch import working_tables

logger = logging.getLogger(__name__)

CORRUPT_RECORDS_STATUS = "broken records"

_DATE_PARTITION_PATTERN = r"/file_date=(\d{4}-\d\d-\d\d)/[^/]+$"
_SALES_SCHEMA = schema_of(
    **{name: SCHEMAS["daily_sales"][name].dataType for name in SALE_COLUMNS}
)
_PROCESSED_SCHEMA = with_types(SCHEMAS["daily_sales"], total_sales=BIGINT)
_VALIDATION_SCHEMA = schema_of(
    file_date=DATE,
    row_count=BIGINT,
    null_cells=BIGINT,
    negative_prices=BIGINT,
    verdict=TEXT,
)


def ingest_daily_sales(
    spark: SparkSession,
    raw_dir: str,
    processed_dir: str,
    days: Iterable[date] | None = None,
) -> DataFrame:
    """Process all date partitions, or only those in ``days``, and return each day's validation result."""
    if days is None:
        return _process_sales_files(spark, [raw_dir], processed_dir)
    partition_dirs = (f"{raw_dir}/file_date={day}" for day in set(days))
    return _process_sales_files(
        spark, [path for path in partition_dirs if exists(spark, path)], processed_dir
    )


def ingest_sales_file(
    spark: SparkSession, path: str, day: date, processed_dir: str
) -> DataFrame:
    """Process a single unpartitioned file as the sales for ``day``, and return its validation result."""
    return _process_sales_files(spark, [path], processed_dir, day)


def day_of(file: str) -> date:
    """Parse the partition date from a file path. Raise if it is missing, since output and reports are keyed by date."""
    match = re.search(_DATE_PARTITION_PATTERN, file)
    if not match:
        raise ValueError(f"{file} must lie in a folder named file_date=yyyy-MM-dd")
    return date.fromisoformat(match[1])


def read_sales_files(spark: SparkSession, processed_dir: str) -> DataFrame:
    """Read the processed files as an external consumer would, ignoring validation status."""
    path = f"{processed_dir}/sales"
    if not exists(spark, path):
        return from_records(spark, [], _PROCESSED_SCHEMA)
    return (
        spark.read.options(**csv_files.READ_OPTIONS).schema(_PROCESSED_SCHEMA).csv(path)
    )


def read_processed(spark: SparkSession, processed_dir: str) -> DataFrame:
    """Read the processed sales, excluding output from runs that failed before saving their validation results."""
    passed_days = (
        _get_validation_table(spark, processed_dir)
        .read(col("verdict") == PASSED)
        .select("file_date")
    )
    return read_sales_files(spark, processed_dir).join(
        broadcast(passed_days), "file_date", "left_semi"
    )


def reconcile_processed_totals(spark: SparkSession, processed_dir: str) -> DataFrame:
    """Join each day's validation status to the actual row count, units and sales in its processed files."""
    sales_by_day = read_sales_files(spark, processed_dir).groupBy("file_date")
    totals = sales_by_day.agg(
        count("*").alias("rows_stored"),
        F.sum("quantity").alias("units"),
        F.sum("total_sales").alias("total_sales"),
    )
    validation_df = (
        _get_validation_table(spark, processed_dir)
        .read()
        .select("file_date", "verdict")
    )
    return validation_df.join(totals, "file_date", "left").fillna(0)


def daily_status(
    spark: SparkSession, processed_dir: str, floor: int = LOW_SALES_THRESHOLD
) -> DataFrame:
    """Return the validation status, output row count, sales total and alert flag for each ingested day."""
    totals = (
        read_processed(spark, processed_dir)
        .groupBy("file_date")
        .agg(
            count("*").alias("rows_written"), F.sum("total_sales").alias("total_sales")
        )
    )
    status_df = (
        _get_validation_table(spark, processed_dir)
        .read()
        .join(totals, "file_date", "left")
    )
    total_sales = when(col("verdict") == PASSED, zeroifnull("total_sales"))
    return status_df.select(
        "file_date",
        "verdict",
        zeroifnull("rows_written").alias("rows_written"),
        total_sales.alias("total_sales"),
        rules.is_below_threshold(total_sales, floor).alias("alert"),
    )


def sales_alerts(
    spark: SparkSession, processed_dir: str, floor: int = LOW_SALES_THRESHOLD
) -> DataFrame:
    """Return an alert for each processed day with no sales or a total below ``floor``."""
    return rules.build_low_sales_alerts(
        daily_status(spark, processed_dir, floor), floor
    )


def _process_sales_files(
    spark: SparkSession,
    paths: list[str],
    processed_dir: str,
    only_day: date | None = None,
) -> DataFrame:
    """Validate each full day under ``paths``, overwrite or drop its output partition, and return validation results."""
    with working_tables(spark) as store:
        records = read_records(spark, paths, store)
        days = [only_day] if only_day else sorted(set(map(day_of, records.files)))
        file_date = (
            lit(only_day)
            if only_day
            else regexp_extract("file", _DATE_PARTITION_PATTERN, 1).cast("date")
        )
        parsed_df = csv_files.validate_records(
            records, _SALES_SCHEMA, SALE_COLUMNS, str.lower
        ).withColumn("file_date", file_date)

        is_sale = ~col("is_header")
        extra_aggs = {
            "broken": count("problem"),
            "headers": collect_set(when(~is_sale, col("header"))),
        }
        metrics_by_day = {
            row.file_date: row
            for row in rules.validate_sales_files(
                parsed_df, is_sale, **extra_aggs
            ).collect()
        }
        validation_rows = [
            _build_validation_row(day, metrics_by_day.get(day)) for day in days
        ]
        passed_days = [day for day, *_, status in validation_rows if status == PASSED]

        output_dir = f"{processed_dir}/sales"
        days_to_replace = [
            day
            for day in days
            if day in passed_days or exists(spark, f"{output_dir}/file_date={day}")
        ]
        sales = parsed_df.filter(is_sale & col("file_date").isin(passed_days))
        processed_df = sales.select(
            *SALE_COLUMNS, rules.line_total().alias("total_sales"), "file_date"
        )
        replace_partitions(
            processed_df,
            output_dir,
            "file_date",
            days_to_replace,
            "csv",
            csv_files.EXPORT_OPTIONS,
        )

    validation_df = from_records(spark, validation_rows, _VALIDATION_SCHEMA)
    replace_keys(
        _get_validation_table(spark, processed_dir),
        validation_df.select("file_date"),
        validation_df,
    )
    return validation_df


def _build_validation_row(day: date, metrics: Row | None) -> tuple:
    """Build a day's validation row and log any rejection. ``metrics`` is None if all the day's files are empty."""
    metrics = metrics or Row(
        row_count=0, null_cells=0, negative_prices=0, broken=0, headers=[[]]
    )
    missing = [
        name
        for name in SALE_COLUMNS
        if any(name not in map(str.lower, header) for header in metrics.headers)
    ]
    if missing:
        status = csv_files.MISSING_COLUMNS
        detail = f" ({', '.join(missing)})"
    elif metrics.broken:
        status = CORRUPT_RECORDS_STATUS
        detail = f" ({metrics.broken})"
    else:
        status, detail = metrics.verdict, ""
    if status != PASSED:
        logger.error("refused the sales file of %s: %s%s", day, status, detail)
    return day, metrics.row_count, metrics.null_cells, metrics.negative_prices, status


def _get_validation_table(spark: SparkSession, processed_dir: str) -> PartitionedTable:
    return PartitionedTable(
        spark,
        f"{processed_dir}/verdicts",
        _VALIDATION_SCHEMA,
        "year",
        year("file_date"),
    )
