"""Streaming clickstream ingestion that cleans events and quarantines invalid records."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, isnull, lit, to_date, when
from pyspark.sql.streaming import StreamingQuery

from martwright.plans.cleaning.events import classify_events
from martwright.sources.datasets import SCHEMAS
from martwright.sources.filesystem import is_complete, glob_paths
from martwright.sources.schemas import BIGINT, TEXT, TIME, from_records, with_types
from martwright.streaming.event_files import EventFileSource

_STORED_EVENTS_SCHEMA = with_types(
    SCHEMAS["clickstream"],
    event_id=BIGINT,
    customer_id=BIGINT,
    event_timestamp=TIME,
    reject_reason=TEXT,
    raw_record=TEXT,
    table=TEXT,
)


def ingest_events(
    files: EventFileSource,
    output_dir: str,
    checkpoint_dir: str,
    interval: timedelta | None = None,
) -> StreamingQuery:
    """Append each event to the clean or quarantine table. Malformed records are quarantined with their raw text.

    Each micro-batch is parsed once and written to its own directory, partitioned by target table.
    Readers only see completed directories, so a batch is committed to both tables atomically and exactly once.
    """

    def write_batch(raw_df: DataFrame, batch_id: int) -> None:
        batch_dir = f"{output_dir}/batch={batch_id}"
        if not is_complete(files.spark, batch_dir):
            classified_df = classify_events(raw_df).withColumn(
                "reject_reason", coalesce("problem", "reject_reason")
            )
            output_df = classified_df.withColumn(
                "table", when(isnull("reject_reason"), "clean").otherwise("quarantine")
            )
            output_df.select(*_STORED_EVENTS_SCHEMA.names).write.mode(
                "overwrite"
            ).partitionBy("table").parquet(batch_dir)

    return files.each_batch(write_batch, checkpoint_dir, interval)


def read_clean(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the clean events from all committed batches."""
    return (
        _read_stored_events(spark, output_dir)
        .filter(col("table") == "clean")
        .drop("table", "reject_reason", "raw_record")
    )


def read_quarantine(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read quarantined events from committed batches, with ``reject_reason`` and, if malformed, ``raw_record``."""
    return (
        _read_stored_events(spark, output_dir)
        .filter(col("table") == "quarantine")
        .drop("table")
    )


def build_ingest_report(spark: SparkSession, output_dir: str) -> DataFrame:
    """Count the events in both tables by ``outcome`` (``clean`` or the reject reason), date and event type."""
    outcome = coalesce("reject_reason", lit("clean")).alias("outcome")
    return (
        _read_stored_events(spark, output_dir)
        .groupBy(outcome, to_date("event_timestamp").alias("event_date"), "event_type")
        .agg(count("*").alias("events"))
    )


def _read_stored_events(spark: SparkSession, output_dir: str) -> DataFrame:
    batch_dirs = [
        marker.rpartition("/")[0]
        for marker in glob_paths(spark, output_dir, "batch=*/_SUCCESS")
    ]
    if not batch_dirs:
        return from_records(spark, [], _STORED_EVENTS_SCHEMA)
    return (
        spark.read.schema(_STORED_EVENTS_SCHEMA)
        .option("basePath", output_dir)
        .parquet(*batch_dirs)
        .select(*_STORED_EVENTS_SCHEMA.names)
    )
