"""Incrementally sessionize clickstream events by customer.

A late event may extend an existing session or merge two. Spark's built-in session windows would delay
emitting open sessions and drop events behind the watermark, so the session table holds the state instead.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, sequence, when
from pyspark.sql.streaming import StreamingQuery

from martwright.functions.dates import week_index
from martwright.operators.sessions import build_activity_spans, merge_spans
from martwright.plans.cleaning.events import clean_events
from martwright.plans.traffic.reports import SESSION_GAP
from martwright.sources.accumulating import AccumulatingTable
from martwright.sources.schemas import BIGINT, TIME, schema_of
from martwright.streaming.batches import cached
from martwright.streaming.event_files import EventFileSource

_SESSIONS_SCHEMA = schema_of(
    customer_id=BIGINT, session_start=TIME, session_end=TIME, events=BIGINT
)

# Sentinel partition for the rare sessions that span more than two calendar weeks. No real week has this index.
_LONG_SESSIONS_PARTITION = 1 << 30


def session_table(spark: SparkSession, path: str) -> AccumulatingTable:
    """Open the session table, partitioned by session end week."""
    first_week = week_index("session_start")
    last_week = week_index("session_end")
    end_week = when(last_week - first_week <= 1, last_week).otherwise(
        _LONG_SESSIONS_PARTITION
    )
    return AccumulatingTable(
        spark, path, _SESSIONS_SCHEMA, ["events"], "end_week", end_week
    )


def maintain_sessions(
    files: EventFileSource,
    path: str,
    checkpoint_dir: str,
    interval: timedelta | None = None,
    gap: timedelta = SESSION_GAP,
) -> StreamingQuery:
    """Merge clean events from incoming files into the session table.

    Each micro-batch writes only the sessions it creates and retractions (negative event counts) for those they replace.
    """

    def merge_batch(raw_df: DataFrame, batch_id: int) -> None:
        table = session_table(raw_df.sparkSession, path)
        if table.has_batch(batch_id):
            return
        with cached(
            build_activity_spans(
                clean_events(raw_df), "customer_id", "event_timestamp", gap
            )
        ) as new_spans_df:
            existing_df = _read_candidate_sessions(table, new_spans_df, gap)
            merged_df = merge_spans(
                existing_df.unionByName(new_spans_df), "customer_id", gap
            )
            table.add(
                merged_df.unionByName(existing_df.withColumn("events", -col("events")))
            )

    return files.each_batch(merge_batch, checkpoint_dir, interval)


def _read_candidate_sessions(
    table: AccumulatingTable, new_spans_df: DataFrame, gap: timedelta
) -> DataFrame:
    """Read sessions within ``gap`` of each customer's new activity range, pruning partitions by week."""
    start = col("session_start")
    end = col("session_end")
    candidate_week = explode(
        sequence(week_index(start - gap), week_index(end + gap) + 1)
    )
    weeks = [
        _LONG_SESSIONS_PARTITION,
        *(week for (week,) in new_spans_df.select(candidate_week).distinct().collect()),
    ]
    bounds_df = new_spans_df.groupBy("customer_id").agg(
        (F.min(start) - gap).alias("from"), (F.max(end) + gap).alias("until")
    )
    changes_df = (
        table.changes()
        .filter(col(table.partition_name).isin(weeks))
        .join(bounds_df, "customer_id")
    )
    return table.total(
        changes_df.filter((end >= col("from")) & (start <= col("until")))
    )
