"""Incrementally aggregate daily page views from clickstream events."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from martwright.functions.dates import week_index
from martwright.plans.cleaning.events import clean_events
from martwright.plans.traffic.reports import daily_page_views
from martwright.sources.accumulating import AccumulatingTable
from martwright.sources.schemas import BIGINT, DATE, TEXT, schema_of
from martwright.streaming.event_files import EventFileSource

_COUNT_COLUMNS = ("views", "mobile_views", "desktop_views")
_PAGE_VIEWS_SCHEMA = schema_of(
    event_date=DATE, page_url=TEXT, **dict.fromkeys(_COUNT_COLUMNS, BIGINT)
)


def traffic_table(spark: SparkSession, path: str) -> AccumulatingTable:
    """Open the table of view counts per day and page, partitioned by week."""
    return AccumulatingTable(
        spark,
        path,
        _PAGE_VIEWS_SCHEMA,
        _COUNT_COLUMNS,
        "week",
        week_index("event_date"),
    )


def maintain_traffic(
    files: EventFileSource,
    path: str,
    checkpoint_dir: str,
    interval: timedelta | None = None,
) -> StreamingQuery:
    """Aggregate incoming clean events into the traffic table, writing one row per day and page in each micro-batch."""

    def merge_batch(raw_df: DataFrame, batch_id: int) -> None:
        table = traffic_table(raw_df.sparkSession, path)
        if not table.has_batch(batch_id):
            table.add(daily_page_views(clean_events(raw_df)))

    return files.each_batch(merge_batch, checkpoint_dir, interval)
