"""Sessionization: group each key's events into sessions separated by an inactivity gap.

Time is divided into buckets one gap wide. Events in the same bucket always share a session, so they
are pre-aggregated into one *span* (start, end, count). The window that detects session boundaries
then reads at most one row per bucket (48 a day for a 30-minute gap), however many events the key has.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lag, lead, lit

from martwright.operators.rows import drop_null_rows
from martwright.operators.skew import HotKeys, join_lookup
from martwright.sources.scratch import materialize


def sessions(
    events: DataFrame, key: str, time: str, gap: timedelta, **count_conditions: Column
) -> DataFrame:
    """Return one row per session: the key, ``session_start``, ``session_end`` and ``events``.

    Each entry in ``count_conditions`` adds a column counting the session's matching events.
    """
    return merge_spans(
        build_activity_spans(events, key, time, gap, **count_conditions), key, gap
    )


def count_sessions(
    events: DataFrame, key: str, time: str, gap: timedelta, **count_conditions: Column
) -> DataFrame:
    """Return ``events``, ``sessions``, single-event sessions (``bounced``) and ``last_seen`` per key.

    Each span is only compared with the previous and next one, which avoids building full sessions.
    Each entry in ``count_conditions`` adds a column counting the matching events.
    """
    window = Window.partitionBy(key).orderBy("session_start")
    gap_before = col("session_start") - lag("session_end").over(window)
    gap_after = lead("session_start").over(window) - col("session_end")
    is_start, is_end = (
        coalesce(idle_time > lit(gap), lit(True))
        for idle_time in (gap_before, gap_after)
    )
    return (
        build_activity_spans(events, key, time, gap, **count_conditions)
        .withColumns({"opens": is_start, "closes": is_end})
        .groupBy(key)
        .agg(
            F.sum("events").alias("events"),
            count_if("opens").alias("sessions"),
            count_if((col("events") == 1) & col("opens") & col("closes")).alias(
                "bounced"
            ),
            F.max("session_end").alias("last_seen"),
            *(F.sum(name).alias(name) for name in count_conditions),
        )
    )


def sessionize(
    events: DataFrame,
    key: str,
    time: str,
    gap: timedelta,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Add ``session_no``, starting at 1 per key in time order. Events with a null key or time are dropped.

    Non-skewed keys use a single window over their events. Hot keys get their session numbers from a
    join on the time bucket instead. Pass ``hot_keys`` if they can be detected more cheaply upstream.
    """
    hot_keys = HotKeys.find(events, [key]) if hot_keys is None else hot_keys
    valid_events = drop_null_rows(events, key).filter(col(time).isNotNull())
    sessionized = _assign_session_numbers(
        valid_events.filter(~hot_keys.is_hot), key, time, time, gap
    )
    if not hot_keys:
        return sessionized

    hot_df = materialize(events.filter(hot_keys.is_hot))
    spans = _assign_session_numbers(
        build_activity_spans(hot_df, key, time, gap),
        key,
        "session_start",
        "session_end",
        gap,
    )
    session_lookup = materialize(
        spans.select(key, _cell("session_start", gap).alias("_cell"), "session_no")
    )
    hot_sessionized = join_lookup(
        _with_time_bucket(hot_df, key, time, gap),
        session_lookup,
        [key, "_cell"],
        "inner",
    )
    return sessionized.unionByName(hot_sessionized.drop("_cell"))


def build_activity_spans(
    events: DataFrame, key: str, time: str, gap: timedelta, **count_conditions: Column
) -> DataFrame:
    """Aggregate events into spans, which have the session schema but may still need merging."""
    return (
        _with_time_bucket(events, key, time, gap)
        .groupBy(key, "_cell")
        .agg(
            F.min(time).alias("session_start"),
            F.max(time).alias("session_end"),
            count("*").alias("events"),
            *(
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ),
        )
        .drop("_cell")
    )


def merge_spans(spans: DataFrame, key: str, gap: timedelta) -> DataFrame:
    """Merge spans that overlap or are within ``gap`` of each other. Sessions are also valid input spans."""
    count_cols = spans.drop(key, "session_start", "session_end").columns
    return (
        _assign_session_numbers(spans, key, "session_start", "session_end", gap)
        .groupBy(key, "session_no")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            *(F.sum(name).alias(name) for name in count_cols),
        )
        .drop("session_no")
    )


def _with_time_bucket(
    events: DataFrame, key: str, time: str, gap: timedelta
) -> DataFrame:
    return drop_null_rows(events, key).withColumn("_cell", _cell(time, gap))


def _cell(time: str, gap: timedelta) -> Column:
    if gap <= timedelta(0):
        raise ValueError("the session gap must be positive")
    return F.window(time, f"{gap // timedelta(microseconds=1)} microseconds").start


def _assign_session_numbers(
    df: DataFrame, key: str, start_col: str, end_col: str, gap: timedelta
) -> DataFrame:
    window = Window.partitionBy(key).orderBy(start_col)
    last_activity = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    running_break_count = count_if("_is_break").over(window)
    return (
        df.withColumn("_is_break", col(start_col) - last_activity > lit(gap))
        .withColumn("session_no", running_break_count + 1)
        .drop("_is_break")
    )
