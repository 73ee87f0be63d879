"""Tests that distributed sessionization matches a sequential reference implementation."""

import random
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import expr, lit

from martwright.operators.sessions import (
    build_activity_spans,
    merge_spans,
    count_sessions,
    sessionize,
    sessions,
)
from martwright.operators.skew import MIN_HOT_ROWS
from martwright.sources.schemas import BIGINT, TIME, from_records, schema_of
from tests.support import largest_partition_share, rows_of, settings

GAP = timedelta(minutes=30)
START = datetime(2026, 3, 7, 23, 50)
VISITS_SCHEMA = schema_of(visitor=BIGINT, time=TIME)


def sessionize_sequentially(events, gap):
    """Assign session numbers to each visitor's events in timestamp order, skipping events with nulls."""
    sessionized = []
    for visitor, ts in sorted(event for event in events if None not in event):
        prev_visitor, prev_ts, session_no = (
            sessionized[-1] if sessionized else (None, None, 0)
        )
        sessionized.append(
            (
                visitor,
                ts,
                session_no + (ts - prev_ts > gap) if visitor == prev_visitor else 1,
            )
        )
    return sessionized


def generate_events(start, gap):
    rng = random.Random(5)
    offsets = [
        timedelta(0),
        timedelta(microseconds=1),
        -timedelta(microseconds=1),
        gap / 3,
    ]
    timestamps = [
        start + gap * rng.randrange(120) + rng.choice(offsets) for _ in range(300)
    ]
    return [(rng.choice([None, 1, 1, 1, 2, 3]), ts) for ts in [None, *timestamps]]


@pytest.mark.parametrize(
    ("seconds", "count"), [(0, 1), (1799, 1), (1800, 1), (1801, 2)]
)
def test_new_session_starts_only_when_inactivity_exceeds_gap(spark, seconds, count):
    events = from_records(
        spark, [(1, START), (1, START + timedelta(seconds=seconds))], VISITS_SCHEMA
    )
    assert sessions(events, "visitor", "time", GAP).count() == count


@pytest.mark.parametrize("start", [START, datetime(1969, 12, 31, 23, 59)])
@pytest.mark.parametrize("gap", [GAP, timedelta(seconds=1.5), timedelta(days=3)])
@pytest.mark.parametrize(
    "min_hot_rows", [100, 10**9], ids=["one hot visitor", "none hot"]
)
def test_sessionize_matches_sequential_reference(spark, start, gap, min_hot_rows):
    events = generate_events(start, gap)
    with settings(spark, {MIN_HOT_ROWS: min_hot_rows}):
        assert rows_of(
            sessionize(
                from_records(spark, events, VISITS_SCHEMA), "visitor", "time", gap
            )
        ) == sessionize_sequentially(events, gap)


def test_count_sessions_matches_sequential_reference(spark):
    events = generate_events(START, GAP)

    def compute_expected_counts(visitor):
        visitor_events = [
            event
            for event in sessionize_sequentially(events, GAP)
            if event[0] == visitor
        ]
        session_sizes = list(
            Counter(session_no for _, _, session_no in visitor_events).values()
        )
        return (
            visitor,
            len(visitor_events),
            len(session_sizes),
            session_sizes.count(1),
            visitor_events[-1][1],
        )

    actual = count_sessions(
        from_records(spark, events, VISITS_SCHEMA), "visitor", "time", GAP
    )
    assert rows_of(actual) == [
        compute_expected_counts(visitor) for visitor in (1, 2, 3)
    ]


def test_merging_partial_sessions_matches_full_recompute(spark):
    events = generate_events(START, GAP)

    def build_sessions(batch):
        return sessions(
            from_records(spark, batch, VISITS_SCHEMA), "visitor", "time", GAP
        )

    partial_sessions = build_sessions(events[:200]).unionByName(
        build_sessions(events[200:])
    )
    assert rows_of(merge_spans(partial_sessions, "visitor", GAP)) == rows_of(
        build_sessions(events)
    )


def test_hot_visitor_is_preaggregated_and_spread_across_partitions(spark):
    event_time = expr(
        "TIMESTAMP_NTZ '2026-01-01 00:00:00' + make_dt_interval(0, 0, 0, id)"
    )
    events = spark.range(86_400).select(
        lit(7).alias("visitor"), event_time.alias("time")
    )
    assert build_activity_spans(events, "visitor", "time", GAP).count() == 48
    assert largest_partition_share(sessionize(events, "visitor", "time", GAP)) < 0.3
    assert sessions(events, "visitor", "time", GAP).select("events").collect() == [
        (86_400,)
    ]


@pytest.mark.parametrize("broadcast_limit", ["10m", -1], ids=["broadcast", "shuffled"])
def test_identical_events_stay_spread_across_partitions(spark, broadcast_limit):
    event_time = expr("TIMESTAMP_NTZ '2026-01-01 00:00:00'")
    events = spark.range(0, 80_000, 1, 16).select(
        lit(7).alias("visitor"), event_time.alias("time")
    )
    with settings(
        spark,
        {
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.autoBroadcastJoinThreshold": broadcast_limit,
        },
    ):
        sessionized = sessionize(events, "visitor", "time", GAP)
        assert largest_partition_share(sessionized) < 0.3
        assert sessionized.groupBy("session_no").count().collect() == [(1, 80_000)]


def test_session_gap_must_be_positive(spark):
    with pytest.raises(ValueError, match="positive"):
        sessions(
            from_records(spark, [], VISITS_SCHEMA), "visitor", "time", timedelta(0)
        )
