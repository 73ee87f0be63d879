"""Tests that streaming jobs produce the same tables as a batch run, including after failures and restarts."""

import csv
import itertools
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, lit

from martwright.plans.cleaning.events import clean_events, get_quarantined_events
from martwright.plans.traffic.reports import customer_sessions, daily_page_views
from martwright.sources import accumulating
from martwright.sources.csv_files import read_csv
from martwright.sources.datasets import SCHEMAS
from martwright.sources.schemas import BIGINT, from_records, schema_of
from martwright.streaming import clickstream
from martwright.streaming.event_files import EventFileSource
from martwright.streaming.sessions import maintain_sessions, session_table
from martwright.streaming.traffic import maintain_traffic, traffic_table
from tests import awkward_tables
from tests.support import rows_of, write_file

EVENTS = awkward_tables.generate_tables(seed=2)["clickstream"]
SUNDAY_NIGHT = datetime(2026, 3, 15, 23, 40)

parametrize_merging_streams = pytest.mark.parametrize(
    ("job", "stored", "one_pass"),
    [
        (maintain_traffic, traffic_table, daily_page_views),
        (maintain_sessions, session_table, customer_sessions),
    ],
    ids=["traffic", "sessions"],
)


class StreamHarness:
    """Manage the input, output and checkpoint directories of one streaming query."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.inbox = base_dir / "inbox"
        self.output = str(base_dir / "output")
        self.checkpoint = str(base_dir / "checkpoint")
        self.inbox.mkdir()
        self._numbers = itertools.count()

    def deliver(self, events):
        with open(
            self.inbox / f"{next(self._numbers)}.csv", "w", encoding="utf-8", newline=""
        ) as file:
            writer = csv.DictWriter(
                file,
                SCHEMAS["clickstream"].names,
                lineterminator="\n",
                quoting=csv.QUOTE_ALL,
            )
            writer.writeheader()
            writer.writerows(events)

    def stream(self):
        return EventFileSource(self.spark, str(self.inbox), max_files_per_batch=1)

    def run(self, job, *batches):
        for events in batches:
            self.deliver(events)
        query = job(self.stream(), self.output, self.checkpoint)
        query.awaitTermination()
        return query

    def everything(self):
        return read_csv(self.spark, str(self.inbox), SCHEMAS["clickstream"])


@pytest.fixture
def feed(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


def make_visits(*timestamps, customer="7"):
    return [
        {"customer_id": customer, "page_url": "/", "event_timestamp": ts.isoformat(" ")}
        for ts in timestamps
    ]


def test_ingest_writes_events_exactly_once_across_restart_and_failed_batch(
    spark, feed, monkeypatch
):
    original_classify = clickstream.classify_events
    fail_on_last_event = assert_true(
        ~col("event_id").eqNullSafe("last"), "crashed"
    ).isNull()

    feed.run(clickstream.ingest_events, EVENTS[:300], EVENTS[300:500])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="crashed"
    ):
        patch.setattr(
            clickstream,
            "classify_events",
            lambda df: original_classify(df.filter(fail_on_last_event)),
        )
        feed.run(clickstream.ingest_events, [*EVENTS[500:], {"event_id": "last"}])
    resumed_query = feed.run(clickstream.ingest_events)

    files_read = sum(progress.numInputRows for progress in resumed_query.recentProgress)
    assert files_read == 1
    assert rows_of(clickstream.read_clean(spark, feed.output)) == rows_of(
        clean_events(feed.everything())
    )
    quarantined_df = clickstream.read_quarantine(spark, feed.output).drop("raw_record")
    assert rows_of(quarantined_df) == rows_of(get_quarantined_events(feed.everything()))
    assert (
        clickstream.build_ingest_report(spark, feed.output)
        .agg(F.sum("events"))
        .first()[0]
        == len(EVENTS) + 1
    )


def test_ingest_maps_columns_by_name_and_quarantines_malformed_records_with_raw_text(
    spark, feed
):
    # These synthetic files are intentionally malformed.
    header = ",".join(SCHEMAS["clickstream"].names[::-1])
    valid_line = "mobile,2026-04-03 10:00:00,/home,click,7,1"
    write_file(
        feed.inbox / "[reversed].csv",
        f'{header}\n"{valid_line}\n{valid_line}\n{valid_line},x\n',
    )
    write_file(feed.inbox / "narrow.csv", "event_id\n2\n")
    feed.run(clickstream.ingest_events)
    clean_row = (1, 7, "click", "/home", datetime(2026, 4, 3, 10), "mobile")
    assert rows_of(clickstream.read_clean(spark, feed.output)) == [clean_row]
    quarantined_df = clickstream.read_quarantine(spark, feed.output).select(
        "reject_reason", "raw_record"
    )
    expected = [
        ("missing columns", "2"),
        ("surplus fields", f"{valid_line},x"),
        ("unclosed quote", f'"{valid_line}'),
    ]
    assert rows_of(quarantined_df) == expected


@parametrize_merging_streams
def test_streaming_output_matches_batch_output(spark, feed, job, stored, one_pass):
    boundary_events = make_visits(datetime.min, datetime.max.replace(microsecond=0))
    feed.run(job, [], EVENTS[:300])
    feed.run(job, [*EVENTS[300:], *boundary_events])
    assert rows_of(stored(spark, feed.output).read()) == rows_of(
        one_pass(clean_events(feed.everything()))
    )


@parametrize_merging_streams
@pytest.mark.parametrize(
    "is_marked", [True, False], ids=["after storing", "between writing and marking"]
)
def test_replaying_failed_batch_is_idempotent(
    spark, feed, monkeypatch, job, stored, one_pass, is_marked
):
    write_marker = accumulating.write_new_file

    def fail_on_commit(*args):
        if is_marked:
            write_marker(*args)
        raise OSError("crashed")

    feed.run(job, EVENTS[:400])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="crashed"
    ):
        patch.setattr(accumulating, "write_new_file", fail_on_commit)
        feed.run(job, EVENTS[400:])
    feed.run(job)
    assert rows_of(stored(spark, feed.output).read()) == rows_of(
        one_pass(clean_events(feed.everything()))
    )


@parametrize_merging_streams
def test_late_event_appends_at_most_two_rows_to_large_partition(
    spark, tmp_path, feed, job, stored, one_pass
):
    events = [
        visit | {"page_url": f"/{n}"}
        for n in range(500)
        for visit in make_visits(SUNDAY_NIGHT, customer=str(n))
    ]
    feed.run(job, events)
    files_before = set(tmp_path.rglob("*.parquet"))
    feed.run(job, make_visits(SUNDAY_NIGHT - timedelta(minutes=5)))
    assert files_before < set(tmp_path.rglob("*.parquet"))
    assert (
        spark.read.parquet(
            *map(str, set(tmp_path.rglob("*.parquet")) - files_before)
        ).count()
        <= 2
    )
    assert rows_of(stored(spark, feed.output).read()) == rows_of(
        one_pass(clean_events(feed.everything()))
    )


def test_accumulating_table_compacts_batches_and_rejects_mismatched_checkpoint(
    spark, tmp_path
):
    schema = schema_of(key=BIGINT, amount=BIGINT)
    table = accumulating.AccumulatingTable(
        spark, str(tmp_path), schema, ["amount"], "part", lit(0), fold_every=2
    )
    for batch_id in range(6):
        assert not table.has_batch(batch_id)
        table.add(
            from_records(spark, [(0, 10), (batch_id + 1, 1), (batch_id, -1)], schema)
        )
        assert rows_of(table.read()) == [(0, 10 * batch_id + 9), (batch_id + 1, 1)]
    assert len(list(tmp_path.iterdir())) == 3
    with pytest.raises(ValueError, match="another checkpoint"):
        table.has_batch(0)


def test_late_event_merges_sessions_across_week_boundary(spark, feed):
    monday_morning = SUNDAY_NIGHT + timedelta(hours=1)
    feed.run(maintain_sessions, make_visits(SUNDAY_NIGHT, monday_morning))
    assert session_table(spark, feed.output).read().count() == 2
    feed.run(maintain_sessions, make_visits(SUNDAY_NIGHT + timedelta(minutes=30)))
    assert rows_of(session_table(spark, feed.output).read()) == [
        (7, SUNDAY_NIGHT, monday_morning, 3)
    ]


def test_late_event_updates_session_spanning_multiple_weeks(spark, feed):
    timestamps = [SUNDAY_NIGHT + timedelta(minutes=30 * step) for step in range(1200)]
    feed.run(
        maintain_sessions,
        make_visits(*timestamps) + make_visits(timestamps[-1], customer="8"),
    )
    feed.run(maintain_sessions, make_visits(SUNDAY_NIGHT + timedelta(days=3)))
    expected = [
        (7, timestamps[0], timestamps[-1], 1201),
        (8, timestamps[-1], timestamps[-1], 1),
    ]
    assert rows_of(session_table(spark, feed.output).read()) == expected


def test_query_with_trigger_interval_stays_active(spark, feed):
    feed.deliver(make_visits(SUNDAY_NIGHT))
    query = maintain_traffic(
        feed.stream(),
        feed.output,
        feed.checkpoint,
        interval=timedelta(milliseconds=100),
    )
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert traffic_table(spark, feed.output).read().first().views == 1
