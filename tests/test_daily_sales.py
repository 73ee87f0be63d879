"""The daily sales batch and streaming jobs, tested on small synthetic files."""

from datetime import date, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from martwright.jobs import daily_sales
from martwright.streaming.daily_sales import watch_daily_sales
from tests.support import rows_of, write_file

HEADER = "Order_ID,Product,Quantity,Price,City\n"

FILES = {
    1: HEADER + '1,"Grinder 12"", matte",2,50000, Varnholt\n2,Tea,-1,0,Varnholt\n',
    2: HEADER + "3,Tea,3,33333,Varnholt\n",
    3: HEADER + "4,Tea,1,-5,Varnholt\n5,,1,5,Varnholt\n",
    4: HEADER + "6,Tea,1,-5,Varnholt\n7,Tea,1,5,Varnholt\n",
    5: HEADER,
    6: "order_id,product,price,quantity,city\n8,Tea,5,-1,Varnholt\n",
    7: "order_id,product,city\n9,Tea,Varnholt\n",
    8: HEADER + "1,Tea,1,2,500,Varnholt\n",
    9: HEADER + '1,Tea,1,2,"Varnholt\n2,,1,-5,Varnholt\n',
    10: HEADER + "1,Tea,1,$9,Varnholt\n",
}

EXPECTED_STATUS = [
    (date(2026, 5, 1), "passed", 2, 100_000, False),
    (date(2026, 5, 2), "passed", 1, 99_999, True),
    (date(2026, 5, 3), "null values", 0, None, False),
    (date(2026, 5, 4), "negative prices", 0, None, False),
    (date(2026, 5, 5), "passed", 0, 0, True),
    (date(2026, 5, 6), "passed", 1, -5, True),
    (date(2026, 5, 7), "missing columns", 0, None, False),
    *((date(2026, 5, day), "broken records", 0, None, False) for day in (8, 9, 10)),
]


@pytest.fixture
def processed(tmp_path):
    return str(tmp_path / "processed")


@pytest.fixture
def deliver(tmp_path):
    def write_raw_files(files):
        for day, content in files.items():
            write_file(
                tmp_path / "raw" / f"file_date=2026-05-{day:02}" / "sales.csv", content
            )
        return str(tmp_path / "raw")

    return write_raw_files


def test_invalid_files_are_fully_rejected_without_blocking_other_dates(
    spark, deliver, processed, caplog
):
    daily_sales.ingest_daily_sales(spark, deliver(FILES), processed)
    assert rows_of(daily_sales.daily_status(spark, processed)) == EXPECTED_STATUS
    first_sale = (
        date(2026, 5, 1),
        1,
        'Grinder 12", matte',
        2,
        50_000,
        " Varnholt",
        100_000,
    )
    assert rows_of(daily_sales.read_processed(spark, processed))[0] == first_sale
    assert "refused the sales file of 2026-05-04: negative prices" in caplog.messages
    assert (
        "refused the sales file of 2026-05-07: missing columns (quantity, price)"
        in caplog.messages
    )
    assert rows_of(daily_sales.sales_alerts(spark, processed)) == [
        (date(2026, 5, 2), 99_999, "ALERT: Sales dropped to 99999"),
        (date(2026, 5, 5), 0, "ALERT: Sales dropped to 0"),
        (date(2026, 5, 6), -5, "ALERT: Sales dropped to -5"),
    ]


def test_reingestion_reads_and_overwrites_only_requested_partitions(
    spark, deliver, processed
):
    daily_sales.ingest_daily_sales(spark, deliver(FILES), processed)
    raw_dir = deliver({1: FILES[4], 2: HEADER, 3: FILES[2], 4: FILES[2]})
    validation_df = daily_sales.ingest_daily_sales(
        spark, raw_dir, processed, [date(2026, 5, day) for day in (1, 2, 3)]
    )
    assert validation_df.count() == 3
    assert rows_of(daily_sales.daily_status(spark, processed)) == [
        (date(2026, 5, 1), "negative prices", 0, None, False),
        (date(2026, 5, 2), "passed", 0, 0, True),
        (date(2026, 5, 3), "passed", 1, 99_999, True),
        *EXPECTED_STATUS[3:],
    ]
    stored_dates_df = daily_sales.read_sales_files(spark, processed).select("file_date")
    assert rows_of(stored_dates_df) == [(date(2026, 5, 3),), (date(2026, 5, 6),)]


def test_headerless_file_is_rejected_and_missing_partition_is_skipped(
    spark, deliver, processed
):
    raw_dir = deliver({1: ""})
    daily_sales.ingest_daily_sales(spark, raw_dir, processed)
    assert daily_sales.ingest_daily_sales(
        spark, raw_dir, processed, [date(2026, 5, 2)]
    ).isEmpty()
    assert rows_of(daily_sales.reconcile_processed_totals(spark, processed)) == [
        (date(2026, 5, 1), "missing columns", 0, 0, 0)
    ]


def test_filtering_alerts_by_date_prunes_other_partitions(
    spark, tmp_path, deliver, processed
):
    daily_sales.ingest_daily_sales(
        spark, deliver({1: FILES[1], 2: FILES[2]}), processed
    )
    write_file(
        tmp_path / "processed" / "sales" / "file_date=2026-05-01" / "part-9.csv",
        "a,wrong,header\n1,2,3\n",
    )
    assert (
        len(
            daily_sales.sales_alerts(spark, processed)
            .filter("file_date = '2026-05-02'")
            .collect()
        )
        == 1
    )


def test_no_alerts_without_processed_data(spark, processed):
    assert daily_sales.sales_alerts(spark, processed).isEmpty()


def test_file_outside_date_partition_raises_error(spark, tmp_path, processed):
    with pytest.raises(ValueError, match="file_date=yyyy-MM-dd"):
        daily_sales.ingest_daily_sales(
            spark, write_file(tmp_path / "sales.csv", FILES[1]), processed
        )


def test_stream_processes_each_date_exactly_once_across_restart_and_crash(
    spark, tmp_path, deliver, processed, monkeypatch
):
    def run_stream(days):
        raw_dir = deliver({day: FILES[day] for day in days})
        watch_daily_sales(
            spark, raw_dir, processed, str(tmp_path / "checkpoint")
        ).awaitTermination()

    def simulate_crash(*_args):
        raise OSError("crashed after writing the sales")

    run_stream([6, 2, 4])
    original_partition_files = sorted(
        (tmp_path / "processed" / "sales" / "file_date=2026-05-02").iterdir()
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="crashed"
    ):
        patch.setattr(daily_sales, "replace_keys", simulate_crash)
        run_stream([1, 3])
    run_stream([5, 7, 8, 9, 10])

    assert rows_of(daily_sales.daily_status(spark, processed)) == EXPECTED_STATUS
    assert (
        sorted((tmp_path / "processed" / "sales" / "file_date=2026-05-02").iterdir())
        == original_partition_files
    )


def test_stream_includes_late_arriving_files_in_daily_totals(
    spark, tmp_path, deliver, processed
):
    raw_dir = deliver({2: FILES[2]})
    watch_daily_sales(
        spark, raw_dir, processed, str(tmp_path / "checkpoint")
    ).awaitTermination()
    write_file(
        tmp_path / "raw" / "file_date=2026-05-02" / "more.csv",
        HEADER + "9,Tea,1,1,Varnholt\n",
    )
    watch_daily_sales(
        spark, raw_dir, processed, str(tmp_path / "checkpoint")
    ).awaitTermination()
    assert rows_of(daily_sales.daily_status(spark, processed)) == [
        (date(2026, 5, 2), "passed", 2, 100_000, False)
    ]


def test_stream_starts_with_empty_source_directory(spark, tmp_path, deliver, processed):
    (tmp_path / "raw").mkdir()
    query = watch_daily_sales(
        spark,
        deliver({}),
        processed,
        str(tmp_path / "checkpoint"),
        timedelta(milliseconds=100),
    )
    try:
        query.processAllAvailable()
        write_file(tmp_path / "outbox" / "sales.csv", FILES[1])
        (tmp_path / "outbox").rename(tmp_path / "raw" / "file_date=2026-05-01")
        query.processAllAvailable()
    finally:
        query.stop()
    assert rows_of(daily_sales.daily_status(spark, processed)) == EXPECTED_STATUS[:1]
