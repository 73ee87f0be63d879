"""Process daily sales files as they arrive."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from martwright.jobs.daily_sales import day_of, ingest_daily_sales
from martwright.streaming.batches import stream_file_paths, start


def watch_daily_sales(
    spark: SparkSession,
    raw_dir: str,
    processed_dir: str,
    checkpoint_dir: str,
    interval: timedelta | None = None,
) -> StreamingQuery:
    """Run the daily sales job for each day that receives a new file. Read the result with ``daily_status``.

    The stream only lists new files. The job reprocesses each affected day in full and overwrites its
    output, so part files that arrive separately are all included and batch retries are idempotent.
    """

    def process_batch(files_df: DataFrame, _batch_id: int) -> None:
        ingest_daily_sales(
            spark,
            raw_dir,
            processed_dir,
            [day_of(path) for (path,) in files_df.collect()],
        )

    return start(
        stream_file_paths(spark, raw_dir).writeStream.foreachBatch(process_batch),
        checkpoint_dir,
        interval,
    )
