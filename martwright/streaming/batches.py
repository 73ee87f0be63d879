"""Shared helpers for starting streaming queries and processing micro-batches."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

_FILE_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def stream_file_paths(
    spark: SparkSession, directory: str, **options: object
) -> DataFrame:
    """Stream the ``path`` of each new file in a directory or its subdirectories, without reading its contents."""
    files_df = spark.readStream.load(
        directory,
        "binaryFile",
        _FILE_LISTING_SCHEMA,
        recursiveFileLookup=True,
        **options,
    )
    return files_df.select("path")


def start(
    writer: DataStreamWriter, checkpoint_dir: str, interval: timedelta | None
) -> StreamingQuery:
    """Start a query that triggers every ``interval``, or if None, processes the available input and stops."""
    writer = writer.option("checkpointLocation", checkpoint_dir)
    if interval is None:
        return writer.trigger(availableNow=True).start()
    return writer.trigger(processingTime=f"{interval.total_seconds()} seconds").start()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame until the context exits. Lost blocks are recomputed from the source files."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
