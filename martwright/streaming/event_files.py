"""Streaming file source for clickstream events."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit, when
from pyspark.sql.streaming import StreamingQuery

from martwright.sources.csv_files import validate_records
from martwright.sources.csv_records import read_records
from martwright.sources.datasets import SCHEMAS
from martwright.sources.filesystem import literal_path
from martwright.sources.scratch import working_tables
from martwright.streaming.batches import stream_file_paths, start

_EVENTS_SCHEMA = SCHEMAS["clickstream"]


@dataclass(frozen=True)
class EventFileSource:
    """A directory monitored for event files in CSV or another Spark-supported format."""

    spark: SparkSession
    folder: str
    file_format: str = "csv"
    max_files_per_batch: int | None = None

    def each_batch(
        self,
        batch_handler: Callable[[DataFrame, int], None],
        checkpoint_dir: str,
        interval: timedelta | None,
    ) -> StreamingQuery:
        """Start a query that calls ``batch_handler`` with the raw events and ID of each micro-batch.

        As in batch jobs, each CSV file is parsed using its own header, and large files are split across tasks.
        Malformed records have null event fields, the error in ``problem`` and the original text in ``raw_record``.
        """
        read_options = (
            {"maxFilesPerTrigger": self.max_files_per_batch}
            if self.max_files_per_batch
            else {}
        )
        if self.file_format != "csv":
            events_df = self.spark.readStream.load(
                self.folder, self.file_format, _EVENTS_SCHEMA, **read_options
            )
            events_df = events_df.withColumns(
                dict.fromkeys(("problem", "raw_record"), lit(None).cast("string"))
            )
            return start(
                events_df.writeStream.foreachBatch(batch_handler),
                checkpoint_dir,
                interval,
            )

        def process_csv_batch(files_df: DataFrame, batch_id: int) -> None:
            paths = [literal_path(path) for (path,) in files_df.collect()]
            with working_tables(self.spark) as materialize:
                records = read_records(self.spark, paths, materialize)
                validated_df = validate_records(
                    records, _EVENTS_SCHEMA, required=_EVENTS_SCHEMA.names
                ).filter(~col("is_header"))
                event_cols = (
                    when(isnull("problem"), col(name)).alias(name)
                    for name in _EVENTS_SCHEMA.names
                )
                raw_record = when(isnotnull("problem"), col("record")).alias(
                    "raw_record"
                )
                batch_handler(
                    validated_df.select(*event_cols, "problem", raw_record), batch_id
                )

        files_df = stream_file_paths(self.spark, self.folder, **read_options)
        return start(
            files_df.writeStream.foreachBatch(process_csv_batch),
            checkpoint_dir,
            interval,
        )
