"""An aggregate table updated incrementally from small batches of deltas, without a full rewrite."""

from __future__ import annotations

import functools
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martwright.sources.filesystem import glob_paths, write_new_file
from martwright.sources.schemas import INT, from_records, with_types


@dataclass(frozen=True, eq=False)
class AccumulatingTable:
    """A merge-on-read table that sums ``amounts``, grouped by the other columns. All-zero totals are dropped.

    Each batch is written once to its own directory and is committed as soon as its marker file exists.
    Every ``fold_every``-th batch also compacts the preceding directories into the next level, so readers
    scan only a few dozen directories. Directory names are reused. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: StructType
    amounts: Sequence[str]
    partition_name: str
    partition_value: Column
    fold_every: int = 16

    def read(self) -> DataFrame:
        """Return the current totals. Filters on the grouping keys are pushed down to the file scan."""
        return self.total(self.changes())

    def changes(self) -> DataFrame:
        """Return the committed deltas before aggregation, including the partition column."""
        return self._read(self._folders(self._batches()))

    def total(self, changes: DataFrame) -> DataFrame:
        """Sum the deltas by key, dropping rows whose totals are all zero."""
        keys = [name for name in self.schema.names if name not in self.amounts]
        totals = changes.groupBy(*keys).agg(
            *(F.sum(name).alias(name) for name in self.amounts)
        )
        return totals.filter(" OR ".join(f"{name} != 0" for name in self.amounts))

    def has_batch(self, batch_id: int) -> bool:
        """Return whether a batch is already committed. Raise unless it is the latest batch or the next one."""
        batch_count = self._batches()
        if batch_id not in (batch_count - 1, batch_count):
            raise ValueError(
                f"{self.path} holds {batch_count} batches, so batch {batch_id} is from another checkpoint"
            )
        return batch_id < batch_count

    def add(self, changes: DataFrame) -> None:
        """Commit the next batch atomically. An interrupted write leaves the table unchanged."""
        batch_count = self._batches()
        current_dirs = self._folders(batch_count)
        next_dirs = self._folders(batch_count + 1)
        (output_dir,) = next_dirs - current_dirs
        df = self.total(
            changes.unionByName(
                self._read(current_dirs - next_dirs).drop(self.partition_name)
            )
        )
        df = df.withColumn(self.partition_name, self.partition_value).hint(
            "rebalance", self.partition_name
        )
        # Sorting enables data skipping for reads that filter on a few keys.
        writer = df.sortWithinPartitions(
            self.partition_name, *self.schema.names
        ).write.mode("overwrite")
        writer.option("partitionOverwriteMode", "static").partitionBy(
            self.partition_name
        ).parquet(output_dir)
        write_new_file(self.spark, f"{output_dir}/_batches-{batch_count + 1}", b"")

    def _batches(self) -> int:
        markers = glob_paths(self.spark, self.path, "changes-*/_batches-*")
        return max((int(marker.rpartition("-")[2]) for marker in markers), default=0)

    def _folders(self, batch_count: int) -> set[str]:
        """Return the active directories. Each digit of ``batch_count`` in base ``fold_every`` is one level's count."""
        directories, level = set(), 0
        while batch_count:
            batch_count, digit = divmod(batch_count, self.fold_every)
            directories |= {
                f"{self.path}/changes-{level}-{index}" for index in range(digit)
            }
            level += 1
        return directories

    def _read(self, directories: set[str]) -> DataFrame:
        schema = with_types(self.schema, **{self.partition_name: INT})
        dfs = [
            self.spark.read.schema(schema).parquet(directory)
            for directory in sorted(directories)
        ]
        return (
            functools.reduce(DataFrame.unionByName, dfs)
            if dfs
            else from_records(self.spark, [], schema)
        )
