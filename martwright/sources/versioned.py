"""A versioned table with one row per key and atomic upserts."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct
from pyspark.sql.types import StructType

from martwright.sources.filesystem import (
    literal_path,
    glob_paths,
    publish_file,
    read_file,
)
from martwright.sources.schemas import from_records
from martwright.sources.scratch import working_tables


@dataclass(frozen=True, eq=False)
class VersionedTable:
    """A Parquet table with double-buffered partitions, stored as ``<partition_name>=<value>/side=<0 or 1>``.

    Changes are written to the inactive sides and committed by publishing a version file that points to them.
    Inactive sides contain stale rows, so the table must be accessed through ``read``.
    ``partition_value`` must be a low-cardinality integer derived from ``keys``. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    partition_name: str
    partition_value: Column

    def read(self) -> DataFrame:
        """Return the current snapshot, which stays readable while the next version is written."""
        _, active_sides = self._latest()
        return self._read(active_sides)

    def upsert(self, updates_df: DataFrame, order_col: str) -> None:
        """Upsert ``updates_df``, keeping the existing or incoming row with the highest ``order_col`` per key.

        Ties are broken by the highest values in the remaining columns, in order, with nulls lowest. Only the
        partitions in ``updates_df`` are read and written. An interrupted upsert leaves the table unchanged.
        """
        version, active_sides = self._latest()
        tiebreak_cols = (
            name for name in self.schema.names if name not in (*self.keys, order_col)
        )
        max_row = F.max(struct(order_col, *tiebreak_cols)).alias("winner")
        with working_tables(self.spark) as materialize:
            # Materialize first so that recomputation cannot produce rows outside the partitions collected here.
            updates_df = materialize(updates_df.select(*self.schema.names))
            affected_partitions = {
                value
                for (value,) in updates_df.select(self.partition_value)
                .distinct()
                .collect()
            }
            existing_df = self._read(
                {
                    value: side
                    for value, side in active_sides.items()
                    if value in affected_partitions
                }
            )
            target_sides = {
                value: 1 - active_sides.get(value, 1) for value in affected_partitions
            }
            self._write(
                existing_df.unionByName(updates_df)
                .groupBy(*self.keys)
                .agg(max_row)
                .select(*self.keys, "winner.*"),
                target_sides,
            )
        publish_file(
            self.spark,
            self._version_file(version + 1),
            json.dumps(sorted((active_sides | target_sides).items())).encode(),
        )

    def _latest(self) -> tuple[int, dict[int, int]]:
        """Return the current version number and the active side of each partition."""
        version_files = glob_paths(self.spark, self.path, "_versions/[0-9]*")
        version = max(
            (int(file.rpartition("/")[2]) for file in version_files), default=0
        )
        return version, (
            dict(json.loads(read_file(self.spark, self._version_file(version))))
            if version
            else {}
        )

    def _version_file(self, version: int) -> str:
        return f"{self.path}/_versions/{version}"

    def _read(self, sides: Mapping[int, int]) -> DataFrame:
        if not sides:
            return from_records(self.spark, [], self.schema)
        partition_dirs = (
            f"{self.path}/{self.partition_name}={value}/side={side}"
            for value, side in sides.items()
        )
        return self.spark.read.schema(self.schema).parquet(
            *map(literal_path, partition_dirs)
        )

    def _write(self, df: DataFrame, sides: Mapping[int, int]) -> None:
        is_side_one = self.partition_value.isin(
            [value for value, side in sides.items() if side]
        )
        partitioned_df = df.withColumns(
            {self.partition_name: self.partition_value, "side": is_side_one.cast("int")}
        )
        writer = partitioned_df.hint("rebalance", self.partition_name).write.mode(
            "overwrite"
        )
        writer.option("partitionOverwriteMode", "dynamic").partitionBy(
            self.partition_name, "side"
        ).parquet(self.path)
