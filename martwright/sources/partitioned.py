"""Partitioned tables that support overwriting individual partitions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from martwright.sources.filesystem import find_data_file, exists
from martwright.sources.schemas import INT, from_records, with_types


def replace_partitions(
    df: DataFrame,
    path: str,
    partition_col: str,
    partitions: Iterable[object],
    file_format: str = "parquet",
    options: Mapping[str, object] | None = None,
) -> None:
    """Overwrite partitions with ``df``, leaving all other partitions unchanged.

    ``partitions`` lists the values of ``partition_col`` (numbers, dates or simple strings) to overwrite.
    Dynamic partition overwrite commits only after all new files are written, so ``df`` may be derived
    from the existing data. It skips partitions that receive no rows, so those are truncated separately.
    """
    spark = df.sparkSession

    def make_writer(output_df: DataFrame) -> DataFrameWriter:
        return (
            output_df.write.format(file_format)
            .options(**(options or {}))
            .mode("overwrite")
        )

    old_files = {
        directory: find_data_file(spark, directory)
        for directory in (f"{path}/{partition_col}={value}" for value in partitions)
    }
    make_writer(df).option("partitionOverwriteMode", "dynamic").partitionBy(
        partition_col
    ).save(path)
    for directory, old_file in old_files.items():
        was_skipped = (
            exists(spark, old_file)
            if old_file
            else find_data_file(spark, directory) is None
        )
        if was_skipped:
            make_writer(from_records(spark, [], df.drop(partition_col).schema)).save(
                directory
            )


@dataclass(frozen=True, eq=False)
class PartitionedTable:
    """A Parquet table stored in ``<partition_name>=<partition_value>`` directories.

    ``partition_value`` must be a low-cardinality integer expression, such as a week or a hash bucket.
    Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_name: str
    partition_value: Column

    def read(self, predicate: Column | None = None) -> DataFrame:
        """Read the table, which is empty until first written. ``predicate`` may reference the partition column."""
        schema = with_types(self.schema, **{self.partition_name: INT})
        if exists(self.spark, self.path):
            df = self.spark.read.schema(schema).parquet(self.path)
        else:
            df = from_records(self.spark, [], schema)
        return (df if predicate is None else df.filter(predicate)).drop(
            self.partition_name
        )

    def read_partitions(self, partitions: Iterable[object]) -> DataFrame:
        """Read only the given partitions."""
        return self.read(col(self.partition_name).isin(list(partitions)))

    def partitions_of(self, df: DataFrame) -> set:
        """Return the distinct partition values for the rows in ``df``."""
        return {
            value for (value,) in df.select(self.partition_value).distinct().collect()
        }

    def append(self, df: DataFrame) -> None:
        """Append rows, creating the table if it does not exist."""
        self._arranged(df).write.mode("append").partitionBy(
            self.partition_name
        ).parquet(self.path)

    def replace_partitions(self, df: DataFrame, partitions: Iterable[object]) -> None:
        """Overwrite ``partitions``, and any other partitions present in ``df``, with the rows of ``df``."""
        replace_partitions(
            self._arranged(df), self.path, self.partition_name, partitions
        )

    def _arranged(self, df: DataFrame) -> DataFrame:
        partitioned_df = df.select(
            *self.schema.names, self.partition_value.alias(self.partition_name)
        )
        # Rebalance to write one file per small partition and split large partitions across tasks.
        return partitioned_df.hint("rebalance", self.partition_name)
