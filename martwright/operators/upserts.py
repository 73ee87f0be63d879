"""Key-based upserts into partitioned tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from martwright.operators.skew import join_lookup
from martwright.sources.partitioned import PartitionedTable


def replace_keys(table: PartitionedTable, keys: DataFrame, updates: DataFrame) -> None:
    """Replace the stored rows matching ``keys`` with ``updates``, deleting keys that have no replacement.

    The columns of ``keys`` must determine the partition, and ``updates`` must contain no other keys.
    Only the affected partitions are rewritten. The operation is idempotent.
    """
    partitions = table.partitions_of(keys)
    unchanged_df = join_lookup(
        table.read_partitions(partitions), keys.distinct(), keys.columns, "left_anti"
    )
    table.replace_partitions(unchanged_df.unionByName(updates), partitions)
