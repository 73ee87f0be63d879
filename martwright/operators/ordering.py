"""Distributed row numbers, ntiles and running totals that avoid single-task bottlenecks.

An unpartitioned window, or a window over a hot key, runs in a single task. These operators use sorted
range partitions instead, processing each independently and then adding an offset from the preceding ones.
"""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    lag,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from martwright.functions.numeric import divide_truncated
from martwright.operators.skew import HotKeys, get_shuffle_partitions, with_salt
from martwright.sources.schemas import BIGINT, INT, from_records, schema_of
from martwright.sources.scratch import Store, materialize

Order = Sequence[Column | str]

# ``monotonically_increasing_id`` stores the row index within a partition in the lower 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1


def top_rows(df: DataFrame, order: Order, limit: int) -> DataFrame:
    """Return the top ``limit`` rows with a leading ``position`` column. Each task emits only its local top rows."""
    position = row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(limit).select(position.alias("position"), "*")


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    limit: int = 1,
    keep_ties: bool = False,
) -> DataFrame:
    """Return the top ``limit`` rows per group with their ``rank``. With ``keep_ties``, tied rows share a rank.

    Spark also applies the rank limit before the shuffle, so large groups are pruned map-side.
    """
    rank = (F.rank() if keep_ties else row_number()).over(
        Window.partitionBy(*keys).orderBy(*order)
    )
    return df.withColumn("rank", rank).filter(col("rank") <= limit)


def with_surrogate_key(
    df: DataFrame,
    output_col: str,
    condition: Column | None = None,
    store: Store = materialize,
) -> DataFrame:
    """Prepend a surrogate key column of consecutive integers starting at 1, without shuffling the rows.

    If ``condition`` is given, only matching rows are numbered and the rest get null.
    """
    if condition is None:
        numbered_df, _ = _assign_row_numbers(
            _materialize_partitions(df, store), output_col
        )
    else:
        numbered_df, _ = _assign_row_numbers(
            _materialize_partitions(df.sortWithinPartitions(condition.desc()), store),
            output_col,
            condition,
        )
    return numbered_df.select(output_col, *df.columns)


def with_global_row_number(df: DataFrame, order: Order, output_col: str) -> DataFrame:
    """Add a global row number starting at 1. ``order`` should have no ties."""
    numbered_df, _ = _assign_row_numbers(
        _materialize_sorted_partitions(df, order), output_col
    )
    return numbered_df


def with_ntile(df: DataFrame, order: Order, n_tiles: int, output_col: str) -> DataFrame:
    """Assign ordered rows to ``n_tiles`` equal-sized buckets numbered from 1. Earlier buckets take the remainder."""
    numbered_df, row_count = _assign_row_numbers(
        _materialize_sorted_partitions(df, order), output_col
    )
    tile_size, remainder = divmod(row_count, n_tiles)
    row_index = col(output_col) - 1
    in_larger_tile = row_index < remainder * (tile_size + 1)
    tile_index = when(
        in_larger_tile, divide_truncated(row_index, tile_size + 1)
    ).otherwise(divide_truncated(row_index - remainder, max(tile_size, 1)))
    return numbered_df.withColumn(output_col, (tile_index + 1).cast("int"))


def with_running_totals(
    df: DataFrame, keys: Sequence[str], order: Order, *passes: Mapping[str, Column]
) -> DataFrame:
    """Add running totals per key in ``order``. The window frame is row-based, so tied rows accumulate one by one.

    Each of ``passes`` maps output column names to the amounts to sum, and may reference columns from
    earlier passes. Null amounts are ignored, and a total is null until its first non-null amount. Summing
    ``lit(1)`` yields row numbers. Only hot keys are range-partitioned; the rest use a standard window.
    """
    hot_keys = HotKeys.find(df, keys)
    non_hot_df = df.filter(~hot_keys.is_hot)
    for amounts in passes:
        non_hot_df = _add_running_sums(
            non_hot_df, Window.partitionBy(*keys).orderBy(*order), amounts
        )
    if not hot_keys:
        return non_hot_df
    n_partitions = min(
        sum(hot_keys.parts_per_bucket.values()), get_shuffle_partitions(df)
    )
    return non_hot_df.unionByName(
        _compute_partitioned_totals(
            df.filter(hot_keys.is_hot), keys, order, passes, n_partitions
        )
    )


def with_partitioned_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    amounts: Mapping[str, Column],
    store: Store = materialize,
) -> DataFrame:
    """Add running totals like ``with_running_totals``, but range-partition every key.

    Suited to tables with a few large groups. If ``keys`` is empty, the totals span the whole table.
    """
    if not keys:
        return with_partitioned_running_totals(
            df.withColumn("_all", lit(0)), ["_all"], order, amounts, store
        ).drop("_all")
    return _compute_partitioned_totals(
        df, keys, order, [amounts], get_shuffle_partitions(df), store
    )


def with_lag(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    value: Column,
    output_col: str,
    store: Store = materialize,
) -> DataFrame:
    """Add the previous row's ``value`` per key, or null for a key's first row. Keys must not be null.

    Hot keys use distributed row numbering and a self-join to the previous row; the rest use a standard window.
    """
    hot_keys = HotKeys.find(df, keys)
    non_hot_df = df.filter(~hot_keys.is_hot).withColumn(
        output_col, lag(value).over(Window.partitionBy(*keys).orderBy(*order))
    )
    if not hot_keys:
        return non_hot_df
    numbered_df = with_partitioned_running_totals(
        df.filter(hot_keys.is_hot), keys, order, {"_nth": lit(1)}, store
    )
    shifted_df = numbered_df.select(
        *keys, (col("_nth") + 1).alias("_nth"), value.alias(output_col)
    )
    return non_hot_df.unionByName(
        numbered_df.join(shifted_df, [*keys, "_nth"], "left").drop("_nth")
    )


def _materialize_partitions(df: DataFrame, store: Store = materialize) -> DataFrame:
    """Materialize each row with its partition ID (``_slice``) and index within that partition (``_place``).

    Spark may partition the same plan differently on each execution, so both columns must be
    materialized before they can be reused across steps.
    """
    row_index = monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
    return store(df.withColumns({"_slice": spark_partition_id(), "_place": row_index}))


def _materialize_sorted_partitions(df: DataFrame, order: Order) -> DataFrame:
    return _materialize_partitions(
        df.repartitionByRange(*order).sortWithinPartitions(*order)
    )


def _assign_row_numbers(
    df: DataFrame, output_col: str, condition: Column | bool = True
) -> tuple[DataFrame, int]:
    """Number matching rows from 1 and also return their count. They must come first in each materialized partition."""
    condition = lit(condition)
    partition_counts = dict(
        sorted(df.groupBy("_slice").agg(count_if(condition)).collect())
    )
    *starts, end = itertools.accumulate(partition_counts.values(), initial=1)
    offsets_df = from_records(
        df.sparkSession,
        zip(partition_counts, starts, strict=True),
        schema_of(_slice=INT, _first=BIGINT),
    )
    numbered_df = df.join(broadcast(offsets_df), "_slice")
    numbered_df = numbered_df.withColumn(
        output_col, when(condition, col("_first") + col("_place"))
    )
    return numbered_df.drop("_slice", "_place", "_first"), end - 1


def _add_running_sums(
    df: DataFrame, window: WindowSpec, amounts: Mapping[str, Column]
) -> DataFrame:
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumns(
        {
            name: F.sum(amount).over(cumulative_window)
            for name, amount in amounts.items()
        }
    )


def _compute_partitioned_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    passes: Sequence[Mapping[str, Column]],
    n_partitions: int,
    store: Store = materialize,
) -> DataFrame:
    # Set the partition count explicitly, or Spark would coalesce partitions of identical rows, which compress well.
    partitioned_df = (
        with_salt(df, "_salt")
        .repartitionByRange(n_partitions, *keys, *order, "_salt")
        .drop("_salt")
    )
    materialized_df = _materialize_partitions(
        partitioned_df.sortWithinPartitions(*keys, *order), store
    )
    totals_df = materialized_df.repartitionById(n_partitions, "_slice")
    for pass_index, amounts in enumerate(passes):
        # The first pass does not depend on earlier totals, so its offsets need not wait for the shuffle.
        offsets_df = _compute_partition_offsets(
            totals_df if pass_index else materialized_df, keys, amounts
        )
        totals_df = _add_running_sums_with_offsets(totals_df, offsets_df, keys, amounts)
    return totals_df.drop("_slice", "_place")


def _compute_partition_offsets(
    df: DataFrame, keys: Sequence[str], amounts: Mapping[str, Column]
) -> DataFrame:
    """Sum each key's amounts over the preceding partitions.

    Only a partition's first key can continue from an earlier one, so there is at most one row per partition.
    """
    key_window = Window.partitionBy(*keys).orderBy("_slice")
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        df.groupBy("_slice", *keys)
        .agg(*(F.sum(amount).alias(name) for name, amount in amounts.items()))
        .select(
            "_slice",
            struct(*keys).alias("_key"),
            struct(
                *(F.sum(name).over(preceding_window).alias(name) for name in amounts)
            ).alias("_carry"),
            row_number().over(key_window).alias("_part"),
        )
        .filter(col("_part") > 1)
        .drop("_part")
    )


def _add_running_sums_with_offsets(
    df: DataFrame,
    offsets_df: DataFrame,
    keys: Sequence[str],
    amounts: Mapping[str, Column],
) -> DataFrame:
    def add_offset(name: str) -> Column:
        local_total = col(name)
        offset = col("_carry")[name]
        return coalesce(local_total + offset, local_total, offset)

    return (
        _add_running_sums(
            df, Window.partitionBy("_slice", *keys).orderBy("_place"), amounts
        )
        .withColumn("_key", struct(*keys))
        .join(broadcast(offsets_df), ["_slice", "_key"], "left")
        .withColumns({name: add_offset(name) for name in amounts})
        .drop("_key", "_carry")
    )
