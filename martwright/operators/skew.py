"""Hot key detection and salting for skewed joins.

Spark's AQE skew join optimization is not enough here. It measures compressed bytes, so it misses
runs of identical rows, and it does not apply when one side was just aggregated by the join key.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    pmod,
    sequence,
    when,
    xxhash64,
)

from martwright.sources.schemas import column_named

# Spark config key and default for the row count above which a key is worth salting.
MIN_HOT_ROWS = "spark.martwright.minHotRows"
_DEFAULT_MIN_HOT_ROWS = "10000"

_BUCKETS_PER_TASK = 16
# Splits smaller than the average partition keep the load balanced when several hash to the same task.
_SPLITS_PER_TASK_SHARE = 4


@dataclass(frozen=True, eq=False)
class HotKeys:
    """Keys with more rows than the average shuffle partition. Falsy if there are none.

    Keys are tracked by hash ``bucket``, so detection takes a single aggregation with a bounded
    result size. The few non-skewed keys that share a bucket with a hot key are also treated as hot.
    """

    bucket: Column
    parts_per_bucket: Mapping[int, int]

    @classmethod
    def find(cls, df: DataFrame, keys: Sequence[str]) -> HotKeys:
        """Detect hot keys by counting rows per bucket. Triggers one job that reads only the key columns."""
        num_tasks = get_shuffle_partitions(df)
        bucket = pmod(xxhash64(*keys), num_tasks * _BUCKETS_PER_TASK).cast("int")
        sizes = Counter(dict(df.groupBy(bucket).count().collect()))
        threshold = max(
            sizes.total() / num_tasks,
            int(df.sparkSession.conf.get(MIN_HOT_ROWS, _DEFAULT_MIN_HOT_ROWS)),
        )
        hot_buckets = (
            (index, size) for index, size in sizes.most_common() if size > threshold
        )
        return cls(
            bucket,
            {
                index: math.ceil(_SPLITS_PER_TASK_SHARE * size / threshold)
                for index, size in hot_buckets
            },
        )

    def __bool__(self) -> bool:
        return bool(self.parts_per_bucket)

    @property
    def is_hot(self) -> Column:
        """Whether a row's key is hot."""
        return self.bucket.isin(list(self.parts_per_bucket)) if self else lit(False)

    @property
    def parts(self) -> Column:
        """The number of salt values for a row's key: 1 unless it is hot."""
        parts_map = map_from_arrays(
            lit(list(self.parts_per_bucket)), lit(list(self.parts_per_bucket.values()))
        )
        return when(self.is_hot, parts_map[self.bucket]).otherwise(1)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_salt(df: DataFrame, salt_col: str) -> DataFrame:
    """Add a unique salt to each row, so that even duplicate rows can go to different partitions.

    A retried task may read its rows in a different order but must partition them the same way.
    To keep the salt deterministic, rows are first sorted by a hash of all their columns.
    """
    columns = [column_named(column) for column in df.columns]
    row_hash = xxhash64(*columns, *(column.isNull() for column in columns))
    return df.sortWithinPartitions(row_hash).withColumn(
        salt_col, monotonically_increasing_id()
    )


def join_lookup(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed fact table to a lookup table with one row per key.

    Spark broadcasts a lookup that is within its broadcast threshold. A larger one uses a shuffle
    join with the hot keys of ``facts`` salted. Salting reads every fact column, so pass only those
    needed. ``how`` must be ``inner`` or one of the left join types.
    """
    facts, lookup = _with_common_key_types(facts, lookup, keys)
    if _fits_broadcast(lookup) or not (hot_keys := HotKeys.find(facts, keys)):
        return facts.join(lookup, list(keys), how)
    facts, lookup = _salt_join_sides(facts, lookup, keys, hot_keys, "_part")
    return facts.join(lookup, [*keys, "_part"], how).drop("_part")


def join_many_to_many(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner-join two DataFrames, either of which may have hot keys."""
    left, right = _with_common_key_types(left, right, keys)
    if _fits_broadcast(left) or _fits_broadcast(right):
        return left.join(right, list(keys))
    left_hot_keys = HotKeys.find(left, keys)
    right_hot_keys = HotKeys.find(right, keys)
    salt_cols = []
    if left_hot_keys:
        left, right = _salt_join_sides(left, right, keys, left_hot_keys, "_left_part")
        salt_cols.append("_left_part")
    if right_hot_keys:
        right, left = _salt_join_sides(right, left, keys, right_hot_keys, "_right_part")
        salt_cols.append("_right_part")
    return left.join(right, [*keys, *salt_cols]).drop(*salt_cols)


def _with_common_key_types(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Cast join keys to a common type, as a union would, so equal keys have the same hash on both sides."""
    left_keys = left.select(*keys)
    right_keys = right.select(*keys)
    if left_keys.dtypes == right_keys.dtypes:
        return left, right
    key_casts = {
        key.name: col(key.name).cast(key.dataType)
        for key in left_keys.union(right_keys).schema
    }
    return left.withColumns(key_casts), right.withColumns(key_casts)


def _salt_join_sides(
    skewed_df: DataFrame,
    other_df: DataFrame,
    keys: Sequence[str],
    hot_keys: HotKeys,
    salt_col: str,
) -> tuple[DataFrame, DataFrame]:
    """Salt ``skewed_df`` and replicate each row of ``other_df`` once per salt value of its key."""
    return (
        with_salt(skewed_df, salt_col).withColumn(
            salt_col, pmod(F.hash(salt_col), hot_keys.parts)
        ),
        other_df.withColumn(salt_col, explode(sequence(lit(0), hot_keys.parts - 1))),
    )


def _fits_broadcast(df: DataFrame) -> bool:
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return estimated_bytes <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
