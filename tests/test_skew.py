"""Tests that skew-aware joins match standard joins and spread hot keys across partitions."""

import pytest
from pyspark.sql.functions import col, isnull, when

from martwright.operators.skew import (
    MIN_HOT_ROWS,
    HotKeys,
    join_lookup,
    join_many_to_many,
    with_salt,
)
from martwright.sources.schemas import BIGINT, from_records, schema_of
from tests.support import largest_partition_share, rows_of, settings


@pytest.fixture(autouse=True)
def nothing_fits_a_broadcast(spark):
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 32,
        },
    ):
        yield


def make_skewed_df(spark, hot_key, value_col):
    """Return 2,000 rows with distinct keys plus 58,000 identical hot-key rows, in two partitions."""
    is_cold = col("id") < 2000
    return spark.range(0, 60_000, 1, 2).select(
        when(is_cold, col("id")).otherwise(hot_key).alias("key"),
        when(is_cold, -col("id")).alias(value_col),
    )


def count_row_occurrences(df):
    return rows_of(df.groupBy(*df.columns).count())


def test_only_keys_above_skew_threshold_are_hot(spark):
    skewed = make_skewed_df(spark, None, "fact")
    with settings(spark, {MIN_HOT_ROWS: 1}):
        assert not HotKeys.find(spark.range(60_000), ["id"])
    with settings(spark, {MIN_HOT_ROWS: 59_000}):
        assert not HotKeys.find(skewed, ["key"])

    hot_rows = skewed.filter(HotKeys.find(skewed, ["key"]).is_hot)
    assert hot_rows.filter(isnull("key")).count() == 58_000
    assert hot_rows.count() < 58_020


def test_salt_is_independent_of_row_order_within_partition(spark):
    def salt_records(records):
        return rows_of(
            with_salt(
                from_records(spark, records, schema_of(a=BIGINT, b=BIGINT)).coalesce(1),
                "salt",
            )
        )

    records = [(1, None), (None, 1), (2, 2), (None, None), (2, 2), (3, 1)]
    assert salt_records(records) == salt_records(records[::-1])
    assert len({salt for _, _, salt in salt_records(records)}) == len(records)


@pytest.mark.parametrize(
    ("hot_key", "how"),
    [(6, "inner"), (6, "left"), (6, "left_semi"), (7, "left_anti"), (None, "left")],
)
def test_lookup_join_spreads_hot_key_across_partitions(spark, hot_key, how):
    facts = make_skewed_df(spark, hot_key, "fact")
    lookup = spark.range(0, 3000, 2).select(
        col("id").alias("key"), (col("id") * 10).alias("value")
    )
    joined = join_lookup(facts, lookup, ["key"], how)
    assert count_row_occurrences(joined) == count_row_occurrences(
        facts.join(lookup, "key", how)
    )
    assert largest_partition_share(joined) < 0.25


def test_many_to_many_join_handles_skew_on_both_sides(spark):
    left = make_skewed_df(spark, 6, "from_left")
    right = make_skewed_df(spark, 7, "from_right")
    joined = join_many_to_many(left, right, ["key"])
    assert count_row_occurrences(joined) == count_row_occurrences(
        left.join(right, "key")
    )
    assert largest_partition_share(joined) < 0.25


@pytest.mark.parametrize("threshold", [-1, 10_000], ids=["shuffled", "broadcast"])
@pytest.mark.parametrize("join", [join_lookup, join_many_to_many])
def test_shuffle_and_broadcast_joins_handle_mismatched_key_types(
    spark, join, threshold
):
    facts = make_skewed_df(spark, 6, "fact")
    lookup = spark.range(9).select(col("id").cast("int").alias("key"), "id")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        assert count_row_occurrences(
            join(facts, lookup, ["key"]).dropna(subset="id")
        ) == count_row_occurrences(facts.join(lookup, "key"))
