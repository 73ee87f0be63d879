"""Tests that distributed row numbers, ntiles and running totals match Spark's window functions."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count_distinct,
    desc,
    desc_nulls_last,
    lit,
    ntile,
    row_number,
)

from martwright.operators import ordering
from martwright.operators.skew import MIN_HOT_ROWS
from martwright.sources.schemas import BIGINT, TEXT, from_records, schema_of
from tests.support import largest_partition_share, rows_of, settings


def make_skewed_ledger(spark, hot_key, seed=0):
    """Return ledger entries with one hot key, tied sort values, null amounts and many duplicate rows."""
    rng = random.Random(seed)
    keys = [hot_key] * 4 + ["a", "b", "c", "d"]
    entries = [
        (
            rng.choice(keys),
            rng.choice([None, *range(30)]),
            rng.choice([None, *range(-9, 10)]),
        )
        for _ in range(400)
    ]
    entries += [(hot_key, 7, -1)] * 200 + [(hot_key, None, None)] * 100
    rng.shuffle(entries)
    return from_records(
        spark, entries, schema_of(key=TEXT, turn=BIGINT, amount=BIGINT)
    ).repartition(6)


@pytest.mark.parametrize("hot_key", ["hot", None])
@pytest.mark.parametrize("min_hot_rows", [1, 10**9], ids=["sliced", "plain"])
def test_running_totals_match_standard_window(spark, hot_key, min_hot_rows):
    entries = make_skewed_ledger(spark, hot_key)
    is_negative = (col("total") < 0).cast("int")
    passes = [{"step": lit(1), "total": col("amount")}, {"times_in_red": is_negative}]
    with settings(spark, {MIN_HOT_ROWS: min_hot_rows}):
        actual = ordering.with_running_totals(
            entries, ["key"], ["turn", "amount"], *passes
        )

    step_window = Window.partitionBy("key").orderBy("step")
    expected = (
        entries.withColumn(
            "step",
            row_number().over(Window.partitionBy("key").orderBy("turn", "amount")),
        )
        .withColumn("total", F.sum("amount").over(step_window))
        .withColumn("times_in_red", F.sum(is_negative).over(step_window))
    )
    assert actual.columns == expected.columns
    assert rows_of(actual) == rows_of(expected)


def test_hot_key_with_identical_rows_is_spread_across_partitions(spark):
    duplicates = spark.range(0, 64_000, 1, 1).select(
        lit("hot").alias("key"), lit(1).alias("turn")
    )
    with settings(
        spark,
        {
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.adaptive.coalescePartitions.enabled": True,
        },
    ):
        numbered = ordering.with_running_totals(
            duplicates, ["key"], ["turn"], {"step": lit(1)}
        )
        assert largest_partition_share(numbered) < 0.25
        assert numbered.agg(
            count_distinct("step"), F.min("step"), F.max("step")
        ).first() == (64_000, 1, 64_000)


def test_global_row_number_supports_mixed_sort_directions(spark):
    entries = make_skewed_ledger(spark, "hot")
    order_by = [desc_nulls_last("amount"), asc_nulls_last("key"), col("turn")]
    expected = entries.withColumn("place", row_number().over(Window.orderBy(*order_by)))
    assert rows_of(
        ordering.with_global_row_number(entries, order_by, "place")
    ) == rows_of(expected)


@pytest.mark.parametrize(
    ("row_count", "tiles"), [(0, 3), (2, 3), (7, 3), (8, 3), (9, 3), (101, 10)]
)
def test_with_ntile_matches_builtin_ntile(spark, row_count, tiles):
    df = spark.range(row_count)
    expected = df.withColumn("tile", ntile(tiles).over(Window.orderBy(desc("id"))))
    assert rows_of(ordering.with_ntile(df, [desc("id")], tiles, "tile")) == rows_of(
        expected
    )


def test_surrogate_keys_are_dense_across_uneven_and_empty_partitions(spark):
    df = spark.range(0, 1000, 1, 10).filter(~col("id").between(150, 620))
    keyed = ordering.with_surrogate_key(df, "key")
    assert keyed.columns == ["key", "id"]
    assert rows_of(keyed.select("key")) == [(key,) for key in range(1, 530)]
    assert rows_of(keyed.select("id")) == rows_of(df)


def test_top_per_group_keeps_ties_only_on_request(spark):
    scores = from_records(
        spark,
        [("a", 5), ("a", 5), ("a", 1), (None, 2)],
        schema_of(key=TEXT, score=BIGINT),
    )
    assert rows_of(ordering.top_per_group(scores, ["key"], [desc("score")])) == [
        (None, 2, 1),
        ("a", 5, 1),
    ]
    assert (
        ordering.top_per_group(scores, ["key"], [desc("score")], keep_ties=True).count()
        == 3
    )
