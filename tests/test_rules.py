"""Tests for applying user-defined Python rules."""

import math
import operator

from pyspark.sql.functions import col, count, every
from pyspark.sql.types import ArrayType

from martwright.operators.rules import apply_rule, expand_rows, reduce_by_key
from martwright.sources.schemas import BIGINT, INT, TEXT, from_records, schema_of
from tests.support import rows_of, settings


def test_apply_rule_skips_nulls_and_preserves_bigint_precision(spark):
    df = from_records(
        spark, [(None,), (2**62 + 1,), (2**62 + 1,)], schema_of(value=BIGINT)
    ).coalesce(1)
    results = apply_rule(df, "value", lambda value: value + 2, BIGINT, "result").select(
        "result"
    )
    assert rows_of(results) == [(None,), (2**62 + 3,), (2**62 + 3,)]


def test_apply_rule_accepts_array_column(spark):
    df = from_records(spark, [([1, 2],), (None,)], schema_of(values=ArrayType(BIGINT)))
    assert rows_of(apply_rule(df, "values", sum, BIGINT, "values")) == [(None,), (3,)]


def test_expand_rows_emits_zero_or_more_rows_per_value(spark):
    words = from_records(
        spark,
        [(1, "ab"), (2, ""), (3, None), (4, "ab")],
        schema_of(id=BIGINT, word=TEXT),
    )
    letters = expand_rows(
        words.coalesce(1), "word", enumerate, schema_of(place=INT, letter=TEXT)
    )
    assert letters.columns == ["id", "place", "letter"]
    assert rows_of(letters) == [(1, 0, "a"), (1, 1, "b"), (4, 0, "a"), (4, 1, "b")]


def test_reduce_by_key_is_independent_of_batching_and_partitioning(spark):
    records = [
        (key, side, 6 * i)
        for i in range(1, 40)
        for key in (None, 2**62 + 1)
        for side in "lr"
    ]
    df = from_records(
        spark,
        [*records, (5, "l", None), (6, "l", 35)],
        schema_of(key=BIGINT, side=TEXT, n=BIGINT),
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 3}):
        reduced = rows_of(
            reduce_by_key(
                df, ["key", "side"], "n", {"divisor": math.gcd, "largest": max}
            )
        )
    assert reduced == [
        (None, "l", 6, 234),
        (None, "r", 6, 234),
        (6, "l", 35, 35),
        (2**62 + 1, "l", 6, 234),
        (2**62 + 1, "r", 6, 234),
    ]


def test_reduce_by_key_handles_partition_larger_than_task_buffer(spark):
    df = spark.range(0, 260_000, 1, 1).withColumn("key", col("id") % 130_000)
    reduced = reduce_by_key(df, ["key"], "id", {"total": operator.add})
    assert reduced.agg(
        count("*"), every(col("total") == col("key") * 2 + 130_000)
    ).first() == (130_000, True)
