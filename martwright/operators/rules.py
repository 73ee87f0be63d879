"""Apply user-defined Python rules to a DataFrame in Arrow batches on the executors.

Use these only for logic that Spark's built-in functions cannot express. Rules must be
deterministic, because tasks can be retried. Nulls are never passed to a rule.
"""

from __future__ import annotations

import functools
import itertools
import operator
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, inline
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

# Number of Arrow batches a task reduces at a time, which bounds its memory usage.
_BATCHES_PER_REDUCE = 20
_RESULTS_PER_BATCH = 10_000


def apply_rule(
    df: DataFrame,
    column: str,
    rule: Callable[[Any], Any],
    result_type: DataType,
    output_col: str,
) -> DataFrame:
    """Add ``output_col`` with the result of applying ``rule`` to each value of ``column``.

    For non-nested types, the rule is called once per distinct value in a batch, not once per row.
    """
    return df.withColumn(output_col, _apply_arrow_udf(rule, column, result_type))


def expand_rows(
    df: DataFrame,
    column: str,
    rule: Callable[[Any], Iterable[tuple]],
    result_schema: StructType,
) -> DataFrame:
    """Emit one row per tuple returned by ``rule``, replacing ``column`` with the ``result_schema`` fields."""
    structs = _apply_arrow_udf(
        lambda value: list(rule(value)), column, ArrayType(result_schema)
    )
    return df.select(*(name for name in df.columns if name != column), inline(structs))


def _apply_arrow_udf(
    rule: Callable[[Any], Any], column: str, result_type: DataType
) -> Column:
    arrow_type = to_arrow_type(result_type)

    def map_values(values: pa.Array) -> pa.Array:
        return pa.array(
            [None if value is None else rule(value) for value in values.to_pylist()],
            arrow_type,
        )

    def apply(values: pa.Array) -> pa.Array:
        if pa.types.is_nested(values.type):
            return map_values(values)
        encoded = values.dictionary_encode()
        return map_values(encoded.dictionary).take(encoded.indices)

    return arrow_udf(apply, result_type)(column)


def reduce_by_key(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    rules: Mapping[str, Callable[[Any, Any], Any]],
) -> DataFrame:
    """Reduce each key's values with associative, commutative rules, producing one column per rule.

    Each task pre-aggregates its rows, so only a few partial results are shuffled for a hot key.
    Results have the same type as ``column``. Keys with only null values are omitted.
    """
    value_type = df.schema[column].dataType
    schema = StructType(
        [*df.select(*keys).schema, *(StructField(name, value_type) for name in rules)]
    )
    arrow_schema, keys = to_arrow_schema(schema), list(keys)

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in itertools.batched(batches, _BATCHES_PER_REDUCE):
            groups = (
                pa.Table.from_batches(chunk)
                .group_by(keys)
                .aggregate([("_value", "list")])
            )
            lists = groups["_value_list"].combine_chunks()
            # NumPy converts numeric arrays to Python lists ten times as fast as Arrow does.
            is_numeric = pa.types.is_integer(
                lists.type.value_type
            ) or pa.types.is_floating(lists.type.value_type)
            values = (
                lists.values.to_numpy().tolist()
                if is_numeric
                else lists.values.to_pylist()
            )
            values_per_key = [
                values[start:end]
                for start, end in itertools.pairwise(lists.offsets.to_numpy())
            ]
            results = (
                [functools.reduce(rule, group) for group in values_per_key]
                for rule in rules.values()
            )
            yield from pa.table(
                [*groups.select(keys).columns, *results], schema=arrow_schema
            ).to_batches()

    def combine(left: dict, right: dict) -> dict:
        return left | {
            name: rule(left[name], right[name]) for name, rule in rules.items()
        }

    def merge_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partials = (row for batch in batches for row in batch.to_pylist())
        groups = itertools.groupby(partials, operator.itemgetter(*keys))
        for chunk in itertools.batched(
            (functools.reduce(combine, group) for _, group in groups),
            _RESULTS_PER_BATCH,
        ):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    non_null_df = df.select(*keys, col(column).alias("_value")).dropna(subset="_value")
    partial_results = non_null_df.mapInArrow(pre_aggregate, schema)
    return (
        partial_results.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(merge_sorted, schema)
    )
