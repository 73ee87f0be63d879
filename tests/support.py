"""Helpers for building small test tables and comparing results."""

import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import col, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema

from martwright.sources.datasets import SCHEMAS, table_path
from martwright.sources.schemas import from_records, schema_of

_DUCKDB_TYPES = {"string": "VARCHAR", "int": "INTEGER", "timestamp_ntz": "TIMESTAMP"}


def write_tables(data_dir, **tables):
    """Write all raw tables from lists of dicts. Omitted tables are empty and omitted columns are null."""
    for name, schema in SCHEMAS.items():
        arrow_table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(schema)
        )
        pq.write_table(arrow_table, table_path(data_dir, name), row_group_size=100)
    return str(data_dir)


def write_file(path, content):
    """Write text verbatim, creating parent directories, and return the path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content.encode())
    return str(path)


def table(spark, name, rows):
    """Create a DataFrame from dicts using the named raw table's schema. Omitted columns are null."""
    schema = SCHEMAS[name]
    return from_records(
        spark, [[row.get(column) for column in schema.names] for row in rows], schema
    )


def evaluate(spark, column_fn, data_type, values):
    """Apply a column function to each value and collect the results."""
    df = from_records(spark, [(value,) for value in values], schema_of(value=data_type))
    return [row[0] for row in df.select(column_fn(col("value"))).collect()]


def assert_maps(spark, column_fn, data_type, expected):
    """Assert that a column function maps each key of ``expected`` to its value."""
    assert (
        dict(
            zip(expected, evaluate(spark, column_fn, data_type, expected), strict=True)
        )
        == expected
    )


def largest_partition_share(df):
    """Return the fraction of a DataFrame's rows in its largest partition."""
    row_counts = [
        count
        for _, count in df.select(spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .collect()
    ]
    return max(row_counts) / sum(row_counts)


def rows_of(df):
    """Return a DataFrame's rows as sorted tuples, nulls first."""
    return _sort_rows(map(tuple, df.collect()))


def run_sql(statement, data_dir):
    """Run a DuckDB statement over a directory of raw tables; return its (column, type) pairs and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        result = connection.sql(statement)
        return (
            list(zip(result.columns, map(str, result.types), strict=True)),
            result.fetchall(),
        )


def assert_matches_sql(df, statement, data_dir, ordered=False):
    """Assert that column names, types and rows match the DuckDB result. Doubles are compared with a tolerance."""
    columns, expected = run_sql(statement, data_dir)
    assert [
        (name, _DUCKDB_TYPES.get(dtype, dtype.upper())) for name, dtype in df.dtypes
    ] == columns
    actual = [tuple(row) for row in df.collect()]
    if not ordered:
        actual = _sort_rows(actual)
        expected = _sort_rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session config, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-12, abs_tol=1e-12)
    return got == wanted


def _sort_rows(rows):
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
