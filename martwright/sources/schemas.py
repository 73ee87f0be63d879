"""Helpers for defining schemas and conforming DataFrames to them by column name."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from martwright.functions.numeric import finite
from martwright.functions.parsing import parse_as

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
TEXT = StringType()
TIME = TimestampNTZType()


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def with_types(schema: StructType, **columns: DataType) -> StructType:
    """Return a schema with the given column types overridden and any new columns appended."""
    return schema_of(**{field.name: field.dataType for field in schema} | columns)


def text_schema(names: Iterable[str]) -> StructType:
    """Build a schema in which every column is a string."""
    return StructType([StructField(name, TEXT) for name in names])


def column_named(name: str) -> Column:
    """Return a quoted column reference, since names from source files may contain dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns by exact name and cast them to the declared types.

    Extra columns are dropped. Missing columns, unparseable strings, NaN and infinities become null.
    """
    actual_types = {field.name: field.dataType for field in df.schema}

    def cast_field(field: StructField) -> Column:
        if field.name not in actual_types:
            return lit(None).cast(field.dataType)
        column = column_named(field.name)
        if actual_types[field.name] == TEXT:
            return parse_as(column, field.dataType)
        if actual_types[field.name] == DOUBLE:
            column = finite(column)
        return column.cast(field.dataType)

    return df.select(*(cast_field(field).alias(field.name) for field in schema))


def require_known_columns(df: DataFrame, schema: StructType) -> None:
    """Raise if ``df`` has columns that are not in ``schema``, since their values would be lost on write."""
    unknown_columns = sorted(set(df.columns) - set(schema.names))
    if unknown_columns:
        raise ValueError(f"the table has no column named {', '.join(unknown_columns)}")


def from_records(
    spark: SparkSession, records: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from tuples.

    Using Arrow embeds the rows in the query plan, so Spark knows their size and needs no
    Python worker to read them.
    """
    rows = [dict(zip(schema.names, record, strict=True)) for record in records]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )
