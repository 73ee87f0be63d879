"""Read and write CSV with headers, using the ``csv_records`` grammar. A path is a file or a directory of part files.

Columns are resolved by name against each file's header. Strings are read verbatim, and empty fields become null.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat_ws,
    count,
    get,
    greatest,
    inline,
    lit,
    raise_error,
    struct,
    when,
)
from pyspark.sql.types import NumericType, StructType

from martwright.functions.labels import first_match
from martwright.functions.parsing import is_integer, is_number, parse_as
from martwright.sources.csv_records import Records, read_records
from martwright.sources.filesystem import require_safe_to_overwrite
from martwright.sources.schemas import (
    BIGINT,
    DOUBLE,
    TEXT,
    column_named,
    conform_to_schema,
    schema_of,
)

MISSING_COLUMNS = "missing columns"
UNREADABLE_NUMBER = "unreadable number"

# Spark's built-in CSV parser is only used to read back files written with ``WRITE_OPTIONS``.
READ_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "enforceSchema": False,
}
WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
# Files are not splittable in ``multiLine`` mode, so cap the size of the part files that Spark reads back.
EXPORT_OPTIONS = {**WRITE_OPTIONS, "maxRecordsPerFile": 250_000}

_KIND_TO_TYPE = {"integer": BIGINT, "number": DOUBLE, "text": TEXT}

# Common representations of a missing or non-finite number.
_BLANK_OR_NON_FINITE_PATTERN = r"(?i)\A *([+-]?(nan|inf|infinity))? *\z"


def read_csv_as_strings(spark: SparkSession, path: str) -> DataFrame:
    """Read all columns as strings, named from the header. Malformed records raise an error."""
    records = read_records(spark, path)
    indices = {name: _place([name]) for name in records.names}
    problem = coalesce(
        *(when(index < 0, MISSING_COLUMNS) for index in indices.values()), "problem"
    )
    error = raise_error(concat_ws(": ", "file", problem, "record"))
    df = records.rows.filter(~col("is_header")).filter(
        when(problem.isNull(), True).otherwise(error)
    )
    return df.select(
        *(_get_field(index).alias(name) for name, index in indices.items())
    )


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read CSV with ``schema``, or infer one from all rows if omitted. Malformed records raise an error."""
    raw_df = read_csv_as_strings(spark, path)
    if schema is None:
        kinds = infer_column_kinds(raw_df).collect()
        schema = schema_of(
            **{row.column_name: _KIND_TO_TYPE[row.kind] for row in kinds}
        )
    return conform_to_schema(raw_df, schema)


def validate_records(
    records: Records,
    schema: StructType,
    required: Collection[str] = (),
    normalize_name: Callable[[str], str] = str,
) -> DataFrame:
    """Add the typed columns of ``schema`` to each record and set ``problem`` to its first validation error.

    Besides CSV syntax errors, this flags unparseable numbers and files missing a column that is
    ``required`` or present in other files. ``normalize_name`` maps a header name to a schema column name.
    """
    header_names = {
        name: [
            raw_name for raw_name in records.names if normalize_name(raw_name) == name
        ]
        for name in schema.names
    }
    indices = {name: _place(aliases) for name, aliases in header_names.items()}
    fields = {name: _get_field(index) for name, index in indices.items()}
    typed = {
        column.name: parse_as(fields[column.name], column.dataType) for column in schema
    }
    missing_conditions = (
        indices[name] < 0
        for name, aliases in header_names.items()
        if aliases or name in required
    )
    numeric_columns = (
        column.name for column in schema if isinstance(column.dataType, NumericType)
    )
    unparseable_conditions = (
        typed[name].isNull() & ~fields[name].rlike(_BLANK_OR_NON_FINITE_PATTERN)
        for name in numeric_columns
    )
    problem = coalesce(
        *(when(condition, MISSING_COLUMNS) for condition in missing_conditions),
        "problem",
        *(
            when(condition & ~col("is_header"), UNREADABLE_NUMBER)
            for condition in unparseable_conditions
        ),
    )
    return records.rows.withColumns({"problem": problem, **typed})


def write_csv(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with CSV part files, each with a header and a capped row count, and read them back."""
    require_safe_to_overwrite(rows.sparkSession, path)
    rows.write.mode("overwrite").options(**EXPORT_OPTIONS).csv(path)
    return rows.sparkSession.read.options(**READ_OPTIONS).schema(rows.schema).csv(path)


def infer_column_kinds(df: DataFrame) -> DataFrame:
    """Classify each string column as ``integer``, ``number`` or ``text``, in one pass over all rows.

    A column is ``text`` if it has any non-numeric value or only nulls. Returns one row per column:
    ``column_name``, ``kind`` and ``filled_count``.
    """

    def profile_column(name: str) -> Column:
        field = column_named(name)
        type_rank = (
            when(~is_number(field), 2)
            .when(is_integer(field), 0)
            .when(field.isNotNull(), 1)
        )
        kind = first_match(
            {"integer": F.max(type_rank) == 0, "number": F.max(type_rank) == 1}, "text"
        )
        return struct(
            lit(name).alias("column_name"),
            kind.alias("kind"),
            count(field).alias("filled_count"),
        )

    return df.agg(array(*map(profile_column, df.columns)).alias("columns")).select(
        inline("columns")
    )


def _place(header_names: list[str]) -> Column:
    """Return the zero-based index of one of ``header_names`` in a record's header, or -1 if none is present."""
    positions = [array_position("header", name) for name in header_names] or [lit(0)]
    return functools.reduce(greatest, positions).cast("int") - 1


def _get_field(index: Column) -> Column:
    value = get("fields", index)
    return when(value != "", value)
