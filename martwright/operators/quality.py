"""Data quality: non-blocking checks, validations that raise on failure, and key constraint tests."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    format_string,
    inline,
    isnull,
    least,
    lit,
    struct,
    when,
)

from martwright.functions.numeric import finite
from martwright.functions.parsing import parse_date
from martwright.functions.text import empty_to_null
from martwright.operators.rows import union_with_source_label
from martwright.sources.schemas import (
    BIGINT,
    DATE,
    DOUBLE,
    TEXT,
    column_named,
    from_records,
    schema_of,
)

ERROR, WARNING, INFO = "ERROR", "WARNING", "INFO"

FINDINGS_SCHEMA = schema_of(
    check_name=TEXT, severity=TEXT, row_count=BIGINT, latest_date=DATE, issue=TEXT
)


class DataQualityError(ValueError):
    """Raised when data fails a blocking validation."""


@dataclass(frozen=True, eq=False)
class Check:
    """A data quality check that counts violations in one column.

    ``row_count`` and ``latest_date`` are aggregate expressions. ``message`` follows the count in the finding.
    """

    name: str
    severity: str
    column: str
    row_count: Column
    message: str
    latest_date: Column | None = None


def duplicate_keys(column: str) -> Check:
    """Count duplicates beyond each key's first occurrence. Null keys are treated as equal."""
    duplicate_count = (
        count("*") - count_distinct(column) - least(count_if(isnull(column)), lit(1))
    )
    return Check(
        "duplicate_key",
        WARNING,
        column,
        duplicate_count,
        f"rows repeat an earlier {column}",
    )


def nonpositive(column: str) -> Check:
    """Count values less than or equal to zero. Nulls are ignored."""
    invalid_count = count_if(col(column) <= 0)
    return Check(
        f"nonpositive_{column}",
        ERROR,
        column,
        invalid_count,
        f"rows have a {column} of zero or less",
    )


def unparseable_dates(column: str) -> Check:
    """Count dates that are null or cannot be parsed."""
    invalid_count = count_if(parse_date(col(column)).isNull())
    return Check(
        "unparseable_date",
        ERROR,
        column,
        invalid_count,
        f"rows have no readable {column}",
    )


def future_dates(column: str, run_date: date) -> Check:
    """Count dates after the run date and report the latest one."""
    parsed_date = parse_date(col(column))
    message = f"rows are dated later than {run_date}"
    return Check(
        "future_date",
        WARNING,
        column,
        count_if(parsed_date > run_date),
        message,
        F.max(parsed_date),
    )


def mixed_formats(column: str) -> Check:
    """Count timestamps containing slashes, which are ambiguous and assumed to be day-first."""
    ambiguous_count = count_if(col(column).contains("/"))
    return Check(
        "mixed_formats",
        WARNING,
        column,
        ambiguous_count,
        f"values of {column} are read as day first",
    )


def run_checks(df: DataFrame, checks: Iterable[Check]) -> DataFrame:
    """Run checks in a single pass and return one finding per check with violations.

    Checks on missing columns are skipped.
    """
    findings = [_build_finding(check) for check in checks if check.column in df.columns]
    if not findings:
        return from_records(df.sparkSession, [], FINDINGS_SCHEMA)
    results_df = df.agg(array(*findings).alias("findings")).select(inline("findings"))
    return results_df.filter(col("row_count") > 0)


def _build_finding(check: Check) -> Column:
    latest_date = lit(check.latest_date).cast("date")
    issue = concat_ws(
        ", up to ",
        format_string("%d %s", check.row_count, lit(check.message)),
        latest_date,
    )
    values = (lit(check.name), lit(check.severity), check.row_count, latest_date, issue)
    return struct(
        *(
            value.alias(name)
            for name, value in zip(FINDINGS_SCHEMA.names, values, strict=True)
        )
    )


def missing_columns(df: DataFrame, required_columns: Iterable[str]) -> list[str]:
    """List the required columns missing from the schema. Names must match exactly; extra columns are allowed."""
    return sorted(set(required_columns) - set(df.columns))


def check_required_columns(df: DataFrame, required_columns: Iterable[str]) -> DataFrame:
    """Return a single finding listing the missing columns, if any. Only the schema is inspected."""
    missing = missing_columns(df, required_columns)
    finding = (
        "missing_columns",
        ERROR,
        0,
        None,
        f"required columns are absent: {', '.join(missing)}",
    )
    return from_records(df.sparkSession, [finding] if missing else [], FINDINGS_SCHEMA)


def blanks_to_null(df: DataFrame) -> DataFrame:
    """Convert empty strings and NaN to null, as a CSV round trip would."""
    cleaners = {TEXT: empty_to_null, DOUBLE: finite}
    return df.withColumns(
        {
            field.name: cleaners[field.dataType](column_named(field.name))
            for field in df.schema
            if field.dataType in cleaners
        }
    )


def null_cells(columns: Sequence[str]) -> Column:
    """Return the per-row count of nulls across the given columns."""
    return sum((column_named(name).isNull().cast("int") for name in columns), lit(0))


def require_no_nulls(df: DataFrame) -> None:
    """Raise ``DataQualityError`` if any value is null, NaN or an empty string."""
    null_count = blanks_to_null(df).agg(F.sum(null_cells(df.columns))).first()[0]
    if null_count:
        raise DataQualityError(f"null values: {null_count} cells are empty")


def require_non_negative(df: DataFrame, column: str) -> None:
    """Raise ``DataQualityError`` if the column has negative values. Zero and null are allowed."""
    negative_count = df.filter(col(column) < 0).count()
    if negative_count:
        raise DataQualityError(
            f"negative values: {negative_count} rows have a {column} below zero"
        )


def key_counts(df: DataFrame, key: str) -> DataFrame:
    """Return the ``row_count`` for each key."""
    return df.groupBy(key).agg(count("*").alias("row_count"))


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the non-null keys that appear more than once, with their ``row_count``."""
    return key_counts(df, key).filter(col(key).isNotNull() & (col("row_count") > 1))


def find_orphan_keys(child_df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Return the non-null keys in ``child_df`` that are missing from ``parent_df``, with their ``row_count``.

    Both sides are reduced to one row per key before the join to avoid skew.
    """
    child_keys_df = key_counts(child_df, key).filter(col(key).isNotNull())
    return child_keys_df.join(parent_df.select(key).distinct(), key, "left_anti")


def key_test_failures(models: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Run ``unique`` and ``not_null`` tests on each model's key and return all failures.

    ``models`` maps each model name to its DataFrame and key column. Both tests share one aggregation.
    """

    def find_failures(df: DataFrame, key: str) -> DataFrame:
        is_null = col(key).isNull()
        failed_df = key_counts(df, key).filter(is_null | (col("row_count") > 1))
        return failed_df.select(
            when(is_null, "not_null").otherwise("unique").alias("test_name"),
            col(key).cast("string").alias("key_value"),
            "row_count",
        )

    return union_with_source_label(
        {name: find_failures(df, key) for name, (df, key) in models.items()}, "model"
    )
