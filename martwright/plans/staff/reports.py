"""Employee and department reports. String comparisons are exact, and nulls never match a filter."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    count_distinct,
    desc_nulls_last,
    when,
)

from martwright.functions.labels import band_label
from martwright.functions.parsing import parse_score
from martwright.operators.ordering import with_global_row_number
from martwright.operators.rows import explode_matching_labels
from martwright.operators.skew import join_lookup

PASS_MARK = 35
# Minimum percentage required for each grade.
GRADE_BOUNDS = {"A": 90, "B": 75, "C": 60, "D": 40}

_EMPLOYEE_COLUMNS = ["employee_id", "first_name", "last_name", "salary"]


@dataclass(frozen=True)
class SelectionCriteria:
    """Filter parameters for selecting employees."""

    older_than: int = 30
    younger_than: int = 35
    high_pay_above: int = 60_000
    mid_pay: tuple[int, int] = (50_000, 75_000)
    city: str = "Varnholt"
    name_prefix: str = "L"
    department: str = "IT"
    location: str = "Ostrevane"

    def rules(self) -> dict[str, Column]:
        """Return the filter conditions keyed by selection label."""
        return {
            f"over_{self.older_than}": col("age") > self.older_than,
            f"under_{self.younger_than}": col("age") < self.younger_than,
            "high_pay": col("salary") > self.high_pay_above,
            "mid_pay": col("salary").between(*self.mid_pay),
            "in_city": col("city") == self.city,
            f"name_{self.name_prefix.lower()}": col("first_name").startswith(
                self.name_prefix
            ),
            f"in_{self.department.lower()}": col("department_name") == self.department,
            "at_location": col("location") == self.location,
        }


def select_employees(
    employees: DataFrame, departments: DataFrame, criteria: SelectionCriteria
) -> DataFrame:
    """Return one row per employee and matching selection rule."""
    joined = _join_departments(
        employees, [*_EMPLOYEE_COLUMNS, "age", "city"], departments, "left"
    )
    return explode_matching_labels(joined, criteria.rules(), "selection").select(
        "selection", *_EMPLOYEE_COLUMNS
    )


def filter_by_first_name(
    employees: DataFrame, departments: DataFrame, pattern: str, ignore_case: bool
) -> DataFrame:
    """Return employees whose first name matches a ``LIKE`` pattern, left-joined to their department."""
    first_name = col("first_name")
    matched = employees.filter(
        first_name.ilike(pattern) if ignore_case else first_name.like(pattern)
    )
    return _join_departments(matched, _EMPLOYEE_COLUMNS, departments, "left").select(
        *_EMPLOYEE_COLUMNS, "department_name", "location"
    )


def rank_employees(employees: DataFrame) -> DataFrame:
    """Rank employees by salary (descending), by age, and by city then salary."""
    sort_orders = {
        "by_salary": [desc_nulls_last("salary")],
        "by_age": [asc_nulls_last("age")],
        "by_city_salary": [asc_nulls_last("city"), asc_nulls_last("salary")],
    }
    ranked = employees.select("employee_id", "age", "city", "salary")
    for rank_column, sort_keys in sort_orders.items():
        ranked = with_global_row_number(
            ranked, [*sort_keys, "employee_id"], rank_column
        )
    return ranked.select("employee_id", *sort_orders)


def summarize_staff(employees: DataFrame) -> DataFrame:
    """Return one row with headcount, salary statistics, average age, and distinct city and department counts."""
    return employees.agg(
        *_staff_aggregates(), count_distinct("department_id").alias("departments")
    )


def summarize_by_department_name(
    employees: DataFrame, departments: DataFrame, headcount_threshold: int = 1
) -> DataFrame:
    """Summarize headcount, salary and age by department name, keeping groups above ``headcount_threshold``."""
    return (
        _join_departments(employees, ["salary", "age", "city"], departments, "inner")
        .groupBy("department_name")
        .agg(*_staff_aggregates())
        .filter(col("head_count") > headcount_threshold)
    )


def summarize_by_department_id(
    employees: DataFrame, headcount_threshold: int = 0
) -> DataFrame:
    """Summarize headcount, salary and age by department ID, keeping groups above ``headcount_threshold``.

    IDs missing from the department table are included.
    """
    summary = employees.groupBy("department_id").agg(*_staff_aggregates())
    return summary.filter(col("head_count") > headcount_threshold).orderBy(
        asc_nulls_last("department_id")
    )


def list_department_cities(employees: DataFrame) -> DataFrame:
    """List the distinct pairs of department ID and home city."""
    return employees.select("department_id", "city").distinct()


def build_department_roster(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """List every department with its employees. Empty departments get one row with null employee columns.

    An outer join cannot broadcast its preserved side (departments), so it would shuffle employees
    by department. An inner join unioned with the empty departments produces the same rows.
    """
    matched = _join_departments(
        employees, _EMPLOYEE_COLUMNS, departments, "inner"
    ).select(*departments.columns, *_EMPLOYEE_COLUMNS)
    empty_departments = departments.join(
        employees.select("department_id").distinct(), "department_id", "left_anti"
    )
    return matched.unionByName(empty_departments, allowMissingColumns=True)


def compute_grades(
    employees: DataFrame,
    pass_mark: float = PASS_MARK,
    grade_bounds: Mapping[str, float] = GRADE_BOUNDS,
) -> DataFrame:
    """Parse the three raw marks into scores and derive their average, a pass/fail result and a grade.

    The average, result and grade are null if any mark is missing or invalid.
    """
    scores = {f"score_{i}": parse_score(col(f"mark_{i}")) for i in (1, 2, 3)}
    total_tenths = sum((col(name) * 10).cast("int") for name in scores)
    avg_score = total_tenths / (10 * len(scores))
    return employees.withColumns(scores).select(
        "employee_id",
        *(col(name).cast("double") for name in scores),
        avg_score.alias("percentage"),
        when(
            avg_score.isNotNull(), band_label(avg_score, {"Pass": pass_mark}, "Fail")
        ).alias("result"),
        when(avg_score.isNotNull(), band_label(avg_score, grade_bounds, "Fail")).alias(
            "grade"
        ),
    )


def _join_departments(
    employees: DataFrame, columns: list[str], departments: DataFrame, how: str
) -> DataFrame:
    return join_lookup(
        employees.select("department_id", *columns), departments, ["department_id"], how
    )


def _staff_aggregates() -> list[Column]:
    return [
        count("*").alias("head_count"),
        avg("salary").alias("avg_salary"),
        F.min("salary").alias("min_salary"),
        F.max("salary").alias("max_salary"),
        avg("age").alias("avg_age"),
        count_distinct("city").alias("cities"),
    ]
