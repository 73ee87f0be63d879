"""Updates and deletes for the employee table. Each function returns the full updated table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from martwright.functions.money import rate_to_fraction, multiply_rounded
from martwright.operators.rows import delete_where, update_where
from martwright.operators.skew import join_lookup


def raise_salaries(
    employees: DataFrame, departments: DataFrame, department_name: str, rate: float
) -> DataFrame:
    """Raise salaries by ``rate`` in all departments with the given name, rounding to whole units."""
    joined = join_lookup(
        employees,
        departments.select("department_id", "department_name"),
        ["department_id"],
    )
    new_salary = multiply_rounded(
        col("salary").cast("bigint"), 1 + rate_to_fraction(rate)
    )
    updated = update_where(
        joined, col("department_name") == department_name, {"salary": new_salary}
    )
    return updated.select(*employees.columns)


def update_employee_city(
    employees: DataFrame, employee_id: int, city: str
) -> DataFrame:
    """Update the city of the given employee."""
    return update_where(
        employees, col("employee_id") == employee_id, {"city": lit(city)}
    )


def delete_employees_below_salary(employees: DataFrame, min_salary: int) -> DataFrame:
    """Delete employees earning less than ``min_salary``. Rows with a null salary are kept."""
    return delete_where(employees, col("salary") < min_salary)
