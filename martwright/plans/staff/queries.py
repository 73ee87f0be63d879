"""Report queries over the ``employees`` and ``departments`` tables in a data directory."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from martwright.plans.staff import changes, reports
from martwright.plans.staff.reports import GRADE_BOUNDS, PASS_MARK, SelectionCriteria
from martwright.sources.datasets import SCHEMAS, load
from martwright.sources.warehouse import Warehouse


def employee_selections(
    spark: SparkSession, data_dir: str, selections: SelectionCriteria | None = None
) -> DataFrame:
    """Select employees by age, salary, city, name and department."""
    return reports.select_employees(
        *_load_staff_tables(spark, data_dir), selections or SelectionCriteria()
    )


def employee_name_search(
    spark: SparkSession, data_dir: str, pattern: str = "L%", ignore_case: bool = True
) -> DataFrame:
    """Find employees whose first name matches a ``LIKE`` pattern."""
    return reports.filter_by_first_name(
        *_load_staff_tables(spark, data_dir), pattern, ignore_case
    )


def employee_sort_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all employees by salary, by age, and by city then salary."""
    return reports.rank_employees(load(spark, data_dir, "employees"))


def employee_mark_grades(
    spark: SparkSession,
    data_dir: str,
    pass_mark: float = PASS_MARK,
    grade_bounds: Mapping[str, float] = GRADE_BOUNDS,
) -> DataFrame:
    """Compute grades from the employees' training marks."""
    return reports.compute_grades(
        load(spark, data_dir, "employees"), pass_mark, grade_bounds
    )


def staff_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize headcount, salary and age across all employees."""
    return reports.summarize_staff(load(spark, data_dir, "employees"))


def department_summary(
    spark: SparkSession, data_dir: str, more_than: int = 1
) -> DataFrame:
    """Summarize headcount, salary and age by department name."""
    return reports.summarize_by_department_name(
        *_load_staff_tables(spark, data_dir), more_than
    )


def department_pay(spark: SparkSession, data_dir: str, more_than: int = 0) -> DataFrame:
    """Summarize headcount, salary and age by department ID, including IDs missing from ``departments``."""
    return reports.summarize_by_department_id(
        load(spark, data_dir, "employees"), more_than
    )


def department_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct employee home cities for each department."""
    return reports.list_department_cities(load(spark, data_dir, "employees"))


def department_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every department with its employees."""
    return reports.build_department_roster(*_load_staff_tables(spark, data_dir))


def employee_table_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    raised_department: str = "IT",
    raise_rate: float = 0.05,
    moved_employee: int = 109,
    new_city: str = "Brussels",
    lowest_salary: int = 48_000,
) -> DataFrame:
    """Write the staff tables, then apply a department raise, an employee city update and a delete by salary.

    Tables are written to ``output_dir``, or a scratch directory if unset. All three changes use a single overwrite.
    """
    warehouse = Warehouse.at(spark, output_dir)
    for table_name in ("departments", "employees"):
        warehouse.create(table_name, SCHEMAS[table_name])
        warehouse.append(table_name, load(spark, data_dir, table_name))

    employees = warehouse.read("employees")
    departments = warehouse.read("departments")
    employees = changes.raise_salaries(
        employees, departments, raised_department, raise_rate
    )
    employees = changes.update_employee_city(employees, moved_employee, new_city)
    employees = changes.delete_employees_below_salary(employees, lowest_salary)
    return warehouse.replace("employees", employees).drop("mark_1", "mark_2", "mark_3")


def _load_staff_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "employees"), load(spark, data_dir, "departments")
