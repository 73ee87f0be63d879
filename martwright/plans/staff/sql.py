"""DuckDB SQL reference queries for the staff reports."""

_STAFF_METRICS = """
count(*) AS head_count, avg(salary) AS avg_salary, min(salary) AS min_salary, max(salary) AS max_salary,
avg(age) AS avg_age, count(DISTINCT city) AS cities
"""

_CONDITIONS = {
    "over_30": "age > 30",
    "under_35": "age < 35",
    "high_pay": "salary > 60000",
    "mid_pay": "salary BETWEEN 50000 AND 75000",
    "in_city": "city = 'Varnholt'",
    "name_l": "first_name LIKE 'L%'",
    "in_it": "department_name = 'IT'",
    "at_location": "location = 'Ostrevane'",
}

SELECTED_EMPLOYEES = " UNION ALL ".join(f"""
    SELECT '{label}' AS selection, employee_id, first_name, last_name, salary
    FROM employees LEFT JOIN departments USING (department_id) WHERE {condition}
    """ for label, condition in _CONDITIONS.items())

SORT_ORDERS = """
SELECT employee_id,
       row_number() OVER (ORDER BY salary DESC, employee_id) AS by_salary,
       row_number() OVER (ORDER BY age, employee_id) AS by_age,
       row_number() OVER (ORDER BY city, salary, employee_id) AS by_city_salary
FROM employees
"""


def _parse_score(column: str) -> str:
    score = f"TRY_CAST({column} AS DECIMAL(38, 28))"
    return rf"if(regexp_full_match({column}, '[0-9]+(\.[0-9]+)?') AND {score} <= 100, round({score}, 1), NULL)"


MARK_GRADES = f"""
WITH scored AS (
    SELECT employee_id, {_parse_score("mark_1")} AS a, {_parse_score("mark_2")} AS b, {_parse_score("mark_3")} AS c,
           a + b + c AS total
    FROM employees
)
SELECT employee_id, CAST(a AS DOUBLE) AS score_1, CAST(b AS DOUBLE) AS score_2, CAST(c AS DOUBLE) AS score_3,
       CAST(total AS DOUBLE) / 3 AS percentage,
       CASE WHEN total >= 3 * 35 THEN 'Pass' WHEN total >= 0 THEN 'Fail' END AS result,
       CASE WHEN total >= 3 * 90 THEN 'A' WHEN total >= 3 * 75 THEN 'B' WHEN total >= 3 * 60 THEN 'C'
            WHEN total >= 3 * 40 THEN 'D' WHEN total >= 0 THEN 'Fail' END AS grade
FROM scored
"""

STAFF_OVERVIEW = f"SELECT {_STAFF_METRICS}, count(DISTINCT department_id) AS departments FROM employees"

DEPARTMENT_SUMMARY = f"""
SELECT department_name, {_STAFF_METRICS}
FROM employees JOIN departments USING (department_id) GROUP BY 1 HAVING count(*) > 1
"""

DEPARTMENT_CITIES = "SELECT DISTINCT department_id, city FROM employees"

DEPARTMENT_ROSTER = """
SELECT department_id, department_name, location, employee_id, first_name, last_name, salary
FROM departments LEFT JOIN employees USING (department_id)
"""

CHANGED_EMPLOYEES = """
WITH updated AS (
    SELECT employee_id, first_name, last_name, gender, age, department_id,
           if(employee_id = 109, 'Brussels', city) AS city,
           if(department_name = 'IT', CAST(round(salary * 1.05) AS INTEGER), salary) AS salary
    FROM employees LEFT JOIN departments USING (department_id)
)
SELECT * FROM updated WHERE salary IS NULL OR salary >= 48000
"""

DEPARTMENT_PAY = (
    f"SELECT department_id, {_STAFF_METRICS} FROM employees GROUP BY 1 ORDER BY 1"
)

NAMED_EMPLOYEES = """
SELECT employee_id, first_name, last_name, salary, department_name, location
FROM employees LEFT JOIN departments USING (department_id) WHERE first_name[1] IN ('L', 'l')
"""
