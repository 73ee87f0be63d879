"""DuckDB SQL versions of the trade order reports."""

from martwright.plans.sql_terms import finite, money

_AMOUNT = money("amount")

_ENTRIES = f"""
entries AS (
    SELECT customer_id, order_id, {_AMOUNT} AS signed FROM order_book
    WHERE customer_id IS NOT NULL AND order_id IS NOT NULL AND isfinite(amount)
)
"""

_STEP = "row_number() OVER (PARTITION BY customer_id ORDER BY order_id, signed) AS step"

PRODUCT_MART = f"""
SELECT product, count(order_id) AS total_orders, CAST(sum({_AMOUNT}) AS DOUBLE) AS product_revenue
FROM order_book GROUP BY 1 ORDER BY 3 DESC, 1 NULLS FIRST
"""

CUSTOMER_SEGMENTS = f"""
SELECT customer, CAST(sum({_AMOUNT}) AS DOUBLE) AS total_sales, count(order_id) AS total_orders,
       avg({_AMOUNT}) AS mean_sales,
       if(total_sales >= 300000, 'high', if(total_sales >= 150000, 'medium', 'low')) AS customer_segment
FROM order_book GROUP BY 1 ORDER BY 2 DESC, 1 NULLS FIRST
"""

KEY_VIOLATIONS = """
WITH model_keys (model, key_value) AS (
    SELECT 'orders', CAST(order_id AS VARCHAR) FROM order_book
    UNION ALL SELECT DISTINCT 'customer_mart', customer FROM order_book
    UNION ALL SELECT DISTINCT 'product_mart', product FROM order_book
)
SELECT model, if(key_value IS NULL, 'not_null', 'unique') AS test_name, key_value, count(*) AS row_count
FROM model_keys GROUP BY model, key_value HAVING key_value IS NULL OR count(*) > 1
"""

PREVIEW = f"""
WITH amounts AS (SELECT order_id, customer_id, {finite("amount")} AS amount FROM order_book),
placed AS (SELECT *, row_number() OVER (ORDER BY order_id, customer_id, amount) AS place FROM amounts),
sections AS (
    SELECT 'head' AS section, place AS number, * FROM placed WHERE place <= 5
    UNION ALL SELECT 'tail', row_number() OVER (ORDER BY place), *
    FROM placed WHERE place > (SELECT count(*) - 5 FROM placed)
    UNION ALL SELECT 'largest', row_number() OVER (ORDER BY amount DESC, place) AS number, *
    FROM placed WHERE amount IS NOT NULL QUALIFY number <= 3
)
SELECT section, CAST(number AS INTEGER) AS position, order_id, customer_id, amount FROM sections
"""

LARGE_ORDERS = f"""
SELECT order_id, customer_id, amount, CAST(round({_AMOUNT} * 1.18, 2) AS DOUBLE) AS amount_with_tax
FROM order_book WHERE {finite("amount")} > 1000
"""

CUSTOMER_ORDER_TOTALS = f"""
SELECT customer_id, CAST(sum({_AMOUNT}) AS DOUBLE) AS total_amount, avg({_AMOUNT}) AS avg_amount,
       count({_AMOUNT}) AS order_count
FROM order_book GROUP BY 1 ORDER BY 2 DESC, 1 NULLS FIRST
"""

DELIVERED_SUMMARY = f"""
WITH delivered AS (SELECT * FROM order_book WHERE status = 'delivered')
SELECT customer, CAST(sum({_AMOUNT}) AS DOUBLE) AS total_amount,
       coalesce(array_to_string(list_sort(list_distinct(list(product_id))), ','), '') AS product_ids,
       (SELECT count(*) FROM delivered) AS delivered_orders,
       (SELECT count(DISTINCT product_id) FROM delivered) AS distinct_products
FROM delivered GROUP BY 1
"""

DISCOUNTED_SALES_SUMMARY = f"""
WITH valid AS (SELECT {_AMOUNT} * if(amount > 200, 0.9, 1.0) AS sale FROM order_book WHERE {_AMOUNT} > 0)
SELECT count(*) AS sale_count, CAST(coalesce(round(sum(sale), 2), 0) AS DOUBLE) AS total_sales,
       avg(sale) AS mean_sale, CAST(round(min(sale), 2) AS DOUBLE) AS min_sale,
       CAST(round(max(sale), 2) AS DOUBLE) AS max_sale
FROM valid
"""

TOP_CUSTOMER_PER_PRODUCT = f"""
WITH totals AS (
    SELECT product, customer, CAST(sum({_AMOUNT}) AS DOUBLE) AS total_amount FROM order_book
    WHERE product IS NOT NULL AND customer IS NOT NULL AND isfinite(amount) GROUP BY ALL
)
SELECT DISTINCT ON (product) * FROM totals ORDER BY total_amount DESC, customer
"""

ORDERS_UNTIL_LIMIT = f"""
WITH {_ENTRIES}, steps AS (SELECT *, {_STEP} FROM entries WHERE signed >= 0)
SELECT customer_id, step, order_id, CAST(signed AS DOUBLE) AS amount FROM steps
QUALIFY max(signed) OVER (PARTITION BY customer_id ORDER BY step) <= 10000
"""

RUNNING_BALANCE = f"""
WITH {_ENTRIES},
steps AS (SELECT *, {_STEP} FROM entries WHERE signed <> 0),
balances AS (SELECT *, 500 + sum(signed) OVER (PARTITION BY customer_id ORDER BY step) AS held FROM steps)
SELECT customer_id, step, order_id, CAST(signed AS DOUBLE) AS amount, CAST(held AS DOUBLE) AS balance,
       held < 0 AS overdrawn
FROM balances QUALIFY step <= coalesce(min(step) FILTER (held < 0) OVER (PARTITION BY customer_id), step)
"""

CUSTOMER_RECORDS = f"""
WITH listed AS (
    SELECT customer_id, min(customer_name) AS name, coalesce(min(city), 'Unknown') AS city
    FROM shop_customers GROUP BY 1
),
spend AS (
    SELECT customer_id, status, {_AMOUNT} AS spent FROM order_book WHERE status IS NOT NULL AND isfinite(amount)
)
SELECT customer_id, name, city, CAST(count(DISTINCT status) AS INTEGER) AS statuses,
       CAST(sum(spent) FILTER (status = 'delivered') AS DOUBLE) AS delivered_total,
       CAST(coalesce(sum(spent), 0) AS DOUBLE) AS total
FROM listed LEFT JOIN spend USING (customer_id) GROUP BY ALL
"""
