"""DuckDB SQL equivalents of the franchise reports."""

from martwright.plans.sql_terms import finite, money, rounded_ratio

_PRICE = money("total_price")
_SALES = f"CAST(sum({_PRICE}) AS DOUBLE)"
_MONTH = "CAST(date_trunc('month', date_time) AS DATE)"

PRODUCT_QUANTITIES_AND_TICKETS = f"""
SELECT product, CAST(sum(quantity) AS BIGINT) AS total_quantity_sold,
       {rounded_ratio(f"100 * sum({_PRICE})", f"100 * count({_PRICE})")} AS avg_price
FROM franchise_transactions GROUP BY 1 ORDER BY 2 DESC, 1 NULLS FIRST
"""

TOP_FRANCHISES = f"""
WITH totals AS (
    SELECT franchise_id, name AS franchise, {_SALES} AS total_revenue
    FROM franchise_transactions JOIN franchises USING (franchise_id) GROUP BY ALL
)
SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC, franchise_id) AS INTEGER) AS position, *
FROM totals ORDER BY position LIMIT 5
"""

MONTHLY_SALES_TREND = f"""
SELECT {_MONTH} AS month, {_SALES} AS total_sales FROM franchise_transactions GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

TOP_PRODUCTS_PER_FRANCHISE = f"""
WITH totals AS (
    SELECT franchise_id, product, {_SALES} AS total_sales, CAST(sum(quantity) AS BIGINT) AS total_quantity
    FROM franchise_transactions GROUP BY ALL
)
SELECT *, CAST(row_number() OVER best_first AS INTEGER) AS sales_rank FROM totals
WINDOW best_first AS (PARTITION BY franchise_id ORDER BY total_sales DESC, product) QUALIFY sales_rank <= 3
"""

BEST_MONTH_PER_FRANCHISE = f"""
WITH totals AS (
    SELECT franchise_id, {_MONTH} AS month, {_SALES} AS monthly_sales, count(*) AS transaction_count
    FROM franchise_transactions GROUP BY ALL
),
best AS (SELECT DISTINCT ON (franchise_id) * FROM totals ORDER BY monthly_sales DESC, month)
SELECT * FROM best ORDER BY monthly_sales DESC, franchise_id NULLS FIRST
"""

RUNNING_SALES = f"""
SELECT franchise_id, transaction_id, date_time, {finite("total_price")} AS total_price,
       CAST(sum({_PRICE}) OVER so_far AS DOUBLE) AS running_total_sales
FROM franchise_transactions
WINDOW so_far AS (
    PARTITION BY franchise_id ORDER BY date_time NULLS FIRST, transaction_id, {_PRICE} NULLS FIRST
    ROWS UNBOUNDED PRECEDING
)
"""

SALES_TO_DATE = f"""
WITH dated AS (SELECT franchise_id, CAST(date_time AS DATE) AS day, {_PRICE} AS price FROM franchise_transactions)
SELECT DISTINCT franchise_id, day, CAST(sum(price) OVER (PARTITION BY franchise_id, day) AS DOUBLE) AS sales,
       CAST(sum(price) OVER (PARTITION BY franchise_id ORDER BY day NULLS FIRST) AS DOUBLE) AS sales_to_date
FROM dated
"""

SPEND_TIERS = f"""
WITH totals AS (
    SELECT customer_id, {_SALES} AS total_lifetime_spend, count(*) AS transaction_count
    FROM franchise_transactions GROUP BY 1
)
SELECT *, ['High', 'Medium', 'Low'][ntile(3) OVER best_first] AS spend_tier FROM totals
WINDOW best_first AS (ORDER BY total_lifetime_spend DESC, customer_id)
"""


def _format_prices(prices: str) -> str:
    return f"coalesce(array_to_string({prices}, ','), '')"


BASKET_LISTS = f"""
WITH visits AS (
    SELECT franchise_id, customer_id, date_time,
           coalesce(list({_PRICE} ORDER BY transaction_id, total_price) FILTER (isfinite(total_price)), [])
               AS prices
    FROM franchise_transactions
    WHERE franchise_id IS NOT NULL AND customer_id IS NOT NULL AND date_time IS NOT NULL GROUP BY ALL
)
SELECT franchise_id, customer_id, date_time, CAST(len(prices) AS INTEGER) AS price_count,
       CAST(coalesce(list_sum(prices), 0) AS DOUBLE) AS total, list_avg(prices) AS mean_price,
       CAST(list_min(prices) AS DOUBLE) AS min_price, CAST(list_max(prices) AS DOUBLE) AS max_price,
       CAST(prices[1] AS DOUBLE) AS first_price, CAST(prices[-1] AS DOUBLE) AS last_price,
       {_format_prices("prices[2:4]")} AS middle,
       {_format_prices("[if(i = 2, 0.00, prices[i]) FOR i IN range(1, len(prices) + 1)]")} AS replaced,
       {_format_prices("[price FOR price IN prices IF price > 100]")} AS large,
       {_format_prices("[round(price * 1.05, 2) FOR price IN prices]")} AS taxed,
       {_format_prices("list_sort(list_distinct(prices))")} AS unique_prices
FROM visits
"""

PRODUCT_PAIRS = """
WITH members AS (
    SELECT DISTINCT (franchise_id, customer_id, date_time) AS basket, product FROM franchise_transactions
    WHERE quantity > 0 AND franchise_id IS NOT NULL AND customer_id IS NOT NULL AND date_time IS NOT NULL
      AND product IS NOT NULL
),
counted AS (SELECT *, count(*) OVER (PARTITION BY product) AS baskets FROM members)
SELECT a.product AS product_a, b.product AS product_b, count(*) AS baskets_both,
       a.baskets AS baskets_a, b.baskets AS baskets_b,
       count(*) * (SELECT count(DISTINCT basket) FROM members) / (a.baskets * b.baskets) AS lift
FROM counted a JOIN counted b ON a.basket = b.basket AND a.product < b.product GROUP BY 1, 2, 4, 5
"""
