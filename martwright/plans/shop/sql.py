"""DuckDB SQL reference queries for the shop reports."""

from martwright.plans.sql_terms import (
    PAID_ORDERS,
    SESSIONS,
    finite,
    money,
    percentage,
    parse_date,
)

_CUSTOMERS = "listed AS (SELECT customer_id, min(customer_name) AS customer_name FROM shop_customers GROUP BY 1)"

_PRODUCTS = """
catalogue AS (
    SELECT product_id, min(product_name) AS product_name, min(category) AS category,
           min(supplier_id) AS supplier_id
    FROM shop_products GROUP BY 1
)
"""

_MONTHS = f"""
{PAID_ORDERS},
months AS (
    SELECT strftime(day, '%Y-%m') AS month, sum(revenue) AS total FROM paid_orders WHERE day IS NOT NULL GROUP BY 1
)
"""

_SETTLED_ORDERS = f"""
{_PRODUCTS},
settled AS (
    SELECT catalogue.*, lower(payment_status) = 'refunded' AS refunded
    FROM shop_orders JOIN catalogue USING (product_id) WHERE lower(payment_status) IN ('paid', 'refunded')
)
"""

_REFUND_METRICS = f"""
count(*) AS settled_orders, count(*) FILTER (refunded) AS refunded_orders,
{percentage("count(*) FILTER (refunded)", "count(*)")} AS refund_pct
"""

REVENUE_RANKING = f"""
WITH {PAID_ORDERS}, {_CUSTOMERS}
SELECT customer_id, customer_name, CAST(sum(revenue) AS DOUBLE) AS total_revenue
FROM paid_orders JOIN listed USING (customer_id) GROUP BY ALL ORDER BY total_revenue DESC, customer_id
"""

TOP_CUSTOMERS = f"""
SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC, customer_id) AS INTEGER) AS position,
       customer_id, customer_name, total_revenue AS revenue
FROM ({REVENUE_RANKING}) ORDER BY position LIMIT 10
"""

CONSECUTIVE_MONTH_BUYERS = f"""
WITH {PAID_ORDERS}, {_CUSTOMERS},
active AS (SELECT DISTINCT customer_id, date_trunc('month', day) AS month FROM paid_orders)
SELECT listed.customer_id, customer_name, count(*) AS consecutive_orders
FROM listed
JOIN active AS earlier USING (customer_id)
JOIN active AS later ON later.customer_id = listed.customer_id AND later.month = earlier.month + INTERVAL 1 MONTH
GROUP BY ALL ORDER BY consecutive_orders DESC, listed.customer_id
"""

CUSTOMERS_PER_CITY = """
SELECT city, count(*) AS total_customers FROM shop_customers GROUP BY 1 ORDER BY 2 DESC, 1 NULLS FIRST
"""

ACTIVITY_PROFILE = f"""
WITH {SESSIONS}, {PAID_ORDERS}, {_CUSTOMERS},
visits AS (
    SELECT customer_id, sum(events) AS events, count(*) AS sessions, count(*) FILTER (events = 1) AS bounced,
           max(session_end) AS last_seen
    FROM web_sessions GROUP BY 1
),
purchases AS (SELECT customer_id, count(*) AS paid, sum(revenue) AS revenue FROM paid_orders GROUP BY 1)
SELECT customer_id, CAST(coalesce(events, 0) AS BIGINT) AS events, coalesce(sessions, 0) AS sessions,
       coalesce(bounced, 0) AS bounced, last_seen, coalesce(paid, 0) AS paid_orders,
       CAST(coalesce(revenue, 0) AS DOUBLE) AS revenue
FROM listed LEFT JOIN visits USING (customer_id) LEFT JOIN purchases USING (customer_id)
"""

NEVER_ORDERED_PRODUCTS = f"""
SELECT product_id, product_name, {finite("selling_price")} AS selling_price
FROM shop_products ANTI JOIN shop_orders USING (product_id)
"""

CATEGORY_SHARE = f"""
WITH {PAID_ORDERS}, {_PRODUCTS}
SELECT category, CAST(sum(revenue) AS DOUBLE) AS sum_sales,
       {percentage("100 * sum(revenue)", "100 * sum(sum(revenue)) OVER ()")} AS percentage
FROM paid_orders JOIN catalogue USING (product_id) GROUP BY 1 ORDER BY 3 DESC, 1 NULLS FIRST
"""

BEST_PRODUCT_PER_CATEGORY = f"""
WITH {PAID_ORDERS}, {_PRODUCTS},
sold AS (
    SELECT category, product_id, product_name, CAST(sum(revenue) AS DOUBLE) AS revenue
    FROM paid_orders JOIN catalogue USING (product_id) GROUP BY ALL
)
SELECT DISTINCT ON (category) * FROM sold ORDER BY revenue DESC, product_id
"""

PRODUCT_REFUND_RATES = f"""
WITH {_SETTLED_ORDERS}
SELECT product_id, product_name, {_REFUND_METRICS} FROM settled GROUP BY 1, 2 ORDER BY refund_pct DESC, 1
"""

HIGH_REFUND_SUPPLIERS = f"""
WITH {_SETTLED_ORDERS}
SELECT supplier_id, {_REFUND_METRICS} FROM settled WHERE supplier_id IS NOT NULL GROUP BY 1
HAVING refunded_orders * (SELECT count(*) FROM settled)
     > settled_orders * (SELECT count(*) FROM settled WHERE refunded)
ORDER BY refund_pct DESC, 1 NULLS FIRST
"""

PRODUCT_QUANTITIES = """
SELECT product_id, CAST(sum(quantity) AS BIGINT) AS total_quantity, max(quantity) AS largest_quantity
FROM shop_orders WHERE quantity IS NOT NULL GROUP BY 1
"""

MONTHLY_GROWTH = f"""
WITH {_MONTHS}, paired AS (SELECT *, lag(total) OVER (ORDER BY month) AS earlier FROM months)
SELECT month, CAST(total AS DOUBLE) AS revenue, CAST(earlier AS DOUBLE) AS prev_month,
       CAST(total - earlier AS DOUBLE) AS abs_change, 100 * abs_change / nullif(prev_month, 0) AS pct_growth
FROM paired ORDER BY month
"""

MONTHLY_RUNNING_SALES = f"""
WITH {_MONTHS}
SELECT month, CAST(total AS DOUBLE) AS sales,
       CAST(sum(total) OVER (ORDER BY month) AS DOUBLE) AS running_total_sales
FROM months ORDER BY month
"""

ROLLING_DAILY_SALES = f"""
WITH {PAID_ORDERS}, days AS (SELECT day, sum(revenue) AS total FROM paid_orders WHERE day IS NOT NULL GROUP BY 1)
SELECT day, CAST(total AS DOUBLE) AS sales, avg(total) OVER last_seven AS rolling_7d_avg,
       CAST(sum(total) OVER last_seven AS DOUBLE) AS rolling_7d_total
FROM days WINDOW last_seven AS (ORDER BY day ROWS 6 PRECEDING) ORDER BY day
"""

ALL_CHANNEL_MONTHLY_SALES = f"""
WITH {PAID_ORDERS},
all_sales (channel, day, amount) AS (
    SELECT 'shop', day, revenue FROM paid_orders
    UNION ALL SELECT 'trade', {parse_date("order_date")}, {money("amount")}
    FROM order_book WHERE status = 'delivered'
    UNION ALL SELECT 'daily', file_date, quantity * price FROM daily_sales
    UNION ALL SELECT 'franchise', CAST(date_time AS DATE), {money("total_price")} FROM franchise_transactions
),
months AS (
    SELECT channel, strftime(day, '%Y-%m') AS month, count(*) AS row_count, sum(amount) AS total
    FROM all_sales GROUP BY ALL
)
SELECT channel, month, row_count, CAST(total AS DOUBLE) AS sales,
       100 * CAST(total AS DOUBLE) / nullif(sum(total) OVER (PARTITION BY month), 0) AS share_pct
FROM months
"""


def _format_amount(amount: str) -> str:
    return f"format('{{:,.2f}}', CAST({amount} AS DOUBLE))"


ORDER_INVOICES = f"""
WITH priced AS (
    SELECT order_id, quantity, {money("unit_price")} AS price, quantity * price AS net FROM shop_orders
)
SELECT order_id, CAST(net AS DOUBLE) AS subtotal, CAST(round(net * 0.05, 2) AS DOUBLE) AS tax,
       CAST(net + round(net * 0.05, 2) AS DOUBLE) AS total, CAST(floor(net * 12.5) AS DOUBLE) / 100 AS discount,
       CAST(round(net * 0.875, 2) AS DOUBLE) AS discounted_price,
       quantity || ' x ' || {_format_amount("price")} || ' = ' || {_format_amount("net")} AS label
FROM priced
"""

COHORT_RETENTION = f"""
WITH {PAID_ORDERS},
dated AS (
    SELECT customer_id, day, min(day) OVER (PARTITION BY customer_id) AS first_day,
           strftime(first_day, '%Y-%m') AS cohort
    FROM paid_orders SEMI JOIN shop_customers USING (customer_id) WHERE day IS NOT NULL
),
sizes AS (SELECT cohort, count(DISTINCT customer_id) AS size FROM dated GROUP BY 1)
SELECT cohort, CAST(date_diff('month', first_day, day) AS INTEGER) AS months_later,
       count(DISTINCT customer_id) AS customers, {percentage("customers", "min(size)")} AS retention_pct
FROM dated JOIN sizes USING (cohort) GROUP BY 1, 2 ORDER BY 1, 2
"""

CATEGORY_MARGINS = f"""
WITH costs AS (
    SELECT product_id, min(category) AS category, min({money("cost_price")}) AS unit_cost
    FROM shop_products GROUP BY 1
),
sales AS (
    SELECT category, quantity * {money("unit_price")} AS earned, quantity * unit_cost AS spent
    FROM shop_orders JOIN costs USING (product_id) WHERE lower(payment_status) = 'paid'
)
SELECT category, CAST(sum(earned) AS DOUBLE) AS revenue, CAST(sum(costed) AS DOUBLE) AS costed_revenue,
       CAST(sum(spent) FILTER (costed IS NOT NULL) AS DOUBLE) AS cost, CAST(sum(earned - spent) AS DOUBLE) AS margin,
       {percentage("100 * sum(earned - spent)", "100 * sum(costed)")} AS margin_pct
FROM (SELECT *, if(spent IS NULL, NULL, earned) AS costed FROM sales) GROUP BY 1 ORDER BY margin DESC, 1 NULLS FIRST
"""

BUYERS_WITHOUT_REVIEWS = f"""
WITH {_CUSTOMERS}
SELECT customer_id, customer_name, count(*) AS paid_orders
FROM listed JOIN shop_orders USING (customer_id) ANTI JOIN product_reviews USING (customer_id)
WHERE lower(payment_status) = 'paid' GROUP BY ALL
"""

RATINGS_AND_SALES = f"""
WITH {_PRODUCTS},
rated AS (
    SELECT product_id, count(*) AS ratings, avg(rating) AS avg_rating
    FROM product_reviews WHERE rating BETWEEN 1 AND 5 GROUP BY 1
),
sold AS (SELECT product_id, sum(quantity) AS units FROM shop_orders WHERE lower(payment_status) = 'paid' GROUP BY 1)
SELECT product_id, product_name, coalesce(ratings, 0) AS ratings, avg_rating,
       CAST(coalesce(units, 0) AS BIGINT) AS units_sold,
       nullif(corr(avg_rating, coalesce(units, 0)) OVER (), 'NaN') AS correlation
FROM catalogue LEFT JOIN rated USING (product_id) LEFT JOIN sold USING (product_id)
"""
