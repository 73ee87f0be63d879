"""DuckDB SQL equivalents of the validation queries."""

from martwright.plans.sql_terms import parse_date
from martwright.sources.feeds import FEEDS

_DATED_ORDERS = (
    f"dated_orders AS (SELECT *, {parse_date('order_date')} AS day FROM shop_orders)"
)

_DUPLICATE_KEYS = " UNION ALL ".join(f"""
    SELECT '{feed.file_name}', 'duplicate_key', 'WARNING',
           count(*) - count(DISTINCT coalesce(CAST({feed.key} AS VARCHAR), '')), NULL
    FROM {feed.dataset}
    """ for feed in FEEDS)

FILE_FINDINGS_WITHOUT_MESSAGES = f"""
WITH {_DATED_ORDERS},
findings (target, check_name, severity, row_count, latest_date) AS (
    SELECT 'orders.csv', 'future_date', 'WARNING', count(*), max(day)
    FROM dated_orders WHERE day > DATE '2026-06-30'
    UNION ALL SELECT 'orders.csv', 'unparseable_date', 'ERROR', count(*), NULL
    FROM dated_orders WHERE day IS NULL
    UNION ALL SELECT 'orders.csv', 'nonpositive_quantity', 'ERROR', count(*), NULL
    FROM dated_orders WHERE quantity <= 0
    UNION ALL SELECT 'clickstream.csv', 'mixed_formats', 'WARNING', count(*), NULL
    FROM clickstream WHERE contains(event_timestamp, '/')
    UNION ALL {_DUPLICATE_KEYS}
)
SELECT * FROM findings WHERE row_count > 0
"""

INVALID_ORDERS = f"""
WITH {_DATED_ORDERS},
problems AS (
    SELECT *, 'unknown customer' AS problem
    FROM dated_orders ANTI JOIN shop_customers USING (customer_id) WHERE customer_id IS NOT NULL
    UNION ALL SELECT *, 'unknown product'
    FROM dated_orders ANTI JOIN shop_products USING (product_id) WHERE product_id IS NOT NULL
    UNION ALL SELECT *, 'repeated id' FROM dated_orders QUALIFY count(*) OVER (PARTITION BY order_id) > 1
    UNION ALL SELECT *, 'nonpositive quantity' FROM dated_orders WHERE quantity <= 0
    UNION ALL SELECT *, 'unparseable date' FROM dated_orders WHERE day IS NULL
    UNION ALL SELECT *, 'future date' FROM dated_orders WHERE day > DATE '2026-06-30'
)
SELECT order_id, customer_id, product_id, order_date, quantity, problem FROM problems
"""
