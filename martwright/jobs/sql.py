"""DuckDB SQL queries that define the expected contents of the exports."""

from martwright.plans.sql_terms import EVENTS, finite

SALES_REPORT = f"""
SELECT unnest(['csv', 'json']) AS format, order_id, customer_id, nullif(product, '') AS product,
       {finite("amount")} AS amount, nullif(order_date, '') AS order_date, nullif(customer_name, '') AS name,
       nullif(city, '') AS city, {finite("loyalty_points")} AS loyalty_points
FROM order_book JOIN shop_customers USING (customer_id)
"""

EVENT_EXPORT_TOTALS_WITHOUT_SIZES = f"""
WITH {EVENTS}
SELECT unnest(['csv', 'parquet']) AS format, count(*) AS row_count, count(customer_id) AS identified_events,
       CAST(coalesce(sum(length(page_url)), 0) AS BIGINT) AS page_chars,
       min(event_timestamp) AS first_event, max(event_timestamp) AS last_event
FROM clean_events
"""

STORED_ORDERS = (
    f"SELECT * REPLACE ({finite('unit_price')} AS unit_price) FROM shop_orders"
)
