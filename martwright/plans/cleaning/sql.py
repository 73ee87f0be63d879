"""DuckDB reference SQL for the clean tables and cleaning reports."""

from martwright.plans.sql_terms import (
    EVENTS,
    finite,
    parse_date,
    parse_timestamp,
    strip_whitespace,
)
from martwright.sources.datasets import SCHEMAS

_CLEAN_CITY = "upper(trim(city, ' ')[1]) || lower(trim(city, ' ')[2:])"

CLEAN_CUSTOMERS = f"""
WITH tidied AS (SELECT *, {_CLEAN_CITY} AS clean_city FROM shop_customers)
SELECT customer_id, customer_name, regexp_replace(lower(trim(email, ' ')), '[0-9]', '', 'g') AS email,
       clean_city AS city, {parse_date("signup_date")} AS signup_date,
       coalesce(tidied.city <> clean_city, false) AS city_changed
FROM tidied
"""

CLEAN_ORDERS = f"""
SELECT * REPLACE ({parse_date("order_date")} AS order_date, {finite("unit_price")} AS unit_price)
FROM shop_orders
"""

CLEAN_EVENTS_WITHOUT_KEYS = f"WITH {EVENTS} SELECT * FROM clean_events"

QUARANTINED_EVENTS = (
    f"WITH {EVENTS} SELECT * FROM classified_events WHERE reject_reason IS NOT NULL"
)

CLEANING_FINDINGS_WITHOUT_MESSAGES = f"""
WITH {EVENTS},
findings AS (
    SELECT reject_reason AS finding, 'WARNING' AS severity FROM classified_events
    WHERE reject_reason IS NOT NULL
    UNION ALL SELECT 'unknown device', 'INFO' FROM clean_events WHERE device_type = 'unknown'
    UNION ALL SELECT 'anonymous', 'INFO' FROM clean_events WHERE customer_id IS NULL
)
SELECT finding, severity, count(*) AS row_count FROM findings GROUP BY ALL
"""

_EVENT_COLUMN_TYPES = {
    "event_id": "bigint",
    "customer_id": "bigint",
    "event_type": "string",
    "page_url": "string",
    "event_timestamp": "timestamp_ntz",
    "device_type": "string",
}

EVENT_PROFILE = f"WITH {EVENTS} " + " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, '{data_type}' AS data_type, count(*) AS row_count,
           count({name}) AS raw_non_null,
           (SELECT count({name}) FROM {"clickstream" if data_type == "string" else "normalized_events"})
               AS typed_non_null
    FROM clickstream
    """ for name, data_type in _EVENT_COLUMN_TYPES.items())

FILLED_CUSTOMERS = rf"""
WITH stripped AS (
    SELECT *, {strip_whitespace("customer_name")} AS name FROM shop_customers WHERE customer_name IS NOT NULL
)
SELECT customer_id,
       coalesce(array_to_string([
           CASE WHEN NOT regexp_matches(name[i], '\pL') THEN name[i]
                WHEN i > 1 AND regexp_matches(name[i - 1], '\pL') THEN lower(name[i])
                ELSE upper(name[i]) END
           FOR i IN range(1, length(name) + 1)
       ], ''), '') AS customer_name,
       coalesce(city, 'Unknown') AS city,
       coalesce({finite("loyalty_points")}, (SELECT avg({finite("loyalty_points")}) FROM shop_customers))
           AS loyalty_points
FROM stripped
"""

EVENT_TYPES_BY_RULE = f"""
SELECT event_id, event_type,
       replace(replace(regexp_replace({strip_whitespace("lower(event_type)")}, '[ _-]', '', 'g'),
                       'serach', 'search'), 'clik', 'click') AS result
FROM clickstream
"""

CITY_CORRECTIONS = f"""
SELECT city AS raw_city, {_CLEAN_CITY} AS city, count(*) AS customers
FROM shop_customers WHERE city <> {_CLEAN_CITY} GROUP BY 1 ORDER BY 3 DESC, 1
"""

TIMESTAMP_FORMATS = f"""
WITH judged AS (
    SELECT CASE regexp_replace(replace(event_timestamp, '0000', 'none'), '[0-9]', '0', 'g')
               WHEN '0000-00-00T00:00:00Z' THEN 'yyyy-MM-ddTHH:mm:ssZ'
               WHEN '0000-00-00 00:00:00' THEN 'yyyy-MM-dd HH:mm:ss'
               WHEN '00/00/0000 00:00' THEN 'dd/MM/yyyy HH:mm' END AS layout,
           event_timestamp[4:6] || event_timestamp[1:3] || event_timestamp[7:] AS swapped,
           {parse_timestamp("event_timestamp")} IS NOT NULL AS as_written,
           {parse_timestamp("swapped")} IS NOT NULL AS when_swapped
    FROM clickstream
)
SELECT layout, count(*) AS events, count(*) FILTER (as_written) AS readable,
       count(*) FILTER (layout LIKE 'dd%' AND as_written AND NOT when_swapped) AS day_first_only,
       count(*) FILTER (layout LIKE 'dd%' AND when_swapped AND NOT as_written) AS month_first_only
FROM judged GROUP BY 1
"""


def _column_profile_sql(table: str, name: str, data_type: str) -> str:
    data_type = "date" if name.endswith("_date") else data_type
    cast_expr = {"date": parse_date(name), "double": finite(name)}.get(data_type, name)
    return f"""
    SELECT '{table}' AS table_name, '{name}' AS column_name, '{data_type}' AS data_type, count(*) AS row_count,
           count({name}) AS raw_non_null, count({cast_expr}) AS typed_non_null
    FROM shop_{table}
    """


SHOP_TABLE_PROFILES = " UNION ALL ".join(
    _column_profile_sql(table, field.name, field.dataType.simpleString())
    for table in ("customers", "products", "orders")
    for field in SCHEMAS[f"shop_{table}"]
)
