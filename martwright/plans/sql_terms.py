"""Shared SQL fragments for the DuckDB reference queries used to test the reports.

The queries use straightforward SQL (decimals, standard windows and joins) and share no logic
with the Spark code.
"""


def finite(column: str) -> str:
    """Return SQL that replaces NaN and infinite doubles with null."""
    return f"(CASE WHEN isfinite({column}) THEN {column} END)"


def money(column: str) -> str:
    """Return SQL that casts an amount to an exact decimal."""
    return f"CAST({finite(column)} AS DECIMAL(18, 2))"


def rounded_ratio(numerator: str, denominator: str, places: int = 2) -> str:
    """Return SQL for the ratio of two integers, rounded half away from zero using exact arithmetic."""
    dividend = f"CAST({numerator} AS HUGEINT)"
    divisor = f"nullif(CAST({denominator} AS HUGEINT), 0)"
    scaled_quotient = f"((2 * {10**places} * abs({dividend}) + abs({divisor})) // (2 * abs({divisor})))"
    return f"(CAST(sign({dividend}) * sign({divisor}) * {scaled_quotient} AS DOUBLE) / {10**places})"


def percentage(numerator: str, denominator: str, places: int = 2) -> str:
    """Return SQL for the ratio of two integers as a rounded percentage."""
    return rounded_ratio(f"100 * ({numerator})", denominator, places)


def parse_id(column: str) -> str:
    """Return SQL that parses a string as an ID, yielding null if invalid."""
    return rf"""(CASE WHEN regexp_full_match({column}, ' *-?[0-9]{{1,18}}(\.0)? *')
        THEN CAST(split_part(trim({column}, ' '), '.', 1) AS BIGINT) END)"""


def _parse_strict(column: str, *formats: str) -> str:
    when_clauses = " ".join(
        f"WHEN strftime(try_strptime({column}, '{fmt}'), '{fmt}') = {column} "
        f"THEN try_strptime({column}, '{fmt}')"
        for fmt in formats
    )
    return f"(CASE WHEN regexp_matches({column}, '0000|infinity') THEN NULL {when_clauses} END)"


def parse_timestamp(column: str) -> str:
    """Return SQL that parses a string as an event timestamp, yielding null if invalid."""
    return _parse_strict(
        column, "%Y-%m-%dT%H:%M:%SZ", "%Y-%m-%d %H:%M:%S", "%d/%m/%Y %H:%M"
    )


def parse_date(column: str) -> str:
    """Return SQL that parses a string as a date, yielding null if invalid."""
    return f"CAST({_parse_strict(column, '%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S')} AS DATE)"


def strip_whitespace(column: str) -> str:
    """Return SQL that strips leading and trailing whitespace, including Unicode whitespace."""
    whitespace_pattern = r"[\t-\r\x1c-\x20\x85\pZ]"
    return f"regexp_replace({column}, '^{whitespace_pattern}+|{whitespace_pattern}+$', '', 'g')"


# Defines the ``classified_events`` and ``clean_events`` CTEs.
EVENTS = f"""
normalized_events AS (
    SELECT {parse_id("event_id")} AS event_id,
           {parse_id("customer_id")} AS customer_id,
           replace(replace(regexp_replace(lower(event_type), '[ _-]', '', 'g'), 'serach', 'search'),
                   'clik', 'click') AS event_type,
           page_url,
           {parse_timestamp("event_timestamp")} AS event_timestamp,
           coalesce(lower(device_type), 'unknown') AS device_type
    FROM clickstream
),
classified_events AS (
    SELECT *, CASE WHEN event_timestamp IS NULL THEN 'unparseable event_timestamp'
                   WHEN page_url IS NULL THEN 'missing page_url' END AS reject_reason
    FROM normalized_events
),
clean_events AS (SELECT * EXCLUDE (reject_reason) FROM classified_events WHERE reject_reason IS NULL)
"""

# Extends ``EVENTS`` with the ``session_events`` and ``web_sessions`` CTEs.
SESSIONS = f"""
{EVENTS},
pauses AS (
    SELECT *, event_timestamp - lag(event_timestamp) OVER by_time AS pause
    FROM clean_events WHERE customer_id IS NOT NULL
    WINDOW by_time AS (PARTITION BY customer_id ORDER BY event_timestamp)
),
session_events AS (
    SELECT *, 1 + count(*) FILTER (pause > INTERVAL 30 MINUTE) OVER so_far AS session_no
    FROM pauses
    WINDOW so_far AS (PARTITION BY customer_id ORDER BY event_timestamp)
),
web_sessions AS (
    SELECT customer_id, min(event_timestamp) AS session_start, max(event_timestamp) AS session_end,
           count(*) AS events
    FROM session_events GROUP BY customer_id, session_no
)
"""

# Defines the ``paid_orders`` CTE, with each order's ``day`` and ``revenue``.
PAID_ORDERS = f"""
paid_orders AS (
    SELECT customer_id, product_id, {parse_date("order_date")} AS day,
           quantity * {money("unit_price")} AS revenue
    FROM shop_orders WHERE lower(payment_status) = 'paid'
)
"""
