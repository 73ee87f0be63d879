"""DuckDB SQL versions of the traffic reports."""

from martwright.plans.sql_terms import (
    EVENTS,
    SESSIONS,
    percentage,
    parse_id,
    rounded_ratio,
)

_SHARE = percentage("count(*)", "sum(count(*)) OVER ()")
_BOUNCE_RATE = percentage("count(*) FILTER (events = 1)", "count(*)")

TOP_PAGES = f"""
WITH {EVENTS}
SELECT page_url, count(*) AS views, {_SHARE} AS pct,
       {percentage("count(*)", "max(count(*)) OVER ()", 1)} AS pct_of_top
FROM clean_events GROUP BY page_url ORDER BY views DESC, page_url
"""

DEVICE_SPLIT = f"""
WITH {EVENTS}
SELECT device_type, count(*) AS events, {_SHARE} AS pct FROM clean_events GROUP BY 1 ORDER BY 2 DESC, 1
"""

EVENT_MIX = f"""
WITH {EVENTS}
SELECT event_type, count(*) AS events, {_SHARE} AS pct
FROM clean_events GROUP BY 1 ORDER BY 2 DESC, 1 NULLS FIRST
"""

DAILY_PAGE_VIEWS = f"""
WITH {EVENTS}
SELECT CAST(event_timestamp AS DATE) AS event_date, page_url, count(*) AS views,
       count(*) FILTER (device_type = 'mobile') AS mobile_views,
       count(*) FILTER (device_type = 'desktop') AS desktop_views
FROM clean_events GROUP BY ALL
"""

SESSION_KPIS = f"""
WITH {SESSIONS}
SELECT count(*) AS sessions, count(DISTINCT customer_id) AS customers,
       count(*) FILTER (events = 1) AS bounced, {_BOUNCE_RATE} AS bounce_rate_pct,
       {rounded_ratio("sum(events)", "count(*)")} AS avg_events_per_session
FROM web_sessions
"""

CUSTOMER_SESSIONS = f"WITH {SESSIONS} SELECT * FROM web_sessions"

SESSIONIZED_EVENTS = f"""
WITH {SESSIONS} SELECT customer_id, event_id, event_timestamp, page_url, session_no FROM session_events
"""

DASHBOARD = f"""
WITH {SESSIONS}
SELECT count(*) AS total_events,
       (SELECT count(*) FROM web_sessions) AS sessions,
       (SELECT {_BOUNCE_RATE} FROM web_sessions) AS bounce_rate_pct,
       coalesce({percentage("count(*) FILTER (device_type = 'mobile')", "count(*)")}, 0) AS mobile_pct,
       coalesce({percentage("count(*) FILTER (device_type = 'desktop')", "count(*)")}, 0) AS desktop_pct,
       (SELECT count(reject_reason) FROM classified_events) AS rows_quarantined
FROM clean_events
"""

EXACT_ACTIVE_CUSTOMERS = f"""
WITH {EVENTS},
periods AS (
    SELECT customer_id,
           unnest([strftime(event_timestamp, '%Y-%m-%d'), strftime(event_timestamp, '%Y-%m'), 'all']) AS period
    FROM clean_events
)
SELECT period, count(*) AS events, count(DISTINCT customer_id) AS customers FROM periods GROUP BY period
"""

EVENTS_PER_CUSTOMER = f"""
WITH typed AS (SELECT {parse_id("customer_id")} AS customer_id, event_id FROM clickstream)
SELECT customer_id, count(event_id) AS event_count
FROM typed WHERE customer_id IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1
"""

RAW_TRAFFIC_SHARES = f"""
WITH labelled AS (
    SELECT 'page' AS dimension, page_url AS label FROM clickstream
    UNION ALL SELECT 'device', lower(device_type) FROM clickstream
)
SELECT dimension, label, count(*) AS events,
       {percentage("count(*)", "(SELECT count(*) FROM clickstream)")} AS pct
FROM labelled WHERE label IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 3 DESC, 2
"""

DASHBOARD_CHARTS = f"""
WITH {EVENTS},
charted AS (
    SELECT unnest(['page_url', 'device_type', 'event_type']) AS chart,
           unnest([page_url, device_type, event_type]) AS value
    FROM clean_events
)
SELECT chart, coalesce(value, '(none)') AS label, count(*) AS events,
       {percentage("count(*)", "sum(count(*)) OVER (PARTITION BY chart)")} AS pct,
       {percentage("count(*)", "max(count(*)) OVER (PARTITION BY chart)", 1)} AS bar_pct
FROM charted GROUP BY chart, value ORDER BY 1, 3 DESC, 2
"""

PURCHASE_FUNNEL = f"""
WITH {SESSIONS},
visits AS (
    SELECT strftime(min(event_timestamp), '%Y-%m') AS month, list(event_type) AS types
    FROM session_events GROUP BY customer_id, session_no
),
months AS (
    SELECT month, count(*) AS sessions, count(*) FILTER (list_contains(types, 'pageview')) AS viewed,
           count(*) FILTER (list_has_all(types, ['pageview', 'addtocart'])) AS carted,
           count(*) FILTER (list_has_all(types, ['pageview', 'addtocart', 'purchase'])) AS purchased
    FROM visits GROUP BY 1
)
SELECT *, {percentage("purchased", "viewed")} AS conversion_pct FROM months ORDER BY month
"""

PAGE_FLOW = f"""
WITH {EVENTS},
neighbours AS (
    SELECT page_url,
           if(event_timestamp - lag(event_timestamp) OVER visit <= INTERVAL 30 MINUTE, lag(page_url) OVER visit, NULL)
               AS page_before,
           coalesce(lead(event_timestamp) OVER visit - event_timestamp > INTERVAL 30 MINUTE, true) AS is_last
    FROM clean_events WHERE customer_id IS NOT NULL
    WINDOW visit AS (PARTITION BY customer_id ORDER BY event_timestamp, event_id NULLS LAST, page_url)
),
steps AS (
    SELECT page_before AS from_page, page_url AS to_page FROM neighbours
    UNION ALL SELECT page_url, NULL FROM neighbours WHERE is_last
)
SELECT from_page, to_page, count(*) AS moves, 100 * count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS share_pct
FROM steps GROUP BY 1, 2
"""
