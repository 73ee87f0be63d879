"""Traffic reports. ``events`` are clean web events; ``raw_events`` are unprocessed source events."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    isnull,
    lit,
    lower,
    struct,
    to_date,
    when,
    zeroifnull,
)

from martwright.functions.dates import month_label
from martwright.functions.numeric import percentage, rounded_ratio
from martwright.functions.parsing import parse_id
from martwright.operators.ordering import with_lag
from martwright.operators.rows import drop_null_rows, union_with_source_label
from martwright.operators.sessions import count_sessions, sessionize, sessions
from martwright.operators.skew import HotKeys, join_lookup
from martwright.operators.statistics import count_frequencies, overall, percent_of_max
from martwright.sources.scratch import materialize, working_tables

# Inactivity longer than this ends a customer's session.
SESSION_GAP = timedelta(minutes=30)

_SESSION_COUNTS = ("sessions", "bounced", "events")
_DEVICES = ("mobile", "desktop")
# Cannot collide with a real customer ID, since valid IDs have at most 18 digits.
_SENTINEL_CUSTOMER_ID = 2**63 - 1


def count_events_by_dimensions(events: DataFrame) -> DataFrame:
    """Pre-aggregate events by page, device and event type. Pass ``count`` as ``weight_col`` to the reports below."""
    return events.groupBy("page_url", "device_type", "event_type").count()


def top_pages(events: DataFrame, weight_col: str | None = None) -> DataFrame:
    """Count views per page, with percentages of total views and of the top page's views."""
    pages = count_frequencies(events, "page_url", "views", weight_col)
    return pages.withColumn("pct_of_top", percent_of_max(pages, "views")).orderBy(
        desc("views"), "page_url"
    )


def device_split(events: DataFrame, weight_col: str | None = None) -> DataFrame:
    """Count events per device type, with each type's share."""
    return count_frequencies(events, "device_type", "events", weight_col).orderBy(
        desc("events"), "device_type"
    )


def event_mix(events: DataFrame, weight_col: str | None = None) -> DataFrame:
    """Count events per event type, with each type's share."""
    return count_frequencies(events, "event_type", "events", weight_col).orderBy(
        desc("events"), "event_type"
    )


def build_dashboard_charts(events: DataFrame) -> DataFrame:
    """Build the data for the page, device and event type bar charts in one pass over the events.

    ``bar_pct`` is the count as a percentage of the largest count in its chart. Nulls are labelled ``(none)``.
    """
    unpivoted = events.unpivot(
        [], ["page_url", "device_type", "event_type"], "chart", "label"
    )
    label_counts = unpivoted.groupBy("chart", "label").agg(count("*").alias("events"))
    chart_stats = label_counts.groupBy("chart").agg(
        F.sum("events").alias("total"), F.max("events").alias("longest")
    )
    return (
        label_counts.join(broadcast(chart_stats), "chart")
        .select(
            "chart",
            coalesce("label", lit("(none)")).alias("label"),
            "events",
            percentage(col("events"), col("total")).alias("pct"),
            percentage(col("events"), col("longest"), places=1).alias("bar_pct"),
        )
        .orderBy("chart", desc("events"), "label")
    )


def daily_page_views(events: DataFrame) -> DataFrame:
    """Count total, mobile and desktop views per page and day."""
    return events.groupBy(
        to_date("event_timestamp").alias("event_date"), "page_url"
    ).agg(
        count("*").alias("views"),
        count_if(col("device_type") == "mobile").alias("mobile_views"),
        count_if(col("device_type") == "desktop").alias("desktop_views"),
    )


def customer_sessions(events: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Return one row per session, excluding anonymous events."""
    return sessions(events, "customer_id", "event_timestamp", gap)


def assign_session_numbers(
    events: DataFrame, gap: timedelta = SESSION_GAP, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Assign a per-customer session number to each event that has a customer ID."""
    projected = events.select("customer_id", "event_id", "event_timestamp", "page_url")
    return sessionize(projected, "customer_id", "event_timestamp", gap, hot_keys)


def count_customer_sessions(
    events: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Count each customer's events, sessions and bounces (single-event sessions)."""
    return count_sessions(events, "customer_id", "event_timestamp", gap)


def session_kpis(events: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Return one row: sessions, customers, bounces, bounce rate and mean events per session."""
    sums = (F.sum(name).alias(name) for name in _SESSION_COUNTS)
    return derive_session_kpis(
        count_customer_sessions(events, gap).agg(*sums, count("*").alias("customers"))
    )


def compute_traffic_totals(
    classified_events: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Aggregate events tagged with ``reject_reason`` in one pass, for ``derive_session_kpis`` and ``dashboard``.

    Rejected and anonymous events are counted under a sentinel ID and timestamp, but excluded from session metrics.
    """
    is_clean = isnull("reject_reason")
    device = col("device_type")
    in_session = is_clean & isnotnull("customer_id")
    visitor_id = when(in_session, col("customer_id")).otherwise(_SENTINEL_CUSTOMER_ID)
    event_time = when(in_session, col("event_timestamp")).otherwise(
        lit("1970-01-01").cast("timestamp_ntz")
    )
    conditions = {
        "clean": is_clean,
        "rejected": ~is_clean,
        **{name: is_clean & (device == name) for name in _DEVICES},
    }
    visitor_events = classified_events.withColumns(
        {"visitor": visitor_id, "time": event_time}
    )
    is_customer = col("visitor") != _SENTINEL_CUSTOMER_ID
    return count_sessions(visitor_events, "visitor", "time", gap, **conditions).agg(
        *(F.sum(when(is_customer, col(name))).alias(name) for name in _SESSION_COUNTS),
        count_if(is_customer).alias("customers"),
        *(zeroifnull(F.sum(name)).alias(name) for name in conditions),
    )


def derive_session_kpis(totals: DataFrame) -> DataFrame:
    """Derive the ``session_kpis`` metrics from a single row of totals."""
    return totals.fillna(0).select(
        "sessions",
        "customers",
        "bounced",
        percentage(col("bounced"), col("sessions")).alias("bounce_rate_pct"),
        rounded_ratio(col("events"), col("sessions")).alias("avg_events_per_session"),
    )


def count_page_transitions(
    events: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Count page transitions within sessions, with each one's share of the transitions from its source page.

    Entries have a null ``from_page`` and exits a null ``to_page``. Timestamp ties are broken by event ID (nulls
    last), then by page. Exits are computed as inbound minus outbound transitions, which avoids an extra pass.
    """
    event_time = col("event_timestamp")
    page = col("page_url")
    customer_events = drop_null_rows(events, "customer_id").select(
        "customer_id", "event_id", event_time, page
    )
    order_by = [event_time, asc_nulls_last("event_id"), page]
    from_page = when(
        event_time - col("before.event_timestamp") <= lit(gap), col("before.page_url")
    )
    with working_tables(events.sparkSession) as store:
        lagged = with_lag(
            store(customer_events),
            ["customer_id"],
            order_by,
            struct(event_time, page),
            "before",
            store,
        )
        transitions = lagged.groupBy(
            from_page.alias("from_page"), page.alias("to_page")
        )
        transitions = materialize(transitions.agg(count("*").alias("moves")))

    unpivoted = transitions.unpivot("moves", ["from_page", "to_page"], "end", "page")
    inbound, outbound = (
        F.sum(when(col("end") == side, col("moves")))
        for side in ("to_page", "from_page")
    )
    page_counts = unpivoted.groupBy(col("page").alias("from_page")).agg(
        inbound.alias("all_moves"), (inbound - zeroifnull(outbound)).alias("moves")
    )
    all_transitions = join_lookup(
        transitions, page_counts.drop("moves").dropna(), ["from_page"]
    )
    all_transitions = all_transitions.unionByName(
        page_counts.filter(col("moves") > 0), allowMissingColumns=True
    )
    entry_count = overall(transitions.filter(isnull("from_page")), F.sum("moves"))
    share_pct = 100 * col("moves") / coalesce("all_moves", entry_count)
    return all_transitions.select(
        "from_page", "to_page", "moves", share_pct.alias("share_pct")
    )


def compute_purchase_funnel(
    events: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Count sessions by start month at each cumulative funnel stage: page view, add to cart and purchase.

    Event order is not enforced, since some trackers record timestamps only to the minute.
    """
    stage_conditions = {
        name: col("event_type") == name
        for name in ("pageview", "addtocart", "purchase")
    }
    viewed = col("pageview") > 0
    added_to_cart = viewed & (col("addtocart") > 0)
    purchased = added_to_cart & (col("purchase") > 0)
    return (
        sessions(events, "customer_id", "event_timestamp", gap, **stage_conditions)
        .groupBy(month_label("session_start").alias("month"))
        .agg(
            count("*").alias("sessions"),
            count_if(viewed).alias("viewed"),
            count_if(added_to_cart).alias("carted"),
            count_if(purchased).alias("purchased"),
        )
        .withColumn("conversion_pct", percentage(col("purchased"), col("viewed")))
        .orderBy("month")
    )


def dashboard(totals: DataFrame) -> DataFrame:
    """Derive the dashboard KPIs from the output of ``compute_traffic_totals``."""
    return totals.fillna(0).select(
        col("clean").alias("total_events"),
        "sessions",
        percentage(col("bounced"), col("sessions")).alias("bounce_rate_pct"),
        *(
            zeroifnull(percentage(col(device), col("clean"))).alias(f"{device}_pct")
            for device in _DEVICES
        ),
        col("rejected").alias("rows_quarantined"),
    )


def estimate_active_customers(events: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate the distinct customer count per day, per month and overall (period ``all``).

    Each day gets a HyperLogLog sketch of ``2 ** precision`` registers, with a standard error of 0.8% at the
    default precision. Monthly and overall estimates merge the daily sketches, so events are read only once.
    """
    daily_sketches = events.groupBy(to_date("event_timestamp").alias("day")).agg(
        count("*").alias("events"),
        hll_sketch_agg("customer_id", precision).alias("customers"),
    )
    periods = array(col("day").cast("string"), month_label("day"), lit("all"))
    return (
        daily_sketches.withColumn("period", explode(periods))
        .groupBy("period")
        .agg(
            F.sum("events").alias("events"),
            hll_sketch_estimate(hll_union_agg("customers")).alias("approx_customers"),
        )
    )


def count_events_per_customer(raw_events: DataFrame) -> DataFrame:
    """Count raw events with a non-null event ID per valid customer ID, highest count first."""
    parsed_events = raw_events.withColumn("customer_id", parse_id(col("customer_id")))
    return (
        drop_null_rows(parsed_events, "customer_id")
        .groupBy("customer_id")
        .agg(count("event_id").alias("event_count"))
        .orderBy(desc("event_count"), "customer_id")
    )


def compute_raw_traffic_shares(raw_events: DataFrame) -> DataFrame:
    """Compute page and device shares of all raw events. Null labels are omitted, so shares may sum to under 100%."""

    def count_by(label: Column) -> DataFrame:
        return (
            raw_events.select(label.alias("label"))
            .dropna()
            .groupBy("label")
            .agg(count("*").alias("events"))
        )

    return (
        union_with_source_label(
            {
                "page": count_by(col("page_url")),
                "device": count_by(lower("device_type")),
            },
            "dimension",
        )
        .withColumn("pct", percentage(col("events"), overall(raw_events, count("*"))))
        .orderBy("dimension", desc("events"), "label")
    )
