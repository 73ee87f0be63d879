"""Customer reports built from cleaned orders. Orders with no matching customer are excluded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    asc,
    asc_nulls_first,
    col,
    collect_set,
    count,
    desc,
    explode,
    first,
    size,
    transform,
)

from martwright.functions.dates import month_index, month_label
from martwright.functions.money import from_cents, sum_money
from martwright.functions.numeric import percentage
from martwright.operators.ordering import top_rows
from martwright.operators.rows import deduplicate_by_key
from martwright.plans.shop.revenue import (
    filter_dated_paid_orders,
    paid_orders,
    sum_revenue_by,
)
from martwright.plans.traffic.reports import count_customer_sessions


def rank_customers_by_revenue(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """List all paying customers, highest revenue first."""
    ranked = _join_customer_names(
        sum_revenue_by(paid_orders(orders), "customer_id"), customers
    ).orderBy(*_revenue_sort_order())
    return ranked.select(
        "customer_id", "customer_name", from_cents("cents").alias("total_revenue")
    )


def top_customers(
    orders: DataFrame, customers: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the customers with the highest revenue."""
    ranked = top_rows(
        _join_customer_names(
            sum_revenue_by(paid_orders(orders), "customer_id"), customers
        ),
        _revenue_sort_order(),
        limit,
    )
    return ranked.select(
        "position", "customer_id", "customer_name", from_cents("cents").alias("revenue")
    )


def consecutive_month_buyers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Count each customer's pairs of consecutive months with a paid order in both.

    The collected set is bounded by the number of distinct months, regardless of order volume.
    """
    months = collect_set(month_index("order_date"))
    pair_count = size(
        array_intersect(months, transform(months, lambda month: month + 1))
    )
    buyers = (
        filter_dated_paid_orders(orders)
        .groupBy("customer_id")
        .agg(pair_count.cast("bigint").alias("consecutive_orders"))
        .filter(col("consecutive_orders") > 0)
    )
    return _join_customer_names(buyers, customers).orderBy(
        desc("consecutive_orders"), "customer_id"
    )


def compute_cohort_retention(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute monthly retention for customer cohorts, defined by the month of the first paid order.

    Future-dated orders are included, so the result does not depend on the run date.
    """
    buyers = (
        filter_dated_paid_orders(orders)
        .groupBy("customer_id")
        .agg(
            F.min("order_date").alias("first_order"),
            collect_set(month_index("order_date")).alias("months"),
        )
    )
    months_later = (col("month") - month_index("first_order")).alias("months_later")
    active_counts = (
        _join_customer_names(buyers, customers)
        .select("first_order", explode("months").alias("month"))
        .groupBy(month_label("first_order").alias("cohort"), months_later)
        .agg(count("*").alias("customers"))
    )
    cohort_size = first("customers").over(
        Window.partitionBy("cohort").orderBy("months_later")
    )
    retention = active_counts.withColumn(
        "retention_pct", percentage(col("customers"), cohort_size)
    )
    return retention.orderBy("cohort", "months_later")


def count_customers_per_city(customers: DataFrame) -> DataFrame:
    """Count customer rows per city, highest count first. City names are not normalized."""
    city_counts = customers.groupBy("city").agg(count("*").alias("total_customers"))
    return city_counts.orderBy(desc("total_customers"), asc_nulls_first("city"))


def build_activity_profile(
    customers: DataFrame, orders: DataFrame, events: DataFrame
) -> DataFrame:
    """Join web session and paid order metrics to each customer, filling missing values with zero."""
    purchases = (
        paid_orders(orders)
        .groupBy("customer_id")
        .agg(count("*").alias("paid_orders"), sum_money("cents").alias("revenue"))
    )
    return (
        customers.select("customer_id")
        .distinct()
        .join(count_customer_sessions(events), "customer_id", "left")
        .join(purchases, "customer_id", "left")
        .fillna(0, ["events", "sessions", "bounced", "paid_orders", "revenue"])
    )


def _join_customer_names(
    customer_metrics: DataFrame, customers: DataFrame
) -> DataFrame:
    return deduplicate_by_key(customers, "customer_id", "customer_name").join(
        customer_metrics, "customer_id"
    )


def _revenue_sort_order() -> list[Column]:
    return [desc("cents"), asc("customer_id")]
