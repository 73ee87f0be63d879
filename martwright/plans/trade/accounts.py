"""Customer account reports. Each customer's orders are applied sequentially, sorted by order ID, then amount."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    lit,
    map_from_entries,
    size,
    struct,
    try_element_at,
)

from martwright.functions.collections import sum_map_values
from martwright.functions.money import cents_of, from_cents, to_cents
from martwright.operators.ordering import with_running_totals
from martwright.operators.rows import deduplicate_by_key
from martwright.plans.cleaning.records import UNKNOWN

_ACCOUNT = ["customer_id"]
_IN_TURN = ["order_id", "cents"]


def take_orders_until_limit(orders: DataFrame, limit: float = 10_000) -> DataFrame:
    """Number each customer's non-negative orders, stopping before the first whose amount exceeds ``limit``."""
    increments = {
        "step": lit(1),
        "over_limit": (col("cents") > cents_of(limit)).cast("int"),
    }
    running_totals = with_running_totals(
        _entries(orders).filter(col("cents") >= 0), _ACCOUNT, _IN_TURN, increments
    )
    return running_totals.filter(col("over_limit") == 0).select(
        "customer_id", "step", "order_id", from_cents("cents").alias("amount")
    )


def compute_running_balance(orders: DataFrame, opening: float = 500) -> DataFrame:
    """Compute each customer's running balance over non-zero orders, up to and including the first overdraft."""
    balance = col("change") + cents_of(opening)
    overdraft_flag = (balance < 0).cast("int")
    running_totals = with_running_totals(
        _entries(orders).filter(col("cents") != 0),
        _ACCOUNT,
        _IN_TURN,
        {"step": lit(1), "change": col("cents")},
        {"overdrafts": overdraft_flag},
    )
    no_earlier_overdraft = col("overdrafts") == overdraft_flag
    return running_totals.filter(no_earlier_overdraft).select(
        "customer_id",
        "step",
        "order_id",
        from_cents("cents").alias("amount"),
        from_cents(balance).alias("balance"),
        (balance < 0).alias("overdrawn"),
    )


def build_customer_records(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Return one row per customer with a ``record`` struct (name, city) and a ``cents_by_status`` spend map."""
    spend_by_status = (
        orders.select("customer_id", "status", to_cents("amount").alias("cents"))
        .dropna()
        .groupBy("customer_id", "status")
        .agg(F.sum("cents").alias("cents"))
        .groupBy("customer_id")
        .agg(collect_list(struct("status", "cents")).alias("one_per_status"))
    )
    return (
        deduplicate_by_key(customers, "customer_id", "customer_name", "city")
        .join(spend_by_status, "customer_id", "left")
        .select(
            "customer_id",
            struct(col("customer_name").alias("name"), "city").alias("record"),
            map_from_entries(coalesce("one_per_status", array())).alias(
                "cents_by_status"
            ),
        )
    )


def flatten_customer_records(records: DataFrame) -> DataFrame:
    """Flatten customer records into name, city, status count, delivered spend and total spend columns."""
    spend_by_status = col("cents_by_status")
    filled_record = col("record").withField(
        "city", coalesce("record.city", lit(UNKNOWN))
    )
    return records.withColumn("record", filled_record).select(
        "customer_id",
        "record.*",
        size(spend_by_status).alias("statuses"),
        from_cents(try_element_at(spend_by_status, lit("delivered"))).alias(
            "delivered_total"
        ),
        from_cents(sum_map_values(spend_by_status)).alias("total"),
    )


def _entries(orders: DataFrame) -> DataFrame:
    return orders.select(
        "customer_id", "order_id", to_cents("amount").alias("cents")
    ).dropna()
