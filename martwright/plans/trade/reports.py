"""Summary reports for trade orders."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    col,
    collect_set,
    count,
    count_distinct,
    desc,
    desc_nulls_first,
    sort_array,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from martwright.functions.money import (
    cents_of,
    rate_to_fraction,
    from_cents,
    mean_money,
    sum_money,
    multiply_rounded,
    to_cents,
)
from martwright.functions.numeric import finite
from martwright.operators.ordering import top_per_group, top_rows
from martwright.operators.quality import blanks_to_null
from martwright.operators.rows import deduplicate_by_key, union_with_source_label
from martwright.operators.skew import join_lookup, join_many_to_many
from martwright.operators.statistics import overall
from martwright.plans.cleaning.records import UNKNOWN

SALES_TAX_RATE = 0.18


def preview_orders(
    orders: DataFrame, head_tail_rows: int = 5, largest_rows: int = 3
) -> DataFrame:
    """Return the first and last orders by ID and the largest by amount, without a full table sort."""
    projected = orders.select(
        "order_id", "customer_id", finite("amount").alias("amount")
    )
    sort_keys = [asc_nulls_last(name) for name in projected.columns]
    last_orders = projected.orderBy(
        *(desc_nulls_first(name) for name in projected.columns)
    ).limit(head_tail_rows)
    sections = {
        "head": top_rows(projected, sort_keys, head_tail_rows),
        "tail": top_rows(last_orders, sort_keys, head_tail_rows),
        "largest": top_rows(
            projected.dropna(subset="amount"),
            [desc("amount"), *sort_keys],
            largest_rows,
        ),
    }
    return union_with_source_label(sections, "section")


def large_orders(
    orders: DataFrame, threshold: float = 1000, tax_rate: float = SALES_TAX_RATE
) -> DataFrame:
    """Return orders above ``threshold``, with their tax-inclusive amounts."""
    return orders.filter(
        (col("amount") > threshold) & finite("amount").isNotNull()
    ).select(
        "order_id",
        "customer_id",
        "amount",
        from_cents(_taxed_cents(tax_rate)).alias("amount_with_tax"),
    )


def compute_customer_order_totals(orders: DataFrame) -> DataFrame:
    """Return the sum, average and count of order amounts per customer ID, sorted by descending total."""
    cents = to_cents("amount")
    totals = orders.groupBy("customer_id").agg(
        sum_money(cents).alias("total_amount"),
        mean_money(cents).alias("avg_amount"),
        count(cents).alias("order_count"),
    )
    return totals.orderBy(desc("total_amount"), "customer_id")


def summarize_orders_with_status(
    orders: DataFrame, status: str = "delivered"
) -> DataFrame:
    """Return per-customer totals and product IDs, plus overall counts, for orders with the given status.

    A customer's distinct product IDs, including any missing from the product table, are collected
    into one value, so a single task must hold them all.
    """
    filtered_orders = orders.filter(col("status") == status)
    overall_counts = struct(
        count("*").alias(f"{status}_orders"),
        count_distinct("product_id").alias("distinct_products"),
    )
    product_ids = sort_array(collect_set("product_id")).cast("array<string>")
    return (
        filtered_orders.groupBy("customer")
        .agg(
            sum_money(to_cents("amount")).alias("total_amount"),
            array_join(product_ids, ",").alias("product_ids"),
        )
        .withColumn("overall", overall(filtered_orders, overall_counts))
        .select("customer", "total_amount", "product_ids", "overall.*")
    )


def summarize_discounted_sales(
    orders: DataFrame, threshold: float = 200, rate: float = 0.1
) -> DataFrame:
    """Summarize positive order amounts after discounting those above ``threshold`` by ``rate``.

    The discount is linear, so it is applied to group aggregates rather than per row, with no loss of precision.
    """
    cents = to_cents("amount")
    group_stats = (
        orders.filter(col("amount") > 0)
        .groupBy((cents > cents_of(threshold)).alias("is_large"))
        .agg(
            count(cents).alias("sales"),
            F.sum(cents).alias("total"),
            F.min(cents).alias("least"),
            F.max(cents).alias("greatest"),
        )
    )

    def apply_discount(column: str) -> Column:
        return col(column) * when(col("is_large"), 1 - Decimal(str(rate))).otherwise(
            Decimal(1)
        )

    def to_rounded_amount(exact_cents: Column) -> Column:
        return from_cents(F.round(exact_cents).cast("bigint"))

    discounted_total = F.sum(apply_discount("total"))
    return group_stats.agg(
        zeroifnull(F.sum("sales")).alias("sale_count"),
        zeroifnull(to_rounded_amount(discounted_total)).alias("total_sales"),
        from_cents(try_divide(discounted_total.cast("double"), F.sum("sales"))).alias(
            "mean_sale"
        ),
        to_rounded_amount(F.min(apply_discount("least"))).alias("min_sale"),
        to_rounded_amount(F.max(apply_discount("greatest"))).alias("max_sale"),
    )


def get_top_customer_per_product(orders: DataFrame) -> DataFrame:
    """Return the top customer by total order amount for each product, breaking ties by ascending name."""
    totals = (
        orders.select("product", "customer", to_cents("amount").alias("cents"))
        .dropna()
        .groupBy("product", "customer")
        .agg(F.sum("cents").alias("cents"))
    )
    top_customers = top_per_group(totals, ["product"], [desc("cents"), "customer"])
    return top_customers.select(
        "product", "customer", from_cents("cents").alias("total_amount")
    )


def join_orders_to_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Join each order to every matching customer row, converting empty strings and NaN to null."""
    customer_details = customers.select(
        "customer_id", col("customer_name").alias("name"), "city", "loyalty_points"
    )
    order_details = orders.select(
        "order_id", "customer_id", "product", "amount", "order_date"
    )
    joined = join_many_to_many(order_details, customer_details, ["customer_id"])
    return blanks_to_null(
        joined.select(*order_details.columns, "name", "city", "loyalty_points")
    )


def compute_city_category_sales(
    orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    tax_rate: float = SALES_TAX_RATE,
) -> DataFrame:
    """Aggregate tax-inclusive sales, rounded per order, by customer city and product category."""
    product_categories = deduplicate_by_key(
        products.withColumnRenamed("product_name", "product"), "product", "category"
    )
    customer_cities = deduplicate_by_key(customers, "customer_id", "city")
    # Pre-aggregate to one row per customer and category to avoid skew in the customer join.
    customer_category_totals = (
        join_lookup(
            orders.select("order_id", "customer_id", "product", "amount"),
            product_categories,
            ["product"],
        )
        .groupBy("customer_id", "category")
        .agg(
            F.sum(_taxed_cents(tax_rate)).alias("cents"),
            count(to_cents("amount")).alias("amounts"),
            count("order_id").alias("orders"),
        )
    )
    return (
        customer_category_totals.join(customer_cities, "customer_id", "left")
        .fillna(UNKNOWN, ["city", "category"])
        .groupBy("city", "category")
        .agg(
            sum_money("cents").alias("total_sales"),
            try_divide(F.sum("cents"), F.sum("amounts") * 100).alias("avg_order_value"),
            F.sum("orders").alias("order_count"),
        )
    )


def _taxed_cents(tax_rate: float) -> Column:
    return multiply_rounded(to_cents("amount"), 1 + rate_to_fraction(tax_rate))
