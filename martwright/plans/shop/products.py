"""Product, category and supplier reports built from cleaned orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, when

from martwright.functions.money import from_cents, to_cents
from martwright.functions.numeric import finite, percentage
from martwright.operators.ordering import top_per_group
from martwright.operators.rows import deduplicate_by_key
from martwright.operators.skew import join_lookup
from martwright.operators.statistics import overall
from martwright.plans.shop.revenue import has_status, paid_orders, sum_revenue_by


def find_never_ordered_products(products: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the product listings with no matching order of any payment status."""
    listings = products.select(
        "product_id", "product_name", finite("selling_price").alias("selling_price")
    )
    return join_lookup(
        listings, orders.select("product_id").distinct(), ["product_id"], "left_anti"
    )


def category_share(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Return each category's revenue and its percentage of total revenue from catalog products."""
    category_revenue = sum_revenue_by(
        _compute_product_revenue(orders, products), "category"
    )
    return category_revenue.select(
        "category",
        from_cents("cents").alias("sum_sales"),
        percentage(col("cents"), overall(category_revenue, F.sum("cents"))).alias(
            "percentage"
        ),
    ).orderBy(desc("percentage"), "category")


def best_product_per_category(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Return each category's top product by revenue, breaking ties by lowest product ID."""
    top_products = top_per_group(
        _compute_product_revenue(orders, products),
        ["category"],
        [desc("cents"), "product_id"],
    )
    return top_products.select(
        "category", "product_id", "product_name", from_cents("cents").alias("revenue")
    ).orderBy(desc("revenue"), "product_id")


def compute_category_margins(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Return each category's paid revenue, cost and gross margin.

    Cost, margin and ``costed_revenue`` only include products with a known cost.
    """
    products_with_cost = products.withColumn("unit_cost", to_cents("cost_price"))
    unique_products = deduplicate_by_key(
        products_with_cost, "product_id", "category", "unit_cost"
    )
    priced_units = F.sum(when(col("cents").isNotNull(), col("quantity")))
    product_sales = (
        paid_orders(orders)
        .groupBy("product_id")
        .agg(F.sum("cents").alias("cents"), priced_units.alias("units"))
    )
    costed_revenue = F.sum(when(col("unit_cost").isNotNull(), col("cents")))
    cost = F.sum(col("units") * col("unit_cost"))
    return (
        product_sales.join(unique_products, "product_id")
        .groupBy("category")
        .agg(
            from_cents(F.sum("cents")).alias("revenue"),
            from_cents(costed_revenue).alias("costed_revenue"),
            from_cents(cost).alias("cost"),
            from_cents(costed_revenue - cost).alias("margin"),
            percentage(costed_revenue - cost, costed_revenue).alias("margin_pct"),
        )
        .orderBy(desc("margin"), "category")
    )


def compute_refund_rates(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Return each catalog product's refund rate as a percentage of its settled (paid or refunded) orders."""
    rates = _count_product_refunds(orders, products).withColumn(
        "refund_pct", percentage(col("refunded_orders"), col("settled_orders"))
    )
    return rates.drop("supplier_id").orderBy(desc("refund_pct"), "product_id")


def find_high_refund_suppliers(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Return the suppliers whose refund rate exceeds the overall rate for catalog products.

    The overall rate is computed over settled orders, not averaged across suppliers. Products with a null
    supplier contribute to it but are dropped from the output, as there is no supplier to follow up with.
    """
    refunded = col("refunded_orders")
    settled = col("settled_orders")
    suppliers = (
        _count_product_refunds(orders, products)
        .groupBy("supplier_id")
        .agg(
            F.sum(settled).alias("settled_orders"),
            F.sum(refunded).alias("refunded_orders"),
        )
    )
    return (
        suppliers.filter(
            refunded / settled > overall(suppliers, F.sum(refunded) / F.sum(settled))
        )
        .dropna(subset="supplier_id")
        .withColumn("refund_pct", percentage(refunded, settled))
        .orderBy(desc("refund_pct"), "supplier_id")
    )


def _compute_product_revenue(orders: DataFrame, products: DataFrame) -> DataFrame:
    unique_products = deduplicate_by_key(
        products, "product_id", "product_name", "category"
    )
    return unique_products.join(
        sum_revenue_by(paid_orders(orders), "product_id"), "product_id"
    )


def _count_product_refunds(orders: DataFrame, products: DataFrame) -> DataFrame:
    counts = (
        orders.filter(has_status("paid") | has_status("refunded"))
        .groupBy("product_id")
        .agg(
            count("*").alias("settled_orders"),
            count_if(has_status("refunded")).alias("refunded_orders"),
        )
    )
    return deduplicate_by_key(
        products, "product_id", "product_name", "supplier_id"
    ).join(counts, "product_id")
