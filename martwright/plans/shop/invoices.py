"""Invoice calculations for order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit

from martwright.functions.money import (
    rate_to_fraction,
    format_money,
    from_cents,
    multiply_floored,
    multiply_rounded,
    to_cents,
)


def build_invoice_lines(
    orders: DataFrame, tax_rate: float = 0.05, discount_rate: float = 0.125
) -> DataFrame:
    """Return each order's subtotal, tax, total, discount, discounted price and display label.

    The reported discount is floored to cents while the discounted price uses the exact discount, so
    the two may not sum to the subtotal.
    """
    unit_price = col("unit_cents")
    subtotal = col("subtotal_cents")
    tax = multiply_rounded(subtotal, rate_to_fraction(tax_rate))
    label = concat(
        col("quantity").cast("string"),
        lit(" x "),
        format_money(unit_price, thousands=True),
        lit(" = "),
        format_money(subtotal, thousands=True),
    )
    return (
        orders.withColumn("unit_cents", to_cents("unit_price"))
        .withColumn("subtotal_cents", col("quantity") * unit_price)
        .select(
            "order_id",
            from_cents(subtotal).alias("subtotal"),
            from_cents(tax).alias("tax"),
            from_cents(subtotal + tax).alias("total"),
            from_cents(
                multiply_floored(subtotal, rate_to_fraction(discount_rate))
            ).alias("discount"),
            from_cents(
                multiply_rounded(subtotal, 1 - rate_to_fraction(discount_rate))
            ).alias("discounted_price"),
            label.alias("label"),
        )
    )
