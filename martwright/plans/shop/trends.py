"""Sales trends computed from cleaned orders.

Window functions run over daily or monthly aggregates, so their input stays small at any order volume.
Periods without a paid order have no row, so a window can span gaps in the calendar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lag, try_divide

from martwright.functions.dates import month_label, month_start
from martwright.functions.money import from_cents, to_cents
from martwright.operators.rows import union_with_source_label
from martwright.plans.shop.revenue import (
    filter_dated_paid_orders,
    paid_orders,
    sum_revenue_by,
)


def monthly_growth(orders: DataFrame) -> DataFrame:
    """Compute each month's revenue growth relative to the previous month with sales."""
    monthly_revenue = _compute_monthly_revenue(orders).withColumn(
        "previous", lag("cents").over(Window.orderBy("month"))
    )
    previous_cents = col("previous")
    change_cents = col("cents") - previous_cents
    growth = monthly_revenue.select(
        "month",
        from_cents("cents").alias("revenue"),
        from_cents(previous_cents).alias("prev_month"),
        from_cents(change_cents).alias("abs_change"),
        try_divide(change_cents * 100.0, previous_cents).alias("pct_growth"),
    )
    return growth.orderBy("month")


def monthly_running_sales(orders: DataFrame) -> DataFrame:
    """Return monthly revenue and its running total."""
    running_total = F.sum("cents").over(Window.orderBy("month"))
    running_sales = _compute_monthly_revenue(orders).select(
        "month",
        from_cents("cents").alias("sales"),
        from_cents(running_total).alias("running_total_sales"),
    )
    return running_sales.orderBy("month")


def rolling_daily_sales(orders: DataFrame) -> DataFrame:
    """Return daily revenue with a rolling average and total over the last seven days that had sales."""
    rolling_window = Window.orderBy("day").rowsBetween(-6, Window.currentRow)
    rolling_sales = sum_revenue_by(
        filter_dated_paid_orders(orders), col("order_date").alias("day")
    ).select(
        "day",
        from_cents("cents").alias("sales"),
        from_cents(avg("cents").over(rolling_window)).alias("rolling_7d_avg"),
        from_cents(F.sum("cents").over(rolling_window)).alias("rolling_7d_total"),
    )
    return rolling_sales.orderBy("day")


def compute_monthly_sales_by_channel(
    shop_orders: DataFrame,
    trade_orders: DataFrame,
    daily_sales: DataFrame,
    transactions: DataFrame,
) -> DataFrame:
    """Compute monthly sales and share for each channel. Undated sales are grouped under a null month."""

    def aggregate_by_month(
        sales: DataFrame, date_column: str, cents: Column
    ) -> DataFrame:
        return sales.groupBy(month_start(date_column).alias("month")).agg(
            count("*").alias("row_count"), F.sum(cents).alias("cents")
        )

    delivered_orders = trade_orders.filter(col("status") == "delivered")
    sales_by_channel = {
        "shop": aggregate_by_month(
            paid_orders(shop_orders), "order_date", col("cents")
        ),
        "trade": aggregate_by_month(delivered_orders, "order_date", to_cents("amount")),
        "daily": aggregate_by_month(
            daily_sales, "file_date", col("quantity") * col("price") * 100
        ),
        "franchise": aggregate_by_month(
            transactions, "date_time", to_cents("total_price")
        ),
    }
    monthly_total = F.sum("cents").over(Window.partitionBy("month"))
    return union_with_source_label(sales_by_channel, "channel").select(
        "channel",
        month_label("month").alias("month"),
        "row_count",
        from_cents("cents").alias("sales"),
        try_divide(col("cents") * 100.0, monthly_total).alias("share_pct"),
    )


def _compute_monthly_revenue(orders: DataFrame) -> DataFrame:
    monthly_revenue = sum_revenue_by(
        filter_dated_paid_orders(orders), month_start("order_date").alias("month")
    )
    return monthly_revenue.withColumn("month", month_label("month"))
