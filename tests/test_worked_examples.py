"""Tests for business rules and their parameters, using small examples with hand-calculated results."""

import math
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import col, lit, when

from martwright.jobs.order_updates import current_orders, upsert_order_batch
from martwright.operators.skew import MIN_HOT_ROWS
from martwright.plans.cleaning import queries as cleaning
from martwright.plans.cleaning.events import clean_events, profile_timestamp_formats
from martwright.plans.cleaning.records import clean_orders, impute_customer_fields
from martwright.plans.franchise.baskets import (
    summarize_baskets,
    count_product_pairs,
    chunk_basket_prices,
)
from martwright.plans.shop import customers, invoices, products, trends
from martwright.plans.staff import reports as staff
from martwright.plans.trade import accounts, marts, reports
from martwright.plans.traffic.reports import (
    count_page_transitions,
    compute_purchase_funnel,
    session_kpis,
)
from martwright.plans.words.counting import count_words_in_files
from tests.support import largest_partition_share, rows_of, settings, table, write_file


def make_account_orders(spark, *amounts, **common_fields):
    rows = [
        {"customer_id": 1, "order_id": i, "amount": amount, **common_fields}
        for i, amount in enumerate(amounts)
    ]
    return table(spark, "order_book", rows)


def make_clean_orders(spark, prices_by_date):
    common_fields = {"customer_id": 1, "quantity": 1, "payment_status": "Paid"}
    rows = [
        {"order_date": day, "unit_price": price, **common_fields}
        for day, price in prices_by_date.items()
    ]
    return clean_orders(table(spark, "shop_orders", rows))


def test_take_orders_stops_before_first_order_over_limit(spark):
    orders_df = make_account_orders(spark, 900.0, -20.0, 40.0, 15_000.0, 70.0)
    assert rows_of(
        accounts.take_orders_until_limit(orders_df).select("step", "amount")
    ) == [(1, 900), (2, 40)]
    assert accounts.take_orders_until_limit(orders_df, limit=15_000).count() == 4


def test_running_balance_stops_at_first_overdraft(spark):
    orders_df = make_account_orders(spark, 100.0, -50.0, 0.0, -600.0, 200.0)
    assert rows_of(
        accounts.compute_running_balance(orders_df).select("step", "balance")
    ) == [(1, 600), (2, 550), (3, -50)]
    assert rows_of(
        accounts.compute_running_balance(orders_df, opening=550).select(
            "step", "balance"
        )
    )[2:] == [(3, 0), (4, 200)]


def test_large_sales_are_discounted_and_invalid_sales_are_dropped(spark):
    orders_df = make_account_orders(
        spark, 120.0, 250.5, math.nan, -20.0, 400.0, 150.0, 0.0, 300.0
    )
    assert reports.summarize_discounted_sales(orders_df).first() == (
        5,
        1125.45,
        225.09,
        120,
        360,
    )
    assert reports.summarize_discounted_sales(
        orders_df, threshold=300, rate=0.75
    ).first() == (5, 920.5, 184.1, 100, 300)


def test_floored_discount_and_net_amount_may_not_sum_to_line_total(spark):
    lines = [
        {"quantity": 1, "unit_price": 4999.99},
        {"quantity": 3, "unit_price": 249.99},
    ]
    assert rows_of(
        invoices.build_invoice_lines(table(spark, "shop_orders", lines)).drop(
            "order_id"
        )
    ) == [
        (749.97, 37.5, 787.47, 93.74, 656.22, "3 x 249.99 = 749.97"),
        (4999.99, 250.0, 5249.99, 624.99, 4374.99, "1 x 4,999.99 = 4,999.99"),
    ]


@pytest.mark.parametrize("copies", [1, 4, 5, 7])
def test_basket_summary_preserves_duplicate_lines(spark, copies):
    basket_key = {
        "franchise_id": 1,
        "customer_id": 1,
        "date_time": datetime(2026, 1, 1),
    }
    lines = [{"transaction_id": 1, "total_price": 200.0, **basket_key}] * copies
    lines += [
        {"transaction_id": 2, "total_price": price, **basket_key}
        for price in (None, 1.0)
    ]
    with settings(spark, {MIN_HOT_ROWS: 1}):
        (basket,) = summarize_baskets(
            table(spark, "franchise_transactions", lines)
        ).collect()

    prices = [*["200.00"] * copies, "1.00"]
    assert (basket.price_count, basket.total, basket.last_price) == (
        copies + 1,
        200 * copies + 1,
        1,
    )
    assert basket.middle.split(",") == prices[1:4]
    assert basket.replaced.split(",") == [prices[0], "0.00", *prices[2:]]
    assert basket.large.split(",") == prices[:-1]
    assert basket.taxed.split(",") == [*["210.00"] * copies, "1.05"]


def test_cohort_retention_uses_first_paid_month_across_year_boundary(spark):
    orders_df = make_clean_orders(
        spark, dict.fromkeys(["2025-12-01", "2025-12-31", "2026-02-09"], 1.0)
    )
    orders_df = orders_df.unionByName(
        orders_df.filter("order_date < '2026-01-01'").withColumn("customer_id", lit(2))
    )
    customers_df = table(
        spark, "shop_customers", [{"customer_id": 1}, {"customer_id": 2}]
    )
    assert customers.compute_cohort_retention(orders_df, customers_df).collect() == [
        ("2025-12", 0, 2, 100),
        ("2025-12", 2, 1, 50),
    ]


def test_timestamp_profile_counts_unambiguous_day_first_and_month_first_dates(spark):
    timestamps = [
        "13/01/2026 10:00",
        "14/01/2026 10:00",
        "01/13/2026 10:00",
        "01/02/2026 10:00",
        "soon",
    ]
    profile_df = profile_timestamp_formats(
        table(spark, "clickstream", [{"event_timestamp": ts} for ts in timestamps])
    )
    assert rows_of(profile_df) == [(None, 1, 0, 0, 0), ("dd/MM/yyyy HH:mm", 4, 3, 2, 1)]


def test_missing_loyalty_points_are_imputed_with_global_mean(spark):
    rows = [{"loyalty_points": points} for points in (120.0, 80.0, 200.0, 50.0)] + [
        {"customer_name": "o'vel-ÅNOR 2nd"}
    ]
    imputed_df = impute_customer_fields(table(spark, "shop_customers", rows))
    assert rows_of(imputed_df) == [(None, "O'Vel-Ånor 2Nd", "Unknown", 112.5)]


def test_consecutive_months_count_pairs_not_streaks(spark):
    orders_df = make_clean_orders(
        spark,
        dict.fromkeys(
            ["2025-12-31", "2026-01-01", "2026-02-09", "2026-06-01", "2026-07-31"], 1.0
        ),
    )
    customers_df = table(spark, "shop_customers", [{"customer_id": 1}] * 2)
    assert rows_of(customers.consecutive_month_buyers(orders_df, customers_df)) == [
        (1, None, 3)
    ]


def test_monthly_growth_skips_months_without_sales(spark):
    growth_df = trends.monthly_growth(
        make_clean_orders(
            spark, {"2025-11-03": 0.0, "2026-01-05": 80.0, "2026-04-05": 100.0}
        )
    )
    assert growth_df.collect() == [
        ("2025-11", 0, None, None, None),
        ("2026-01", 80, 0, 80, None),
        ("2026-04", 100, 80, 20, 25),
    ]


@pytest.mark.parametrize(
    ("amounts", "segment"),
    [
        ([299_999.7, 0.1, 0.2], "high"),
        ([150_000.0], "medium"),
        ([149_999.99], "low"),
        ([None], "low"),
    ],
)
def test_segment_bounds_are_inclusive_and_exact(spark, amounts, segment):
    assert (
        marts.customer_segments(
            marts.customer_mart(make_account_orders(spark, *amounts))
        )
        .first()
        .customer_segment
        == segment
    )


def test_customer_records_have_nested_columns(spark):
    customers_df = table(
        spark,
        "shop_customers",
        [{"customer_id": 1, "customer_name": "Ada"}, {"customer_id": 2}],
    )
    records_df = accounts.build_customer_records(
        customers_df, make_account_orders(spark, 0.1, 0.2, status="pending")
    )
    first, second = records_df.sort("customer_id").collect()
    assert (first.record.name, first.record.city, first.cents_by_status) == (
        "Ada",
        None,
        {"pending": 30},
    )
    assert second.cents_by_status == {}


def test_session_kpis_respect_inactivity_gap_and_ignore_anonymous_events(spark):
    def make_events(customer):
        timestamps = [
            "2026-01-01 10:00:00",
            "2026-01-01 10:20:00",
            "2026-01-01 11:00:00",
        ]
        rows = [
            {"customer_id": customer, "page_url": "/", "event_timestamp": ts}
            for ts in timestamps
        ]
        return clean_events(table(spark, "clickstream", rows))

    assert session_kpis(make_events("7")).first() == (2, 1, 1, 50.0, 1.5)
    assert session_kpis(make_events("7"), timedelta(minutes=40)).first() == (
        1,
        1,
        0,
        0.0,
        3.0,
    )
    assert session_kpis(make_events(None)).first() == (0, 0, 0, None, None)


def test_employee_selection_and_grading_are_configurable(spark):
    marks = {"mark_1": "34.9", "mark_2": "35", "mark_3": "35.1"}
    employees_df = table(
        spark,
        "employees",
        [{"employee_id": 1, "age": 50, "first_name": "Mira", **marks}],
    )
    selected_df = staff.select_employees(
        employees_df,
        table(spark, "departments", []),
        staff.SelectionCriteria(49, name_prefix="M"),
    )
    assert rows_of(selected_df.select("selection")) == [("name_m",), ("over_49",)]
    assert staff.compute_grades(employees_df).first()[-3:] == (35.0, "Pass", "Fail")
    assert staff.compute_grades(
        employees_df, pass_mark=35.1, grade_bounds={"E": 35}
    ).first()[-2:] == ("Fail", "E")


def test_word_count_preserves_punctuation_and_embedded_tabs(spark, tmp_path):
    path = write_file(
        tmp_path / "text.txt", "The tea  TEA, —\r\ntea\t a\tb\rain't Ain\n"
    )
    assert count_words_in_files(spark, path).collect() == [
        ("tea", 2),
        ("a\tb", 1),
        ("ain't", 1),
        ("tea,", 1),
    ]
    assert "tea" not in dict(count_words_in_files(spark, path, ["TEA"]).collect())


def test_event_keys_are_contiguous_and_persisted_in_clean_table(
    spark, tmp_path, awkward_tables
):
    cleaning.clean_clickstream(spark, awkward_tables, str(tmp_path))
    row_count = cleaning.clean_clickstream(spark, awkward_tables, str(tmp_path)).count()
    keys_df = spark.read.parquet(str(tmp_path / "table=clickstream_clean")).select(
        "event_key"
    )
    assert rows_of(keys_df) == [(key,) for key in range(1, row_count + 1)]


def test_skewed_basket_is_sorted_and_formatted_across_partitions(spark):
    lines_df = spark.range(36_000).select(
        lit(1).alias("franchise_id"),
        when(col("id") % 3 == 0, -1).otherwise(col("id")).alias("customer_id"),
        lit("noon").alias("date_time"),
        (-col("id")).alias("transaction_id"),
        (col("id") % 2101).cast("double").alias("total_price"),
    )
    prices = [row_id % 2101 for row_id in range(35_997, -1, -3)]
    (basket,) = summarize_baskets(lines_df).filter("customer_id = -1").collect()
    assert (basket.price_count, basket.total, basket.first_price) == (
        12_000,
        sum(prices),
        prices[0],
    )
    assert basket.replaced == ",".join(
        f"{price}.00" for price in [prices[0], 0, *prices[2:]]
    )
    assert basket.unique_prices == ",".join(f"{price}.00" for price in range(2101))
    chunks_df = chunk_basket_prices(
        lines_df.filter("customer_id = -1").withColumnRenamed("total_price", "cents")
    )
    assert largest_partition_share(chunks_df) < 0.4


def test_lift_includes_single_product_baskets(spark):
    baskets = [["tea", "bun", "tea"], ["tea", "bun"], ["tea"], ["jam"]]
    common_fields = {
        "franchise_id": 1,
        "date_time": datetime(2026, 1, 1),
        "quantity": 1,
    }
    lines = [
        common_fields | {"customer_id": n, "product": name}
        for n, basket in enumerate(baskets)
        for name in basket
    ]
    pairs_df = count_product_pairs(table(spark, "franchise_transactions", lines))
    assert rows_of(pairs_df) == [
        ("bun", "tea", 2, 2, 3, pytest.approx(2 * 4 / (2 * 3)))
    ]


def test_category_revenue_includes_products_with_null_cost(spark):
    product_rows = [
        {"product_id": 1, "category": "Tea", "cost_price": 6.0},
        {"product_id": 2, "category": "Tea"},
    ]
    order_rows = [
        {
            "product_id": n,
            "quantity": 2,
            "unit_price": 10.0 * n,
            "payment_status": "Paid",
        }
        for n in (1, 2)
    ]
    tables = table(spark, "shop_orders", order_rows), table(
        spark, "shop_products", product_rows
    )
    assert rows_of(products.compute_category_margins(*tables)) == [
        ("Tea", 60.0, 20.0, 12.0, 8.0, 40.0)
    ]
    assert products.category_share(*tables).first().sum_sales == 60.0


def test_refund_rates_use_settled_orders_and_supplier_report_excludes_null_ids(spark):
    statuses_by_product = {
        1: ["Refunded", "Paid", "Pending", "Failed"],
        2: ["refunded", "PAID", "Paid"],
        3: ["Paid"] * 6,
        4: ["Refunded"],
    }
    order_rows = [
        {"product_id": product, "payment_status": status}
        for product, statuses in statuses_by_product.items()
        for status in statuses
    ]
    product_rows = [
        {"product_id": product, "supplier_id": 10 * product if product < 4 else None}
        for product in statuses_by_product
    ]
    tables = table(spark, "shop_orders", order_rows), table(
        spark, "shop_products", product_rows
    )
    rates_df = products.compute_refund_rates(*tables).select("product_id", "refund_pct")
    assert rows_of(rates_df) == [(1, 50.0), (2, 33.33), (3, 0.0), (4, 100.0)]
    # The threshold is the overall refund rate (3/12 = 25%). The mean supplier rate (46%) would exclude supplier 20.
    assert rows_of(products.find_high_refund_suppliers(*tables)) == [
        (10, 2, 1, 50.0),
        (20, 3, 1, 33.33),
    ]


def test_cohort_retention_includes_future_dated_orders(spark):
    order_rows = [
        {"customer_id": 1, "order_date": day, "payment_status": "Paid"}
        for day in ("2026-01-05", "2126-01-05")
    ]
    customers_df = table(spark, "shop_customers", [{"customer_id": 1}])
    cohorts_df = customers.compute_cohort_retention(
        clean_orders(table(spark, "shop_orders", order_rows)), customers_df
    )
    assert rows_of(cohorts_df.select("months_later")) == [(0,), (1200,)]


def test_funnel_ignores_step_order_and_page_transitions_stay_within_sessions(spark):
    steps = [
        ("10:00", "purchase", "/a"),
        ("10:01", "addtocart", "/b"),
        ("10:31", "pageview", "/b"),
    ]
    steps += [("12:00", "purchase", "/a"), ("14:00", "pageview", "/b")]
    raw_events = [
        {
            "customer_id": "1",
            "event_timestamp": f"2026-04-03 {time}:00",
            "event_type": event_type,
            "page_url": page,
        }
        for time, event_type, page in steps
    ]
    events_df = clean_events(table(spark, "clickstream", raw_events))
    assert rows_of(compute_purchase_funnel(events_df)) == [
        ("2026-04", 3, 2, 1, 1, 50.0)
    ]
    expected = {
        (None, "/a"): 2,
        (None, "/b"): 1,
        ("/a", None): 1,
        ("/a", "/b"): 1,
        ("/b", None): 2,
        ("/b", "/b"): 1,
    }
    assert {
        row[:2]: row.moves for row in count_page_transitions(events_df).collect()
    } == expected


def test_upsert_keeps_entire_row_from_highest_delivery_and_skips_unaffected_partitions(
    spark, tmp_path
):
    orders_table = current_orders(spark, str(tmp_path / "orders"))
    upsert_order_batch(
        orders_table,
        table(
            spark,
            "shop_orders",
            [{"order_id": 1}, {"order_id": 1 << 16, "quantity": 4}],
        ),
        2,
    )
    unaffected_files = set((tmp_path / "orders" / "id_run=1").iterdir())
    older_batch = [
        {"order_id": 1, "quantity": 9},
        {"order_id": 2, "quantity": 3},
        {"order_id": 2, "quantity": 5},
    ]
    upsert_order_batch(orders_table, table(spark, "shop_orders", older_batch), 1)
    current_df = orders_table.read().select("order_id", "quantity", "delivery")
    assert rows_of(current_df) == [(1, None, 2), (2, 5, 1), (1 << 16, 4, 2)]
    assert set((tmp_path / "orders" / "id_run=1").iterdir()) == unaffected_files
