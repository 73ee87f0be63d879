"""Text, money, date, label and collection expressions. Names and addresses are synthetic."""

import math
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import dayofweek, expr, lit
from pyspark.sql.types import ArrayType

from martwright.functions import dates, money, numeric, text
from martwright.functions.collections import array_total, replace_element
from martwright.functions.labels import band_label
from martwright.sources.schemas import BIGINT, DATE, DOUBLE, TEXT, TIME
from tests.support import assert_maps, evaluate

few_examples = settings(max_examples=8, deadline=None, derandomize=True, database=None)
cent_amounts = st.lists(st.integers(-(10**13), 10**13), min_size=50, max_size=200)


@few_examples
@given(st.lists(st.text("abÅéZ'- 2\t\n\u00a0", max_size=12), min_size=50))
def test_normalize_name_matches_python_strip_and_title(spark, names):
    assert evaluate(spark, text.normalize_name, TEXT, names) == [
        name.strip().title() for name in names
    ]


def test_normalize_city_capitalizes_first_character_and_preserves_tabs(spark):
    expected = {
        " PORT VELMORA ": "Port velmora",
        "élvenmoor": "Élvenmoor",
        "  ": "",
        "\tAB": "\tab",
        None: None,
    }
    assert_maps(spark, text.normalize_city, TEXT, expected)


def test_normalize_email_removes_all_digits(spark):
    assert_maps(
        spark,
        text.normalize_email,
        TEXT,
        {" Ada42@Post9.Example ": "ada@post.example", "12": "", None: None},
    )


def test_normalize_label_applies_corrections_after_removing_separators(spark):
    expected = {
        " Cl-ik": "click",
        "double_clik": "doubleclick",
        "click\t": "click\t",
        None: None,
    }
    assert_maps(
        spark,
        lambda label: text.normalize_label(label, {"clik": "click"}),
        TEXT,
        expected,
    )


def test_to_cents_rounds_to_nearest_cent(spark):
    expected = {
        19.99: 1999,
        -0.29: -29,
        0.125: 13,
        -0.125: -13,
        0.004: 0,
        math.nan: None,
        math.inf: None,
        None: None,
    }
    assert_maps(spark, money.to_cents, DOUBLE, expected)


@few_examples
@given(cent_amounts)
def test_cents_round_trip_through_doubles(spark, cents):
    assert (
        evaluate(
            spark, lambda value: money.to_cents(money.from_cents(value)), BIGINT, cents
        )
        == cents
    )


@few_examples
@given(cent_amounts, st.sampled_from([0.05, 0.125, 0.5, 1.18]))
def test_rate_multiplication_matches_decimal_arithmetic(spark, cents, rate):
    exact = [amount * Decimal(str(rate)) for amount in cents]
    rounded = evaluate(
        spark,
        lambda value: money.multiply_rounded(value, money.rate_to_fraction(rate)),
        BIGINT,
        cents,
    )
    floored = evaluate(
        spark,
        lambda value: money.multiply_floored(value, money.rate_to_fraction(rate)),
        BIGINT,
        cents,
    )
    assert rounded == [int(amount.to_integral_value(ROUND_HALF_UP)) for amount in exact]
    assert floored == [math.floor(amount) for amount in exact]


@few_examples
@given(cent_amounts)
def test_format_money_matches_python_formatting(spark, cents):
    formatted = evaluate(
        spark, lambda value: money.format_money(value, thousands=True), BIGINT, cents
    )
    assert formatted == [f"{Decimal(amount).scaleb(-2):,.2f}" for amount in cents]


def test_percentage_rounds_half_away_from_zero(spark):
    assert_maps(
        spark,
        lambda part: numeric.percentage(part, lit(20_000)),
        BIGINT,
        {201: 1.01, -201: -1.01, 0: 0.0},
    )
    assert_maps(
        spark,
        lambda total: numeric.percentage(lit(2**62), total),
        BIGINT,
        {2**62: 100.0, 0: None},
    )


def test_band_bounds_are_inclusive_by_default(spark):
    bounds = {"C": 60, "A": 90}
    assert_maps(
        spark,
        lambda score: band_label(score, bounds, "F"),
        BIGINT,
        {90: "A", 89: "C", 59: "F", None: "F"},
    )
    assert_maps(
        spark,
        lambda score: band_label(score, bounds, "F", inclusive=False),
        BIGINT,
        {90: "C", 60: "F"},
    )


def test_month_index_is_consecutive_across_year_boundary(spark):
    december, january = evaluate(
        spark, dates.month_index, DATE, [date(2025, 12, 31), date(2026, 1, 1)]
    )
    assert january == december + 1


def test_weeks_start_on_monday_before_and_after_epoch(spark):
    days = [date(1969, 12, 15) + timedelta(days=offset) for offset in range(28)]
    assert evaluate(spark, dates.week_index, DATE, days) == [
        offset // 7 - 2 for offset in range(28)
    ]


def test_day_name_maps_dates_and_propagates_null(spark):
    expected = {date(2026, 3, 8): "Sunday", date(2026, 3, 7): "Saturday", None: None}
    assert_maps(spark, lambda day: dates.day_name(dayofweek(day)), DATE, expected)


def test_minutes_between_ignores_fractional_seconds_and_dst(spark):
    start = expr("TIMESTAMP_NTZ '2026-03-08 01:59:00.9'")
    expected = {
        datetime(2026, 3, 8, 1, 59, 30, 1): 0.5,
        datetime(2026, 3, 8, 3, 59): 120.0,
        None: None,
    }
    assert_maps(spark, lambda end: dates.minutes_between(start, end), TIME, expected)


def test_array_helpers_accept_short_arrays_and_nulls(spark):
    arrays = [[], [5], [5, None, 7]]
    dtype = ArrayType(BIGINT)
    assert evaluate(spark, array_total, dtype, arrays) == [0, 5, 12]
    assert evaluate(
        spark, lambda values: replace_element(values, 1, lit(0)), dtype, arrays
    ) == [[], [5], [5, 0, 7]]
