"""Tests that check summary statistics, approximate aggregates and the fare model against NumPy and exact counts."""

import math
from collections import defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, exp, sin, when

from martwright.operators.statistics import (
    QUARTILES,
    Moments,
    correlation,
    describe_numeric,
)
from martwright.plans.traffic import queries as traffic
from martwright.plans.traffic.reports import estimate_active_customers
from martwright.plans.traffic.sql import EXACT_ACTIVE_CUSTOMERS
from martwright.plans.trips import model, outliers
from martwright.plans.trips import queries as trips
from martwright.sources.schemas import DOUBLE, TEXT, from_records, schema_of
from tests.support import rows_of, run_sql, table

JUNE = date(2026, 6, 1)


def make_trip(miles, minutes, fare, pickup=datetime(2026, 5, 1)):
    return {
        "tpep_pickup_datetime": pickup,
        "tpep_dropoff_datetime": pickup + timedelta(minutes=minutes),
        "trip_distance": miles,
        "fare_amount": fare,
    }


def test_describe_interpolates_quartiles_and_handles_sparse_columns(spark):
    records = [
        (1.0, 5.0, None, "x"),
        (2.0, math.nan, None, "x"),
        (3.0, None, None, "x"),
        (4.0, None, None, "x"),
    ]
    df = from_records(
        spark, records, schema_of(four=DOUBLE, lone=DOUBLE, none=DOUBLE, words=TEXT)
    )
    assert rows_of(describe_numeric(df)) == [
        ("four", 4, 2.5, pytest.approx(math.sqrt(5 / 3)), 1.0, 1.75, 2.5, 3.25, 4.0),
        ("lone", 1, 5.0, None, 5.0, 5.0, 5.0, 5.0, 5.0),
        ("none", 0, *[None] * 7),
    ]


def test_describe_is_exact_when_histogram_is_too_large_for_one_task(spark):
    df = spark.range(30_002).select(exp(sin("id") * 9).alias("x"))
    values = np.array([row.x for row in df.collect()])
    expected = [
        len(values),
        values.mean(),
        values.std(ddof=1),
        *np.quantile(values, [0, 0.25, 0.5, 0.75, 1]),
    ]
    assert list(describe_numeric(df).first()[1:]) == pytest.approx(expected, rel=1e-12)


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        ([(1.0, 2.0), (2.0, 4.0), (3.0, 6.0), (9.0, None)], pytest.approx(1.0)),
        ([(float(x), 0.1) for x in range(50)], None),
        ([(1.0, 2.0)], None),
    ],
)
def test_correlation_uses_complete_pairs_and_requires_nonzero_variance(
    spark, pairs, expected
):
    df = from_records(spark, pairs, schema_of(x=DOUBLE, y=DOUBLE))
    assert df.agg(correlation(col("x"), col("y"))).first()[0] == expected


def test_stddev_bounds_are_inclusive():
    values = [7, 10, 13]
    moments = Moments(len(values), sum(values), sum(value**2 for value in values))
    assert (moments.mean, moments.stddev) == (10, 3)
    assert moments.within(1) == (7, 13)
    assert moments.within(0.99) == (8, 12)


def test_outlier_detection_flags_low_fares_and_requires_nonzero_variance(spark):
    same_fare_trips = [make_trip(1.0, 5, 100.0)] * 30
    outliers_df = outliers.find_fare_outliers(
        table(spark, "taxi_trips", [*same_fare_trips, make_trip(1.0, 5, 1.0)])
    )
    assert outliers_df.select("fare_amount", "z_score", "outlier_type").collect() == [
        (1.0, -5.39, "Low outlier (<-3σ)")
    ]
    assert outliers.find_fare_outliers(
        table(spark, "taxi_trips", same_fare_trips)
    ).isEmpty()
    assert outliers.find_fare_outliers(
        table(spark, "taxi_trips", same_fare_trips[:1])
    ).isEmpty()


def test_iterative_trimming_removes_masked_outlier(spark):
    records = [make_trip(1.0, 5, fare) for fare in [10.0] * 30 + [50.0, 5000.0]]
    iterations_df = outliers.trim_outliers_until_stable(
        table(spark, "taxi_trips", records)
    )
    assert iterations_df.select("round_no", "trips", "removed").collect() == [
        (1, 32, 1),
        (2, 31, 1),
        (3, 30, 0),
    ]
    assert rows_of(
        outliers.trim_outliers_until_stable(table(spark, "taxi_trips", records[:1]))
    ) == [(1, 1, 10, None, 0)]


def test_customer_estimates_are_within_five_percent(spark, any_tables):
    _, exact = run_sql(EXACT_ACTIVE_CUSTOMERS, any_tables)
    expected = [
        (period, events, pytest.approx(count, rel=0.05, abs=0))
        for period, events, count in sorted(exact)
    ]
    assert rows_of(traffic.approx_daily_customers(spark, any_tables)) == expected


def test_customer_estimates_handle_high_and_zero_cardinality(spark):
    has_customer_id = col("id") > 0
    events_df = spark.range(300_001).select(
        when(has_customer_id, col("id")).alias("customer_id"),
        when(has_customer_id, "2026-01-31")
        .otherwise("2026-02-01")
        .cast("timestamp_ntz")
        .alias("event_timestamp"),
    )
    estimates = {
        row.period: row.approx_customers
        for row in estimate_active_customers(events_df).collect()
    }
    assert estimates["all"] == pytest.approx(300_000, rel=0.05)
    assert estimates["2026-02"] == estimates["2026-02-01"] == 0


def test_approx_quartiles_are_observed_fares_within_rank_tolerance(spark, any_tables):
    _, rows = run_sql(
        "SELECT pickup_zip, fare_amount FROM taxi_trips WHERE isfinite(fare_amount)",
        any_tables,
    )
    fares_by_zone = defaultdict(list)
    for zone, fare in rows:
        fares_by_zone[zone].append(fare)

    estimates = trips.approx_trip_quartiles(spark, any_tables).collect()
    assert len(estimates) == len(fares_by_zone)
    for zone in estimates:
        fares = sorted(fares_by_zone[zone.pickup_zip])
        assert (zone.fare_count, zone.min_fare, zone.max_fare) == (
            len(fares),
            fares[0],
            fares[-1],
        )
        for name, quantile in QUARTILES.items():
            ranks = [
                rank for rank, fare in enumerate(fares, start=1) if fare == zone[name]
            ]
            assert (
                min(abs(rank - quantile * len(fares)) for rank in ranks)
                <= 0.001 * len(fares) + 1
            )


@pytest.mark.parametrize("tables", ["sample_tables", "awkward_tables"])
def test_fare_model_matches_numpy_least_squares(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    query = """
        SELECT 1, trip_distance, date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) / 60,
               fare_amount, tpep_pickup_datetime < '2026-06-01'
        FROM taxi_trips
        WHERE least(fare_amount, trip_distance) > 0 AND isfinite(fare_amount + trip_distance)
          AND tpep_dropoff_datetime > tpep_pickup_datetime
    """
    valid_trips = np.array(run_sql(query, data_dir)[1], dtype=float)
    features = valid_trips[:, :3]
    fares = valid_trips[:, 3]
    train_mask = valid_trips[:, 4] == 1
    coefs = np.linalg.lstsq(features[train_mask], fares[train_mask])[0]

    def compute_metrics(mask):
        errors = fares[mask] - features[mask] @ coefs
        baseline_errors = fares[mask] - fares[train_mask].mean()
        return [
            mask.sum(),
            *coefs,
            np.sqrt(np.mean(errors**2)),
            np.abs(errors).mean(),
            np.sqrt(np.mean(baseline_errors**2)),
        ]

    actual = {
        row.split: list(row[1:]) for row in trips.fare_model(spark, data_dir).collect()
    }
    assert actual == {
        "train": pytest.approx(compute_metrics(train_mask)),
        "test": pytest.approx(compute_metrics(~train_mask)),
    }


def test_holdout_trips_do_not_affect_fitted_coefficients(spark):
    train_trips = [
        make_trip(miles, minutes, 3 + 2 * miles + 0.5 * minutes)
        for miles, minutes in [(1, 4), (2, 4), (2, 10)]
    ]
    holdout_trip = make_trip(1.0, 4, 107.0, pickup=datetime(2026, 6, 1))
    test_row, train_row = rows_of(
        model.evaluate(table(spark, "taxi_trips", [*train_trips, holdout_trip]), JUNE)
    )
    assert train_row[1:6] == pytest.approx((3, 3, 2, 0.5, 0), abs=1e-9)
    assert test_row[1:6] == pytest.approx((1, 3, 2, 0.5, 100))


@pytest.mark.parametrize(
    "miles_of",
    [lambda minutes: 0.1, lambda minutes: 0.3 * minutes],
    ids=["constant", "in step"],
)
def test_fare_model_returns_nulls_for_constant_or_collinear_features(spark, miles_of):
    records = [
        make_trip(miles_of(minutes), minutes, 5.0 + minutes) for minutes in range(1, 30)
    ]
    assert rows_of(model.evaluate(table(spark, "taxi_trips", records), JUNE)) == [
        ("train", 29, *[None] * 6)
    ]
