"""Fare anomaly and outlier detection for paid trips."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc_nulls_first,
    lit,
    when,
)

from martwright.functions.labels import first_match
from martwright.functions.money import from_cents
from martwright.functions.numeric import per_unit
from martwright.operators.ordering import top_rows
from martwright.operators.statistics import Moments
from martwright.plans.trips.meter import TRIP_COLUMNS, fare_cents, filter_paid_trips
from martwright.sources.schemas import BIGINT, DOUBLE, INT, from_records, schema_of
from martwright.sources.scratch import materialize

_TRIMMING_STEPS_SCHEMA = schema_of(
    round_no=INT, trips=BIGINT, mean_fare=DOUBLE, stddev_fare=DOUBLE, removed=BIGINT
)


def find_fare_anomalies(
    trips: DataFrame, max_per_mile: float = 50, limit: int = 100
) -> DataFrame:
    """Return the top anomalies: zero-distance trips, then the highest per-mile fares above ``max_per_mile``."""
    is_zero_distance = col("trip_distance") == 0
    is_high_fare = col("fare_per_mile") > max_per_mile
    anomaly_type = first_match(
        {
            "Zero distance with positive fare": is_zero_distance,
            f"Very high fare-per-mile (>${max_per_mile:g})": is_high_fare,
        }
    )
    anomalies = (
        filter_paid_trips(trips)
        .withColumn("fare_per_mile", per_unit(col("fare_amount"), col("trip_distance")))
        .filter(is_zero_distance | is_high_fare)
    )
    top_anomalies = top_rows(
        anomalies, [desc_nulls_first("fare_per_mile"), *_tie_breakers()], limit
    )
    return top_anomalies.select(
        "position", anomaly_type.alias("anomaly_type"), *TRIP_COLUMNS, "fare_per_mile"
    )


def find_fare_outliers(
    trips: DataFrame, z_threshold: float = 3, limit: int = 50
) -> DataFrame:
    """Return the most extreme trips with fares more than ``z_threshold`` standard deviations from the mean."""
    fare_stats = Moments.of(_build_fare_histogram(trips), "cents", "trips")
    mean = lit(fare_stats.mean).cast("double")
    stddev = lit(fare_stats.stddev).cast("double")
    deviation = fare_cents() - mean
    outliers = filter_paid_trips(trips).filter(
        ~fare_cents().between(*fare_stats.within(z_threshold))
    )
    outlier_type = when(deviation > 0, f"High outlier (>{z_threshold:g}σ)").otherwise(
        f"Low outlier (<-{z_threshold:g}σ)"
    )
    return top_rows(
        outliers, [F.abs(deviation).desc(), *_tie_breakers()], limit
    ).select(
        "position",
        *TRIP_COLUMNS,
        from_cents(F.round(mean)).alias("mean_fare"),
        from_cents(F.round(stddev)).alias("stddev_fare"),
        F.round(deviation / stddev, 2).alias("z_score"),
        outlier_type.alias("outlier_type"),
    )


def trim_outliers_until_stable(trips: DataFrame, z_threshold: float = 3) -> DataFrame:
    """Iteratively remove outliers until none remain (sigma clipping), and return statistics per iteration.

    Extreme fares inflate the standard deviation, masking milder outliers in a single pass. Trips are read only
    once: the remaining fares always form a range, so each iteration filters a materialized histogram.
    """
    histogram = materialize(_build_fare_histogram(trips))
    iterations = []
    stats = Moments.of(histogram, "cents", "trips")
    while stats.count:
        histogram = histogram.filter(col("cents").between(*stats.within(z_threshold)))
        new_stats = Moments.of(histogram, "cents", "trips")
        iterations.append(
            (
                len(iterations) + 1,
                stats.count,
                stats.mean,
                stats.stddev,
                stats.count - new_stats.count,
            )
        )
        if new_stats == stats:
            break
        stats = new_stats
    summary_in_cents = from_records(
        trips.sparkSession, iterations, _TRIMMING_STEPS_SCHEMA
    )
    return summary_in_cents.withColumns(
        {name: from_cents(name) for name in ("mean_fare", "stddev_fare")}
    )


def _build_fare_histogram(trips: DataFrame) -> DataFrame:
    return (
        filter_paid_trips(trips)
        .groupBy(fare_cents().alias("cents"))
        .agg(count("*").alias("trips"))
    )


def _tie_breakers() -> list[Column]:
    """Return sort keys that break ties on all trip columns, since trips have no ID."""
    return [asc_nulls_last(name) for name in TRIP_COLUMNS]
