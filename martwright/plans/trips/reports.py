"""Demand and fare reports by time and location. Unpaid trips are included unless a report specifies paid trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    asc_nulls_last,
    avg,
    col,
    count,
    dayofweek,
    desc,
    hour,
    percentile_approx,
    to_date,
    when,
)

from martwright.functions.dates import day_name, is_weekend, seconds_between
from martwright.functions.money import from_cents, sum_money
from martwright.functions.numeric import finite
from martwright.operators.ordering import top_per_group, top_rows
from martwright.operators.statistics import QUARTILES, correlation
from martwright.plans.trips.meter import (
    DROPOFF,
    PICKUP,
    avg_distance,
    avg_fare,
    fare_cents,
    filter_paid_trips,
    get_trips_with_duration,
)


def summarize_trips(trips: DataFrame) -> DataFrame:
    """Return one row with the mean fare and the mean, maximum and minimum distance."""
    distance = finite("trip_distance")
    return trips.agg(
        avg_distance(),
        avg_fare(),
        F.max(distance).alias("longest_trip"),
        F.min(distance).alias("shortest_trip"),
    )


def count_trips_per_day(trips: DataFrame) -> DataFrame:
    """Count trips per pickup date. Trips with a null pickup time appear as a null day with count 0."""
    daily_counts = trips.groupBy(to_date(PICKUP).alias("day")).agg(
        count(PICKUP).alias("trip_count")
    )
    return daily_counts.orderBy(asc_nulls_first("day"))


def top_pickup_zones(trips: DataFrame, limit: int = 10) -> DataFrame:
    """Return the zones with the most pickups. Null zones form a single group."""
    zone_counts = trips.groupBy("pickup_zip").agg(count("*").alias("trip_count"))
    return top_rows(
        zone_counts, [desc("trip_count"), asc_nulls_last("pickup_zip")], limit
    )


def top_routes(trips: DataFrame) -> DataFrame:
    """Count trips per non-null (pickup, dropoff) zone pair, highest count first."""
    return (
        trips.filter(col("pickup_zip").isNotNull() & col("dropoff_zip").isNotNull())
        .groupBy("pickup_zip", "dropoff_zip")
        .agg(count("*").alias("trip_count"))
        .orderBy(desc("trip_count"), "pickup_zip", "dropoff_zip")
    )


def get_daily_top_zones(trips: DataFrame) -> DataFrame:
    """Return each day's top non-null pickup zone by trip count, including ties."""
    zone_stats = (
        trips.filter(col("pickup_zip").isNotNull())
        .groupBy(
            to_date(PICKUP).alias("pickup_date"),
            col("pickup_zip").alias("top_pickup_zip"),
        )
        .agg(count("*").alias("daily_trip_count"), avg_fare(), avg_distance())
    )
    return top_per_group(
        zone_stats, ["pickup_date"], [desc("daily_trip_count")], keep_ties=True
    ).drop("rank")


def compute_avg_fare_by_hour(trips: DataFrame) -> DataFrame:
    """Return the mean fare per pickup hour, highest first."""
    return (
        trips.groupBy(hour(PICKUP).alias("hour"))
        .agg(avg_fare())
        .orderBy(desc("avg_fare"), "hour")
    )


def build_hourly_heatmap(trips: DataFrame) -> DataFrame:
    """Return the trip count, mean fare and mean distance by day of week (1 is Sunday) and hour."""
    stats = trips.groupBy(
        dayofweek(to_date(PICKUP)).alias("day_of_week"),
        hour(PICKUP).alias("hour_of_day"),
    ).agg(count("*").alias("trip_count"), avg_fare(), avg_distance())
    return stats.select(
        "day_of_week",
        day_name(col("day_of_week")).alias("day_name"),
        *stats.columns[1:],
    )


def compare_weekday_weekend(trips: DataFrame) -> DataFrame:
    """Compare paid trips on weekdays and weekends. A null pickup time counts as a weekday."""
    day_type = when(is_weekend(PICKUP), "Weekend").otherwise("Weekday")
    return (
        filter_paid_trips(trips)
        .groupBy(day_type.alias("day_type"))
        .agg(
            count("*").alias("total_trips"),
            avg_fare(),
            avg_distance(),
            sum_money(fare_cents()).alias("total_revenue"),
            from_cents(F.min(fare_cents())).alias("min_fare"),
            from_cents(F.max(fare_cents())).alias("max_fare"),
        )
    )


def rolling_fare_revenue(trips: DataFrame) -> DataFrame:
    """Return daily revenue from paid trips, with a rolling average over the last seven days that had paid trips."""
    daily_revenue = (
        filter_paid_trips(trips)
        .filter(col(PICKUP).isNotNull())
        .groupBy(to_date(PICKUP).alias("trip_date"))
        .agg(
            sum_money(fare_cents()).alias("daily_fare_revenue"),
            count("*").alias("daily_trip_count"),
            avg_fare(),
        )
    )
    rolling_window = Window.orderBy("trip_date").rowsBetween(-6, Window.currentRow)
    return daily_revenue.select(
        "*",
        avg("daily_fare_revenue")
        .over(rolling_window)
        .alias("rolling_7day_avg_revenue"),
        count("*").over(rolling_window).cast("int").alias("days_in_window"),
    ).orderBy("trip_date")


def compute_duration_fare_correlation(trips: DataFrame) -> DataFrame:
    """Return one row with the correlation between duration and fare for paid trips."""
    # Integer seconds sum exactly, so the mean does not depend on row order.
    mean_minutes = avg(seconds_between(col(PICKUP), col(DROPOFF))) / 60
    return get_trips_with_duration(trips).agg(
        correlation(col("minutes"), col("fare_amount")).alias(
            "correlation_duration_fare"
        ),
        count("*").alias("total_trips"),
        mean_minutes.alias("avg_duration_minutes"),
        avg_fare(),
    )


def estimate_fare_quartiles(trips: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate fare quartiles per pickup zone, with a relative rank error of at most ``1 / accuracy``."""
    zone_stats = (
        trips.filter(finite("fare_amount").isNotNull())
        .groupBy("pickup_zip")
        .agg(
            count("*").alias("fare_count"),
            F.min("fare_amount").alias("min_fare"),
            percentile_approx("fare_amount", list(QUARTILES.values()), accuracy).alias(
                "quartiles"
            ),
            F.max("fare_amount").alias("max_fare"),
        )
    )
    quartiles = (
        col("quartiles")[index].alias(name) for index, name in enumerate(QUARTILES)
    )
    return zone_stats.select(
        "pickup_zip", "fare_count", "min_fare", *quartiles, "max_fare"
    )
