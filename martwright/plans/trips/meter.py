"""Column names, filters and expressions shared by the taxi trip reports."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col

from martwright.functions.dates import minutes_between
from martwright.functions.money import mean_money, to_cents
from martwright.functions.numeric import finite

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
TRIP_COLUMNS = [
    PICKUP,
    DROPOFF,
    "trip_distance",
    "fare_amount",
    "pickup_zip",
    "dropoff_zip",
]


def filter_paid_trips(trips: DataFrame) -> DataFrame:
    """Return trips with a positive, finite fare, replacing non-finite distances with null."""
    fare = col("fare_amount")
    return trips.filter((fare > 0) & (fare < math.inf)).withColumn(
        "trip_distance", finite("trip_distance")
    )


def get_trips_with_duration(trips: DataFrame) -> DataFrame:
    """Return paid trips with a positive duration, added as the ``minutes`` column."""
    pickup, dropoff = col(PICKUP), col(DROPOFF)
    return (
        filter_paid_trips(trips)
        .filter(dropoff > pickup)
        .withColumn("minutes", minutes_between(pickup, dropoff))
    )


def fare_cents() -> Column:
    """Return the fare in cents."""
    return to_cents("fare_amount")


def avg_fare() -> Column:
    """Return an aggregate expression for the mean fare."""
    return mean_money(fare_cents()).alias("avg_fare")


def avg_distance() -> Column:
    """Return an aggregate expression for the mean distance."""
    return avg(finite("trip_distance")).alias("avg_distance")
