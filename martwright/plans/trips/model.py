"""Linear regression model for fares: a base fare plus per-mile and per-minute rates."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, covar_pop, lit, sqrt, var_pop, when

from martwright.operators.statistics import has_multiple_values
from martwright.plans.trips.meter import PICKUP, get_trips_with_duration

# Distance and duration are treated as collinear when 1 - correlation**2 is at or below this.
_COLLINEARITY_TOLERANCE = 1e-12


@dataclass(frozen=True)
class FareModel:
    """Fitted coefficients and the mean training fare. All are None if there is no unique solution."""

    intercept: float | None = None
    per_mile: float | None = None
    per_minute: float | None = None
    mean_fare: float | None = None

    def predict(self, distance: Column, minutes: Column) -> Column:
        """Return the predicted fare."""
        return (
            _double_literal(self.intercept)
            + _double_literal(self.per_mile) * distance
            + _double_literal(self.per_minute) * minutes
        )


def fit(training_trips: DataFrame) -> FareModel:
    """Regress ``fare_amount`` on ``trip_distance`` and ``minutes`` using ordinary least squares.

    Means and covariances are computed in one pass, then used to solve the two normal equations.
    """
    miles = "trip_distance"
    minutes = "minutes"
    fare = "fare_amount"
    stats = training_trips.agg(
        (has_multiple_values(miles) & has_multiple_values(minutes)).alias("both_vary"),
        avg(miles).alias("miles"),
        avg(minutes).alias("minutes"),
        avg(fare).alias("fare"),
        var_pop(miles).alias("miles_miles"),
        var_pop(minutes).alias("minutes_minutes"),
        covar_pop(miles, minutes).alias("miles_minutes"),
        covar_pop(miles, fare).alias("miles_fare"),
        covar_pop(minutes, fare).alias("minutes_fare"),
    ).first()
    if not stats.both_vary:
        return FareModel()
    variance_product = stats.miles_miles * stats.minutes_minutes
    determinant = variance_product - stats.miles_minutes**2
    if determinant <= _COLLINEARITY_TOLERANCE * variance_product:
        return FareModel()
    per_mile = (
        stats.miles_fare * stats.minutes_minutes
        - stats.minutes_fare * stats.miles_minutes
    ) / determinant
    per_minute = (
        stats.minutes_fare * stats.miles_miles - stats.miles_fare * stats.miles_minutes
    ) / determinant
    intercept = stats.fare - per_mile * stats.miles - per_minute * stats.minutes
    return FareModel(intercept, per_mile, per_minute, stats.fare)


def evaluate(trips: DataFrame, test_from: date) -> DataFrame:
    """Fit the model on trips before ``test_from`` and report error metrics for the train and test splits.

    ``baseline_rmse`` is the RMSE of always predicting the mean training fare.
    """
    valid_trips = get_trips_with_duration(trips).filter(col("trip_distance") > 0)
    is_training = col(PICKUP) < lit(test_from).cast("timestamp_ntz")
    model = fit(valid_trips.filter(is_training))
    error = col("fare_amount") - model.predict(col("trip_distance"), col("minutes"))
    baseline_error = col("fare_amount") - _double_literal(model.mean_fare)
    return valid_trips.groupBy(
        when(is_training, "train").otherwise("test").alias("split")
    ).agg(
        count("*").alias("trips"),
        _double_literal(model.intercept).alias("intercept"),
        _double_literal(model.per_mile).alias("per_mile"),
        _double_literal(model.per_minute).alias("per_minute"),
        sqrt(avg(error * error)).alias("rmse"),
        avg(F.abs(error)).alias("mae"),
        sqrt(avg(baseline_error * baseline_error)).alias("baseline_rmse"),
    )


def _double_literal(value: float | None) -> Column:
    return lit(value).cast("double")
