"""Reports over the ``taxi_trips`` table in a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from martwright.operators.statistics import describe_numeric
from martwright.plans.trips import model, outliers, reports
from martwright.sources.datasets import load


def trip_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean fare and the mean, maximum and minimum trip distance."""
    return reports.summarize_trips(_load_trips(spark, data_dir))


def describe_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize every numeric column, with exact quartiles."""
    return describe_numeric(_load_trips(spark, data_dir))


def trips_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per day."""
    return reports.count_trips_per_day(_load_trips(spark, data_dir))


def top_pickup_zones(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return the top pickup zones by trip count."""
    return reports.top_pickup_zones(_load_trips(spark, data_dir), limit)


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank routes by trip count."""
    return reports.top_routes(_load_trips(spark, data_dir))


def daily_top_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top pickup zone by trip count, including ties."""
    return reports.get_daily_top_zones(_load_trips(spark, data_dir))


def fare_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the hours of the day by mean fare."""
    return reports.compute_avg_fare_by_hour(_load_trips(spark, data_dir))


def hourly_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize demand and fares by day of week and hour."""
    return reports.build_hourly_heatmap(_load_trips(spark, data_dir))


def weekday_weekend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare paid trips on weekdays and weekends."""
    return reports.compare_weekday_weekend(_load_trips(spark, data_dir))


def rolling_fare_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily fare revenue with its seven-day rolling average."""
    return reports.rolling_fare_revenue(_load_trips(spark, data_dir))


def duration_fare_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between trip duration and fare."""
    return reports.compute_duration_fare_correlation(_load_trips(spark, data_dir))


def approx_trip_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fare quartiles of each pickup zone."""
    return reports.estimate_fare_quartiles(_load_trips(spark, data_dir))


def fare_anomalies(
    spark: SparkSession, data_dir: str, per_mile: float = 50, limit: int = 100
) -> DataFrame:
    """Return paid trips with zero distance or a fare per mile above ``per_mile``."""
    return outliers.find_fare_anomalies(_load_trips(spark, data_dir), per_mile, limit)


def fare_outliers(
    spark: SparkSession, data_dir: str, deviations: float = 3, limit: int = 50
) -> DataFrame:
    """Return the most extreme fare outliers by absolute z-score."""
    return outliers.find_fare_outliers(_load_trips(spark, data_dir), deviations, limit)


def fare_outliers_until_stable(
    spark: SparkSession, data_dir: str, deviations: float = 3
) -> DataFrame:
    """Iteratively remove fare outliers until none remain, and return statistics per iteration."""
    return outliers.trim_outliers_until_stable(_load_trips(spark, data_dir), deviations)


def fare_model(
    spark: SparkSession, data_dir: str, test_from: date = date(2026, 6, 1)
) -> DataFrame:
    """Train a fare model on distance and duration, and evaluate it on later trips."""
    return model.evaluate(_load_trips(spark, data_dir), test_from)


def _load_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "taxi_trips")
