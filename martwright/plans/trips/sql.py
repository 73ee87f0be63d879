"""DuckDB SQL equivalents of the trip reports."""

from martwright.plans.sql_terms import finite, money

_TRIPS = f"""
trips AS (
    SELECT * REPLACE ({finite("trip_distance")} AS trip_distance, {finite("fare_amount")} AS fare_amount),
           tpep_pickup_datetime AS pickup, CAST(tpep_pickup_datetime AS DATE) AS day,
           {money("fare_amount")} AS fare,
           date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) / 60 AS minutes
    FROM taxi_trips
),
paid AS (SELECT * FROM trips WHERE fare_amount > 0),
timed AS (SELECT * FROM paid WHERE tpep_dropoff_datetime > pickup)
"""

_TRIP_COLUMNS = "tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance, fare_amount, pickup_zip, dropoff_zip"
_MEANS = "avg(fare) AS avg_fare, avg(trip_distance) AS avg_distance"

OVERVIEW = f"""
WITH {_TRIPS}
SELECT avg(trip_distance) AS avg_distance, avg(fare) AS avg_fare,
       max(trip_distance) AS longest_trip, min(trip_distance) AS shortest_trip
FROM trips
"""

NUMERIC_SUMMARY = f"WITH {_TRIPS} " + " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(x) AS value_count, avg(x) AS mean, stddev_samp(x) AS stddev,
           min(x) AS min_value, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
           quantile_cont(x, 0.75) AS p75, max(x) AS max_value
    FROM (SELECT CAST({name} AS DOUBLE) AS x FROM trips)
    """ for name in ("trip_distance", "fare_amount", "pickup_zip", "dropoff_zip"))

TRIPS_PER_DAY = f"WITH {_TRIPS} SELECT day, count(day) AS trip_count FROM trips GROUP BY 1 ORDER BY 1 NULLS FIRST"

TOP_PICKUP_ZONES = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, pickup_zip) AS INTEGER) AS position,
       pickup_zip, count(*) AS trip_count
FROM taxi_trips GROUP BY pickup_zip ORDER BY position LIMIT 10
"""

TOP_ROUTES = """
SELECT pickup_zip, dropoff_zip, count(*) AS trip_count FROM taxi_trips
GROUP BY 1, 2 HAVING pickup_zip IS NOT NULL AND dropoff_zip IS NOT NULL ORDER BY 3 DESC, 1, 2
"""

DAILY_TOP_ZONE = f"""
WITH {_TRIPS}
SELECT day AS pickup_date, pickup_zip AS top_pickup_zip, count(*) AS daily_trip_count, {_MEANS}
FROM trips WHERE pickup_zip IS NOT NULL GROUP BY day, pickup_zip
QUALIFY count(*) = max(count(*)) OVER (PARTITION BY day)
"""

FARE_BY_HOUR = f"""
WITH {_TRIPS}
SELECT CAST(hour(pickup) AS INTEGER) AS hour, avg(fare) AS avg_fare
FROM trips GROUP BY 1 ORDER BY 2 DESC, 1 NULLS FIRST
"""

HOURLY_HEATMAP = f"""
WITH {_TRIPS}
SELECT CAST(dayofweek(pickup) + 1 AS INTEGER) AS day_of_week, dayname(pickup) AS day_name,
       CAST(hour(pickup) AS INTEGER) AS hour_of_day, count(*) AS trip_count, {_MEANS}
FROM trips GROUP BY ALL
"""

WEEKDAY_WEEKEND = f"""
WITH {_TRIPS}
SELECT if(isodow(pickup) >= 6, 'Weekend', 'Weekday') AS day_type, count(*) AS total_trips, {_MEANS},
       CAST(sum(fare) AS DOUBLE) AS total_revenue, min(fare_amount) AS min_fare, max(fare_amount) AS max_fare
FROM paid GROUP BY 1
"""

ROLLING_FARE_REVENUE = f"""
WITH {_TRIPS}
SELECT day AS trip_date, CAST(sum(fare) AS DOUBLE) AS daily_fare_revenue, count(*) AS daily_trip_count,
       avg(fare) AS avg_fare, avg(sum(fare)) OVER last_seven AS rolling_7day_avg_revenue,
       CAST(count(*) OVER last_seven AS INTEGER) AS days_in_window
FROM paid WHERE day IS NOT NULL GROUP BY day
WINDOW last_seven AS (ORDER BY day ROWS 6 PRECEDING) ORDER BY day
"""

DURATION_FARE_CORRELATION = f"""
WITH {_TRIPS}
SELECT if(count(DISTINCT minutes) > 1 AND count(DISTINCT fare) > 1, corr(minutes, fare), NULL)
           AS correlation_duration_fare,
       count(*) AS total_trips, avg(round(minutes * 60)) / 60 AS avg_duration_minutes, avg(fare) AS avg_fare
FROM timed
"""

FARE_ANOMALIES = f"""
WITH {_TRIPS}, rated AS (SELECT *, if(trip_distance > 0, fare_amount / trip_distance, NULL) AS rate FROM paid)
SELECT CAST(row_number() OVER (ORDER BY trip_distance <> 0, rate DESC, {_TRIP_COLUMNS}) AS INTEGER) AS position,
       if(rate > 50, 'Very high fare-per-mile (>$50)', 'Zero distance with positive fare') AS anomaly_type,
       {_TRIP_COLUMNS}, rate AS fare_per_mile
FROM rated WHERE trip_distance = 0 OR rate > 50 ORDER BY position LIMIT 100
"""

FARE_OUTLIERS = f"""
WITH {_TRIPS},
measured AS (SELECT *, avg(fare) OVER () AS centre, stddev_samp(fare) OVER () AS spread FROM paid),
scored AS (SELECT *, (fare - centre) / nullif(spread, 0) AS z FROM measured)
SELECT CAST(row_number() OVER (ORDER BY abs(z) DESC, {_TRIP_COLUMNS}) AS INTEGER) AS position, {_TRIP_COLUMNS},
       round(centre, 2) AS mean_fare, round(spread, 2) AS stddev_fare, round(z, 2) AS z_score,
       if(z > 0, 'High outlier (>3σ)', 'Low outlier (<-3σ)') AS outlier_type
FROM scored WHERE abs(z) > 3 ORDER BY position LIMIT 50
"""

OUTLIER_TRIMMING = f"""
WITH RECURSIVE {_TRIPS},
remaining (round_no, fare) AS (
    SELECT 1, fare FROM paid
    UNION ALL
    SELECT round_no + 1, fare
    FROM (SELECT *, abs(fare - avg(fare) OVER ()) > 3 * stddev_samp(fare) OVER () AS is_outlier FROM remaining)
    QUALIFY bool_or(is_outlier) OVER () AND NOT is_outlier
)
SELECT round_no, count(*) AS trips, avg(fare) AS mean_fare, stddev_samp(fare) AS stddev_fare,
       coalesce(count(*) - lead(count(*)) OVER (ORDER BY round_no), 0) AS removed
FROM remaining GROUP BY round_no ORDER BY round_no
"""
