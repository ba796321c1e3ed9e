"""Jobs on the timetable."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerolytics.operators import schedule as ops
from aerolytics.plans.sql import delay, ts
from aerolytics.sources.tables import read_tables


def fleet_size_needed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fewest aircraft of each model with which the schedule can be flown, and where they start."""
    return ops.fleet_size_needed(*read_tables(spark, data_dir, "flights"))


FLEET_SIZE_NEEDED_SQL = f"""
WITH f AS (
  SELECT *, {ts('scheduled_departure')} AS starts, {ts('scheduled_arrival')} AS ends FROM flights
  WHERE status IS DISTINCT FROM 'Cancelled'
), moves AS (
  SELECT aircraft_code, departure_airport AS airport_code, starts AS moment, -1 AS change FROM f WHERE ends > starts
  UNION ALL SELECT aircraft_code, arrival_airport, ends + INTERVAL 60 MINUTE, 1 FROM f WHERE ends > starts
), totals AS (
  SELECT *, sum(change) OVER (PARTITION BY aircraft_code, airport_code ORDER BY moment, change DESC ROWS UNBOUNDED PRECEDING) AS there
  FROM moves
)
SELECT aircraft_code, airport_code, count(*) FILTER (WHERE change < 0) AS departures,
       count(*) FILTER (WHERE change > 0) AS arrivals, CAST(greatest(-min(there), 0) AS BIGINT) AS aircraft_needed
FROM totals GROUP BY 1, 2
"""


def delay_by_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether departures run later when their airport is busy."""
    return ops.delay_by_congestion(*read_tables(spark, data_dir, "flights"))


DELAY_BY_CONGESTION_SQL = f"""
WITH f AS (
  SELECT *, row_number() OVER () AS id, {ts('scheduled_departure')} AS starts, {ts('scheduled_arrival')} AS ends,
         {delay()} AS delay
  FROM flights WHERE status IS DISTINCT FROM 'Cancelled'
), moves AS (
  SELECT id, departure_airport AS airport, starts AS moment FROM f UNION ALL SELECT id, arrival_airport, ends FROM f
), counted AS (
  SELECT f.id, f.departure_airport, f.delay, count(m.id) AS nearby
  FROM f LEFT JOIN moves m ON m.airport IS NOT DISTINCT FROM f.departure_airport AND m.id <> f.id
   AND m.moment BETWEEN f.starts - INTERVAL 30 MINUTE AND f.starts + INTERVAL 30 MINUTE
  WHERE f.delay IS NOT NULL GROUP BY 1, 2, 3
)
SELECT departure_airport, nearby AS nearby_movements, count(*) AS departed_flights, avg(delay) AS avg_delay_minutes
FROM counted GROUP BY 1, 2
"""
