"""Jobs on connections and rebooking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerolytics.operators import planning as ops
from aerolytics.plans.sql import LEGS, ts
from aerolytics.sources.tables import read_tables


def one_stop_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fastest trip with one change for each pair of airports without a direct flight."""
    flights, airports = read_tables(spark, data_dir, "flights", "airports_data")
    return ops.one_stop_connections(flights, airports)


ONE_STOP_CONNECTIONS_SQL = f"""
WITH f AS (
  SELECT departure_airport AS a, arrival_airport AS b, {ts('scheduled_departure')} AS starts, {ts('scheduled_arrival')} AS ends
  FROM flights WHERE status IS DISTINCT FROM 'Cancelled' AND departure_airport <> arrival_airport
  AND departure_airport IN (SELECT airport_code FROM airports_data)
  AND arrival_airport IN (SELECT airport_code FROM airports_data)
), trips AS (
  SELECT x.a, y.b, x.b AS via, date_diff('second', x.starts, y.ends) AS seconds
  FROM f x JOIN f y ON y.a = x.b AND y.b <> x.a AND y.starts >= x.ends + INTERVAL 60 MINUTE
  WHERE x.ends > x.starts AND y.ends > y.starts
)
SELECT a AS origin_airport, b AS destination_airport, min((seconds, via))[2] AS via_airport, min(seconds) / 60.0 AS travel_minutes
FROM trips WHERE (a, b) NOT IN (SELECT (a, b) FROM f WHERE ends > starts) GROUP BY a, b
"""


def cancelled_flight_rebooking(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many later flights, and how long, it takes to carry the passengers of each cancelled flight."""
    flights, legs, seats = read_tables(spark, data_dir, "flights", "ticket_flights", "seats")
    return ops.cancelled_flight_rebooking(flights, legs, seats)


CANCELLED_FLIGHT_REBOOKING_SQL = f"""
WITH f AS (
  SELECT flight_id, flight_no, departure_airport AS a, arrival_airport AS b, status IS NOT DISTINCT FROM 'Cancelled' AS cancelled,
         {ts('scheduled_departure')} AS leaves, coalesce(legs, 0) AS legs, coalesce(revenue, 0) AS revenue,
         coalesce(total, 0) - coalesce(legs, 0) AS free
  FROM flights LEFT JOIN (SELECT flight_id, count(*) AS legs, sum(amount) AS revenue FROM {LEGS} GROUP BY 1) USING (flight_id)
  LEFT JOIN (SELECT aircraft_code, count(*) AS total FROM seats GROUP BY 1) USING (aircraft_code)
), later AS (
  SELECT c.flight_id, c.legs, x.leaves, row_number() OVER w AS nth, sum(x.free) OVER w AS seats
  FROM f c JOIN f x ON x.a = c.a AND x.b = c.b AND x.leaves > c.leaves
  WHERE c.cancelled AND c.legs > 0 AND NOT x.cancelled AND x.free > 0
  WINDOW w AS (PARTITION BY c.flight_id ORDER BY x.leaves, x.flight_id)
), enough AS (SELECT flight_id, min(nth) AS nth, min(leaves) AS leaves FROM later WHERE seats >= legs GROUP BY 1)
SELECT f.flight_id, flight_no, legs AS stranded_legs, CAST(revenue AS BIGINT) AS revenue_at_risk,
       CASE WHEN legs = 0 THEN 0 ELSE e.nth END AS flights_needed, e.leaves AS last_departure
FROM f LEFT JOIN enough e ON e.flight_id = f.flight_id WHERE cancelled
"""
