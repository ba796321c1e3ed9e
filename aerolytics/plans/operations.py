"""Seat, occupancy and boarding report jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerolytics.operators import operations as ops
from aerolytics.plans.sql import LEGS, half_up, ts
from aerolytics.sources.tables import read_tables

_PASSES = "(SELECT DISTINCT ticket_no, flight_id, boarding_no, seat_no FROM boarding_passes)"
_SEATS = "(SELECT aircraft_code, count(*) AS total_seats FROM seats GROUP BY 1)"
_BOARDED = f"(SELECT flight_id, count(*) AS boarded FROM {_PASSES} WHERE ticket_no IS NOT NULL GROUP BY 1)"


def aircraft_seat_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seat capacity of each aircraft by class, from the seat maps."""
    (seats,) = read_tables(spark, data_dir, "seats")
    return ops.aircraft_seat_capacity(seats)


AIRCRAFT_SEAT_CAPACITY_SQL = """
SELECT aircraft_code, count(*) FILTER (WHERE fare_conditions = 'Business') AS business_seats,
       count(*) FILTER (WHERE fare_conditions = 'Comfort') AS comfort_seats,
       count(*) FILTER (WHERE fare_conditions = 'Economy') AS economy_seats, count(*) AS total_seats
FROM seats GROUP BY 1
"""


def service_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average seat occupancy of each recurring service."""
    flights, seats, passes = read_tables(spark, data_dir, "flights", "seats", "boarding_passes")
    return ops.service_occupancy(flights, seats, passes)


SERVICE_OCCUPANCY_SQL = f"""
SELECT f.flight_no, {half_up('sum(b.boarded)', 'sum(s.total_seats)', 100)} AS avg_occupancy_rate
FROM flights f JOIN {_SEATS} s ON s.aircraft_code = f.aircraft_code
LEFT JOIN {_BOARDED} b ON b.flight_id = f.flight_id
GROUP BY 1 ORDER BY 2 DESC NULLS LAST
"""


def flight_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seat occupancy of every single flight."""
    flights, seats, passes = read_tables(spark, data_dir, "flights", "seats", "boarding_passes")
    return ops.flight_occupancy(flights, seats, passes)


FLIGHT_OCCUPANCY_SQL = f"""
SELECT f.flight_id, f.flight_no, f.aircraft_code, CAST(coalesce(b.boarded, 0) AS BIGINT) AS occupied_seats,
       CAST(coalesce(s.total_seats, 0) AS BIGINT) AS total_seats,
       {half_up('coalesce(b.boarded, 0)', 'coalesce(s.total_seats, 0)', 100)} AS occupancy_rate
FROM flights f LEFT JOIN {_SEATS} s ON s.aircraft_code = f.aircraft_code
LEFT JOIN {_BOARDED} b ON b.flight_id = f.flight_id
ORDER BY f.flight_id
"""


def overbooked_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights that sold more legs than their aircraft has seats."""
    flights, seats, legs = read_tables(spark, data_dir, "flights", "seats", "ticket_flights")
    return ops.overbooked_flights(flights, seats, legs)


OVERBOOKED_FLIGHTS_SQL = f"""
SELECT f.flight_id, f.flight_no, f.aircraft_code, count(*) AS sold_legs, any_value(s.total_seats) AS total_seats,
       count(*) - any_value(s.total_seats) AS excess
FROM flights f JOIN {_SEATS} s ON s.aircraft_code = f.aircraft_code
JOIN {LEGS} tf ON tf.flight_id = f.flight_id
GROUP BY 1, 2, 3 HAVING count(*) > any_value(s.total_seats)
"""


def no_show_by_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of sold legs on departed flights that never boarded, per service."""
    flights, legs, passes = read_tables(spark, data_dir, "flights", "ticket_flights", "boarding_passes")
    return ops.no_show_by_service(flights, legs, passes)


NO_SHOW_BY_SERVICE_SQL = f"""
WITH l AS (
  SELECT f.flight_no, EXISTS (SELECT 1 FROM boarding_passes bp
                              WHERE bp.ticket_no = tf.ticket_no AND bp.flight_id = tf.flight_id) AS boarded
  FROM {LEGS} tf JOIN flights f ON f.flight_id = tf.flight_id
  WHERE {ts('f.actual_departure')} IS NOT NULL)
SELECT flight_no, count(*) AS sold_legs, count(*) FILTER (WHERE boarded) AS boarded_legs,
       {half_up('count(*) - count(*) FILTER (WHERE boarded)', 'count(*)', 100)} AS no_show_rate
FROM l GROUP BY 1
"""


def seat_double_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seats handed to more than one boarding pass on the same flight."""
    (passes,) = read_tables(spark, data_dir, "boarding_passes")
    return ops.seat_double_assignment(passes)


SEAT_DOUBLE_ASSIGNMENT_SQL = """
SELECT flight_id, seat_no, count(DISTINCT boarding_no) AS passes
FROM boarding_passes GROUP BY 1, 2 HAVING count(DISTINCT boarding_no) > 1
"""


def class_mismatch_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legs sold in a class the flight's aircraft has no seats for."""
    legs, flights, seats = read_tables(spark, data_dir, "ticket_flights", "flights", "seats")
    return ops.class_mismatch_legs(legs, flights, seats)


CLASS_MISMATCH_LEGS_SQL = f"""
SELECT f.aircraft_code, tf.fare_conditions AS booking_class, count(*) AS legs, CAST(sum(tf.amount) AS BIGINT) AS revenue
FROM {LEGS} tf JOIN flights f ON f.flight_id = tf.flight_id
WHERE f.aircraft_code IN (SELECT aircraft_code FROM seats)
  AND NOT EXISTS (SELECT 1 FROM seats s WHERE s.aircraft_code = f.aircraft_code
                  AND s.fare_conditions = tf.fare_conditions)
GROUP BY 1, 2
"""


def seat_map_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boarding passes whose seat is not on the aircraft's seat map, per flight."""
    flights, seats, passes = read_tables(spark, data_dir, "flights", "seats", "boarding_passes")
    return ops.seat_map_coverage(flights, seats, passes)


SEAT_MAP_COVERAGE_SQL = f"""
SELECT bp.flight_id, f.aircraft_code, count(*) AS passes_off_map, count(DISTINCT bp.seat_no) AS seats_off_map
FROM {_PASSES} bp JOIN flights f ON f.flight_id = bp.flight_id
WHERE f.aircraft_code IN (SELECT aircraft_code FROM seats)
  AND NOT EXISTS (SELECT 1 FROM seats s WHERE s.aircraft_code = f.aircraft_code AND s.seat_no = bp.seat_no)
GROUP BY 1, 2
"""


def route_load_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boarded passengers against seats offered on departed flights, per route."""
    flights, seats, passes = read_tables(spark, data_dir, "flights", "seats", "boarding_passes")
    return ops.route_load_factor(flights, seats, passes)


ROUTE_LOAD_FACTOR_SQL = f"""
SELECT f.departure_airport, f.arrival_airport, count(*) AS flights,
       CAST(sum(s.total_seats) AS BIGINT) AS seats_offered, CAST(coalesce(sum(b.boarded), 0) AS BIGINT) AS boarded,
       {half_up('coalesce(sum(b.boarded), 0)', 'sum(s.total_seats)', 100)} AS load_factor_pct
FROM flights f JOIN {_SEATS} s ON s.aircraft_code = f.aircraft_code
LEFT JOIN {_BOARDED} b ON b.flight_id = f.flight_id
WHERE {ts('f.actual_departure')} IS NOT NULL
GROUP BY 1, 2
"""


def route_class_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seats offered against legs sold per route and booking class."""
    flights, seats, legs = read_tables(spark, data_dir, "flights", "seats", "ticket_flights")
    return ops.route_class_capacity(flights, seats, legs)


ROUTE_CLASS_CAPACITY_SQL = f"""
WITH operating AS (SELECT * FROM flights WHERE status <> 'Cancelled'),
offered AS (
  SELECT f.departure_airport, f.arrival_airport, s.fare_conditions AS booking_class,
         count(*) AS flights, sum(s.seats) AS seats_offered
  FROM operating f
  JOIN (SELECT aircraft_code, fare_conditions, count(*) AS seats FROM seats GROUP BY 1, 2) s
    ON s.aircraft_code = f.aircraft_code
  GROUP BY 1, 2, 3),
sold AS (
  SELECT f.departure_airport, f.arrival_airport, l.fare_conditions AS booking_class, count(*) AS legs_sold
  FROM {LEGS} l JOIN operating f ON f.flight_id = l.flight_id
  GROUP BY 1, 2, 3)
SELECT coalesce(o.departure_airport, s.departure_airport) AS departure_airport,
       coalesce(o.arrival_airport, s.arrival_airport) AS arrival_airport,
       coalesce(o.booking_class, s.booking_class) AS booking_class,
       CAST(coalesce(o.flights, 0) AS BIGINT) AS flights,
       CAST(coalesce(o.seats_offered, 0) AS BIGINT) AS seats_offered,
       CAST(coalesce(s.legs_sold, 0) AS BIGINT) AS legs_sold,
       {half_up('coalesce(s.legs_sold, 0)', 'coalesce(o.seats_offered, 0)', 100)} AS sold_pct
FROM offered o FULL OUTER JOIN sold s
  ON o.departure_airport = s.departure_airport AND o.arrival_airport = s.arrival_airport
 AND o.booking_class = s.booking_class
"""
