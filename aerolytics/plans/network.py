"""Traffic, city, route and delay report jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerolytics.operators import network as ops
from aerolytics.plans.sql import LEGS, delay, en, half_up, ts
from aerolytics.sources.tables import read_tables


def city_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights departing from each origin city (both airports known)."""
    flights, airports = read_tables(spark, data_dir, "flights", "airports_data")
    return ops.city_departures(flights, airports)


def city_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights arriving in each destination city (both airports known)."""
    flights, airports = read_tables(spark, data_dir, "flights", "airports_data")
    return ops.city_arrivals(flights, airports)


def service_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """One representative delay per service and origin city, top 20."""
    flights, airports = read_tables(spark, data_dir, "flights", "airports_data")
    return ops.service_delays(flights, airports, k=20)


def longest_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 departures with the longest delays, with service and origin city."""
    flights, airports = read_tables(spark, data_dir, "flights", "airports_data")
    return ops.longest_delays(flights, airports, k=20)


def route_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departure delay measures per origin-destination pair."""
    (flights,) = read_tables(spark, data_dir, "flights")
    return ops.route_delays(flights)


_DELAY_MEASURES = """count(d) AS departed_flights, count(*) FILTER (WHERE d > 0) AS delayed_flights,
       avg(d) AS avg_delay_minutes, CAST(max(d) AS BIGINT) AS max_delay_minutes"""

ROUTE_DELAYS_SQL = f"""
SELECT departure_airport, arrival_airport, {_DELAY_MEASURES}
FROM (SELECT *, {delay()} AS d FROM flights) WHERE d IS NOT NULL
GROUP BY 1, 2
"""


def airport_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departure delay measures per known origin airport."""
    flights, airports = read_tables(spark, data_dir, "flights", "airports_data")
    return ops.airport_delays(flights, airports)


AIRPORT_DELAYS_SQL = f"""
SELECT ap.airport_code, {en('ap.airport_name')} AS english_airport_name, {_DELAY_MEASURES}
FROM (SELECT *, {delay()} AS d FROM flights) f JOIN airports_data ap ON f.departure_airport = ap.airport_code
WHERE d IS NOT NULL
GROUP BY ap.airport_code, ap.airport_name
"""


def airport_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airport positions with the flights and legs touching each airport."""
    airports, flights, legs = read_tables(spark, data_dir, "airports_data", "flights", "ticket_flights")
    return ops.airport_map(airports, flights, legs)


_LON = "TRY_CAST(trim(regexp_extract(coordinates, '^\\(([^,()]*),([^,()]*)\\)$', 1)) AS DOUBLE)"
_LAT = "TRY_CAST(trim(regexp_extract(coordinates, '^\\(([^,()]*),([^,()]*)\\)$', 2)) AS DOUBLE)"

AIRPORT_MAP_SQL = f"""
WITH per_flight AS (
  SELECT f.flight_id, f.departure_airport, f.arrival_airport, count(tf.flight_id) AS legs
  FROM flights f LEFT JOIN {LEGS} tf ON tf.flight_id = f.flight_id GROUP BY ALL)
SELECT ap.airport_code, {en('ap.airport_name')} AS english_airport_name,
       {_LON} AS longitude, {_LAT} AS latitude,
       count(pf.flight_id) AS flights, CAST(coalesce(sum(pf.legs), 0) AS BIGINT) AS legs
FROM airports_data ap
LEFT JOIN per_flight pf ON pf.departure_airport = ap.airport_code OR pf.arrival_airport = ap.airport_code
GROUP BY ap.airport_code, ap.airport_name, ap.coordinates
"""


def route_orientation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routes and flights by east-west or north-south orientation."""
    airports, flights = read_tables(spark, data_dir, "airports_data", "flights")
    return ops.route_orientation(airports, flights)


ROUTE_ORIENTATION_SQL = f"""
WITH pos AS (SELECT airport_code, {_LON} AS lon, {_LAT} AS lat FROM airports_data),
r AS (
  SELECT f.departure_airport, f.arrival_airport, count(*) AS flights,
         any_value(o.lon) AS lon1, any_value(o.lat) AS lat1, any_value(d.lon) AS lon2, any_value(d.lat) AS lat2
  FROM flights f JOIN pos o ON o.airport_code = f.departure_airport
  JOIN pos d ON d.airport_code = f.arrival_airport
  WHERE f.departure_airport <> f.arrival_airport AND o.lon IS NOT NULL AND o.lat IS NOT NULL
    AND d.lon IS NOT NULL AND d.lat IS NOT NULL
  GROUP BY 1, 2),
w AS (SELECT *, ((lon2 - lon1 + 540) % 360) - 180 AS dlon, ((lat2 - lat1 + 540) % 360) - 180 AS dlat FROM r)
SELECT CASE WHEN abs(dlon) * cos(radians((lat1 + lat2) / 2)) > abs(dlat) THEN 'east-west' ELSE 'north-south' END
       AS orientation, count(*) AS routes, CAST(sum(flights) AS BIGINT) AS flights
FROM w GROUP BY 1
"""


def traffic_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights and sold legs per weekday of scheduled departure."""
    flights, legs = read_tables(spark, data_dir, "flights", "ticket_flights")
    return ops.traffic_by_weekday(flights, legs)


_TRAFFIC = f"""
WITH per_flight AS (
  SELECT f.flight_id, f.scheduled_departure, count(tf.flight_id) AS legs, coalesce(sum(tf.amount), 0) AS revenue
  FROM flights f LEFT JOIN {LEGS} tf ON tf.flight_id = f.flight_id GROUP BY ALL)
"""

TRAFFIC_BY_WEEKDAY_SQL = _TRAFFIC + f"""
SELECT dayname({ts('scheduled_departure')}) AS day_name, count(*) AS flights, CAST(sum(legs) AS BIGINT) AS legs
FROM per_flight GROUP BY 1
"""


def traffic_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights, legs and revenue by hour of scheduled departure."""
    flights, legs = read_tables(spark, data_dir, "flights", "ticket_flights")
    return ops.traffic_by_hour(flights, legs)


TRAFFIC_BY_HOUR_SQL = _TRAFFIC + f"""
SELECT CAST(hour({ts('scheduled_departure')}) AS INTEGER) AS hour, count(*) AS flights,
       CAST(sum(legs) AS BIGINT) AS legs, CAST(sum(revenue) AS BIGINT) AS revenue
FROM per_flight GROUP BY 1
"""


def traffic_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily flights, legs and revenue by scheduled departure date."""
    flights, legs = read_tables(spark, data_dir, "flights", "ticket_flights")
    return ops.traffic_timeline(flights, legs)


TRAFFIC_TIMELINE_SQL = _TRAFFIC + f"""
SELECT CAST({ts('scheduled_departure')} AS DATE) AS flight_date, count(*) AS flights,
       CAST(sum(legs) AS BIGINT) AS legs, CAST(sum(revenue) AS BIGINT) AS revenue
FROM per_flight GROUP BY 1
"""


def fleet_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights, legs and flight share per aircraft type, unused types included."""
    aircrafts, flights, legs = read_tables(spark, data_dir, "aircrafts_data", "flights", "ticket_flights")
    return ops.fleet_utilization(aircrafts, flights, legs)


FLEET_UTILIZATION_SQL = f"""
WITH per_flight AS (
  SELECT f.flight_id, f.aircraft_code, count(tf.flight_id) AS legs
  FROM flights f LEFT JOIN {LEGS} tf ON tf.flight_id = f.flight_id GROUP BY ALL)
SELECT craft.aircraft_code, {en('craft.model')} AS english_flight_model, count(pf.flight_id) AS flights,
       CAST(coalesce(sum(pf.legs), 0) AS BIGINT) AS legs,
       {half_up('count(pf.flight_id)', '(SELECT count(*) FROM flights)', 100)} AS flight_share_pct
FROM aircrafts_data craft LEFT JOIN per_flight pf ON pf.aircraft_code = craft.aircraft_code
GROUP BY craft.aircraft_code, craft.model
"""


def route_block_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scheduled against actual duration per route."""
    (flights,) = read_tables(spark, data_dir, "flights")
    return ops.route_block_times(flights)


ROUTE_BLOCK_TIMES_SQL = f"""
SELECT departure_airport, arrival_airport, count(*) AS flown_flights,
       avg(date_diff('second', sd, sa) / 60.0) AS avg_scheduled_minutes,
       avg(date_diff('second', ad, aa) / 60.0) AS avg_actual_minutes,
       avg(date_diff('second', ad, aa) / 60.0) - avg(date_diff('second', sd, sa) / 60.0) AS avg_overrun_minutes
FROM (SELECT departure_airport, arrival_airport, {ts('scheduled_departure')} AS sd, {ts('scheduled_arrival')} AS sa,
             {ts('actual_departure')} AS ad, {ts('actual_arrival')} AS aa FROM flights)
WHERE sd IS NOT NULL AND sa IS NOT NULL AND ad IS NOT NULL AND aa IS NOT NULL
GROUP BY 1, 2
"""


def status_time_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights per status and presence of actual times."""
    (flights,) = read_tables(spark, data_dir, "flights")
    return ops.status_time_profile(flights)


STATUS_TIME_PROFILE_SQL = f"""
SELECT status, {ts('actual_departure')} IS NOT NULL AS has_actual_departure,
       {ts('actual_arrival')} IS NOT NULL AS has_actual_arrival, count(*) AS flights
FROM flights GROUP BY 1, 2, 3
"""


def service_on_time_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each service's departed flights that left within 15 minutes of schedule."""
    (flights,) = read_tables(spark, data_dir, "flights")
    return ops.service_on_time_rate(flights)


SERVICE_ON_TIME_RATE_SQL = f"""
SELECT flight_no, count(*) AS departed_flights, count(*) FILTER (WHERE late <= 15) AS on_time_flights,
       {half_up('count(*) FILTER (WHERE late <= 15)', 'count(*)', 100)} AS on_time_rate
FROM (SELECT flight_no, {delay()} AS late FROM flights) WHERE late IS NOT NULL GROUP BY 1
"""


def route_unit_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per seat and kilometre offered on each route."""
    flights, airports, seats, legs = read_tables(spark, data_dir, "flights", "airports_data", "seats", "ticket_flights")
    return ops.route_unit_revenue(flights, airports, seats, legs)


ROUTE_UNIT_REVENUE_SQL = f"""
WITH places AS (SELECT airport_code, {_LON} AS lon, {_LAT} AS lat FROM airports_data WHERE {_LON} IS NOT NULL AND {_LAT} IS NOT NULL),
routes AS (
  SELECT departure_airport, arrival_airport, sum(total) AS seats, CAST(coalesce(sum(revenue), 0) AS BIGINT) AS revenue
  FROM flights JOIN (SELECT aircraft_code, count(*) AS total FROM seats GROUP BY 1) USING (aircraft_code)
  LEFT JOIN (SELECT flight_id, sum(amount) AS revenue FROM {LEGS} GROUP BY 1) USING (flight_id)
  WHERE status IS DISTINCT FROM 'Cancelled' GROUP BY ALL
), far AS (
  SELECT r.*, 2 * 6371 * asin(least(1, sqrt(pow(sin(radians(a.lat - b.lat) / 2), 2)
         + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(a.lon - b.lon) / 2), 2)))) AS distance_km
  FROM routes r JOIN places a ON a.airport_code = departure_airport JOIN places b ON b.airport_code = arrival_airport
)
SELECT departure_airport, arrival_airport, distance_km, CAST(distance_km * seats AS DOUBLE) AS seat_km, revenue,
       CAST(revenue / nullif(distance_km * seats, 0) AS DOUBLE) AS revenue_per_seat_km
FROM far
"""
