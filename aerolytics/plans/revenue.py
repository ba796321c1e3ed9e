"""Revenue, booking and fare report jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerolytics.operators import revenue as ops
from aerolytics.plans.sql import LEGS, en, half_up, ts
from aerolytics.sources.tables import read_tables


def total_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total revenue of all sold legs."""
    (legs,) = read_tables(spark, data_dir, "ticket_flights")
    return ops.total_revenue(legs)


TOTAL_REVENUE_SQL = f"SELECT CAST(sum(amount) AS BIGINT) AS total_revenue FROM {LEGS}"


def aircraft_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights with sales, revenue and revenue per flight for each aircraft type."""
    aircrafts, flights, legs = read_tables(spark, data_dir, "aircrafts_data", "flights", "ticket_flights")
    return ops.aircraft_revenue(aircrafts, flights, legs)


def airport_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per airport: flights out and in, passengers, revenue and average fare."""
    airports, flights, legs = read_tables(spark, data_dir, "airports_data", "flights", "ticket_flights")
    return ops.airport_summary(airports, flights, legs)


AIRPORT_SUMMARY_SQL = f"""
WITH legs AS {LEGS},
touch AS (
  SELECT ap.airport_code, sum(tf.amount) AS rev, count(*) AS pax
  FROM airports_data ap
  JOIN flights f ON f.departure_airport = ap.airport_code OR f.arrival_airport = ap.airport_code
  JOIN legs tf ON tf.flight_id = f.flight_id
  GROUP BY ap.airport_code)
SELECT ap.airport_code, {en('ap.airport_name')} AS english_airport_name,
       {en('ap.city')} AS english_city_name, ap.timezone,
       (SELECT count(*) FROM flights f WHERE f.departure_airport = ap.airport_code) AS outbound_flights,
       (SELECT count(*) FROM flights f WHERE f.arrival_airport = ap.airport_code) AS inbound_flights,
       NULLIF((SELECT count(*) FROM flights f WHERE f.departure_airport = ap.airport_code)
            + (SELECT count(*) FROM flights f WHERE f.arrival_airport = ap.airport_code), 0) AS total_flights,
       CAST(t.rev AS BIGINT) AS total_revenue, CAST(t.pax AS BIGINT) AS total_passengers,
       CAST(t.rev // t.pax AS BIGINT) AS avg_ticket_price
FROM airports_data ap LEFT JOIN touch t USING (airport_code)
ORDER BY total_revenue DESC NULLS LAST
"""


def monthly_class_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly overview by booking class, booking totals repeated per leg."""
    bookings, tickets, legs = read_tables(spark, data_dir, "bookings", "tickets", "ticket_flights")
    return ops.monthly_class_overview(bookings, tickets, legs)


def monthly_class_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly tickets, legs and sales by class, each leg's fare once."""
    bookings, tickets, legs = read_tables(spark, data_dir, "bookings", "tickets", "ticket_flights")
    return ops.monthly_class_sales(bookings, tickets, legs)


MONTHLY_CLASS_SALES_SQL = f"""
SELECT CAST(year({ts('b.book_date')}) AS INTEGER) AS year,
       CAST(month({ts('b.book_date')}) AS INTEGER) AS month,
       tf.fare_conditions AS booking_class,
       count(DISTINCT b.book_ref) AS bookings_count,
       count(DISTINCT t.ticket_no) AS tickets_count,
       count(*) AS legs_count,
       CAST(sum(tf.amount) AS BIGINT) AS total_sales,
       {half_up('sum(tf.amount)', 'count(*)')} AS average_leg_price
FROM bookings b JOIN tickets t ON b.book_ref = t.book_ref
JOIN {LEGS} tf ON t.ticket_no = tf.ticket_no
GROUP BY 1, 2, 3
ORDER BY 1, 2, 3
"""


def model_class_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legs sold and one (the lowest) fare per aircraft type and class."""
    aircrafts, flights, legs = read_tables(spark, data_dir, "aircrafts_data", "flights", "ticket_flights")
    return ops.model_class_popularity(aircrafts, flights, legs)


def model_class_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct flights, legs and revenue per aircraft type and class."""
    aircrafts, flights, legs = read_tables(spark, data_dir, "aircrafts_data", "flights", "ticket_flights")
    return ops.model_class_revenue(aircrafts, flights, legs)


MODEL_CLASS_REVENUE_SQL = f"""
WITH leg_craft AS (
  SELECT leg.fare_conditions, leg.amount, leg.flight_id, fl.aircraft_code
  FROM {LEGS} leg JOIN flights fl USING (flight_id))
SELECT craft.aircraft_code, {en('craft.model')} AS english_flight_model, lc.fare_conditions AS booking_class,
       count(DISTINCT lc.flight_id) AS flights, count(*) AS legs, CAST(sum(lc.amount) AS BIGINT) AS revenue
FROM leg_craft lc JOIN aircrafts_data craft USING (aircraft_code)
GROUP BY ALL
"""


def class_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legs, revenue and their shares per booking class."""
    (legs,) = read_tables(spark, data_dir, "ticket_flights")
    return ops.class_popularity(legs)


CLASS_POPULARITY_SQL = f"""
WITH c AS (SELECT fare_conditions AS booking_class, count(*) AS legs, sum(amount) AS revenue
           FROM {LEGS} GROUP BY 1)
SELECT booking_class, legs, CAST(revenue AS BIGINT) AS revenue,
       {half_up('legs', '(SELECT sum(legs) FROM c)', 100)} AS leg_share_pct,
       {half_up('revenue', '(SELECT sum(revenue) FROM c)', 100)} AS revenue_share_pct
FROM c
"""


def class_revenue_by_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class legs and revenue split by long- and short-haul aircraft (6000 km)."""
    aircrafts, flights, legs = read_tables(spark, data_dir, "aircrafts_data", "flights", "ticket_flights")
    return ops.class_revenue_by_range(aircrafts, flights, legs, long_haul=6000)


CLASS_REVENUE_BY_RANGE_SQL = f"""
WITH leg_craft AS (
  SELECT leg.fare_conditions, leg.amount, fl.aircraft_code
  FROM {LEGS} leg JOIN flights fl USING (flight_id))
SELECT CASE WHEN craft.range >= 6000 THEN 'long' ELSE 'short' END AS haul, lc.fare_conditions AS booking_class,
       count(*) AS legs, CAST(sum(lc.amount) AS BIGINT) AS revenue
FROM leg_craft lc JOIN aircrafts_data craft USING (aircraft_code)
GROUP BY ALL
"""


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leg revenue against booking revenue."""
    legs, bookings = read_tables(spark, data_dir, "ticket_flights", "bookings")
    return ops.revenue_reconciliation(legs, bookings)


REVENUE_RECONCILIATION_SQL = f"""
WITH l AS (SELECT CAST(sum(amount) AS BIGINT) AS leg_revenue FROM {LEGS}),
     b AS (SELECT CAST(sum(total_amount) AS BIGINT) AS booking_revenue FROM bookings)
SELECT leg_revenue, booking_revenue, booking_revenue - leg_revenue AS difference,
       booking_revenue - leg_revenue = 0 AS is_balanced
FROM l, b
"""


def headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total revenue, flights, bookings, bookings per flight and revenue per flight."""
    flights, bookings, legs = read_tables(spark, data_dir, "flights", "bookings", "ticket_flights")
    return ops.headline_kpis(flights, bookings, legs)


HEADLINE_KPIS_SQL = f"""
WITH r AS (SELECT CAST(sum(amount) AS BIGINT) AS total_revenue FROM {LEGS}),
     f AS (SELECT count(*) AS total_flights FROM flights),
     b AS (SELECT count(*) AS total_bookings FROM bookings)
SELECT total_revenue, total_flights, total_bookings,
       {half_up('total_bookings', 'total_flights')} AS bookings_per_flight,
       CAST(total_revenue // NULLIF(total_flights, 0) AS BIGINT) AS revenue_per_flight
FROM r, f, b
"""


def booking_amount_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings whose stated total differs from their legs' fares."""
    bookings, tickets, legs = read_tables(spark, data_dir, "bookings", "tickets", "ticket_flights")
    return ops.booking_amount_mismatch(bookings, tickets, legs)


BOOKING_AMOUNT_MISMATCH_SQL = f"""
SELECT b.book_ref, b.total_amount,
       CAST(coalesce((SELECT sum(tf.amount) FROM tickets t JOIN {LEGS} tf ON tf.ticket_no = t.ticket_no
                      WHERE t.book_ref = b.book_ref), 0) AS BIGINT) AS leg_amount,
       b.total_amount - CAST(coalesce((SELECT sum(tf.amount) FROM tickets t JOIN {LEGS} tf
                      ON tf.ticket_no = t.ticket_no WHERE t.book_ref = b.book_ref), 0) AS BIGINT) AS difference
FROM bookings b
WHERE difference <> 0
"""


def route_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights, legs, revenue and average fare per origin-destination route."""
    flights, legs = read_tables(spark, data_dir, "flights", "ticket_flights")
    return ops.route_revenue(flights, legs)


ROUTE_REVENUE_SQL = f"""
SELECT f.departure_airport, f.arrival_airport, count(DISTINCT f.flight_id) AS flights,
       count(tf.flight_id) AS legs, CAST(coalesce(sum(tf.amount), 0) AS BIGINT) AS revenue,
       {half_up('coalesce(sum(tf.amount), 0)', 'count(tf.flight_id)')} AS avg_leg_price
FROM flights f LEFT JOIN {LEGS} tf ON tf.flight_id = f.flight_id
GROUP BY 1, 2
"""


def route_fare_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest, average and highest leg fare per route and class."""
    flights, legs = read_tables(spark, data_dir, "flights", "ticket_flights")
    return ops.route_fare_bands(flights, legs)


ROUTE_FARE_BANDS_SQL = f"""
SELECT f.departure_airport, f.arrival_airport, tf.fare_conditions AS booking_class, count(*) AS legs,
       CAST(min(tf.amount) AS BIGINT) AS min_amount, {half_up('sum(tf.amount)', 'count(*)')} AS avg_amount,
       CAST(max(tf.amount) AS BIGINT) AS max_amount
FROM {LEGS} tf JOIN flights f ON tf.flight_id = f.flight_id
GROUP BY 1, 2, 3
"""


def airport_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airport traffic and revenue by month, each flight credited to both endpoints."""
    flights, legs = read_tables(spark, data_dir, "flights", "ticket_flights")
    return ops.airport_monthly_revenue(flights, legs)


_PER_FLIGHT = f"""
per_flight AS (
  SELECT f.*, count(tf.flight_id) AS legs, coalesce(sum(tf.amount), 0) AS revenue
  FROM flights f LEFT JOIN {LEGS} tf ON tf.flight_id = f.flight_id
  GROUP BY ALL),
ends AS (
  SELECT departure_airport AS airport_code, * FROM per_flight
  UNION ALL
  SELECT arrival_airport AS airport_code, * FROM per_flight WHERE arrival_airport IS DISTINCT FROM departure_airport)
"""

AIRPORT_MONTHLY_REVENUE_SQL = f"""
WITH {_PER_FLIGHT}
SELECT airport_code, CAST(year({ts('scheduled_departure')}) AS INTEGER) AS year,
       CAST(month({ts('scheduled_departure')}) AS INTEGER) AS month,
       count(*) AS flights, CAST(sum(legs) AS BIGINT) AS legs, CAST(sum(revenue) AS BIGINT) AS revenue
FROM ends GROUP BY 1, 2, 3
"""


def airport_service_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airport revenue by service number, each flight credited to both endpoints."""
    flights, legs = read_tables(spark, data_dir, "flights", "ticket_flights")
    return ops.airport_service_revenue(flights, legs)


AIRPORT_SERVICE_REVENUE_SQL = f"""
WITH {_PER_FLIGHT}
SELECT airport_code, flight_no, count(*) AS flights, CAST(sum(legs) AS BIGINT) AS legs,
       CAST(sum(revenue) AS BIGINT) AS revenue
FROM ends GROUP BY 1, 2
"""


def fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sold legs whose fare lies far outside the usual range of their route and class."""
    flights, legs = read_tables(spark, data_dir, "flights", "ticket_flights")
    return ops.fare_outliers(flights, legs)


FARE_OUTLIERS_SQL = f"""
WITH sold AS (
  SELECT t.ticket_no, t.flight_id, f.departure_airport, f.arrival_airport, t.fare_conditions AS booking_class, t.amount
  FROM {LEGS} t JOIN flights f ON f.flight_id = t.flight_id
), ranked AS (
  SELECT *, row_number() OVER (g ORDER BY amount) AS nth, count(*) OVER g AS n
  FROM sold WINDOW g AS (PARTITION BY departure_airport, arrival_airport, booking_class)
), quartiles AS (
  SELECT departure_airport, arrival_airport, booking_class, max(amount) FILTER (WHERE nth = (n + 3) // 4) AS q1,
         max(amount) FILTER (WHERE nth = (3 * n + 3) // 4) AS q3
  FROM ranked GROUP BY ALL
)
SELECT ticket_no, flight_id, departure_airport, arrival_airport, booking_class, amount,
       CAST(q1 - 1.5 * (q3 - q1) AS DOUBLE) AS usual_low, CAST(q3 + 1.5 * (q3 - q1) AS DOUBLE) AS usual_high
FROM sold JOIN quartiles USING (departure_airport, arrival_airport, booking_class)
WHERE amount < q1 - 1.5 * (q3 - q1) OR amount > q3 + 1.5 * (q3 - q1)
"""
