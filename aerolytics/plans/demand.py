"""Booking behaviour report jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerolytics.operators import demand as ops
from aerolytics.plans.sql import LEGS, half_up, ts
from aerolytics.sources.tables import read_tables


def tickets_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets sold per weekday of the booking date."""
    bookings, tickets = read_tables(spark, data_dir, "bookings", "tickets")
    return ops.tickets_by_weekday(bookings, tickets)


TICKETS_BY_WEEKDAY_SQL = f"""
SELECT dayname({ts('b.book_date')}) AS day_name, count(*) AS ticket_count
FROM tickets t JOIN bookings b ON t.book_ref = b.book_ref
GROUP BY 1 ORDER BY 2 DESC
"""


def booking_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of bookings by number of tickets."""
    (tickets,) = read_tables(spark, data_dir, "tickets")
    return ops.booking_size_distribution(tickets)


BOOKING_SIZE_DISTRIBUTION_SQL = """
SELECT ticket_count, count(*) AS number_of_bookings
FROM (SELECT book_ref, count(*) AS ticket_count FROM tickets GROUP BY 1)
GROUP BY 1 ORDER BY 1
"""


def booking_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings by whole days between booking and first flight."""
    bookings, tickets, legs, flights = read_tables(
        spark, data_dir, "bookings", "tickets", "ticket_flights", "flights")
    return ops.booking_lead_time(bookings, tickets, legs, flights)


BOOKING_LEAD_TIME_SQL = f"""
WITH j AS (
  SELECT b.book_ref, any_value({ts('b.book_date')}) AS booked, min({ts('f.scheduled_departure')}) AS first_dep
  FROM bookings b JOIN tickets t ON t.book_ref = b.book_ref
  JOIN ticket_flights tf ON tf.ticket_no = t.ticket_no
  JOIN flights f ON f.flight_id = tf.flight_id
  WHERE {ts('b.book_date')} IS NOT NULL AND {ts('f.scheduled_departure')} IS NOT NULL
  GROUP BY 1)
SELECT CAST(date_diff('second', booked, first_dep) // 86400 AS BIGINT) AS lead_days, count(*) AS bookings
FROM j GROUP BY 1
"""


def ticket_itineraries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ticket's legs in time order with route, first departure and fare total."""
    tickets, legs, flights = read_tables(spark, data_dir, "tickets", "ticket_flights", "flights")
    return ops.ticket_itineraries(tickets, legs, flights)


TICKET_ITINERARIES_SQL = f"""
SELECT tf.ticket_no, any_value(t.book_ref) AS book_ref, count(*) AS legs,
       min({ts('f.scheduled_departure')}) AS first_departure, CAST(sum(tf.amount) AS BIGINT) AS total_amount,
       list(f.departure_airport || '-' || f.arrival_airport
            ORDER BY {ts('f.scheduled_departure')} NULLS LAST, f.flight_id) AS route
FROM {LEGS} tf JOIN flights f ON f.flight_id = tf.flight_id
LEFT JOIN tickets t ON t.ticket_no = tf.ticket_no
GROUP BY tf.ticket_no
"""


def frequent_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 passengers who fly the most legs."""
    tickets, legs = read_tables(spark, data_dir, "tickets", "ticket_flights")
    return ops.frequent_passengers(tickets, legs, k=100)


FREQUENT_PASSENGERS_SQL = f"""
SELECT t.passenger_id, count(DISTINCT t.ticket_no) AS tickets, count(tf.ticket_no) AS legs,
       CAST(coalesce(sum(tf.amount), 0) AS BIGINT) AS spend
FROM tickets t LEFT JOIN {LEGS} tf ON tf.ticket_no = t.ticket_no
WHERE t.passenger_id IS NOT NULL
GROUP BY 1 ORDER BY legs DESC, spend DESC, passenger_id LIMIT 100
"""


def connection_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ground time, tight and broken connections per connecting airport."""
    tickets, legs, flights = read_tables(spark, data_dir, "tickets", "ticket_flights", "flights")
    return ops.connection_times(tickets, legs, flights)


CONNECTION_TIMES_SQL = f"""
WITH l AS (
  SELECT DISTINCT tf.ticket_no, tf.flight_id, f.departure_airport, f.arrival_airport,
         {ts('f.scheduled_departure')} AS dep, {ts('f.scheduled_arrival')} AS arr
  FROM ticket_flights tf JOIN flights f ON f.flight_id = tf.flight_id
  WHERE {ts('f.scheduled_departure')} IS NOT NULL),
p AS (
  SELECT *, lag(arrival_airport) OVER w AS prev_airport, lag(arr) OVER w AS prev_arr
  FROM l WINDOW w AS (PARTITION BY ticket_no ORDER BY dep, flight_id)),
c AS (
  SELECT prev_airport AS airport_code, date_diff('second', prev_arr, dep) // 60 AS ground,
         prev_airport <> departure_airport AS broken
  FROM p WHERE prev_airport IS NOT NULL)
SELECT airport_code, count(*) AS connections, count(*) FILTER (WHERE broken) AS broken_connections,
       count(*) FILTER (WHERE NOT broken AND ground < 60) AS tight_connections,
       avg(ground) FILTER (WHERE NOT broken) AS avg_ground_minutes,
       CAST(min(ground) FILTER (WHERE NOT broken) AS BIGINT) AS min_ground_minutes
FROM c GROUP BY 1
"""


def passenger_repeat_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passengers flying the same route more than once."""
    tickets, legs, flights = read_tables(spark, data_dir, "tickets", "ticket_flights", "flights")
    return ops.passenger_repeat_routes(tickets, legs, flights)


PASSENGER_REPEAT_ROUTES_SQL = f"""
SELECT t.passenger_id, f.departure_airport, f.arrival_airport, count(*) AS legs,
       CAST(sum(tf.amount) AS BIGINT) AS spend
FROM {LEGS} tf JOIN flights f ON f.flight_id = tf.flight_id
JOIN tickets t ON t.ticket_no = tf.ticket_no
WHERE t.passenger_id IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(*) > 1
"""


def booking_class_mix_by_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the class mix shifts with the days between booking and first flight."""
    return ops.booking_class_mix_by_lead_time(*read_tables(spark, data_dir, "bookings", "tickets", "ticket_flights", "flights"))


BOOKING_CLASS_MIX_BY_LEAD_TIME_SQL = f"""
WITH j AS (
  SELECT fare_conditions AS booking_class, {ts('book_date')} AS booked,
         min({ts('scheduled_departure')}) OVER (PARTITION BY book_ref) AS leaves
  FROM {LEGS} JOIN flights USING (flight_id) JOIN tickets USING (ticket_no) JOIN bookings USING (book_ref)
), mix AS (
  SELECT CAST(date_diff('second', booked, leaves) // 86400 AS BIGINT) AS lead_days, booking_class, count(*) AS legs
  FROM j GROUP BY 1, 2
)
SELECT *, {half_up('legs', 'sum(legs) OVER (PARTITION BY lead_days)', 100)} AS leg_share_pct FROM mix WHERE lead_days IS NOT NULL
"""


def route_fare_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """How fares change on each route and class as departure approaches."""
    return ops.route_fare_curve(*read_tables(spark, data_dir, "bookings", "tickets", "ticket_flights", "flights"))


ROUTE_FARE_CURVE_SQL = f"""
WITH j AS (
  SELECT departure_airport, arrival_airport, fare_conditions AS booking_class, amount,
         CAST(date_diff('second', {ts('book_date')}, {ts('scheduled_departure')}) // 86400 AS BIGINT) AS lead_days
  FROM {LEGS} JOIN flights USING (flight_id) JOIN tickets USING (ticket_no) JOIN bookings USING (book_ref)
)
SELECT departure_airport, arrival_airport, booking_class, lead_days, count(*) AS legs, {half_up('sum(amount)', 'count(*)')} AS avg_amount
FROM j WHERE lead_days IS NOT NULL GROUP BY 1, 2, 3, 4
"""


def market_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Journeys and revenue between the places where passengers really start and end."""
    return ops.market_demand(*read_tables(spark, data_dir, "ticket_flights", "flights"))


MARKET_DEMAND_SQL = f"""
WITH l AS (
  SELECT *, {ts('scheduled_departure')} AS starts, {ts('scheduled_arrival')} AS ends FROM {LEGS} JOIN flights USING (flight_id)
), lined AS (
  SELECT *, row_number() OVER w AS nth,
         coalesce(departure_airport = lag(arrival_airport) OVER w AND arrival_airport <> lag(departure_airport) OVER w
                  AND starts - lag(ends) OVER w BETWEEN INTERVAL 0 HOUR AND INTERVAL 24 HOUR, false) AS onward
  FROM l WHERE starts IS NOT NULL AND ends IS NOT NULL
  WINDOW w AS (PARTITION BY ticket_no ORDER BY starts, flight_id, fare_conditions, amount)
), numbered AS (SELECT *, count(*) FILTER (WHERE NOT onward) OVER (PARTITION BY ticket_no ORDER BY nth) AS journey FROM lined),
journeys AS (
  SELECT arg_min(departure_airport, nth) AS a, arg_max(arrival_airport, nth) AS b, count(*) AS legs, sum(amount) AS amount
  FROM numbered GROUP BY ticket_no, journey
)
SELECT a AS origin_airport, b AS destination_airport, count(*) AS journeys, count(*) FILTER (WHERE legs = 1) AS direct_journeys,
       CAST(sum(amount) AS BIGINT) AS revenue
FROM journeys GROUP BY 1, 2
"""
