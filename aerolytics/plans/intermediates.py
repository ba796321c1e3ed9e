"""Jobs for the intermediate tables of the analyses, each with its reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerolytics.operators import intermediates as ops
from aerolytics.plans.sql import LEGS, en, ts
from aerolytics.sources.tables import read_table, read_tables

_PASSES = "(SELECT DISTINCT ticket_no, flight_id, boarding_no, seat_no FROM boarding_passes)"


def outbound_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures per airport, tagged with the literal direction ``outbound``."""
    return ops.outbound_movements(read_table(spark, data_dir, "flights"))


def airport_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures and arrivals per airport, one row per airport and direction."""
    return ops.airport_movements(read_table(spark, data_dir, "flights"))


def airports_with_english_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The airport table with English airport and city names added as columns."""
    return ops.airports_with_english_names(read_table(spark, data_dir, "airports_data"))


AIRPORTS_WITH_ENGLISH_NAMES_SQL = f"""
SELECT airport_code, airport_name, city, coordinates, timezone,
       {en('airport_name')} AS english_airport_name, {en('city')} AS english_city_name
FROM airports_data
"""


def aircraft_english_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """The English model name of every aircraft, read out of the JSON model text."""
    return ops.aircraft_english_models(read_table(spark, data_dir, "aircrafts_data"))


AIRCRAFT_ENGLISH_MODELS_SQL = f"""
SELECT aircraft_code, {en('model')} AS english_flight_model FROM aircrafts_data
"""


def flight_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and passengers of every flight with a sold leg."""
    flights, legs = read_tables(spark, data_dir, "flights", "ticket_flights")
    return ops.flight_sales(flights, legs)


def booking_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sold leg with its ticket's booking date and stated booking total."""
    bookings, tickets, legs = read_tables(spark, data_dir, "bookings", "tickets", "ticket_flights")
    return ops.booking_legs(bookings, tickets, legs)


BOOKING_LEGS_SQL = f"""
SELECT b.book_ref, b.book_date, b.total_amount, t.ticket_no, l.flight_id, l.fare_conditions, l.amount
FROM bookings b JOIN tickets t ON t.book_ref = b.book_ref JOIN {LEGS} l ON l.ticket_no = t.ticket_no
"""


def flight_boardings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boarded passengers of every flight; NULL for a flight nobody boarded."""
    flights, passes = read_tables(spark, data_dir, "flights", "boarding_passes")
    return ops.flight_boardings(flights, passes)


def flight_endpoint_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights with origin and destination cities and wall-clock departure times."""
    flights, airports = read_tables(spark, data_dir, "flights", "airports_data")
    return ops.flight_endpoint_cities(flights, airports)


def airport_endpoint_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, passengers and average fare of the flights touching each airport."""
    airports, flights, legs = read_tables(spark, data_dir, "airports_data", "flights", "ticket_flights")
    return ops.airport_endpoint_sales(airports, flights, legs)


def aircraft_seat_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seats on the seat map of each aircraft."""
    return ops.aircraft_seat_counts(read_table(spark, data_dir, "seats"))


AIRCRAFT_SEAT_COUNTS_SQL = """
SELECT aircraft_code, count(seat_no) AS seat_count FROM seats GROUP BY aircraft_code
"""


def numbered_boarding_passes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every boarding pass, repeats included, numbered within its ticket number."""
    return ops.numbered_boarding_passes(read_table(spark, data_dir, "boarding_passes"))


NUMBERED_BOARDING_PASSES_SQL = """
SELECT ticket_no, flight_id, boarding_no, seat_no,
       CAST(row_number() OVER (PARTITION BY ticket_no
            ORDER BY flight_id NULLS FIRST, boarding_no NULLS FIRST, seat_no NULLS FIRST) AS INTEGER) AS row_num
FROM boarding_passes
"""


def bookings_glance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Any 20 bookings, for a first look at the table; which 20 is not specified."""
    return ops.glance(read_table(spark, data_dir, "bookings"), 20)
