"""Intermediate tables of the analyses, usable on their own.

The reports are built from a handful of intermediate results: airport movements by
direction, sales per flight, the booking-ticket-leg chain, flights with both airport
roles resolved, money credited to either endpoint, seat counts per aircraft and
numbered boarding passes. Each is exposed here so it can be inspected, tested or fed to
another tool without running a whole report. They follow the same rules as the
reports: repeated leg and boarding-pass rows count once, and the large tables are
reduced before they are joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolytics.functions.expressions import english_name, int_div, wall_clock
from aerolytics.operators.facts import (
    PASS_COLUMNS,
    airport_names,
    boarded_per_flight,
    credit_endpoints,
    distinct_legs,
    flight_leg_totals,
)
from aerolytics.operators.windows import balanced_row_number


def outbound_movements(flights: DataFrame) -> DataFrame:
    """``airport_code, direction, flight_count``: departures per airport, tagged ``outbound``."""
    return (flights.groupBy(F.col("departure_airport").alias("airport_code"))
            .agg(F.count("flight_id").alias("flight_count"))
            .select("airport_code", F.lit("outbound").alias("direction"), "flight_count"))


def airport_movements(flights: DataFrame) -> DataFrame:
    """Departures and arrivals per airport as separate rows, tagged by direction.

    An airport with both kinds of traffic appears twice; the two halves are appended,
    not merged, so a flight to its own origin is counted in each.
    """
    inbound = (flights.groupBy(F.col("arrival_airport").alias("airport_code"))
               .agg(F.count("flight_id").alias("flight_count"))
               .select("airport_code", F.lit("inbound").alias("direction"), "flight_count"))
    return outbound_movements(flights).unionByName(inbound)


def airports_with_english_names(airports: DataFrame) -> DataFrame:
    """The airport table with ``english_airport_name`` and ``english_city_name`` added."""
    return airports.withColumns({
        "english_airport_name": english_name("airport_name"),
        "english_city_name": english_name("city"),
    })


def aircraft_english_models(aircrafts: DataFrame) -> DataFrame:
    """``aircraft_code, english_flight_model``: the English model name of every aircraft."""
    return aircrafts.select("aircraft_code", english_name("model").alias("english_flight_model"))


def flight_sales(flights: DataFrame, legs: DataFrame) -> DataFrame:
    """``flight_id, departure_airport, arrival_airport, flight_revenue, passenger_count``.

    Only flights with at least one sold leg appear (an inner join). Legs are reduced to
    one row per flight before the join, so the join is flight-sized.
    """
    return (flights.select("flight_id", "departure_airport", "arrival_airport")
            .join(flight_leg_totals(legs), "flight_id")
            .select("flight_id", "departure_airport", "arrival_airport",
                    F.col("revenue").cast("bigint").alias("flight_revenue"),
                    F.col("legs").cast("bigint").alias("passenger_count")))


def booking_legs(bookings: DataFrame, tickets: DataFrame, legs: DataFrame) -> DataFrame:
    """One row per sold leg with its ticket's booking: the booking, ticket and leg chain.

    ``book_ref, book_date, total_amount, ticket_no, flight_id, fare_conditions, amount``.
    Legs whose ticket or booking is unknown drop out (inner joins).
    """
    return (distinct_legs(legs)
            .join(tickets.select("ticket_no", "book_ref"), "ticket_no")
            .join(bookings.select("book_ref", "book_date", "total_amount"), "book_ref")
            .select("book_ref", "book_date", "total_amount", "ticket_no", "flight_id",
                    "fare_conditions", "amount"))


def flight_boardings(flights: DataFrame, passes: DataFrame) -> DataFrame:
    """``flight_id, flight_no, occupied_count`` for every flight; NULL when none boarded."""
    return (flights.select("flight_id", "flight_no")
            .join(boarded_per_flight(passes), "flight_id", "left")
            .select("flight_id", "flight_no", F.col("boarded").cast("bigint").alias("occupied_count")))


def flight_endpoint_cities(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Flights with the English city of both endpoints and wall-clock departure times.

    ``flight_id, flight_no, departure_city, arrival_city, scheduled_departure,
    actual_departure``. The airport table plays two roles, origin and destination, so
    it is joined twice under renamed columns; flights with an unknown airport drop out.
    """
    names = airport_names(airports)
    origin = names.select(F.col("airport_code").alias("departure_airport"),
                          F.col("english_city_name").alias("departure_city"))
    destination = names.select(F.col("airport_code").alias("arrival_airport"),
                               F.col("english_city_name").alias("arrival_city"))
    return (flights.select("flight_id", "flight_no", "departure_airport", "arrival_airport",
                           "scheduled_departure", "actual_departure")
            .join(origin, "departure_airport")
            .join(destination, "arrival_airport")
            .select("flight_id", "flight_no", "departure_city", "arrival_city",
                    wall_clock("scheduled_departure").alias("scheduled_departure"),
                    wall_clock("actual_departure").alias("actual_departure")))


def airport_endpoint_sales(airports: DataFrame, flights: DataFrame, legs: DataFrame) -> DataFrame:
    """Money and passengers of the flights touching each airport, at either end.

    ``airport_code, total_revenue, total_passengers, avg_ticket_price`` for every
    airport; NULL measures when no flight with sales touches it. Each flight is credited
    once to each distinct endpoint through an explode and an equi-join rather than an
    ``origin = k OR destination = k`` lookup.
    """
    money = (credit_endpoints(flight_sales(flights, legs))
             .groupBy("airport_code")
             .agg(F.sum("flight_revenue").cast("bigint").alias("total_revenue"),
                  F.sum("passenger_count").cast("bigint").alias("total_passengers")))
    return (airports.select("airport_code").join(money, "airport_code", "left")
            .select("airport_code", "total_revenue", "total_passengers",
                    int_div("total_revenue", "total_passengers").alias("avg_ticket_price")))


def aircraft_seat_counts(seats: DataFrame) -> DataFrame:
    """``aircraft_code, seat_count``: seats on the seat map of each aircraft."""
    return seats.groupBy("aircraft_code").agg(F.count("seat_no").alias("seat_count"))


def numbered_boarding_passes(passes: DataFrame) -> DataFrame:
    """Every boarding pass with ``row_num``, its position among the passes of its ticket.

    Passes of one ticket are numbered by flight, boarding number and seat. A ticket
    number shared by a large share of the rows is numbered by many tasks.
    """
    return balanced_row_number(passes.select(*PASS_COLUMNS), ["ticket_no"],
                               ["flight_id", "boarding_no", "seat_no"])


def glance(df: DataFrame, n: int = 20) -> DataFrame:
    """Any ``n`` rows of ``df``, for a first look; which rows is not specified."""
    return df.limit(n)
