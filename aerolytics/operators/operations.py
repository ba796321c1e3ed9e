"""Seat, occupancy, boarding and fleet-capacity reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolytics.functions.expressions import ratio_round
from aerolytics.operators.facts import (
    LEG_COLUMNS,
    boarded_per_flight,
    departed,
    distinct_passes,
    flight_class_totals,
    flight_leg_totals,
    seat_capacity,
)



def aircraft_seat_capacity(seats: DataFrame) -> DataFrame:
    """Seats per class and in total for each aircraft with a seat map."""
    fc = F.col("fare_conditions")
    return (seats.groupBy("aircraft_code")
            .agg(F.count_if(fc == "Business").alias("business_seats"),
                 F.count_if(fc == "Comfort").alias("comfort_seats"),
                 F.count_if(fc == "Economy").alias("economy_seats"),
                 F.count("*").alias("total_seats"))
            .orderBy("aircraft_code"))


def service_occupancy(flights: DataFrame, seats: DataFrame, passes: DataFrame) -> DataFrame:
    """Average occupancy of each service: boarded passengers over seats offered.

    A ratio of sums: every flight of the service adds its seats, flown or not; a service
    with no boarding pass at all has a NULL rate. Aircraft without a seat map drop out.
    """
    per_flight = (flights.select("flight_id", "flight_no", "aircraft_code")
                  .join(seat_capacity(seats), "aircraft_code")
                  .join(boarded_per_flight(passes), "flight_id", "left"))
    return (per_flight.groupBy("flight_no")
            .agg(F.sum("boarded").alias("boarded"), F.sum("total_seats").alias("seats"))
            .select("flight_no",
                    ratio_round("boarded", "seats", factor=100).alias("avg_occupancy_rate"))
            .orderBy(F.desc_nulls_last("avg_occupancy_rate"), "flight_no"))


def flight_occupancy(flights: DataFrame, seats: DataFrame, passes: DataFrame) -> DataFrame:
    """Occupied seats against the seat map for every flight."""
    per_flight = (flights.select("flight_id", "flight_no", "aircraft_code")
                  .join(seat_capacity(seats), "aircraft_code", "left")
                  .join(boarded_per_flight(passes), "flight_id", "left"))
    occupied = F.coalesce("boarded", F.lit(0)).cast("bigint")
    seats_ = F.coalesce("total_seats", F.lit(0)).cast("bigint")
    return (per_flight.select("flight_id", "flight_no", "aircraft_code",
                              occupied.alias("occupied_seats"), seats_.alias("total_seats"))
            .withColumn("occupancy_rate",
                        ratio_round("occupied_seats", "total_seats", factor=100))
            .orderBy("flight_id"))


def overbooked_flights(flights: DataFrame, seats: DataFrame, legs: DataFrame) -> DataFrame:
    """Flights that sold more legs than their aircraft has seats."""
    per_flight = (flights.select("flight_id", "flight_no", "aircraft_code")
                  .join(seat_capacity(seats), "aircraft_code")
                  .join(flight_leg_totals(legs), "flight_id"))
    return (per_flight.where(F.col("legs") > F.col("total_seats"))
            .select("flight_id", "flight_no", "aircraft_code",
                    F.col("legs").cast("bigint").alias("sold_legs"),
                    F.col("total_seats").cast("bigint").alias("total_seats"),
                    (F.col("legs") - F.col("total_seats")).cast("bigint").alias("excess"))
            .orderBy(F.desc("excess"), "flight_id"))


def no_show_by_service(flights: DataFrame, legs: DataFrame, passes: DataFrame) -> DataFrame:
    """Share of sold legs on departed flights that never boarded, per service.

    Legs are matched to boarding passes on ``(ticket_no, flight_id)`` - a join hashed on
    both columns, so a crowded flight does not concentrate in one task - and reduced to
    one row per flight before the flight table is joined.
    """
    boarded_keys = (passes.select("ticket_no", "flight_id").distinct()
                    .withColumn("_boarded", F.lit(1)))
    keys = ["ticket_no", "flight_id"]
    per_flight = (legs.select(*LEG_COLUMNS).repartition(*keys).distinct().select(*keys)
                  .join(boarded_keys, keys, "left")
                  .groupBy("flight_id")
                  .agg(F.count("*").alias("sold_legs"),
                       F.count("_boarded").alias("boarded_legs")))
    flown = departed(flights).select("flight_id", "flight_no")
    return (flown.join(per_flight, "flight_id")
            .groupBy("flight_no")
            .agg(F.sum("sold_legs").cast("bigint").alias("sold_legs"),
                 F.sum("boarded_legs").cast("bigint").alias("boarded_legs"))
            .withColumn("no_show_rate",
                        ratio_round(F.col("sold_legs") - F.col("boarded_legs"), "sold_legs", factor=100))
            .orderBy(F.desc("no_show_rate"), "flight_no"))


def seat_double_assignment(passes: DataFrame) -> DataFrame:
    """Seats held by two or more distinct boarding passes on one flight."""
    return (distinct_passes(passes)
            .select("flight_id", "seat_no", "boarding_no").distinct()
            .groupBy("flight_id", "seat_no")
            .agg(F.count("*").alias("passes"))
            .where(F.col("passes") > 1)
            .orderBy(F.desc("passes"), "flight_id", "seat_no"))


def class_mismatch_legs(legs: DataFrame, flights: DataFrame, seats: DataFrame) -> DataFrame:
    """Legs sold in a class their flight's aircraft has no seats for."""
    classes = seats.select("aircraft_code", F.col("fare_conditions").alias("booking_class")).distinct()
    mapped = seats.select("aircraft_code").distinct()
    per = (flight_class_totals(legs)
           .join(flights.select("flight_id", "aircraft_code"), "flight_id")
           .join(mapped, "aircraft_code", "left_semi")
           .join(classes, ["aircraft_code", "booking_class"], "left_anti"))
    return (per.groupBy("aircraft_code", "booking_class")
            .agg(F.sum("legs").cast("bigint").alias("legs"),
                 F.sum("revenue").cast("bigint").alias("revenue"))
            .orderBy("aircraft_code", "booking_class"))


def seat_map_coverage(flights: DataFrame, seats: DataFrame, passes: DataFrame) -> DataFrame:
    """Boarding passes whose seat is not on the flight's aircraft seat map.

    Passes are first counted per flight and seat, so the join to flights is at most one
    row per seat; only aircraft with a seat map are checked.
    """
    per_seat = (distinct_passes(passes)
                .groupBy("flight_id", "seat_no").agg(F.count("*").alias("passes")))
    mapped = seats.select("aircraft_code").distinct()
    off_map = (per_seat.join(flights.select("flight_id", "aircraft_code"), "flight_id")
               .join(mapped, "aircraft_code", "left_semi")
               .join(seats.select("aircraft_code", "seat_no").distinct(), ["aircraft_code", "seat_no"],
                     "left_anti"))
    return (off_map.groupBy("flight_id", "aircraft_code")
            .agg(F.sum("passes").cast("bigint").alias("passes_off_map"),
                 F.count("*").alias("seats_off_map"))
            .orderBy(F.desc("passes_off_map"), "flight_id"))


def route_load_factor(flights: DataFrame, seats: DataFrame, passes: DataFrame) -> DataFrame:
    """Boarded passengers against seats offered on departed flights, per route.

    Departed flights are those with a parsed actual departure whose aircraft has a seat
    map; boarded counts distinct boarding passes with a ticket number. The load factor
    is a ratio of sums, rounded half up to two decimals.
    """
    flown = (departed(flights)
             .select("flight_id", "departure_airport", "arrival_airport", "aircraft_code")
             .join(seat_capacity(seats), "aircraft_code")
             .join(boarded_per_flight(passes), "flight_id", "left"))
    return (flown.groupBy("departure_airport", "arrival_airport")
            .agg(F.count("*").alias("flights"),
                 F.sum("total_seats").cast("bigint").alias("seats_offered"),
                 F.coalesce(F.sum("boarded"), F.lit(0)).cast("bigint").alias("boarded"))
            .withColumn("load_factor_pct", ratio_round("boarded", "seats_offered", factor=100))
            .orderBy(F.desc("load_factor_pct"), "departure_airport", "arrival_airport"))


def route_class_capacity(flights: DataFrame, seats: DataFrame, legs: DataFrame) -> DataFrame:
    """Seats offered against legs sold per route and booking class.

    Operating flights are those not cancelled. Seats offered are the seats of the
    class on each such flight's aircraft seat map; legs sold are the distinct legs of
    the class on those flights. A class with sold legs but no seats on the route
    (a class the aircraft does not have) keeps its legs with zero seats and a NULL
    share. Legs are reduced per flight and class, and seat maps per aircraft and class,
    before either meets the flights, so both joins are flight-sized.
    """
    operating = (flights.where(F.col("status") != "Cancelled")
                 .select("flight_id", "departure_airport", "arrival_airport", "aircraft_code"))
    class_seats = (seats.groupBy("aircraft_code", F.col("fare_conditions").alias("booking_class"))
                   .agg(F.count("*").alias("seats")))
    route = ["departure_airport", "arrival_airport", "booking_class"]
    offered = (operating.join(class_seats, "aircraft_code")
               .groupBy(*route)
               .agg(F.count("*").alias("flights"), F.sum("seats").alias("seats_offered")))
    sold = (flight_class_totals(legs).join(operating, "flight_id")
            .groupBy(*route).agg(F.sum("legs").alias("legs_sold")))
    zero = F.lit(0).cast("bigint")
    return (offered.join(sold, route, "full_outer")
            .select(*route,
                    F.coalesce(F.col("flights").cast("bigint"), zero).alias("flights"),
                    F.coalesce(F.col("seats_offered").cast("bigint"), zero).alias("seats_offered"),
                    F.coalesce(F.col("legs_sold").cast("bigint"), zero).alias("legs_sold"))
            .withColumn("sold_pct", ratio_round("legs_sold", "seats_offered", factor=100))
            .orderBy(*route))
