"""Tables for dashboards: single sold legs, and totals for every choice of filters."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolytics.functions.expressions import delay_minutes, english_name, wall_clock
from aerolytics.operators.facts import flight_class_totals, legs_by_ticket

#: Tasks that share the legs of one flight.
SPREAD = 16


def dashboard_leg_table(legs: DataFrame, tickets: DataFrame, bookings: DataFrame, flights: DataFrame, airports: DataFrame,
                        aircrafts: DataFrame, passes: DataFrame, spread: int = SPREAD) -> DataFrame:
    """Every sold leg once, with its booking, flight, cities and whether it was boarded.

    All joins are outer ones, so no leg drops out and the fares still add up to the total
    revenue. One flight can hold a large part of all legs. Each flight therefore stands in the
    flight table ``spread`` times, and its legs are dealt over these copies by ticket. Boarding
    passes are dealt along with the legs, so legs need not move again to find theirs.
    """
    times = {c: wall_clock(c) for c in ("scheduled_departure", "actual_departure")}
    city = lambda role: airports.select(F.col("airport_code").alias(f"{role[0]}_airport"), english_name("city").alias(f"{role[1]}_city"))
    known = (flights.select("flight_id", "flight_no", "status", "departure_airport", "arrival_airport", "aircraft_code", *times)
             .withColumns(times).withColumn("departure_delay_minutes", delay_minutes(*times))
             .join(city(("departure", "origin")), "departure_airport", "left")
             .join(city(("arrival", "destination")), "arrival_airport", "left")
             .join(aircrafts.select("aircraft_code", english_name("model").alias("english_flight_model")), "aircraft_code", "left")
             .withColumn("_copy", F.explode(F.sequence(F.lit(0), F.lit(spread - 1)))))
    bought = tickets.join(bookings.select("book_ref", wall_clock("book_date").alias("book_date")), "book_ref", "left")
    sold = legs_by_ticket(legs).join(bought, "ticket_no", "left").withColumn("_pass", F.lit(False))
    boarded = passes.where("ticket_no is not null and flight_id is not null").select("ticket_no", "flight_id", F.lit(True).alias("_pass"))
    return (sold.unionByName(boarded, allowMissingColumns=True)
            .withColumn("_copy", F.pmod(F.hash("ticket_no"), F.lit(spread))).repartition("flight_id", "_copy")
            .withColumn("boarded", F.max("_pass").over(Window.partitionBy("flight_id", "_copy", "ticket_no"))).where("not _pass")
            .join(known, ["flight_id", "_copy"], "left")
            .select("ticket_no", "flight_id", "book_ref", "passenger_id", "book_date", "flight_no", "status", "scheduled_departure",
                    "departure_airport", "arrival_airport", "origin_city", "destination_city", "english_flight_model",
                    F.col("fare_conditions").alias("booking_class"), "amount", "departure_delay_minutes", "boarded"))


def dashboard_cube(flights: DataFrame, legs: DataFrame) -> DataFrame:
    """Flights, legs and revenue for every combination of month, airport, aircraft and class.

    ``summed_over`` names the filters that a total leaves open. Legs are reduced to one row
    per flight and class, then to one per combination of all filters; only these are added up
    for the subtotals. A flight has one month, airport and aircraft but can have several
    classes, so totals over all classes count it from rows of their own.
    """
    of_flight = ["month", "departure_airport", "aircraft_code"]
    per_class = flight_class_totals(legs).select("flight_id", "booking_class", "legs", "revenue", F.lit(False).alias("all_classes"))
    cases = per_class.unionByName(per_class.groupBy("flight_id").agg(F.sum("legs").alias("legs"), F.sum("revenue").alias("revenue"))
                                  .withColumn("all_classes", F.lit(True)), allowMissingColumns=True)
    month = F.trunc(wall_clock("scheduled_departure").cast("date"), "month").alias("month")
    cells = (cases.join(flights.select("flight_id", month, *of_flight[1:]), "flight_id")
             .groupBy(*of_flight, "booking_class", "all_classes")
             .agg(F.count("*").alias("flights"), F.sum("legs").alias("legs"), F.sum("revenue").alias("revenue")))
    fixed = ["booking_class", "all_classes"]
    subsets = [[F.col(c) for c in (*chosen, *fixed)] for n in range(4) for chosen in combinations(of_flight, n)]
    left_open = [F.when(F.grouping(c) == 1, c) for c in of_flight]
    return (cells.groupingSets(subsets, *of_flight, *fixed)
            .agg(F.concat_ws(",", *left_open).alias("open"), *[F.sum(c).alias(c) for c in ("flights", "legs", "revenue")])
            .select(F.concat_ws(",", F.nullif("open", F.lit("")), F.when(F.col("all_classes"), "booking_class")).alias("summed_over"),
                    *of_flight, "booking_class", "flights", "legs", "revenue"))
