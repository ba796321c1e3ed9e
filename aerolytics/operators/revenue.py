"""Revenue, booking and fare reports.

Every report that needs leg money first reduces the legs table (deduplicated) to one
row per flight, or per flight and class, and only then joins flights and the small
dimensions. The big leg table is therefore shuffled once on a spread-out key, and the
joins that follow are flight-sized and skew-free.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolytics.functions.expressions import english_name, int_div, ratio_round, wall_clock
from aerolytics.operators.combine import one_row
from aerolytics.operators.facts import (
    credit_endpoints,
    distinct_legs,
    flight_class_totals,
    flight_leg_totals,
    flights_with_totals,
    legs_by_ticket,
)



def total_revenue(legs: DataFrame) -> DataFrame:
    """One row: ``total_revenue`` = sum of leg fares, repeated rows once; NULL if empty."""
    return distinct_legs(legs).agg(F.sum("amount").cast("bigint").alias("total_revenue"))


def aircraft_revenue(aircrafts: DataFrame, flights: DataFrame, legs: DataFrame) -> DataFrame:
    """Revenue of each aircraft type over its flights that sold at least one leg.

    ``total_flights`` counts flights with a leg, so ``revenue_per_flight`` (truncated) is
    revenue per *sold* flight. Flights of every status count, cancelled ones included.
    """
    per_flight = flight_leg_totals(legs).join(flights.select("flight_id", "aircraft_code"), "flight_id")
    return (per_flight
            .join(aircrafts.select("aircraft_code", english_name("model").alias("english_flight_model")),
                  "aircraft_code")
            .groupBy("aircraft_code", "english_flight_model")
            .agg(F.count("*").alias("total_flights"),
                 F.sum("revenue").cast("bigint").alias("total_revenue"))
            .withColumn("revenue_per_flight", int_div("total_revenue", "total_flights"))
            .orderBy(F.desc("total_revenue"), "aircraft_code"))


def airport_summary(airports: DataFrame, flights: DataFrame, legs: DataFrame) -> DataFrame:
    """Per airport: flights out and in, and money and passengers of touching flights.

    Movements count flights by role (a round trip to itself counts out and in). Money is
    credited once to each distinct endpoint of a flight with legs.
    """
    moves = (flights.select(F.col("departure_airport").alias("airport_code"), F.lit(1).alias("o"), F.lit(0).alias("i"))
             .unionByName(flights.select(F.col("arrival_airport").alias("airport_code"), F.lit(0).alias("o"), F.lit(1).alias("i")))
             .groupBy("airport_code")
             .agg(F.sum("o").cast("bigint").alias("outbound_flights"),
                  F.sum("i").cast("bigint").alias("inbound_flights")))
    sold = flight_leg_totals(legs).join(
        flights.select("flight_id", "departure_airport", "arrival_airport"), "flight_id")
    money = (credit_endpoints(sold)
             .groupBy("airport_code")
             .agg(F.sum("revenue").cast("bigint").alias("total_revenue"),
                  F.sum("legs").cast("bigint").alias("total_passengers")))
    out = (airports.select("airport_code",
                           english_name("airport_name").alias("english_airport_name"),
                           english_name("city").alias("english_city_name"),
                           "timezone")
           .join(moves, "airport_code", "left")
           .join(money, "airport_code", "left")
           .withColumn("outbound_flights", F.coalesce("outbound_flights", F.lit(0)).cast("bigint"))
           .withColumn("inbound_flights", F.coalesce("inbound_flights", F.lit(0)).cast("bigint")))
    total = F.col("outbound_flights") + F.col("inbound_flights")
    return (out.select(
                "airport_code", "english_airport_name", "english_city_name", "timezone",
                "outbound_flights", "inbound_flights",
                F.when(total > 0, total).cast("bigint").alias("total_flights"),
                "total_revenue", "total_passengers",
                int_div("total_revenue", "total_passengers").alias("avg_ticket_price"))
            .orderBy(F.desc_nulls_last("total_revenue"), "airport_code"))


def _ticket_class_totals(legs: DataFrame) -> DataFrame:
    """``ticket_no, booking_class, legs, revenue``: legs pre-reduced per ticket and class."""
    return (legs_by_ticket(legs)
            .groupBy("ticket_no", F.col("fare_conditions").alias("booking_class"))
            .agg(F.count("*").alias("legs"), F.sum("amount").alias("revenue")))


def monthly_class_overview(bookings: DataFrame, tickets: DataFrame, legs: DataFrame) -> DataFrame:
    """Monthly overview by class with booking totals repeated once per leg.

    Mirrors the original analysis: ``tickets_count`` counts joined legs and
    ``total_sales`` adds the booking's stated total once per leg. The legs are
    pre-reduced per ticket and class, so the repeat is a multiplication, not a fan-out.
    """
    per_ticket = _ticket_class_totals(legs).join(tickets.select("ticket_no", "book_ref"), "ticket_no")
    joined = per_ticket.join(
        bookings.select("book_ref", "total_amount",
                        F.date_format(wall_clock("book_date"), "MM").alias("month")),
        "book_ref")
    per_booking = (joined.groupBy("month", "booking_class", "book_ref", "total_amount")
                   .agg(F.sum("legs").alias("legs")))
    month_name = (F.when(F.col("month") == "06", "June")
                  .when(F.col("month") == "07", "July")
                  .when(F.col("month") == "08", "August"))
    return (per_booking.groupBy("month", "booking_class")
            .agg(F.count("*").alias("bookings_count"),
                 F.sum("legs").cast("bigint").alias("tickets_count"),
                 F.sum(F.col("total_amount") * F.col("legs")).cast("bigint").alias("total_sales"))
            .select("month", month_name.alias("month_name"), "booking_class", "bookings_count",
                    "tickets_count", "total_sales",
                    ratio_round("total_sales", "tickets_count").alias("average_booking_amount"),
                    int_div("total_sales", "tickets_count").alias("average_ticket_price"))
            .orderBy("month", "booking_class"))


def monthly_class_sales(bookings: DataFrame, tickets: DataFrame, legs: DataFrame) -> DataFrame:
    """Monthly bookings, tickets, legs and sales by class, each leg's fare once."""
    per_ticket = _ticket_class_totals(legs).join(tickets.select("ticket_no", "book_ref"), "ticket_no")
    ts = wall_clock("book_date")
    joined = per_ticket.join(
        bookings.select("book_ref", F.year(ts).alias("year"), F.month(ts).alias("month")), "book_ref")
    per_booking = (joined.groupBy("year", "month", "booking_class", "book_ref")
                   .agg(F.count("*").alias("tickets"), F.sum("legs").alias("legs"),
                        F.sum("revenue").alias("revenue")))
    return (per_booking.groupBy("year", "month", "booking_class")
            .agg(F.count("*").alias("bookings_count"),
                 F.sum("tickets").cast("bigint").alias("tickets_count"),
                 F.sum("legs").cast("bigint").alias("legs_count"),
                 F.sum("revenue").cast("bigint").alias("total_sales"))
            .withColumn("average_leg_price", ratio_round("total_sales", "legs_count"))
            .orderBy("year", "month", "booking_class"))


def _model_class(aircrafts: DataFrame, flights: DataFrame, legs: DataFrame) -> DataFrame:
    return (flight_class_totals(legs)
            .join(flights.select("flight_id", "aircraft_code"), "flight_id")
            .join(aircrafts.select("aircraft_code", "range",
                                   english_name("model").alias("english_flight_model")),
                  "aircraft_code"))


def model_class_popularity(aircrafts: DataFrame, flights: DataFrame, legs: DataFrame) -> DataFrame:
    """Legs sold per aircraft type and class, with the lowest single fare as ``revenue``."""
    return (_model_class(aircrafts, flights, legs)
            .groupBy("aircraft_code", "english_flight_model", "booking_class")
            .agg(F.sum("legs").cast("bigint").alias("number_of_flights"),
                 F.min("min_amount").cast("bigint").alias("revenue"))
            .orderBy(F.desc("number_of_flights"), "aircraft_code", "booking_class"))


def model_class_revenue(aircrafts: DataFrame, flights: DataFrame, legs: DataFrame) -> DataFrame:
    """Distinct flights, legs and summed revenue per aircraft type and class."""
    return (_model_class(aircrafts, flights, legs)
            .groupBy("aircraft_code", "english_flight_model", "booking_class")
            .agg(F.count("*").alias("flights"),
                 F.sum("legs").cast("bigint").alias("legs"),
                 F.sum("revenue").cast("bigint").alias("revenue"))
            .orderBy(F.desc("revenue"), "aircraft_code", "booking_class"))


def class_revenue_by_range(aircrafts: DataFrame, flights: DataFrame, legs: DataFrame,
                           long_haul: int = 6000) -> DataFrame:
    """Legs and revenue per class, split by aircraft range at ``long_haul`` km."""
    haul = F.when(F.col("range") >= long_haul, "long").otherwise("short")
    return (_model_class(aircrafts, flights, legs)
            .groupBy(haul.alias("haul"), "booking_class")
            .agg(F.sum("legs").cast("bigint").alias("legs"),
                 F.sum("revenue").cast("bigint").alias("revenue"))
            .orderBy("haul", "booking_class"))


def class_popularity(legs: DataFrame) -> DataFrame:
    """Legs and revenue per class with their shares of the totals."""
    per_class = (distinct_legs(legs)
                 .groupBy(F.col("fare_conditions").alias("booking_class"))
                 .agg(F.count("*").alias("legs"), F.sum("amount").cast("bigint").alias("revenue")))
    # The totals window runs over the per-class rows only: one row per class.
    everything = Window.partitionBy()
    return (per_class
            .withColumn("all_legs", F.sum("legs").over(everything))
            .withColumn("all_revenue", F.sum("revenue").over(everything))
            .select("booking_class", "legs", "revenue",
                    ratio_round("legs", "all_legs", factor=100).alias("leg_share_pct"),
                    ratio_round("revenue", "all_revenue", factor=100).alias("revenue_share_pct"))
            .orderBy(F.desc("legs"), "booking_class"))


def revenue_reconciliation(legs: DataFrame, bookings: DataFrame) -> DataFrame:
    """Leg revenue against booking revenue: difference and whether they balance."""
    merged = one_row(
        total_revenue(legs).withColumnRenamed("total_revenue", "leg_revenue"),
        bookings.agg(F.sum("total_amount").cast("bigint").alias("booking_revenue")),
    )
    diff = F.col("booking_revenue") - F.col("leg_revenue")
    return merged.select("leg_revenue", "booking_revenue", diff.alias("difference"),
                         (diff == 0).alias("is_balanced"))


def headline_kpis(flights: DataFrame, bookings: DataFrame, legs: DataFrame) -> DataFrame:
    """Total revenue, flights and bookings, and the two per-flight ratios."""
    merged = one_row(
        total_revenue(legs),
        flights.agg(F.count("*").alias("total_flights")),
        bookings.agg(F.count("*").alias("total_bookings")),
    )
    return merged.select(
        "total_revenue", "total_flights", "total_bookings",
        ratio_round("total_bookings", "total_flights").alias("bookings_per_flight"),
        int_div("total_revenue", "total_flights").alias("revenue_per_flight"))


def booking_amount_mismatch(bookings: DataFrame, tickets: DataFrame, legs: DataFrame) -> DataFrame:
    """Bookings whose stated total differs from the sum of their legs' fares."""
    per_ticket = distinct_legs(legs).groupBy("ticket_no").agg(F.sum("amount").alias("amount"))
    per_booking = (per_ticket.join(tickets.select("ticket_no", "book_ref"), "ticket_no")
                   .groupBy("book_ref").agg(F.sum("amount").alias("leg_amount")))
    out = (bookings.select("book_ref", "total_amount")
           .join(per_booking, "book_ref", "left")
           .withColumn("leg_amount", F.coalesce("leg_amount", F.lit(0)).cast("bigint")))
    return (out.where(F.col("total_amount") != F.col("leg_amount"))
            .select("book_ref", "total_amount", "leg_amount",
                    (F.col("total_amount") - F.col("leg_amount")).alias("difference"))
            .orderBy("book_ref"))


def route_revenue(flights: DataFrame, legs: DataFrame) -> DataFrame:
    """Flights, legs, revenue and average fare per origin-destination pair as stored."""
    per_flight = flights_with_totals(flights, legs, "departure_airport", "arrival_airport")
    return (per_flight.groupBy("departure_airport", "arrival_airport")
            .agg(F.count("*").alias("flights"),
                 F.sum("legs").cast("bigint").alias("legs"),
                 F.sum("revenue").cast("bigint").alias("revenue"))
            .withColumn("avg_leg_price", ratio_round("revenue", "legs"))
            .orderBy(F.desc("revenue"), "departure_airport", "arrival_airport"))


def route_fare_bands(flights: DataFrame, legs: DataFrame) -> DataFrame:
    """Lowest, average and highest leg fare per route and class."""
    per = flight_class_totals(legs).join(
        flights.select("flight_id", "departure_airport", "arrival_airport"), "flight_id")
    return (per.groupBy("departure_airport", "arrival_airport", "booking_class")
            .agg(F.sum("legs").cast("bigint").alias("legs"),
                 F.min("min_amount").cast("bigint").alias("min_amount"),
                 F.sum("revenue").alias("_revenue"),
                 F.max("max_amount").cast("bigint").alias("max_amount"))
            .select("departure_airport", "arrival_airport", "booking_class", "legs", "min_amount",
                    ratio_round("_revenue", "legs").alias("avg_amount"), "max_amount")
            .orderBy("departure_airport", "arrival_airport", "booking_class"))


def airport_monthly_revenue(flights: DataFrame, legs: DataFrame) -> DataFrame:
    """Flights, legs and revenue per endpoint airport and month of scheduled departure."""
    ts = wall_clock("scheduled_departure")
    per_flight = flights_with_totals(flights, legs, "departure_airport", "arrival_airport",
                                     "scheduled_departure")
    per_flight = per_flight.select("departure_airport", "arrival_airport", "legs", "revenue",
                                   F.year(ts).alias("year"), F.month(ts).alias("month"))
    return (credit_endpoints(per_flight)
            .groupBy("airport_code", "year", "month")
            .agg(F.count("*").alias("flights"),
                 F.sum("legs").cast("bigint").alias("legs"),
                 F.sum("revenue").cast("bigint").alias("revenue"))
            .orderBy("airport_code", "year", "month"))


def airport_service_revenue(flights: DataFrame, legs: DataFrame) -> DataFrame:
    """Flights, legs and revenue per endpoint airport and service number."""
    per_flight = flights_with_totals(flights, legs, "flight_no", "departure_airport", "arrival_airport")
    return (credit_endpoints(per_flight)
            .groupBy("airport_code", "flight_no")
            .agg(F.count("*").alias("flights"),
                 F.sum("legs").cast("bigint").alias("legs"),
                 F.sum("revenue").cast("bigint").alias("revenue"))
            .orderBy("airport_code", "flight_no"))


def fare_outliers(flights: DataFrame, legs: DataFrame) -> DataFrame:
    """Sold legs whose fare lies far outside the usual range of their route and class.

    The usual range reaches 1.5 times the distance between the quartiles beyond them. The
    quartiles are exact: fares are whole amounts, so each group is first reduced to one row
    per fare with its count, and the running count tells at which fare a quartile lies. No
    task sorts the single legs of a group.
    """
    group = ["departure_airport", "arrival_airport", "booking_class"]
    sold = (distinct_legs(legs).withColumnRenamed("fare_conditions", "booking_class")
            .join(flights.select("flight_id", "departure_airport", "arrival_airport"), "flight_id"))
    counts = sold.groupBy(*group, "amount").agg(F.count("*").alias("n"))
    every = Window.partitionBy(*group)
    running = every.orderBy("amount").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = counts.withColumns({"upto": F.sum("n").over(running), "all": F.sum("n").over(every)})
    quartile = lambda k: F.min(F.when(4 * F.col("upto") >= k * F.col("all"), F.col("amount")))
    spread = 1.5 * (F.col("q3") - F.col("q1"))
    usual = (placed.groupBy(*group).agg(quartile(1).alias("q1"), quartile(3).alias("q3"))
             .select(*[F.col(c).alias(f"_{c}") for c in group], (F.col("q1") - spread).alias("usual_low"),
                     (F.col("q3") + spread).alias("usual_high")))
    same = F.lit(True)
    for c in group:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    return (sold.join(usual, same).where((F.col("amount") < F.col("usual_low")) | (F.col("amount") > F.col("usual_high")))
            .select("ticket_no", "flight_id", *group, "amount", "usual_low", "usual_high"))
