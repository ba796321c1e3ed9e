"""Booking behaviour: sizes, weekdays, lead times, itineraries and frequent passengers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolytics.functions.expressions import int_div, ratio_round, seconds_between, wall_clock, weekday_name
from aerolytics.operators.facts import distinct_legs, legs_by_ticket
from aerolytics.operators.windows import balanced_lag, total_before

#: The longest wait in seconds between two flights of one journey.
LAYOVER = 86400


def tickets_by_weekday(bookings: DataFrame, tickets: DataFrame) -> DataFrame:
    """Tickets per weekday of the booking date (orphan tickets drop out)."""
    return (tickets.select("book_ref")
            .join(bookings.select("book_ref", "book_date"), "book_ref")
            .groupBy(weekday_name(wall_clock("book_date")).alias("day_name"))
            .agg(F.count("*").alias("ticket_count"))
            .orderBy(F.desc("ticket_count"), F.asc_nulls_last("day_name")))


def booking_size_distribution(tickets: DataFrame) -> DataFrame:
    """Number of bookings by number of tickets they hold."""
    return (tickets.groupBy("book_ref").agg(F.count("*").alias("ticket_count"))
            .groupBy("ticket_count").agg(F.count("*").alias("number_of_bookings"))
            .orderBy("ticket_count"))


def booking_lead_time(bookings: DataFrame, tickets: DataFrame, legs: DataFrame,
                      flights: DataFrame) -> DataFrame:
    """Bookings by whole days between booking and their first scheduled departure.

    The earliest departure is reduced per ticket, then per booking, so the join to
    bookings is booking-sized. A minimum is unchanged by repeated legs, so the legs need
    no deduplication shuffle first.
    """
    dep = flights.select("flight_id", wall_clock("scheduled_departure").alias("dep")).where(
        F.col("dep").isNotNull())
    per_ticket = (legs.select("ticket_no", "flight_id")
                  .join(dep, "flight_id")
                  .groupBy("ticket_no").agg(F.min("dep").alias("dep")))
    per_booking = (per_ticket.join(tickets.select("ticket_no", "book_ref"), "ticket_no")
                   .groupBy("book_ref").agg(F.min("dep").alias("first_departure")))
    lead = int_div(seconds_between("booked", "first_departure"), F.lit(86400))
    return (bookings.select("book_ref", wall_clock("book_date").alias("booked"))
            .where(F.col("booked").isNotNull())
            .join(per_booking, "book_ref")
            .groupBy(lead.alias("lead_days"))
            .agg(F.count("*").alias("bookings"))
            .orderBy("lead_days"))


def ticket_itineraries(tickets: DataFrame, legs: DataFrame, flights: DataFrame) -> DataFrame:
    """Each ticket's legs in time order, with first departure and fare total.

    Repeated identical legs are dropped inside the per-ticket aggregate: each ticket
    collects the set of its distinct legs (partially, per task, before the shuffle), so
    the leg table is shuffled once, on ticket_no, rather than once more for a separate
    deduplication. The set is what the route needs anyway.
    """
    f = flights.select("flight_id", wall_clock("scheduled_departure").alias("dep"),
                       F.concat_ws("-", "departure_airport", "arrival_airport").alias("hop"))
    per_leg = legs.select("ticket_no", "flight_id", "fare_conditions", "amount").join(f, "flight_id")
    per_ticket = (per_leg.groupBy("ticket_no")
                  .agg(F.min("dep").alias("first_departure"),
                       # Sort key: departure with NULL last, then flight_id; the fare
                       # columns keep legs that differ only in fare apart.
                       F.sort_array(F.collect_set(F.struct(
                           F.col("dep").isNull().alias("k0"), F.col("dep").alias("k1"),
                           F.col("flight_id").alias("k2"), F.col("hop").alias("hop"),
                           F.col("fare_conditions").alias("k3"), F.col("amount").alias("amount"))))
                       .alias("_legs")))
    return (per_ticket.join(tickets.select("ticket_no", "book_ref"), "ticket_no", "left")
            .select("ticket_no", "book_ref",
                    F.size("_legs").cast("bigint").alias("legs"),
                    "first_departure",
                    F.aggregate("_legs", F.lit(0).cast("bigint"),
                                lambda acc, x: acc + x["amount"]).alias("total_amount"),
                    F.col("_legs.hop").alias("route")))


def frequent_passengers(tickets: DataFrame, legs: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` passengers flying the most legs, with tickets and spend."""
    per_ticket = (distinct_legs(legs).groupBy("ticket_no")
                  .agg(F.count("*").alias("legs"), F.sum("amount").alias("spend")))
    per_passenger = (tickets.where(F.col("passenger_id").isNotNull())
                     .select("ticket_no", "passenger_id")
                     .join(per_ticket, "ticket_no", "left")
                     .groupBy("passenger_id")
                     # A ticket number names one ticket, and the join keeps one row per
                     # ticket, so counting rows counts distinct tickets without the extra
                     # aggregation level a distinct count plans.
                     .agg(F.count("*").alias("tickets"),
                          F.coalesce(F.sum("legs"), F.lit(0)).cast("bigint").alias("legs"),
                          F.coalesce(F.sum("spend"), F.lit(0)).cast("bigint").alias("spend")))
    return (per_passenger.orderBy(F.desc("legs"), F.desc("spend"), "passenger_id").limit(k))


def connection_times(tickets: DataFrame, legs: DataFrame, flights: DataFrame) -> DataFrame:
    """Ground time between consecutive legs of a ticket, per connecting airport.

    Within each ticket (a handful of legs) legs are ordered by scheduled departure; a
    connection is a leg and the one before it. ``ground_minutes`` runs from the earlier
    leg's scheduled arrival to the next departure. A connection is broken when the next
    leg does not leave from where the earlier one arrived, and tight when the ground
    time is under 60 minutes.
    """
    f = flights.select("flight_id", "departure_airport", "arrival_airport",
                       wall_clock("scheduled_departure").alias("dep"),
                       wall_clock("scheduled_arrival").alias("arr"))
    per_leg = (legs.select("ticket_no", "flight_id").distinct()
               .join(f, "flight_id")
               .where(F.col("dep").isNotNull()))
    # Consecutive legs of a ticket; a ticket number holding a large share of the legs
    # is still split over many tasks.
    pairs = (balanced_lag(per_leg, ["ticket_no"], ["dep", "flight_id"], ["arrival_airport", "arr"])
             .where(F.col("prev_arrival_airport").isNotNull()))
    ground = int_div(seconds_between("prev_arr", "dep"), F.lit(60))
    return (pairs.select(F.col("prev_arrival_airport").alias("airport_code"),
                         ground.alias("ground"),
                         (F.col("prev_arrival_airport") != F.col("departure_airport")).alias("broken"))
            .groupBy("airport_code")
            .agg(F.count("*").alias("connections"),
                 F.count_if("broken").alias("broken_connections"),
                 F.count_if(~F.col("broken") & (F.col("ground") < 60)).alias("tight_connections"),
                 F.avg(F.when(~F.col("broken"), F.col("ground"))).alias("avg_ground_minutes"),
                 F.min(F.when(~F.col("broken"), F.col("ground"))).alias("min_ground_minutes"))
            .orderBy(F.desc("connections"), "airport_code"))


def passenger_repeat_routes(tickets: DataFrame, legs: DataFrame, flights: DataFrame) -> DataFrame:
    """Passengers who flew the same route on more than one leg, with legs and spend.

    Routes are origin-destination pairs as stored; tickets without a passenger_id are
    ignored. Legs are deduplicated and joined to flights for the route, then to
    tickets for the passenger.
    """
    per_leg = (distinct_legs(legs).select("ticket_no", "flight_id", "amount")
               .join(flights.select("flight_id", "departure_airport", "arrival_airport"), "flight_id")
               .join(tickets.where(F.col("passenger_id").isNotNull()).select("ticket_no", "passenger_id"),
                     "ticket_no"))
    return (per_leg.groupBy("passenger_id", "departure_airport", "arrival_airport")
            .agg(F.count("*").alias("legs"), F.sum("amount").cast("bigint").alias("spend"))
            .where(F.col("legs") > 1))


def _lead_days(departure: str) -> Column:
    return int_div(seconds_between("booked", departure), F.lit(86400)).alias("lead_days")


def booking_class_mix_by_lead_time(bookings: DataFrame, tickets: DataFrame, legs: DataFrame, flights: DataFrame) -> DataFrame:
    """Legs per class, and their share, by whole days between booking and first departure.

    Legs are counted per ticket and class, then per booking and class, before bookings are
    joined. A booking then has one row per class, over which its first departure is taken.
    """
    leaves = flights.select("flight_id", wall_clock("scheduled_departure").alias("leaves"))
    totals = [F.sum("legs").alias("legs"), F.min("leaves").alias("leaves")]
    per_class = (legs_by_ticket(legs).join(leaves, "flight_id").withColumn("legs", F.lit(1))
                 .groupBy("ticket_no", F.col("fare_conditions").alias("booking_class")).agg(*totals)
                 .join(tickets.select("ticket_no", "book_ref"), "ticket_no").groupBy("book_ref", "booking_class").agg(*totals))
    mix = (per_class.withColumn("first", F.min("leaves").over(Window.partitionBy("book_ref")))
           .join(bookings.select("book_ref", wall_clock("book_date").alias("booked")), "book_ref")
           .groupBy(_lead_days("first"), "booking_class").agg(F.sum("legs").alias("legs")).where("lead_days is not null"))
    share = ratio_round("legs", F.sum("legs").over(Window.partitionBy("lead_days")), factor=100)
    return mix.withColumn("leg_share_pct", share)


def route_fare_curve(bookings: DataFrame, tickets: DataFrame, legs: DataFrame, flights: DataFrame) -> DataFrame:
    """Average fare per route and class by whole days between purchase and departure.

    Legs sold in the same second for the same flight and class are added up before flights
    are joined. Only flights are held in memory for that join, not the legs, as one flight may
    have a large share of them.
    """
    booked = tickets.select("ticket_no", "book_ref").join(
        bookings.select("book_ref", wall_clock("book_date").alias("booked")).where("booked is not null"), "book_ref")
    sold = (legs_by_ticket(legs).join(booked, "ticket_no")
            .groupBy("flight_id", F.col("fare_conditions").alias("booking_class"), "booked")
            .agg(F.count("*").alias("legs"), F.sum("amount").alias("amount")))
    route = ["departure_airport", "arrival_airport"]
    leaves = flights.select("flight_id", *route, wall_clock("scheduled_departure").alias("leaves")).hint("shuffle_hash")
    return (sold.join(leaves, "flight_id")
            .groupBy(*route, "booking_class", _lead_days("leaves")).agg(F.sum("legs").alias("legs"), F.sum("amount").alias("amount"))
            .where("lead_days is not null").withColumn("avg_amount", ratio_round("amount", "legs")).drop("amount"))


def market_demand(legs: DataFrame, flights: DataFrame, layover: int = LAYOVER) -> DataFrame:
    """Journeys and revenue by where passengers start and end, connecting flights joined.

    A leg continues the one before it if it leaves from where that arrives, at most
    ``layover`` seconds later, and does not turn back. Journeys are numbered by a running
    count of their first legs over all tickets in order, so a ticket number that many legs
    share is split over tasks like any other range of rows.
    """
    order = ["starts", "flight_id", "fare_conditions", "amount"]
    flown = flights.select("flight_id", "departure_airport", "arrival_airport", wall_clock("scheduled_departure").alias("starts"),
                           wall_clock("scheduled_arrival").alias("ends")).where("starts is not null and ends is not null")
    lined = balanced_lag(distinct_legs(legs).join(flown, "flight_id"), ["ticket_no"], order,
                         ["departure_airport", "arrival_airport", "ends"], part="part")
    onward = ((F.col("departure_airport") == F.col("prev_arrival_airport")) & (F.col("arrival_airport") != F.col("prev_departure_airport"))
              & seconds_between("prev_ends", "starts").between(0, layover))
    numbered = total_before(lined.withColumn("first", (~F.coalesce(onward, F.lit(False))).cast("int")),
                            ["ticket_no", *order], "first", "earlier", part="part")
    # A journey has one first leg and one ticket.
    journeys = numbered.groupBy(F.col("earlier") + F.col("first")).agg(
        F.max(F.when(F.col("first") == 1, F.col("departure_airport"))).alias("origin_airport"),
        F.max_by("arrival_airport", F.struct(*order)).alias("destination_airport"),
        F.count("*").alias("legs"), F.sum("amount").alias("amount"))
    return (journeys.groupBy("origin_airport", "destination_airport")
            .agg(F.count("*").alias("journeys"), F.count_if(F.col("legs") == 1).alias("direct_journeys"), F.sum("amount").alias("revenue")))
