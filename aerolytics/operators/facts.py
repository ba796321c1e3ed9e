"""Shared fact tables derived from the raw tables.

These are the reusable building blocks of the reports. The central one is
``flight_leg_totals``: sold legs reduced to one row per flight *before* any join, so the
large leg table is shuffled once on a well-spread key and every later join is
flight-sized. A flight that carries a large share of all legs (the data has one) is
absorbed by the partial aggregation and never lands in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolytics.functions.expressions import ANY_SENTINEL, delay_minutes, english_name, wall_clock

LEG_COLUMNS = ("ticket_no", "flight_id", "fare_conditions", "amount")
PASS_COLUMNS = ("ticket_no", "flight_id", "boarding_no", "seat_no")


def distinct_legs(legs: DataFrame) -> DataFrame:
    """Sold legs with identical repeated rows kept once.

    The distinct hashes all four columns, so even a flight holding a large share of the
    rows spreads over many tasks.
    """
    return legs.select(*LEG_COLUMNS).distinct()


def legs_by_ticket(legs: DataFrame) -> DataFrame:
    """Distinct sold legs, partitioned by ticket.

    A ticket has few legs, so this spreads as well as ``distinct_legs``, and a join or
    grouping by ticket that follows needs no second shuffle. Naming the number of partitions
    keeps Spark from merging them, as the steps that follow hold a partition several times.
    """
    parts = int(legs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return legs.select(*LEG_COLUMNS).repartition(parts, "ticket_no").distinct()


def distinct_passes(passes: DataFrame) -> DataFrame:
    """Boarding passes with identical repeated rows kept once."""
    return passes.select(*PASS_COLUMNS).distinct()


def flight_leg_totals(legs: DataFrame) -> DataFrame:
    """``flight_id, legs, revenue`` for every flight id that has a sold leg."""
    return (distinct_legs(legs)
            .groupBy("flight_id")
            .agg(F.count(F.lit(1)).alias("legs"), F.sum("amount").alias("revenue")))


def flight_class_totals(legs: DataFrame) -> DataFrame:
    """``flight_id, booking_class, legs, revenue, min_amount, max_amount`` per flight and class."""
    return (distinct_legs(legs)
            .groupBy("flight_id", F.col("fare_conditions").alias("booking_class"))
            .agg(F.count(F.lit(1)).alias("legs"),
                 F.sum("amount").alias("revenue"),
                 F.min("amount").alias("min_amount"),
                 F.max("amount").alias("max_amount")))


def flights_with_totals(flights: DataFrame, legs: DataFrame, *cols: str) -> DataFrame:
    """Every flights row with its ``legs`` and ``revenue`` (0 without legs).

    Legs of flight ids absent from ``flights`` are ignored. ``cols`` are the flight
    columns to keep besides ``flight_id``.
    """
    keep = ["flight_id", *[c for c in cols if c != "flight_id"]]
    return (flights.select(*keep)
            .join(flight_leg_totals(legs), "flight_id", "left")
            .withColumn("legs", F.coalesce("legs", F.lit(0)).cast("bigint"))
            .withColumn("revenue", F.coalesce("revenue", F.lit(0)).cast("bigint")))


def credit_endpoints(df: DataFrame, origin: str = "departure_airport",
                     destination: str = "arrival_airport") -> DataFrame:
    """One row per distinct endpoint of each flight, in column ``airport_code``.

    A flight that departs and arrives at the same code is credited once. This replaces a
    correlated ``origin = k OR destination = k`` lookup with one explode and an
    equi-join, which Spark can hash-partition instead of running a nested loop.
    """
    others = [c for c in df.columns if c not in (origin, destination)]
    return df.select(
        *others,
        F.explode(F.array_distinct(F.array(F.col(origin), F.col(destination)))).alias("airport_code"),
    )


def seat_capacity(seats: DataFrame) -> DataFrame:
    """``aircraft_code, total_seats``: seat rows per aircraft with a seat map.

    The result has one row per aircraft type, a small fixed-size dimension.
    """
    return seats.groupBy("aircraft_code").agg(F.count(F.lit(1)).alias("total_seats"))


def boarded_per_flight(passes: DataFrame) -> DataFrame:
    """``flight_id, boarded``: distinct boarding passes with a non-NULL ticket_no."""
    return (distinct_passes(passes)
            .where(F.col("ticket_no").isNotNull())
            .groupBy("flight_id")
            .agg(F.count(F.lit(1)).alias("boarded")))


def recorded(col: str) -> Column:
    """A time column holds something other than NULL or the ``\\N`` sentinel.

    A necessary condition for the time to parse, written so the Parquet scan can apply
    it (and skip row groups by their statistics) before any parsing happens.
    """
    return F.col(col).isNotNull() & (F.col(col) != ANY_SENTINEL)


def departed(flights: DataFrame) -> DataFrame:
    """Flights whose actual departure parses as a wall-clock time."""
    return flights.where(recorded("actual_departure") & wall_clock("actual_departure").isNotNull())


def departure_delays(flights: DataFrame, *cols: str) -> DataFrame:
    """Flights with ``delay_in_minutes`` (NULL unless both departure times parse)."""
    return flights.select(
        *cols,
        delay_minutes(wall_clock("scheduled_departure"), wall_clock("actual_departure"))
        .alias("delay_in_minutes"),
    )


def airport_names(airports: DataFrame) -> DataFrame:
    """``airport_code, english_airport_name, english_city_name`` for every airport."""
    return airports.select(
        "airport_code",
        english_name("airport_name").alias("english_airport_name"),
        english_name("city").alias("english_city_name"),
    )


def known_route(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Flights whose departure and arrival codes both exist in ``airports`` (exact match)."""
    codes = airports.select("airport_code").distinct()
    return (flights
            .join(codes.withColumnRenamed("airport_code", "departure_airport"),
                  "departure_airport", "left_semi")
            .join(codes.withColumnRenamed("airport_code", "arrival_airport"),
                  "arrival_airport", "left_semi"))

