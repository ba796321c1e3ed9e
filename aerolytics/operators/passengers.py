"""Reports on single passengers: seats they cannot use, and how valuable they are."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolytics.functions.expressions import wall_clock
from aerolytics.operators.facts import legs_by_ticket
from aerolytics.operators.planning import timed_flights
from aerolytics.operators.windows import total_before
from aerolytics.session import work_root


def double_booked_passengers(tickets: DataFrame, legs: DataFrame, flights: DataFrame) -> DataFrame:
    """Legs whose flight overlaps in time with another leg of the same passenger.

    A leg clashes with those that start before it ends, less those that end before it starts.
    Both numbers are running counts over the passenger's starts and ends in the order of time,
    so a passenger with many legs costs a sort, not all pairs.
    """
    held = (legs_by_ticket(legs).join(tickets.where("passenger_id is not null").select("ticket_no", "passenger_id"), "ticket_no")
            .join(timed_flights(flights, "flight_id"), "flight_id"))
    event = lambda time, starts: F.struct(F.col(time).alias("time"), F.lit(starts).alias("starts"))
    events = held.select("passenger_id", "ticket_no", "flight_id", "fare_conditions", "amount",
                         F.explode(F.array(event("starts", 1), event("ends", 0))).alias("e")).select("*", "e.*")
    # At equal times ends come first: a flight that leaves as another arrives can be caught.
    until = Window.partitionBy("passenger_id").orderBy("time", "starts").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = events.withColumn("n", F.when(F.col("starts") == 0, F.sum("starts").over(until))
                                .otherwise(-F.sum(1 - F.col("starts")).over(until)))
    return (counted.groupBy("passenger_id", "ticket_no", "flight_id", "fare_conditions", "amount")
            .agg((F.sum("n") - 1).alias("clashes")).where("clashes > 0")
            .select("passenger_id", "ticket_no", "flight_id", "amount", "clashes"))


def passenger_segments(bookings: DataFrame, tickets: DataFrame, legs: DataFrame) -> DataFrame:
    """Every passenger's last booking, bookings and spend, each with a score from 1 to 5.

    A score tells in which fifth of the passengers a value lies, counted from below; equal
    values score alike. It needs only the four values at which the scores change, which are
    found in the counts of the different values.
    """
    spent = legs_by_ticket(legs).groupBy("ticket_no").agg(F.sum("amount").alias("amount"))
    booked = bookings.select("book_ref", wall_clock("book_date").alias("booked")).where("booked is not null")
    people = (tickets.where("passenger_id is not null").select("ticket_no", "book_ref", "passenger_id")
              .join(spent, "ticket_no", "left").join(booked, "book_ref")
              .groupBy("passenger_id").agg(F.max("booked").alias("last_booking"), F.count_distinct("book_ref").alias("bookings"),
                                           F.coalesce(F.sum("amount"), F.lit(0)).cast("bigint").alias("spend")))
    work_root(people.sparkSession)
    people = people.checkpoint(eager=True)
    total = people.count()

    def score(value: str) -> Column:
        counts = total_before(people.groupBy(value).agg(F.count("*").alias("n")), value, "n", "below")
        reached = [F.min(F.when(5 * F.col("below") >= k * total, F.col(value))).cast("string") for k in range(1, 5)]
        kind = people.schema[value].dataType
        steps = [(F.col(value) >= F.lit(limit).cast(kind)).cast("int") for limit in counts.agg(*reached).first() if limit is not None]
        return sum(steps, F.lit(1)).cast("int")

    values = {"recency": "last_booking", "frequency": "bookings", "monetary": "spend"}
    return people.select("passenger_id", *values.values(), *[score(v).alias(f"{name}_score") for name, v in values.items()])
