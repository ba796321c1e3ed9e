"""The timetable: aircraft it needs, and delays where many flights meet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolytics.functions.expressions import delay_minutes, seconds_between, wall_clock
from aerolytics.operators.planning import timed_flights

#: Seconds that an aircraft stays on the ground before it can leave again.
TURNAROUND = 3600
#: Seconds before and after a departure in which other flights count as near it.
NEARBY = 1800
DAY = 86400


def _seconds(time: Column) -> Column:
    return seconds_between(F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), time)


def fleet_size_needed(flights: DataFrame, turnaround: int = TURNAROUND) -> DataFrame:
    """The aircraft of each model that must stand at each airport before the first flight.

    Departures take an aircraft away and arrivals bring one, ``turnaround`` seconds later. The
    lowest point of their running total is what must be there from the start. The total runs
    within single days first; what a day changes then carries over as one row per day, so a
    busy airport is not worked through by one task.
    """
    place = ["aircraft_code", "airport_code"]
    move = lambda airport, at, change: F.struct(F.col(airport).alias("airport_code"), at.alias("at"), F.lit(change).alias("change"))
    moves = F.explode(F.array(move("departure_airport", _seconds(F.col("starts")), -1),
                              move("arrival_airport", _seconds(F.col("ends")) + turnaround, 1))).alias("move")
    # At equal times arrivals come first, so only the sum of a moment counts.
    moments = (timed_flights(flights, "aircraft_code", "departure_airport", "arrival_airport")
               .select("aircraft_code", moves).select("aircraft_code", "move.*").groupBy(*place, "at")
               .agg(F.sum("change").alias("change"), F.count_if(F.col("change") < 0).alias("departures"),
                    F.count_if(F.col("change") > 0).alias("arrivals"))
               .withColumn("day", F.floor(F.col("at") / DAY)))
    today = Window.partitionBy(*place, "day").orderBy("at")
    days = (moments.withColumn("there", F.sum("change").over(today)).groupBy(*place, "day")
            .agg(F.min("there").alias("lowest"), *[F.sum(c).alias(c) for c in ("change", "departures", "arrivals")]))
    before = Window.partitionBy(*place).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    lowest = F.col("lowest") + F.coalesce(F.sum("change").over(before), F.lit(0))
    return (days.withColumn("lowest", lowest).groupBy(*place)
            .agg(F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals"),
                 F.greatest(-F.min("lowest"), F.lit(0)).alias("aircraft_needed")))


def delay_by_congestion(flights: DataFrame, nearby: int = NEARBY) -> DataFrame:
    """Average departure delay by the number of other flights scheduled around the same time.

    Flights are first counted per airport and second. Each count then goes to every day that
    its surroundings touch, so days are looked at apart and each by a task of its own.
    ``nearby`` is at most a day.
    """
    times = {"starts": wall_clock("scheduled_departure"), "ends": wall_clock("scheduled_arrival")}
    delay = delay_minutes("starts", wall_clock("actual_departure"))
    # A flight that is back at its origin in time would count itself twice.
    back = F.col("departure_airport").eqNullSafe(F.col("arrival_airport")) & (F.abs(seconds_between("starts", "ends")) <= nearby)
    own = F.when(back, 2).otherwise(1)
    move = lambda airport, at, own, delay: F.struct(
        F.col(airport).alias("departure_airport"), _seconds(F.col(at)).alias("at"), own.alias("own"), delay.alias("delay"))
    moves = F.explode(F.array(move("departure_airport", "starts", own, delay),
                              move("arrival_airport", "ends", F.lit(0), F.lit(None).cast("bigint")))).alias("move")
    place = ["departure_airport", "day"]
    moments = (flights.where(~F.col("status").eqNullSafe("Cancelled")).withColumns(times).select(moves).select("move.*")
               .where("at is not null").groupBy("departure_airport", "at", "own")
               .agg(F.count("*").alias("n"), F.count("delay").alias("departed"), F.sum("delay").alias("delay")))
    day_of = lambda at: F.floor(at / DAY)
    days = F.array_distinct(F.array(*[day_of(F.col("at") + shift) for shift in (-nearby, 0, nearby)]))
    around = Window.partitionBy(*place).orderBy("at").rangeBetween(-nearby, nearby)
    return (moments.withColumn("day", F.explode(days)).withColumn("movements", F.sum("n").over(around) - F.col("own"))
            .where((F.col("departed") > 0) & (F.col("day") == day_of(F.col("at"))))
            .groupBy("departure_airport", F.col("movements").alias("nearby_movements"))
            .agg(F.sum("departed").alias("departed_flights"), (F.sum("delay") / F.sum("departed")).alias("avg_delay_minutes")))
