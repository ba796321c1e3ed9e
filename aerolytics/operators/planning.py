"""Connections and rebooking: what the schedule offers to passengers without a direct flight."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolytics.functions.expressions import seconds_between, wall_clock
from aerolytics.operators.facts import flight_leg_totals, known_route, seat_capacity

#: Seconds between the arrival of a flight and the earliest departure that its passengers reach.
CHANGE = 3600


def timed_flights(flights: DataFrame, *cols: str) -> DataFrame:
    """Flights not cancelled that arrive after they depart, with both times as ``starts`` and ``ends``."""
    return (flights.where(~F.col("status").eqNullSafe("Cancelled"))
            .select(*cols, wall_clock("scheduled_departure").alias("starts"), wall_clock("scheduled_arrival").alias("ends"))
            .where("ends > starts"))


def one_stop_connections(flights: DataFrame, airports: DataFrame, change: int = CHANGE) -> DataFrame:
    """The fastest trip with one change between airports without a direct flight.

    Every flight that arrives at a hub looks for the earliest arrival at each place wanted,
    among the departures it can reach. Arrivals and departures are lined up by time, latest
    first, so that a running minimum answers that: each flight is looked at once for every
    place wanted, never together with single onward flights. The line of a hub and a place is
    cut into days, and what later days offer is one row per day.
    """
    legs = known_route(timed_flights(flights, "departure_airport", "arrival_airport"), airports).where(
        "departure_airport <> arrival_airport")
    routes = legs.select("departure_airport", "arrival_airport").distinct()
    ends = lambda a, b: routes.select(F.col("departure_airport").alias(a), F.col("arrival_airport").alias(b))
    wanted = ends("origin", "via").join(ends("via", "destination"), "via").where("origin <> destination").join(
        ends("origin", "destination"), ["origin", "destination"], "left_anti")
    arriving = (legs.withColumnsRenamed({"departure_airport": "origin", "arrival_airport": "via"})
                .join(wanted, ["origin", "via"])
                .select("via", "destination", F.expr(f"ends + make_dt_interval(0, 0, 0, {change})").alias("at"), "origin", "starts"))
    leaving = legs.select(F.col("departure_airport").alias("via"), F.col("arrival_airport").alias("destination"),
                          F.col("starts").alias("at"), F.col("ends").alias("there"))
    day = F.to_date("at").alias("day")
    line = arriving.unionByName(leaving, allowMissingColumns=True).select("*", day)
    later = Window.partitionBy("via", "destination").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    days = (line.groupBy("via", "destination", "day").agg(F.min("there").alias("first"))
            .withColumn("after", F.min("first").over(later)).drop("first"))
    # At equal times departures come first: they can still be reached.
    today = Window.partitionBy("via", "destination", "day").orderBy(F.desc("at"), F.asc_nulls_last("there")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    trips = (line.withColumn("there", F.min("there").over(today)).where("origin is not null")
             .join(days, ["via", "destination", "day"])
             .select("origin", "destination", "via", seconds_between("starts", F.least("there", "after")).alias("seconds"))
             .where("seconds is not null"))
    return (trips.groupBy("origin", "destination").agg(F.min(F.struct("seconds", "via")).alias("best"))
            .select(F.col("origin").alias("origin_airport"), F.col("destination").alias("destination_airport"),
                    F.col("best.via").alias("via_airport"), (F.col("best.seconds") / 60.0).alias("travel_minutes")))


def cancelled_flight_rebooking(flights: DataFrame, legs: DataFrame, seats: DataFrame) -> DataFrame:
    """How many later flights of its route, and how long, it takes to carry a cancelled flight's passengers.

    The free seats of a route are added up in the order of departure. A cancelled flight's
    passengers are carried once the total has grown by their number. Lined up by that total,
    the next flight in the line is the one that takes the last of them, so no cancelled
    flight is joined to the later ones.
    """
    sold = (flights.select("flight_id", "flight_no", "departure_airport", "arrival_airport", "aircraft_code",
                           F.col("status").eqNullSafe("Cancelled").alias("cancelled"), wall_clock("scheduled_departure").alias("at"))
            .join(flight_leg_totals(legs), "flight_id", "left")
            .join(seat_capacity(seats), "aircraft_code", "left")
            .fillna(0, ["legs", "revenue", "total_seats"]))
    free = F.when(~F.col("cancelled"), F.col("total_seats") - F.col("legs")).otherwise(0)
    line = (sold.withColumn("free", free).where("cancelled or (free > 0 and at is not null)")
            .withColumn("stranded", F.when(F.col("cancelled") & (F.col("legs") > 0) & F.col("at").isNotNull(), F.col("legs"))))
    route = Window.partitionBy("departure_airport", "arrival_airport")
    # Flights that leave at the same time as a cancelled one do not count as later.
    until = route.orderBy("at", "cancelled", "flight_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    line = (line.withColumns({"seats": F.sum("free").over(until), "nth": F.count_if(~F.col("cancelled")).over(until)})
            .withColumn("reach", F.col("seats") + F.coalesce("stranded", F.lit(0))))
    onward = route.orderBy("reach", F.desc("cancelled")).rowsBetween(Window.currentRow, Window.unboundedFollowing)
    last = F.first(F.when(~F.col("cancelled"), F.struct("nth", "at")), ignorenulls=True).over(onward)
    needed = F.when(F.col("legs") == 0, 0).when(F.col("stranded").isNotNull(), F.col("last.nth") - F.col("nth"))
    return line.withColumn("last", last).where("cancelled").select(
        "flight_id", "flight_no", F.col("legs").cast("bigint").alias("stranded_legs"),
        F.col("revenue").cast("bigint").alias("revenue_at_risk"), needed.cast("bigint").alias("flights_needed"),
        F.when(F.col("stranded").isNotNull(), F.col("last.at")).alias("last_departure"))
