"""Traffic, city, route and delay reports over the flight table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolytics.functions.expressions import (
    english_name,
    latitude,
    longitude,
    ratio_round,
    seconds_between,
    wall_clock,
    weekday_name,
)
from aerolytics.operators.facts import (
    credit_endpoints,
    departed,
    departure_delays,
    flights_with_totals,
    known_route,
    recorded,
    seat_capacity,
)



def _city_flights(flights: DataFrame, airports: DataFrame, role: str) -> DataFrame:
    names = airports.select(F.col("airport_code").alias(role),
                            english_name("city").alias("english_city_name"))
    return (known_route(flights.select("departure_airport", "arrival_airport"), airports)
            .join(names, role)
            .groupBy("english_city_name")
            .agg(F.count("*").alias("number_of_flights"))
            .orderBy(F.desc("number_of_flights"), F.asc_nulls_last("english_city_name")))


def city_departures(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Flights per origin city, over flights whose both airports are known."""
    return _city_flights(flights, airports, "departure_airport")


def city_arrivals(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Flights per destination city, over flights whose both airports are known."""
    return _city_flights(flights, airports, "arrival_airport")


def service_delays(flights: DataFrame, airports: DataFrame, k: int = 20) -> DataFrame:
    """One representative delay per service and origin city, the ``k`` largest.

    The representative is the group's lowest ``flight_id`` (its delay may be NULL), as
    the original ranking takes an arbitrary row of each group.
    """
    delays = departure_delays(known_route(flights, airports),
                              "flight_id", "flight_no", "departure_airport")
    cities = airports.select(F.col("airport_code").alias("departure_airport"),
                             english_name("city").alias("city"))
    return (delays.join(cities, "departure_airport")
            .groupBy("flight_no", "city")
            .agg(F.min_by("delay_in_minutes", "flight_id").alias("delay_in_minutes"))
            .orderBy(F.desc_nulls_last("delay_in_minutes"), "flight_no", F.asc_nulls_last("city"))
            .limit(k))


def longest_delays(flights: DataFrame, airports: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` individual departures with the longest delays and their origin city."""
    cities = airports.select(F.col("airport_code").alias("departure_airport"),
                             english_name("city").alias("city"))
    return (departure_delays(flights, "flight_id", "flight_no", "departure_airport")
            .join(cities, "departure_airport")
            .select("flight_id", "flight_no", "city", "delay_in_minutes")
            .orderBy(F.desc_nulls_last("delay_in_minutes"), "flight_id")
            .limit(k))


def _delay_measures() -> list:
    d = F.col("delay_in_minutes")
    return [F.count(d).alias("departed_flights"),
            F.count_if(d > 0).alias("delayed_flights"),
            F.avg(d).alias("avg_delay_minutes"),
            F.max(d).alias("max_delay_minutes")]


def route_delays(flights: DataFrame) -> DataFrame:
    """Delay measures per stored origin-destination pair, over departed flights."""
    return (departure_delays(departed(flights), "departure_airport", "arrival_airport")
            .where(F.col("delay_in_minutes").isNotNull())
            .groupBy("departure_airport", "arrival_airport")
            .agg(*_delay_measures())
            .orderBy(F.desc("avg_delay_minutes"), "departure_airport", "arrival_airport"))


def airport_delays(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Delay measures per known origin airport, over departed flights."""
    names = airports.select(F.col("airport_code").alias("departure_airport"),
                            english_name("airport_name").alias("english_airport_name"))
    return (departure_delays(departed(flights), "departure_airport")
            .where(F.col("delay_in_minutes").isNotNull())
            .groupBy("departure_airport")
            .agg(*_delay_measures())
            .join(names, "departure_airport")
            .select(F.col("departure_airport").alias("airport_code"), "english_airport_name",
                    "departed_flights", "delayed_flights", "avg_delay_minutes", "max_delay_minutes")
            .orderBy(F.desc("avg_delay_minutes"), "airport_code"))


def airport_map(airports: DataFrame, flights: DataFrame, legs: DataFrame) -> DataFrame:
    """Airport positions with the flights and legs touching each airport."""
    per_flight = flights_with_totals(flights, legs, "departure_airport", "arrival_airport")
    traffic = (credit_endpoints(per_flight)
               .groupBy("airport_code")
               .agg(F.count("*").alias("flights"), F.sum("legs").cast("bigint").alias("legs")))
    return (airports.select("airport_code",
                            english_name("airport_name").alias("english_airport_name"),
                            longitude("coordinates").alias("longitude"),
                            latitude("coordinates").alias("latitude"))
            .join(traffic, "airport_code", "left")
            .withColumn("flights", F.coalesce("flights", F.lit(0)).cast("bigint"))
            .withColumn("legs", F.coalesce("legs", F.lit(0)).cast("bigint"))
            .orderBy("airport_code"))


def _wrap(deg):
    """Wrap a difference of degrees into [-180, 180)."""
    return F.pmod(deg + F.lit(180.0), F.lit(360.0)) - F.lit(180.0)


def route_orientation(airports: DataFrame, flights: DataFrame) -> DataFrame:
    """Routes and flights by east-west or north-south orientation.

    A route is east-west when ``|dlon| * cos(mean latitude) > |dlat|``, the distances
    on a local flat projection; self-loops and airports without coordinates are skipped.
    """
    pos = airports.select("airport_code", longitude("coordinates").alias("lon"),
                          latitude("coordinates").alias("lat")).where(
        F.col("lon").isNotNull() & F.col("lat").isNotNull())
    o = pos.select(F.col("airport_code").alias("departure_airport"),
                   F.col("lon").alias("lon1"), F.col("lat").alias("lat1"))
    d = pos.select(F.col("airport_code").alias("arrival_airport"),
                   F.col("lon").alias("lon2"), F.col("lat").alias("lat2"))
    routes = (flights.where(F.col("departure_airport") != F.col("arrival_airport"))
              .groupBy("departure_airport", "arrival_airport")
              .agg(F.count("*").alias("flights"))
              .join(o, "departure_airport").join(d, "arrival_airport"))
    dlon = _wrap(F.col("lon2") - F.col("lon1"))
    dlat = _wrap(F.col("lat2") - F.col("lat1"))
    mean_lat = F.radians((F.col("lat1") + F.col("lat2")) / 2)
    orientation = F.when(F.abs(dlon) * F.cos(mean_lat) > F.abs(dlat), "east-west").otherwise("north-south")
    return (routes.groupBy(orientation.alias("orientation"))
            .agg(F.count("*").alias("routes"), F.sum("flights").cast("bigint").alias("flights"))
            .orderBy("orientation"))


def traffic_by_weekday(flights: DataFrame, legs: DataFrame) -> DataFrame:
    """Flights and legs per weekday of scheduled departure."""
    per_flight = flights_with_totals(flights, legs, "scheduled_departure")
    return (per_flight.groupBy(weekday_name(wall_clock("scheduled_departure")).alias("day_name"))
            .agg(F.count("*").alias("flights"), F.sum("legs").cast("bigint").alias("legs"))
            .orderBy(F.desc("flights"), F.asc_nulls_last("day_name")))


def traffic_by_hour(flights: DataFrame, legs: DataFrame) -> DataFrame:
    """Flights, legs and revenue per wall-clock hour of scheduled departure."""
    per_flight = flights_with_totals(flights, legs, "scheduled_departure")
    return (per_flight.groupBy(F.hour(wall_clock("scheduled_departure")).alias("hour"))
            .agg(F.count("*").alias("flights"), F.sum("legs").cast("bigint").alias("legs"),
                 F.sum("revenue").cast("bigint").alias("revenue"))
            .orderBy(F.asc_nulls_last("hour")))


def traffic_timeline(flights: DataFrame, legs: DataFrame) -> DataFrame:
    """Flights, legs and revenue per calendar date of scheduled departure."""
    per_flight = flights_with_totals(flights, legs, "scheduled_departure")
    return (per_flight.groupBy(F.to_date(wall_clock("scheduled_departure")).alias("flight_date"))
            .agg(F.count("*").alias("flights"), F.sum("legs").cast("bigint").alias("legs"),
                 F.sum("revenue").cast("bigint").alias("revenue"))
            .orderBy(F.asc_nulls_last("flight_date")))


def fleet_utilization(aircrafts: DataFrame, flights: DataFrame, legs: DataFrame) -> DataFrame:
    """Flights, legs and share of all flights per aircraft type, unused types included."""
    per_flight = flights_with_totals(flights, legs, "aircraft_code")
    per_code = (per_flight.groupBy("aircraft_code")
                .agg(F.count("*").alias("flights"), F.sum("legs").alias("legs")))
    # Full outer join keeps flights of unknown aircraft for the divisor; the total is a
    # window over one row per aircraft code, a small table.
    out = (aircrafts.select("aircraft_code", english_name("model").alias("english_flight_model"),
                            F.lit(True).alias("_known"))
           .join(per_code, "aircraft_code", "full_outer")
           .withColumn("all_flights", F.sum("flights").over(Window.partitionBy()))
           .where(F.col("_known")))
    return (out.select("aircraft_code", "english_flight_model",
                       F.coalesce("flights", F.lit(0)).cast("bigint").alias("flights"),
                       F.coalesce("legs", F.lit(0)).cast("bigint").alias("legs"),
                       ratio_round(F.coalesce("flights", F.lit(0)), "all_flights", factor=100)
                       .alias("flight_share_pct"))
            .orderBy(F.desc("flights"), "aircraft_code"))


def route_block_times(flights: DataFrame) -> DataFrame:
    """Average scheduled, actual and overrun minutes per route, over fully timed flights."""
    t = flights.where(recorded("actual_departure") & recorded("actual_arrival")).select(
                       "departure_airport", "arrival_airport",
                       wall_clock("scheduled_departure").alias("sd"),
                       wall_clock("scheduled_arrival").alias("sa"),
                       wall_clock("actual_departure").alias("ad"),
                       wall_clock("actual_arrival").alias("aa"))
    t = t.where(F.col("sd").isNotNull() & F.col("sa").isNotNull()
                & F.col("ad").isNotNull() & F.col("aa").isNotNull())
    return (t.groupBy("departure_airport", "arrival_airport")
            .agg(F.count("*").alias("flown_flights"),
                 (F.avg(seconds_between("sd", "sa")) / 60).alias("avg_scheduled_minutes"),
                 (F.avg(seconds_between("ad", "aa")) / 60).alias("avg_actual_minutes"))
            .withColumn("avg_overrun_minutes",
                        F.col("avg_actual_minutes") - F.col("avg_scheduled_minutes"))
            .orderBy(F.desc("avg_overrun_minutes"), "departure_airport", "arrival_airport"))


def status_time_profile(flights: DataFrame) -> DataFrame:
    """Flights per status and presence of each actual time."""
    return (flights.groupBy("status",
                            wall_clock("actual_departure").isNotNull().alias("has_actual_departure"),
                            wall_clock("actual_arrival").isNotNull().alias("has_actual_arrival"))
            .agg(F.count("*").alias("flights"))
            .orderBy("status", "has_actual_departure", "has_actual_arrival"))


def service_on_time_rate(flights: DataFrame, threshold: int = 15) -> DataFrame:
    """Share of each service's departed flights that left at most ``threshold`` minutes late."""
    return (departure_delays(departed(flights), "flight_no").where("delay_in_minutes is not null")
            .groupBy("flight_no")
            .agg(F.count("*").alias("departed_flights"), F.count_if(F.col("delay_in_minutes") <= threshold).alias("on_time_flights"))
            .withColumn("on_time_rate", ratio_round("on_time_flights", "departed_flights", factor=100)))


#: Radius of the earth in kilometres.
EARTH = 6371.0


def distance_km(a: str, b: str) -> Column:
    """Great-circle distance between two points, columns with ``lon`` and ``lat`` in degrees."""
    half = lambda c: F.sin(F.radians(F.col(f"{a}.{c}") - F.col(f"{b}.{c}")) / 2)
    across = F.cos(F.radians(f"{a}.lat")) * F.cos(F.radians(f"{b}.lat"))
    return 2 * EARTH * F.asin(F.least(F.lit(1.0), F.sqrt(half("lat") * half("lat") + across * (half("lon") * half("lon")))))


def route_unit_revenue(flights: DataFrame, airports: DataFrame, seats: DataFrame, legs: DataFrame) -> DataFrame:
    """Revenue per seat and kilometre offered on each route; NULL where no distance is flown.

    Seats and revenue are added up per route first, so distances are computed once a route.
    """
    point = F.struct(longitude("coordinates").alias("lon"), latitude("coordinates").alias("lat"))
    places = airports.select("airport_code", point.alias("at")).where("at.lon is not null and at.lat is not null")
    end = lambda role: places.select(F.col("airport_code").alias(f"{role}_airport"), F.col("at").alias(role))
    flown = flights.where(~F.col("status").eqNullSafe("Cancelled"))
    routes = (flights_with_totals(flown, legs, "departure_airport", "arrival_airport", "aircraft_code")
              .join(seat_capacity(seats), "aircraft_code")
              .groupBy("departure_airport", "arrival_airport")
              .agg(F.sum("total_seats").alias("seats"), F.sum("revenue").cast("bigint").alias("revenue")))
    seat_km = F.col("distance_km") * F.col("seats")
    return (routes.join(end("departure"), "departure_airport").join(end("arrival"), "arrival_airport")
            .withColumn("distance_km", distance_km("departure", "arrival"))
            .select("departure_airport", "arrival_airport", "distance_km", seat_km.alias("seat_km"), "revenue",
                    (F.col("revenue").cast("double") / F.nullif(seat_km, F.lit(0.0))).alias("revenue_per_seat_km")))
