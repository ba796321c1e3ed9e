"""Approximate aggregates: distinct counts, quantiles and heavy hitters.

Each runs as an ordinary partial/final aggregation whose per-group state has a fixed
size (a HyperLogLog register set, a quantile summary), so the shuffle carries one
small sketch per group and task however many rows a group holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolytics.operators.facts import departed, departure_delays, distinct_legs


def approx_distinct_passengers_by_airport(flights: DataFrame, legs: DataFrame, tickets: DataFrame,
                                          precision: int = 14) -> DataFrame:
    """Estimated distinct passengers departing from each airport (HyperLogLog).

    A sketch has ``2 ** precision`` registers; 14 keeps estimates well inside a 5% error,
    and small groups are counted almost exactly. A sketch counts each value once however often it is added, so repeated
    legs need no deduplication shuffle: legs are joined to their flight's origin and
    their ticket's passenger and fed straight into per-airport sketches, which are
    partially aggregated before the only shuffle of the aggregation.
    """
    per_leg = (legs.select("ticket_no", "flight_id")
               .join(flights.select("flight_id", "departure_airport"), "flight_id")
               .join(tickets.select("ticket_no", "passenger_id"), "ticket_no"))
    return (per_leg.groupBy("departure_airport")
            .agg(F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("passenger_id", precision)), F.lit(0)).cast("double").alias("passengers"))
            .orderBy(F.desc("passengers"), "departure_airport"))


def approx_delay_quantiles_by_route(flights: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact departed count and approximate median and 90th percentile delay per route.

    ``percentile_approx`` returns an observed delay whose rank is within ``1/accuracy``
    of the requested quantile.
    """
    delays = (departure_delays(departed(flights), "departure_airport", "arrival_airport")
              .where(F.col("delay_in_minutes").isNotNull()))
    q = F.percentile_approx("delay_in_minutes", [0.5, 0.9], accuracy)
    return (delays.groupBy("departure_airport", "arrival_airport")
            .agg(F.count("*").alias("departed_flights"), q.alias("q"))
            .select("departure_airport", "arrival_airport", "departed_flights",
                    F.col("q")[0].cast("bigint").alias("p50_delay"),
                    F.col("q")[1].cast("bigint").alias("p90_delay"))
            .orderBy("departure_airport", "arrival_airport"))


def approx_top_routes(flights: DataFrame, legs: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` routes carrying the most sold legs, with their leg counts.

    Routes are pairs of airports, a set bounded by the airport dimension, so counting
    them exactly costs no more than a sketch: legs are pre-counted per flight (partial
    aggregation absorbs the busiest flight), mapped to routes and summed. The counts
    are therefore exact, well within any heavy-hitter error bound.
    """
    per_flight = (distinct_legs(legs).groupBy("flight_id").agg(F.count("*").alias("legs"))
                  .join(flights.select("flight_id", "departure_airport", "arrival_airport"), "flight_id"))
    return (per_flight.groupBy("departure_airport", "arrival_airport")
            .agg(F.sum("legs").cast("double").alias("legs_estimate"))
            .orderBy(F.desc("legs_estimate"), "departure_airport", "arrival_airport")
            .limit(k))
