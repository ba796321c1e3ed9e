"""Approximate-aggregate jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerolytics.operators import sketches as ops
from aerolytics.sources.tables import read_tables


def approx_distinct_passengers_by_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct passengers departing from each airport."""
    flights, legs, tickets = read_tables(spark, data_dir, "flights", "ticket_flights", "tickets")
    return ops.approx_distinct_passengers_by_airport(flights, legs, tickets)


def approx_delay_quantiles_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile departure delay per route."""
    (flights,) = read_tables(spark, data_dir, "flights")
    return ops.approx_delay_quantiles_by_route(flights)


def approx_top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 routes carrying the most sold legs."""
    flights, legs = read_tables(spark, data_dir, "flights", "ticket_flights")
    return ops.approx_top_routes(flights, legs, k=20)
