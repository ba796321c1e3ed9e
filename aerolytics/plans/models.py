"""Predictive jobs over the airline tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerolytics.operators import modeling as ops
from aerolytics.sources.tables import read_tables


def delay_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted departure delay of every flight not yet flown."""
    (flights,) = read_tables(spark, data_dir, "flights")
    return ops.delay_prediction(flights)


def no_show_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected boardings of every flight still to depart, and how many legs it can sell."""
    return ops.no_show_prediction(*read_tables(spark, data_dir, "flights", "seats", "ticket_flights", "boarding_passes"))


def booking_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four-week forecast of daily bookings and sales per booking class."""
    bookings, tickets, legs = read_tables(spark, data_dir, "bookings", "tickets", "ticket_flights")
    return ops.booking_demand_forecast(bookings, tickets, legs)
