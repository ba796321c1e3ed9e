"""The tables that feed the dashboard."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession

from aerolytics.operators import dashboard as ops
from aerolytics.plans.cleaning import output_dir
from aerolytics.plans.sql import LEGS, delay, en, ts
from aerolytics.sources.tables import read_tables


def dashboard_leg_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the tables into one wide table of sold legs and write it, replacing an earlier one."""
    path = output_dir(spark, data_dir, out_dir) + "/dashboard/legs.parquet"
    ops.dashboard_leg_table(*read_tables(
        spark, data_dir, "ticket_flights", "tickets", "bookings", "flights", "airports_data", "aircrafts_data",
        "boarding_passes")).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


DASHBOARD_LEG_TABLE_SQL = f"""
SELECT l.ticket_no, l.flight_id, t.book_ref, passenger_id, {ts('book_date')} AS book_date, flight_no, status,
       {ts('scheduled_departure')} AS scheduled_departure, departure_airport, arrival_airport, {en('a.city')} AS origin_city,
       {en('b.city')} AS destination_city, {en('model')} AS english_flight_model, fare_conditions AS booking_class, amount,
       {delay()} AS departure_delay_minutes, p.flight_id IS NOT NULL AS boarded
FROM {LEGS} l LEFT JOIN tickets t ON t.ticket_no = l.ticket_no LEFT JOIN bookings k ON k.book_ref = t.book_ref
LEFT JOIN flights f ON f.flight_id = l.flight_id LEFT JOIN airports_data a ON a.airport_code = departure_airport
LEFT JOIN airports_data b ON b.airport_code = arrival_airport LEFT JOIN aircrafts_data c ON c.aircraft_code = f.aircraft_code
LEFT JOIN (SELECT DISTINCT ticket_no, flight_id FROM boarding_passes) p ON p.ticket_no = l.ticket_no AND p.flight_id = l.flight_id
"""


def dashboard_cube(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the totals for every combination of the dashboard's filters, replacing earlier ones."""
    path = output_dir(spark, data_dir, out_dir) + "/dashboard/cube.parquet"
    ops.dashboard_cube(*read_tables(spark, data_dir, "flights", "ticket_flights")).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


_FILTERS = {"month": f"CAST(date_trunc('month', {ts('scheduled_departure')}) AS DATE)", "departure_airport": "departure_airport",
            "aircraft_code": "aircraft_code", "booking_class": "fare_conditions"}


def _totals(chosen: tuple[bool, ...]) -> str:
    left_open = ",".join(name for name, keep in zip(_FILTERS, chosen, strict=True) if not keep)
    columns = ", ".join(f"{value if keep else 'NULL'} AS {name}" for (name, value), keep in zip(_FILTERS.items(), chosen, strict=True))
    return (f"SELECT '{left_open}' AS summed_over, {columns}, count(DISTINCT flight_id) AS flights, count(*) AS legs,"
            f" CAST(sum(amount) AS BIGINT) AS revenue FROM {LEGS} JOIN flights USING (flight_id) GROUP BY 1, 2, 3, 4, 5 HAVING count(*) > 0")


DASHBOARD_CUBE_SQL = " UNION ALL ".join(map(_totals, product((True, False), repeat=4)))
