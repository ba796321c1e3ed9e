"""Table-level jobs: a typed scan and a CSV round trip of a cleaned table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerolytics.operators.cleaning import localize_airports
from aerolytics.plans.cleaning import CLEAN_AIRPORTS, CLEAN_AIRPORTS_SQL, output_dir
from aerolytics.sources.csv import read_csv, write_csv
from aerolytics.sources.tables import read_table


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flights table as stored, read with its declared schema."""
    return read_table(spark, data_dir, "flights")


TABLE_SCAN_SQL = "SELECT * FROM flights"


def csv_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the cleaned airport table as headered CSV and return what reads back."""
    path = output_dir(spark, data_dir, out_dir) + "/airports_data"
    write_csv(localize_airports(read_table(spark, data_dir, "airports_data")), path)
    return read_csv(spark, path, CLEAN_AIRPORTS)


CSV_EXPORT_SQL = CLEAN_AIRPORTS_SQL
