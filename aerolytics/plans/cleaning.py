"""Cleaning, ingest and export jobs that write tables for reporting.

Outputs go under ``out_dir``, where every write replaces the earlier output, so a rerun
after a stop never appends to a half-written table. Without ``out_dir``, each run writes to
a new folder under the shared working folder (``spark.checkpoint.dir``), and what earlier
runs returned can still be read.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolytics.operators import cleaning as operators
from aerolytics.operators.cleaning import (
    localize_aircraft,
    localize_airports,
    split_unusable,
    standardize_timestamps,
)
from aerolytics.plans.sql import ts
from aerolytics.schemas import AIRCRAFTS, AIRPORTS, FACT_KEYS, SCHEMAS
from aerolytics.session import job_dir, path_tag
from aerolytics.sources.csv import read_csv, write_csv
from aerolytics.sources.tables import read_table


def output_dir(spark: SparkSession, data_dir: str, out_dir: str | None) -> str:
    """``out_dir``, or a new folder for this run."""
    return out_dir.rstrip("/") if out_dir else job_dir(spark, "tables", path_tag(data_dir), uuid.uuid4().hex)


def _write_parquet(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


CLEAN_AIRCRAFTS = T.StructType(AIRCRAFTS.fields + [T.StructField("english_flight_model", T.StringType())])
CLEAN_AIRPORTS = T.StructType(AIRPORTS.fields + [
    T.StructField("english_airport_name", T.StringType()),
    T.StructField("english_city_name", T.StringType()),
])


def clean_aircrafts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Add the English model name and write the cleaned aircraft table."""
    path = output_dir(spark, data_dir, out_dir) + "/clean/aircrafts_data"
    _write_parquet(localize_aircraft(read_table(spark, data_dir, "aircrafts_data")), path)
    return spark.read.schema(CLEAN_AIRCRAFTS).parquet(path)


_EN = "(CASE WHEN json_valid({0}) THEN json_extract_string({0}, '$.en') END)"

CLEAN_AIRCRAFTS_SQL = f"SELECT *, {_EN.format('model')} AS english_flight_model FROM aircrafts_data"


def clean_airports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Add English airport and city names and write the cleaned airport table."""
    path = output_dir(spark, data_dir, out_dir) + "/clean/airports_data"
    _write_parquet(localize_airports(read_table(spark, data_dir, "airports_data")), path)
    return spark.read.schema(CLEAN_AIRPORTS).parquet(path)


CLEAN_AIRPORTS_SQL = (f"SELECT *, {_EN.format('airport_name')} AS english_airport_name, "
                      f"{_EN.format('city')} AS english_city_name FROM airports_data")


def clean_flights(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse the four flight times into timestamps and write the typed flight table."""
    path = output_dir(spark, data_dir, out_dir) + "/clean/flights"
    _write_parquet(standardize_timestamps(read_table(spark, data_dir, "flights")), path)
    return spark.read.parquet(path)


CLEAN_FLIGHTS_SQL = f"""
SELECT flight_id, flight_no, {ts('scheduled_departure')} AS scheduled_departure,
       {ts('scheduled_arrival')} AS scheduled_arrival, departure_airport, arrival_airport, status, aircraft_code,
       {ts('actual_departure')} AS actual_departure, {ts('actual_arrival')} AS actual_arrival
FROM flights
"""


def ingest_fact_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the five fact tables, quarantine rows with unusable keys, drop exact repeats.

    Kept rows are written as typed tables, quarantined rows with their table name. The
    returned summary is counted from the written outputs, so it always describes what
    was actually stored.
    """
    summaries, base = [], output_dir(spark, data_dir, out_dir)
    for name, keys in FACT_KEYS.items():
        raw = read_table(spark, data_dir, name)
        usable, quarantined = split_unusable(raw, keys)
        # Repeats are judged on the raw text; flight times are typed afterwards.
        kept = usable.distinct()
        if name == "flights":
            kept = standardize_timestamps(kept)
        kept_path = f"{base}/ingest/{name}"
        bad_path = f"{base}/ingest/quarantine/{name}"
        _write_parquet(kept, kept_path)
        _write_parquet(quarantined.withColumn("table_name", F.lit(name)), bad_path)
        read = read_table(spark, data_dir, name).agg(F.count("*").alias("rows_read"))
        kept = spark.read.parquet(kept_path).agg(F.count("*").alias("rows_kept"))
        bad = spark.read.parquet(bad_path).agg(F.count("*").alias("rows_quarantined"))
        summaries.append(
            read.unionByName(kept, allowMissingColumns=True).unionByName(bad, allowMissingColumns=True)
            .agg(*[F.max(c).alias(c) for c in ("rows_read", "rows_quarantined", "rows_kept")])
            .select(F.lit(name).alias("table_name"), "rows_read", "rows_quarantined",
                    (F.col("rows_read") - F.col("rows_quarantined") - F.col("rows_kept")).alias("repeats_dropped"),
                    "rows_kept"))
    return reduce(DataFrame.unionByName, summaries)


def _ingest_sql() -> str:
    tokens = "('', 'n/a', '-', 'unknown', '0', '\\n')"
    parts = []
    for name, keys in FACT_KEYS.items():
        conds = []
        for k in keys:
            if isinstance(SCHEMAS[name][k].dataType, T.StringType):
                conds.append(f"({k} IS NULL OR lower(trim({k})) IN {tokens})")
            else:
                conds.append(f"{k} IS NULL")
        bad = " OR ".join(conds)
        parts.append(
            f"SELECT '{name}' AS table_name, (SELECT count(*) FROM {name}) AS rows_read, "
            f"(SELECT count(*) FROM {name} WHERE {bad}) AS rows_quarantined, "
            f"(SELECT count(*) FROM {name} WHERE NOT ({bad})) - "
            f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {name} WHERE NOT ({bad}))) AS repeats_dropped, "
            f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {name} WHERE NOT ({bad}))) AS rows_kept")
    return "\nUNION ALL\n".join(parts)


INGEST_FACT_TABLES_SQL = _ingest_sql()


def export_cleaned_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the cleaned aircraft and airport tables as CSV and prove they read back.

    ``mismatched_rows`` is the size of the multiset difference between the written and
    the read-back rows, both ways; a correct export has 0.
    """
    parts, base = [], output_dir(spark, data_dir, out_dir)
    for name, df, schema in (
        ("aircrafts_data", localize_aircraft(read_table(spark, data_dir, "aircrafts_data")), CLEAN_AIRCRAFTS),
        ("airports_data", localize_airports(read_table(spark, data_dir, "airports_data")), CLEAN_AIRPORTS),
    ):
        path = f"{base}/export/{name}"
        write_csv(df, path)
        back = read_csv(spark, path, schema)
        written = df.agg(F.count("*").alias("rows_written"))
        read_back = back.agg(F.count("*").alias("rows_read_back"))
        mismatched = (df.exceptAll(back).unionAll(back.exceptAll(df))
                      .agg(F.count("*").alias("mismatched_rows")))
        parts.append(
            written.unionByName(read_back, allowMissingColumns=True)
            .unionByName(mismatched, allowMissingColumns=True)
            .agg(*[F.max(c).alias(c) for c in ("rows_written", "rows_read_back", "mismatched_rows")])
            .select(F.lit(name).alias("table_name"), "rows_written", "rows_read_back", "mismatched_rows"))
    return reduce(DataFrame.unionByName, parts)


EXPORT_CLEANED_TABLES_SQL = """
SELECT 'aircrafts_data' AS table_name, count(*) AS rows_written, count(*) AS rows_read_back,
       CAST(0 AS BIGINT) AS mismatched_rows FROM aircrafts_data
UNION ALL
SELECT 'airports_data', count(*), count(*), CAST(0 AS BIGINT) FROM airports_data
"""


def repair_airport_codes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Correct airport codes of flights that miss their airport only by case or spaces.

    Writes the flight table with repaired codes, and the codes that stay unknown with their
    number of flights. Returns both codes of every flight with what was done to them.
    """
    base = output_dir(spark, data_dir, out_dir) + "/repaired"
    flights = read_table(spark, data_dir, "flights")
    repaired = operators.repair_airport_codes(flights, read_table(spark, data_dir, "airports_data"))
    _write_parquet(repaired.select(*flights.columns), f"{base}/flights.parquet")
    ends = F.array(*[F.struct(F.col(f"{role}_airport").alias("code"), F.col(f"{role}_result").alias("result")) for role in ("departure", "arrival")])
    unknown = repaired.select(F.explode(F.array_distinct(ends)).alias("end")).where("end.result = 'unknown'")
    _write_parquet(unknown.groupBy(F.col("end.code").alias("airport_code")).agg(F.count("*").alias("flights")), f"{base}/unknown_codes.parquet")
    return repaired.select("flight_id", "departure_airport", "departure_result", "arrival_airport", "arrival_result")


def _repaired(role: str) -> str:
    code = f"{role}_airport"
    fits = f"(SELECT airport_code FROM airports_data WHERE lower(trim(airport_code)) = lower(trim({code})))"
    known, one = f"{code} IN (SELECT airport_code FROM airports_data)", f"(SELECT count(DISTINCT airport_code) FROM {fits}) = 1"
    return (f"CASE WHEN {known} THEN {code} WHEN {one} THEN (SELECT min(airport_code) FROM {fits}) ELSE {code} END AS {code}, "
            f"CASE WHEN {known} THEN 'exact' WHEN {one} THEN 'repaired' ELSE 'unknown' END AS {role}_result")


REPAIR_AIRPORT_CODES_SQL = f"SELECT flight_id, {_repaired('departure')}, {_repaired('arrival')} FROM flights"
