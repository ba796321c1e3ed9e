"""Incremental reports over the booking, flight and boarding-pass streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolytics.functions.expressions import delay_minutes, wall_clock
from aerolytics.streaming.runtime import (
    latest_per_key,
    run_append,
    run_changelog,
    stream_dirs,
    stream_table,
    use_rocksdb_state,
)


def daily_bookings(spark: SparkSession, data_dir: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Running bookings and sales per booking day.

    No watermark: a booking arriving after later-dated ones still updates its day, and
    the state is one row per calendar day.
    """
    checkpoint, output = stream_dirs(spark, data_dir, "daily_bookings")
    use_rocksdb_state(spark)
    updates = (stream_table(spark, data_dir, "bookings", max_files_per_trigger)
               .groupBy(F.to_date(wall_clock("book_date")).alias("book_day"))
               .agg(F.count("*").alias("bookings"), F.sum("total_amount").alias("sales")))
    run_changelog(updates, checkpoint, output)
    return latest_per_key(spark, output, ["book_day"], ["bookings", "sales"],
                          "book_day date, bookings bigint, sales bigint")


DAILY_BOOKINGS_SQL = """
SELECT CAST(TRY_CAST(substr(book_date, 1, 19) AS TIMESTAMP) AS DATE) AS book_day, count(*) AS bookings,
       CAST(sum(total_amount) AS BIGINT) AS sales
FROM bookings GROUP BY 1
"""


def flight_boarding(spark: SparkSession, data_dir: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Live boarded count and last boarding number per flight, copies counted once.

    Deduplication state holds every (flight_id, boarding_no) seen, so a copy arriving
    any time later is recognised.
    """
    checkpoint, output = stream_dirs(spark, data_dir, "flight_boarding")
    use_rocksdb_state(spark)
    updates = (stream_table(spark, data_dir, "boarding_passes", max_files_per_trigger)
               .dropDuplicates(["flight_id", "boarding_no"])
               .groupBy("flight_id")
               .agg(F.count("*").alias("boarded"), F.max("boarding_no").alias("last_boarding_no")))
    run_changelog(updates, checkpoint, output)
    return latest_per_key(spark, output, ["flight_id"], ["boarded", "last_boarding_no"],
                          "flight_id bigint, boarded bigint, last_boarding_no int")


FLIGHT_BOARDING_SQL = """
SELECT flight_id, count(DISTINCT boarding_no) AS boarded, max(boarding_no) AS last_boarding_no
FROM boarding_passes GROUP BY 1
"""


def hourly_departure_delays(spark: SparkSession, data_dir: str,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Departure delays per origin airport in one-hour event-time windows.

    Every late row is accepted; the state is one row per airport and hour.
    """
    checkpoint, output = stream_dirs(spark, data_dir, "hourly_departure_delays")
    use_rocksdb_state(spark)
    flights = (stream_table(spark, data_dir, "flights", max_files_per_trigger)
               .select("departure_airport",
                       wall_clock("scheduled_departure").alias("sched"),
                       delay_minutes(wall_clock("scheduled_departure"),
                                     wall_clock("actual_departure")).alias("delay")))
    flights = flights.where(F.col("delay").isNotNull())
    updates = (flights.groupBy("departure_airport", F.window("sched", "1 hour").alias("w"))
               .agg(F.count("*").alias("departed_flights"),
                    F.sum("delay").alias("delay_sum"),
                    F.max("delay").alias("max_delay_minutes"))
               .select("departure_airport", F.col("w.start").alias("window_start"),
                       "departed_flights", "delay_sum", "max_delay_minutes"))
    run_changelog(updates, checkpoint, output)
    latest = latest_per_key(
        spark, output, ["departure_airport", "window_start"],
        ["departed_flights", "delay_sum", "max_delay_minutes"],
        "departure_airport string, window_start timestamp_ntz, departed_flights bigint, "
        "delay_sum bigint, max_delay_minutes bigint")
    return latest.select("departure_airport", "window_start", "departed_flights",
                         (F.col("delay_sum") / F.col("departed_flights")).alias("avg_delay_minutes"),
                         "max_delay_minutes")


HOURLY_DEPARTURE_DELAYS_SQL = """
SELECT departure_airport, date_trunc('hour', sd) AS window_start, count(*) AS departed_flights,
       avg(d) AS avg_delay_minutes, CAST(max(d) AS BIGINT) AS max_delay_minutes
FROM (SELECT departure_airport, TRY_CAST(substr(scheduled_departure, 1, 19) AS TIMESTAMP) AS sd,
             date_diff('second', TRY_CAST(substr(scheduled_departure, 1, 19) AS TIMESTAMP),
                       TRY_CAST(substr(actual_departure, 1, 19) AS TIMESTAMP)) // 60 AS d
      FROM flights)
WHERE d IS NOT NULL
GROUP BY 1, 2
"""


def dedup_boarding_passes(spark: SparkSession, data_dir: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Append each boarding, identified by (flight_id, boarding_no), exactly once."""
    checkpoint, output = stream_dirs(spark, data_dir, "dedup_boarding_passes")
    use_rocksdb_state(spark)
    rows = (stream_table(spark, data_dir, "boarding_passes", max_files_per_trigger)
            .dropDuplicates(["flight_id", "boarding_no"]))
    run_append(rows, checkpoint, output)
    return spark.read.schema(
        "ticket_no string, flight_id bigint, boarding_no int, seat_no string").parquet(output)


DEDUP_BOARDING_PASSES_SQL = """
SELECT DISTINCT ON (flight_id, boarding_no) ticket_no, flight_id, boarding_no, seat_no FROM boarding_passes
"""


def airport_daily_traffic(spark: SparkSession, data_dir: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Scheduled departures and arrivals per airport code and wall-clock day."""
    checkpoint, output = stream_dirs(spark, data_dir, "airport_daily_traffic")
    use_rocksdb_state(spark)
    moves = (stream_table(spark, data_dir, "flights", max_files_per_trigger)
             .select(F.explode(F.array(
                 F.struct(F.col("departure_airport").alias("airport_code"),
                          F.to_date(wall_clock("scheduled_departure")).alias("day"),
                          F.lit(1).alias("dep"), F.lit(0).alias("arr")),
                 F.struct(F.col("arrival_airport").alias("airport_code"),
                          F.to_date(wall_clock("scheduled_arrival")).alias("day"),
                          F.lit(0).alias("dep"), F.lit(1).alias("arr")))).alias("m"))
             .select("m.*")
             .where(F.col("day").isNotNull()))
    updates = (moves.groupBy("airport_code", "day")
               .agg(F.sum("dep").cast("bigint").alias("departures"),
                    F.sum("arr").cast("bigint").alias("arrivals")))
    run_changelog(updates, checkpoint, output)
    return latest_per_key(spark, output, ["airport_code", "day"], ["departures", "arrivals"],
                          "airport_code string, day date, departures bigint, arrivals bigint")


AIRPORT_DAILY_TRAFFIC_SQL = """
WITH m AS (
  SELECT departure_airport AS airport_code, CAST(TRY_CAST(substr(scheduled_departure, 1, 19) AS TIMESTAMP) AS DATE)
         AS day, 1 AS dep, 0 AS arr FROM flights
  UNION ALL
  SELECT arrival_airport, CAST(TRY_CAST(substr(scheduled_arrival, 1, 19) AS TIMESTAMP) AS DATE), 0, 1 FROM flights)
SELECT airport_code, day, CAST(sum(dep) AS BIGINT) AS departures, CAST(sum(arr) AS BIGINT) AS arrivals
FROM m WHERE day IS NOT NULL GROUP BY 1, 2
"""
