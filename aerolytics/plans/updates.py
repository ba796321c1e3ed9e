"""Daily changes to the stored flight table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerolytics.operators.cleaning import merged_rows
from aerolytics.session import table_versions


def apply_flight_updates(spark: SparkSession, table_dir: str, delivery: DataFrame) -> DataFrame:
    """Bring the flight table in ``table_dir`` up to date with a delivery of new and changed flights.

    The result is written as the table's next version, with ``outcome``, which tells what the
    delivery did to each flight. Readers take the newest complete version, so a stopped update
    changes nothing for them, and is simply run again. The first delivery makes the table.
    """
    current, following = table_versions(spark, table_dir)
    stored = spark.read.parquet(current).drop("outcome") if current else delivery.limit(0)
    merged_rows(stored, delivery, "flight_id").write.parquet(following)
    return spark.read.parquet(following)
