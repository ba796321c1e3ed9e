"""Loading the eight tables from CSV files, so that every report can run on them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolytics.plans.cleaning import output_dir
from aerolytics.schemas import SCHEMAS
from aerolytics.sources.csv import read_csv
from aerolytics.sources.tables import read_table, table_path


def import_csv_tables(spark: SparkSession, csv_dir: str, out_dir: str | None = None, line_breaks: bool = False) -> DataFrame:
    """Load every table from its headered CSV and return ``table_name, path, rows_loaded``.

    ``csv_dir`` holds a file or folder for each table, such as ``flights.csv``. The loaded
    tables replace those that an earlier or a stopped run left in ``out_dir``; reports take
    that folder as their data folder. ``line_breaks`` says that fields contain line breaks.
    """
    base, loaded = output_dir(spark, csv_dir, out_dir), []
    for name, schema in SCHEMAS.items():
        path = table_path(base, name)
        read_csv(spark, f"{csv_dir.rstrip('/')}/{name}.csv", schema, line_breaks).write.mode("overwrite").parquet(path)
        loaded.append(read_table(spark, base, name).agg(F.count("*").alias("rows_loaded"))
                      .select(F.lit(name).alias("table_name"), F.lit(path).alias("path"), "rows_loaded"))
    return reduce(DataFrame.unionByName, loaded)


def compare_tables(spark: SparkSession, source_dir: str, loaded_dir: str) -> DataFrame:
    """Rows of every table in two folders, and how many rows one has and the other lacks.

    Equal rows are counted, one side up and the other down, so repeated rows must repeat as
    often on both sides.
    """
    def compared(name: str) -> DataFrame:
        side = lambda folder, sign: read_table(spark, folder, name).withColumn("_side", F.lit(sign))
        rows = side(source_dir, 1).unionByName(side(loaded_dir, -1)).groupBy(*SCHEMAS[name].names)
        count = lambda sign: F.count_if(F.col("_side") == sign)
        total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint")
        return (rows.agg(count(1).alias("source"), count(-1).alias("loaded"))
                .agg(total("source").alias("rows_in_source"), total("loaded").alias("rows_loaded"),
                     total(F.abs(F.col("source") - F.col("loaded"))).alias("mismatched_rows"))
                .select(F.lit(name).alias("table_name"), "rows_in_source", "rows_loaded", "mismatched_rows"))

    return reduce(DataFrame.unionByName, map(compared, SCHEMAS))
