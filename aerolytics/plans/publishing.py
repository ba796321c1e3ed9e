"""A copy of the tables without the numbers that lead to single passengers."""

from __future__ import annotations

import secrets
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolytics.plans.cleaning import output_dir
from aerolytics.plans.demand import booking_size_distribution
from aerolytics.plans.operations import no_show_by_service
from aerolytics.schemas import TABLE_NAMES
from aerolytics.sources.tables import read_table, substituted

#: The columns that name a booking, a passenger or a ticket.
REPLACED = {"bookings": ["book_ref"], "tickets": ["ticket_no", "book_ref", "passenger_id"],
            "ticket_flights": ["ticket_no"], "boarding_passes": ["ticket_no"]}
#: Values that stand for a missing one and stay as they are.
PLACEHOLDERS = ["", "N/A", "-", "unknown", "0"]
#: Reports that must not change.
REPORTS = (no_show_by_service, booking_size_distribution)


def stand_in(name: str, secret: bytes) -> Column:
    """The keyed hash (HMAC with SHA-256) of column ``name`` and its value; placeholders and NULL stay.

    ``secret`` has at most 64 bytes. Without it, hashing all possible numbers finds nothing.
    """
    padded = secret.ljust(64, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in padded)) for pad in (0x36, 0x5C))
    message = F.concat(F.lit(name + ":"), F.col(name)).cast("binary")
    hashed = F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, message), 256))), 256)
    return F.when(F.col(name).isin(PLACEHOLDERS), F.col(name)).otherwise(hashed).alias(name)


def _changed(before: DataFrame, after: DataFrame) -> bool:
    """Whether a row is missing, new or repeated less or more often; both tables are read once."""
    counted = before.withColumn("_n", F.lit(1)).unionByName(after.withColumn("_n", F.lit(-1)))
    return not counted.groupBy(*before.columns).agg(F.sum("_n").alias("_n")).where("_n <> 0").isEmpty()


def _short(name: str) -> Column:
    """Column ``name`` as bytes, stand-ins in half their length; different values stay different."""
    value = F.col(name)
    return F.when(value.rlike("^[0-9a-f]{64}$"), F.concat(F.unhex(value), F.lit(b"\0"))).otherwise(
        F.concat(value.cast("binary"), F.lit(b"\1"))).alias(name)


def _compared(given: DataFrame, written: DataFrame, table: str, name: str) -> DataFrame:
    """Counts that show whether stand-ins are complete and different, from one join of the values.

    Both tables have their values as ``_short`` gives them.
    """
    values = lambda df, rows: df.groupBy(name).agg(F.count("*").alias(rows))
    stays = F.col(name).isin([value.encode() + b"\1" for value in PLACEHOLDERS])
    return values(given, "before").join(values(written, "after"), name, "full").agg(
        F.lit(table).alias("table_name"), F.lit(name).alias("column_name"), F.coalesce(F.sum("after"), F.lit(0)).alias("rows_written"),
        F.count(F.when(F.col("before") > 0, F.col(name))).alias("values_before"),
        F.count(F.when(F.col("after") > 0, F.col(name))).alias("values_after"),
        F.coalesce(F.sum(F.when((F.col("before") > 0) & ~stays, F.col("after"))), F.lit(0)).alias("exposed_rows"))


def pseudonymize_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None, secret: bytes | None = None) -> DataFrame:
    """Write all tables with stand-ins for booking, passenger and ticket numbers, and check them.

    The same number has the same stand-in in every table, so joins and reports still work; the
    job fails if one of ``REPORTS`` changes. The same ``secret`` gives the same stand-ins again;
    without one, a random secret is used and forgotten. A rerun replaces the written tables.
    """
    secret = secret or secrets.token_bytes(32)
    path = output_dir(spark, data_dir, out_dir) + "/public"
    for table in TABLE_NAMES:
        given = read_table(spark, data_dir, table)
        hidden = {name: stand_in(name, secret) for name in REPLACED.get(table, [])}
        given.select(*[hidden.get(c, F.col(c)) for c in given.columns]).write.mode("overwrite").option(
            "compression", "zstd").parquet(f"{path}/{table}.parquet")
    short = lambda folder, table: read_table(spark, folder, table).withColumns({name: _short(name) for name in REPLACED[table]})
    given, written = ({table: short(folder, table) for table in REPLACED} for folder in (data_dir, path))
    for report in REPORTS:
        before = report(spark, data_dir)
        with substituted(path, written):
            after = report(spark, path)
        if _changed(before, after):
            raise ValueError(f"{report.__name__} differs on the written tables")
    return reduce(DataFrame.unionByName, [
        _compared(given[table], written[table], table, name) for table, names in REPLACED.items() for name in names])
