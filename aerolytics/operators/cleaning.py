"""Standardization of the dimension tables and typing of the fact tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolytics.functions.expressions import ANY_SENTINEL, english_name, wall_clock

# Key values that stand for "no key": compared after trimming and lower-casing.
UNUSABLE_KEY_TOKENS = ("", "n/a", "-", "unknown", "0", ANY_SENTINEL.lower())

TIME_COLUMNS = ("scheduled_departure", "scheduled_arrival", "actual_departure", "actual_arrival")


def localize_aircraft(aircrafts: DataFrame, lang: str = "en") -> DataFrame:
    """Aircraft rows unchanged plus ``english_flight_model`` from the model JSON."""
    return aircrafts.withColumn("english_flight_model", english_name("model", lang))


def localize_airports(airports: DataFrame, lang: str = "en") -> DataFrame:
    """Airport rows unchanged plus ``english_airport_name`` and ``english_city_name``."""
    return airports.withColumns({
        "english_airport_name": english_name("airport_name", lang),
        "english_city_name": english_name("city", lang),
    })


def standardize_timestamps(df: DataFrame, cols: Sequence[str] = TIME_COLUMNS) -> DataFrame:
    """Replace wall-clock text columns by ``timestamp_ntz`` values (missing as NULL)."""
    return df.withColumns({c: wall_clock(c) for c in cols if c in df.columns})


def unusable_key(df: DataFrame, col: str) -> Column:
    """True when a key value is NULL or, for text keys, a placeholder such as ``N/A``."""
    c = F.col(col)
    if not isinstance(df.schema[col].dataType, T.StringType):
        return c.isNull()
    return c.isNull() | F.lower(F.trim(c)).isin(*UNUSABLE_KEY_TOKENS)


def split_unusable(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows with usable keys and quarantined rows."""
    bad = reduce(lambda a, b: a | b, [unusable_key(df, k) for k in keys])
    flagged = df.withColumn("_bad", bad)
    return (flagged.where(~F.col("_bad")).drop("_bad"),
            flagged.where(F.col("_bad")).drop("_bad"))


def repair_airport_codes(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Flights with airport codes that differ from their airport only by case or outer spaces corrected.

    Adds ``departure_result`` and ``arrival_result``: ``exact`` for a code that exists,
    ``repaired`` for one that a single airport fits, ``unknown`` for any other, which stays as
    it is. Repaired codes exist, so a second run changes nothing.
    """
    codes = airports.select("airport_code").distinct()
    loose = lambda c: F.lower(F.trim(c))
    fitting = (codes.groupBy(loose("airport_code").alias("_loose")).agg(F.min("airport_code").alias("_code"), F.count("*").alias("_n"))
               .where("_n = 1").drop("_n"))
    out = flights
    for role in ("departure", "arrival"):
        code = f"{role}_airport"
        out = (out.join(codes.select(F.col("airport_code").alias("_exact")), F.col(code) == F.col("_exact"), "left")
               .join(fitting, loose(code) == F.col("_loose"), "left")
               .withColumns({f"{role}_result": F.when(F.col("_exact").isNotNull(), "exact").when(F.col("_code").isNotNull(), "repaired")
                             .otherwise("unknown"), code: F.coalesce("_exact", "_code", code)})
               .drop("_exact", "_loose", "_code"))
    return out


def merged_rows(stored: DataFrame, delivered: DataFrame, key: str) -> DataFrame:
    """``stored`` with the rows of ``delivered`` put in by ``key``, plus ``outcome``.

    A delivered row replaces the stored one ("changed", or "unchanged" if they are equal) or is
    "added"; all others are "kept". Of different delivered rows with one key, the greatest
    counts, compared column by column.
    """
    row = F.struct(*stored.columns)
    new = delivered.groupBy(key).agg(F.max(row).alias("new"))
    outcome = (F.when(F.col("new").isNull(), "kept").when(F.col("old").isNull(), "added")
               .when(F.col("old").eqNullSafe(F.col("new")), "unchanged").otherwise("changed"))
    return (stored.select(key, row.alias("old")).join(new, key, "full")
            .select(F.coalesce("new", "old").alias("row"), outcome.alias("outcome")).select("row.*", "outcome"))
