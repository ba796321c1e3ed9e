"""Audit jobs over the raw tables: schemas, keys, placeholders and references."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerolytics.operators import quality as ops
from aerolytics.schemas import CANDIDATE_KEYS, REFERENCES, SCHEMAS, TABLE_NAMES
from aerolytics.sources.tables import read_table, table_path


def _all_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in TABLE_NAMES}


def _tables_as_stored(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The raw tables with the columns that their files have, expected or not."""
    return {name: spark.read.parquet(table_path(data_dir, name)) for name in TABLE_NAMES}


def schema_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every column of the eight raw tables with its type and NULL count."""
    return ops.schema_overview(_tables_as_stored(spark, data_dir))


def _profile_sql(with_text: bool) -> str:
    parts = []
    for name, schema in SCHEMAS.items():
        for pos, f in enumerate(schema.fields, start=1):
            c = f'"{f.name}"'
            cols = [f"'{name}' AS table_name", f"CAST({pos} AS INTEGER) AS position",
                    f"'{f.name}' AS column_name", f"'{f.dataType.simpleString()}' AS data_type"]
            if with_text:
                cols.append("count(*) AS total_rows")
            cols.append(f"count(*) FILTER (WHERE {c} IS NULL) AS null_count")
            if with_text:
                if f.dataType.simpleString() == "string":
                    cols += [f"count(*) FILTER (WHERE {c} = '') AS empty_count",
                             f"count(*) FILTER (WHERE {c} IN ('N/A', '-', 'unknown', '0')) AS placeholder_count",
                             f"count(*) FILTER (WHERE {c} = '\\N') AS sentinel_count"]
                else:
                    cols += ["CAST(NULL AS BIGINT) AS empty_count", "CAST(NULL AS BIGINT) AS placeholder_count",
                             "CAST(NULL AS BIGINT) AS sentinel_count"]
            parts.append(f"SELECT {', '.join(cols)} FROM {name}")
    return "\nUNION ALL\n".join(parts)


SCHEMA_OVERVIEW_SQL = _profile_sql(with_text=False)


def audit_data_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every column profiled for NULL, empty, placeholder and ``\\N`` values."""
    return ops.audit_data_quality(_tables_as_stored(spark, data_dir))


AUDIT_DATA_QUALITY_SQL = _profile_sql(with_text=True)


def table_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 20 boarding passes in a stable order."""
    passes = read_table(spark, data_dir, "boarding_passes")
    return ops.table_preview(passes, ["flight_id", "boarding_no", "ticket_no", "seat_no"], n=20)


TABLE_PREVIEW_SQL = """
SELECT ticket_no, flight_id, boarding_no, seat_no FROM boarding_passes
ORDER BY flight_id NULLS FIRST, boarding_no NULLS FIRST, ticket_no NULLS FIRST, seat_no NULLS FIRST
LIMIT 20
"""


def key_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boarding-pass ticket numbers against distinct ticket numbers."""
    return ops.key_cardinality(read_table(spark, data_dir, "boarding_passes"), "ticket_no")


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surplus boarding-pass rows per ticket number."""
    return ops.duplicate_count(read_table(spark, data_dir, "boarding_passes"), ["ticket_no"])


DUPLICATE_COUNT_SQL = """
SELECT CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT ticket_no FROM boarding_passes)) AS BIGINT)
       AS duplicate_rows
FROM boarding_passes
"""


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surplus boarding-pass rows repeating a (ticket_no, flight_id) pair."""
    passes = read_table(spark, data_dir, "boarding_passes")
    return ops.duplicate_rows(passes, ["ticket_no", "flight_id"], ["boarding_no", "seat_no"])


DUPLICATE_ROWS_SQL = """
SELECT * FROM (
  SELECT ticket_no, flight_id, boarding_no, seat_no,
         CAST(row_number() OVER (PARTITION BY ticket_no, flight_id ORDER BY boarding_no, seat_no) AS INTEGER) AS row_num
  FROM boarding_passes)
WHERE row_num > 1
"""


def placeholder_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL, empty and placeholder ticket numbers in boarding passes."""
    return ops.placeholder_profile(read_table(spark, data_dir, "boarding_passes"), "ticket_no")


def sentinel_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights with at least one actual time other than the ``\\N`` sentinel."""
    flights = read_table(spark, data_dir, "flights")
    return ops.sentinel_presence(flights, ["actual_departure", "actual_arrival"])


def referential_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Child rows without a matching parent, for every reference between the tables."""
    return ops.referential_integrity(_all_tables(spark, data_dir), REFERENCES)


def _references_sql() -> str:
    parts = []
    for child, ccols, parent, pcols in REFERENCES:
        any_null = " OR ".join(f"c.{c} IS NULL" for c in ccols)
        match = " AND ".join(f"p.{p} = c.{c}" for c, p in zip(ccols, pcols))
        parts.append(
            f"SELECT '{child}' AS child_table, '{','.join(ccols)}' AS child_columns, '{parent}' AS parent_table, "
            f"count(*) AS child_rows, count(*) FILTER (WHERE {any_null}) AS null_rows, "
            f"count(*) FILTER (WHERE NOT ({any_null}) AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE {match})) "
            f"AS orphan_rows FROM {child} c")
    return "\nUNION ALL\n".join(parts)


REFERENTIAL_INTEGRITY_SQL = _references_sql()


def key_uniqueness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows repeating a candidate key value, for each audited key."""
    return ops.key_uniqueness_audit(_all_tables(spark, data_dir), CANDIDATE_KEYS)


def _uniqueness_sql() -> str:
    parts = []
    for name, cols in CANDIDATE_KEYS:
        key = ", ".join(cols)
        parts.append(
            f"SELECT '{name}' AS table_name, '{','.join(cols)}' AS key_columns, count(*) AS total_rows, "
            f"CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT {key} FROM {name})) AS BIGINT) AS duplicate_rows "
            f"FROM {name}")
    return "\nUNION ALL\n".join(parts)


KEY_UNIQUENESS_AUDIT_SQL = _uniqueness_sql()


#: The key by which each table's surplus rows are told.
SURPLUS_KEYS = {
    "bookings": ("book_ref",), "tickets": ("ticket_no",), "flights": ("flight_id",), "ticket_flights": ("ticket_no", "flight_id"),
    "boarding_passes": ("ticket_no", "flight_id"), "airports_data": ("airport_code", "airport_name")}


def surplus_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The surplus rows behind every failed key check, for all audited tables in one list."""
    return ops.surplus_rows({name: read_table(spark, data_dir, name) for name in SURPLUS_KEYS}, SURPLUS_KEYS)


def preview_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 20 rows of every table but the boarding passes, in a stable order."""
    return ops.preview_tables({name: read_table(spark, data_dir, name) for name in TABLE_NAMES if name != "boarding_passes"})


def _numbered(table: str, over: str) -> str:
    columns = SCHEMAS[table].names
    order = ", ".join(f"{c} NULLS FIRST" for c in columns)
    values = ", ".join(f"CAST({c} AS VARCHAR)" for c in columns)
    return (f"SELECT '{table}' AS table_name, CAST(row_number() OVER ({over} ORDER BY {order}) AS INTEGER) AS row_num, "
            f"[{values}] AS row_values FROM {table}")


SURPLUS_ROWS_SQL = " UNION ALL ".join(
    f"SELECT * FROM ({_numbered(table, 'PARTITION BY ' + ', '.join(key))}) WHERE row_num > 1" for table, key in SURPLUS_KEYS.items())
PREVIEW_TABLES_SQL = " UNION ALL ".join(
    f"SELECT * FROM ({_numbered(table, '')}) WHERE row_num <= 20" for table in TABLE_NAMES if table != "boarding_passes")
