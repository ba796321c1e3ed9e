"""Data-quality audits: schema and null profiles, key checks, placeholders, references.

Each audit is a single aggregation per table (a partial aggregate per task and a tiny
final merge), so profiling a table costs one scan regardless of its size.
"""

from __future__ import annotations

from functools import reduce
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolytics.functions.expressions import ANY_SENTINEL
from aerolytics.operators.windows import balanced_row_number, semi_on_keys


# Values the audit treats as placeholders for a missing ticket number; matched exactly.
DEFAULT_PLACEHOLDERS = ("N/A", "-", "unknown", "0")


def _count_where(cond: Column) -> Column:
    """Rows where ``cond`` holds; NULL on an empty table, like ``SUM(CASE ...)``."""
    return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")


def column_profile(df: DataFrame, table_name: str, text_checks: bool = False,
                   placeholders: Sequence[str] = DEFAULT_PLACEHOLDERS) -> DataFrame:
    """One row per column of ``df`` with its position, type and value counts.

    Always gives ``table_name, position, column_name, data_type, null_count``; with
    ``text_checks`` also ``total_rows`` and, for string columns, ``empty_count``,
    ``placeholder_count`` and ``sentinel_count`` (NULL for other types). The counts of
    all columns come from one aggregation of the table.
    """
    fields = df.schema.fields
    aggs = [F.count("*").alias("_rows")]
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        aggs.append(F.count_if(c.isNull()).alias(f"n{i}"))
        if text_checks and isinstance(f.dataType, T.StringType):
            aggs.append(F.count_if(c == "").alias(f"e{i}"))
            aggs.append(F.count_if(c.isin(*placeholders)).alias(f"p{i}"))
            aggs.append(F.count_if(c == ANY_SENTINEL).alias(f"s{i}"))
    counts = df.agg(*aggs)
    null_long = F.lit(None).cast("bigint")
    rows = []
    for i, f in enumerate(fields):
        items = [F.lit(table_name).alias("table_name"), F.lit(i + 1).alias("position"),
                 F.lit(f.name).alias("column_name"),
                 F.lit(f.dataType.simpleString()).alias("data_type")]
        if text_checks:
            is_text = isinstance(f.dataType, T.StringType)
            items += [F.col("_rows").alias("total_rows"), F.col(f"n{i}").alias("null_count"),
                      (F.col(f"e{i}") if is_text else null_long).alias("empty_count"),
                      (F.col(f"p{i}") if is_text else null_long).alias("placeholder_count"),
                      (F.col(f"s{i}") if is_text else null_long).alias("sentinel_count")]
        else:
            items += [F.col(f"n{i}").alias("null_count")]
        rows.append(F.struct(*items))
    return counts.select(F.inline(F.array(*rows)))


def schema_overview(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Every column of every table with its type and NULL count."""
    parts = [column_profile(df, name) for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts).orderBy("table_name", "position")


def audit_data_quality(tables: Mapping[str, DataFrame],
                       placeholders: Sequence[str] = DEFAULT_PLACEHOLDERS) -> DataFrame:
    """Every column of every table profiled for NULL, empty, placeholder and ``\\N`` values."""
    parts = [column_profile(df, name, text_checks=True, placeholders=placeholders)
             for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts).orderBy("table_name", "position")


def table_preview(df: DataFrame, order_by: Sequence[str], n: int = 20) -> DataFrame:
    """The first ``n`` rows in a stable order (ascending, NULL first)."""
    return df.orderBy(*[F.asc_nulls_first(c) for c in order_by]).limit(n)


def key_cardinality(df: DataFrame, col: str) -> DataFrame:
    """``total, unique_values``: non-NULL values of ``col`` and distinct ones."""
    return df.agg(F.count(col).alias("total"), F.count_distinct(col).alias("unique_values"))


def _key_groups(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``total_rows, duplicate_rows`` for one key; NULL key values form one group."""
    return (df.groupBy(*keys).agg(F.count("*").alias("n"))
            .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_rows"),
                 F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows")))


def duplicate_count(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``duplicate_rows``: rows beyond the first of each key group."""
    return _key_groups(df, keys).select("duplicate_rows")


def duplicate_rows(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """The surplus rows of each key group, numbered within the group as ``row_num``.

    Only rows whose key repeats are sorted and numbered. Numbering uses
    ``balanced_row_number``, so a key value held by a large share of the rows (a
    placeholder ticket number, say) is spread over many tasks.
    """
    repeated = df.groupBy(*keys).agg(F.count("*").alias("_n")).where(F.col("_n") > 1)
    return balanced_row_number(semi_on_keys(df, repeated, keys), keys, order_by).where(F.col("row_num") > 1)


def key_uniqueness_audit(tables: Mapping[str, DataFrame],
                         keys: Sequence[tuple[str, Sequence[str]]]) -> DataFrame:
    """Rows and surplus rows for each (table, candidate key) in ``keys``."""
    parts = [
        _key_groups(tables[name].select(*cols), cols).select(
            F.lit(name).alias("table_name"), F.lit(",".join(cols)).alias("key_columns"),
            "total_rows", "duplicate_rows")
        for name, cols in keys
    ]
    return reduce(DataFrame.unionByName, parts)


def placeholder_profile(df: DataFrame, col: str,
                        tokens: Sequence[str] = DEFAULT_PLACEHOLDERS) -> DataFrame:
    """Rows, NULLs, empty strings and exact placeholder tokens in ``col``."""
    c = F.col(col)
    return df.agg(F.count("*").alias("total_rows"),
                  _count_where(c.isNull()).alias("null_count"),
                  _count_where(c == "").alias("empty_string_count"),
                  _count_where(c.isin(*tokens)).alias("placeholder_count"))


def sentinel_presence(df: DataFrame, cols: Sequence[str], sentinel: str = ANY_SENTINEL) -> DataFrame:
    """``present_rows``: rows where any of ``cols`` is non-NULL and differs from ``sentinel``."""
    present = reduce(lambda a, b: a | b,
                     [F.col(c).isNotNull() & (F.col(c) != sentinel) for c in cols])
    return df.agg(F.count_if(present).alias("present_rows"))


def _stacked_keys(tables: Mapping[str, DataFrame],
                  uses: Sequence[tuple[int, str, Sequence[str]]]) -> DataFrame:
    """``ref, key``: for each use ``(ref, table, columns)``, the table's rows as text keys.

    Uses of the same table are stacked by one ``inline`` over that table, so a table
    referenced several times (flights holds three references) is scanned once. Keys are
    arrays of the columns cast to text; the cast is exact, so matching stays exact.
    """
    by_table: dict[str, list[tuple[int, Sequence[str]]]] = {}
    for ref, table, cols in uses:
        by_table.setdefault(table, []).append((ref, cols))
    parts = [
        tables[table].select(F.inline(F.array(*[
            F.struct(F.lit(ref).alias("ref"), F.array(*[F.col(c).cast("string") for c in cols]).alias("key"))
            for ref, cols in entries
        ])))
        for table, entries in by_table.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def referential_integrity(tables: Mapping[str, DataFrame],
                          references: Sequence[tuple[str, Sequence[str], str, Sequence[str]]]) -> DataFrame:
    """Child rows, rows with a NULL reference and orphan rows, per reference.

    All references are checked in one pass: every child table is scanned once and
    yields a ``(reference, key)`` row per reference it holds; these are counted per
    distinct key (a partial aggregation, so a key held by a large share of the rows,
    like the busiest flight, collapses to one row per task), left-joined to the
    distinct parent keys stacked the same way, and summed per reference.
    """
    refs = list(references)
    spark = next(iter(tables.values())).sparkSession
    has_null = F.exists("key", lambda v: v.isNull())
    per_value = (_stacked_keys(tables, [(i, child, ccols) for i, (child, ccols, _, _) in enumerate(refs)])
                 .groupBy("ref", "key").agg(F.count("*").alias("_n")))
    parent_keys = (_stacked_keys(tables, [(i, parent, pcols) for i, (_, _, parent, pcols) in enumerate(refs)])
                   .where(~has_null).distinct().withColumn("_found", F.lit(True)))
    n = F.col("_n")
    counts = (per_value.join(parent_keys, ["ref", "key"], "left")
              .groupBy("ref")
              .agg(F.sum(n).alias("child_rows"),
                   F.sum(F.when(has_null, n)).alias("null_rows"),
                   F.sum(F.when(~has_null & F.col("_found").isNull(), n)).alias("orphan_rows")))
    labels = spark.createDataFrame(
        [(i, child, ",".join(ccols), parent) for i, (child, ccols, parent, _) in enumerate(refs)],
        "ref int, child_table string, child_columns string, parent_table string")
    zero = F.lit(0).cast("bigint")
    return (labels.join(counts, "ref", "left")
            .orderBy("ref")
            .select("child_table", "child_columns", "parent_table",
                    *[F.coalesce(F.col(c).cast("bigint"), zero).alias(c)
                      for c in ("child_rows", "null_rows", "orphan_rows")]))


def _as_text(df: DataFrame, table: str) -> DataFrame:
    """``table_name, row_num, row_values`` of numbered rows, their values as text."""
    values = F.array(*[F.col(c).cast("string") for c in df.columns if c != "row_num"])
    return df.select(F.lit(table).alias("table_name"), F.col("row_num").cast("int").alias("row_num"), values.alias("row_values"))


def surplus_rows(tables: Mapping[str, DataFrame], keys: Mapping[str, Sequence[str]]) -> DataFrame:
    """The surplus rows of every table, those after the first with the same key, in one list."""
    return reduce(DataFrame.unionByName, [
        _as_text(duplicate_rows(tables[name], key, tables[name].columns), name) for name, key in keys.items()])


def preview_tables(tables: Mapping[str, DataFrame], n: int = 20) -> DataFrame:
    """The first ``n`` rows of every table by all its columns, numbered, in one list."""
    def first(name: str, df: DataFrame) -> DataFrame:
        order = Window.partitionBy(F.lit(name)).orderBy(*[F.asc_nulls_first(c) for c in df.columns])
        return _as_text(table_preview(df, df.columns, n).withColumn("row_num", F.row_number().over(order)), name)

    return reduce(DataFrame.unionByName, [first(name, df) for name, df in tables.items()])
