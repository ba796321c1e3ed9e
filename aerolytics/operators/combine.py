"""Combine one-row aggregates of different tables without a cross join."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def one_row(*parts: DataFrame) -> DataFrame:
    """Merge one-row DataFrames with disjoint columns into a single row.

    Each part is widened with NULL columns, the parts are unioned and collapsed by one
    global ``max`` per column. Every part is a one-row aggregate, so the final step
    handles as many rows as there are parts.
    """
    columns: list[str] = []
    types = {}
    for p in parts:
        for f in p.schema.fields:
            columns.append(f.name)
            types[f.name] = f.dataType
    widened = [
        p.select(*[
            (F.col(c) if c in p.columns else F.lit(None).cast(types[c])).alias(c)
            for c in columns
        ])
        for p in parts
    ]
    union = reduce(DataFrame.unionByName, widened)
    return union.agg(*[F.max(c).alias(c) for c in columns])
