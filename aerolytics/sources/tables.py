"""Read the raw airline tables from a folder of Parquet files.

Every table is read with its declared schema (``aerolytics.schemas``), so Spark neither
infers types nor reads columns a job does not select: the Parquet scan receives the
pruned read schema and any pushed-down filters.
"""

from __future__ import annotations

import contextlib
import os
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from aerolytics.schemas import SCHEMAS

# Tables substituted for a folder's files while a ``substituted`` block runs.
_SUBSTITUTES: dict[tuple[str, str], DataFrame] = {}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table ``name`` from ``data_dir`` with its declared schema."""
    sub = _SUBSTITUTES.get((os.path.normpath(data_dir), name))
    if sub is not None:
        return sub
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


@contextlib.contextmanager
def substituted(data_dir: str, tables: Mapping[str, DataFrame]) -> Iterator[None]:
    """Within the block, jobs reading ``data_dir`` get ``tables`` instead of its files.

    Used to hand many jobs one prepared copy of a table, such as deduplicated legs
    written once and bucketed, instead of each job preparing it again.
    """
    keys = [(os.path.normpath(data_dir), name) for name in tables]
    for key, df in zip(keys, tables.values()):
        _SUBSTITUTES[key] = df
    try:
        yield
    finally:
        for key in keys:
            _SUBSTITUTES.pop(key, None)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables, in the order named."""
    return [read_table(spark, data_dir, name) for name in names]
