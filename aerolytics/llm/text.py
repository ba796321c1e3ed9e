"""Text conventions and Spark helpers that the corpus operators share."""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolytics.session import work_root

#: White space between words: the space and the ASCII control characters tab to carriage return.
SPACE = r"\x20\x09-\x0D"
#: Rows of a table that may be sent to every executor.
SMALL = 3_000_000


def text_of(column: str) -> Column:
    """The text of ``column``; a missing text counts as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def words_of(text: Column) -> Column:
    """The words of ``text``: its longest runs without white space, unchanged."""
    return F.array_remove(F.split(text, f"[{SPACE}]+"), "")


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back from there."""
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def small_or_not(df: DataFrame, size: Column | None = None) -> DataFrame:
    """The stored table ``df``, marked for broadcast if it is small enough for that.

    ``size`` counts the values of a row that holds arrays. A larger table stays as it is,
    and Spark joins it by a shuffle.
    """
    total = df.agg(F.sum(F.lit(1) if size is None else size)).first()[0] or 0
    return F.broadcast(df) if total <= SMALL else df


def small_set(df: DataFrame) -> Broadcast | None:
    """The only column of the stored table ``df``, a long, as a sorted array on every executor.

    None if the table is too large to be sent there; it must be joined then.
    """
    if df.count() > SMALL:
        return None
    values = df.toArrow().column(0).combine_chunks().to_numpy(zero_copy_only=False).astype("int64")
    return df.sparkSession.sparkContext.broadcast(np.sort(values))


def among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which of ``values`` occur in the sorted array ``known``."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def identified(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``row``, ``id``, ``tag``, ``text``: each row whole, and its id and text once more.

    The tag tells texts of one id apart. It is 0 as long as no id repeats. Rows that repeat
    both id and text are the same document. A missing id is an id like any other.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), text_of(text_col).alias("text"))
    unique = rows.groupBy("id").count().where("count > 1").isEmpty()
    return rows.select("row", "id", (F.lit(0) if unique else F.xxhash64("text")).cast("long").alias("tag"), "text")


def same_row(a: str, b: str) -> Column:
    """Whether the aliased tables ``a`` and ``b`` mean the same document."""
    return F.col(f"{a}.id").eqNullSafe(F.col(f"{b}.id")) & (F.col(f"{a}.tag") == F.col(f"{b}.tag"))
