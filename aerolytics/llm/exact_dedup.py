"""Exact deduplication: texts that agree once white space is deleted.

Rows are grouped by a 128-bit digest of the normalised text. The same aggregate keeps the
smallest and the largest text of each digest; if the two agree byte by byte, so does
everything between them, and no collision hides in the group. Aggregates combine before
the shuffle, so a group of copies sends one row per task however many copies it has.
Digests that do cover different texts are regrouped by the texts themselves.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolytics.llm.text import SPACE, stored, text_of

# Orders the rows of a group: most characters first, then the smallest id, missing ids last.
_BEST = ("_longest", "_no_id", "_id")


def _rows(docs: DataFrame, id_col: str, text_col: str, digest: Callable[[Column], Column]) -> DataFrame:
    text = text_of(text_col)
    bare = F.regexp_replace(text, f"[{SPACE}]+", "")
    return docs.select(
        F.col(id_col).alias("_id"), F.col(id_col).isNull().alias("_no_id"),
        (-F.char_length(text)).alias("_longest"), bare.alias("_bare"),
    ).withColumn("_digest", digest(F.col("_bare")))


def _verdicts(rows: DataFrame, groups: DataFrame, on: list[str], id_col: str) -> DataFrame:
    return rows.join(groups, on).select(
        F.col("_id").alias(id_col), F.col("_best._id").alias("keep_id"), F.col("_n").alias("group_size"),
        (F.struct(*_BEST) == F.col("_best")).alias("kept"), F.col("_sha").alias("text_sha256"))


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 digest: Callable[[Column], Column] = F.md5) -> DataFrame:
    """One row per row of ``docs``: its id, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Texts are equal when they agree after all white space is deleted. Of equal texts, the
    row with the most characters stays, then the one with the smallest id. A missing text
    equals the empty text. A missing id sorts last. Rows that repeat both the id and the
    text of the row that stays are that same document and stay with it. An empty table
    gives an empty result; other columns of ``docs`` are not looked at.
    """
    rows = _rows(docs, id_col, text_col, digest)
    best = F.min(F.struct(*_BEST)).alias("_best")
    groups = stored(rows.groupBy("_digest").agg(
        F.count("*").alias("_n"), best, (F.min("_bare") == F.max("_bare")).alias("_same")))
    hashed = rows.withColumn("_sha", F.sha2(F.col("_bare").cast("binary"), 256))
    out = _verdicts(hashed.drop("_bare"), groups.where("_same").drop("_same"), ["_digest"], id_col)
    mixed = groups.where(~F.col("_same")).select("_digest")
    if mixed.isEmpty():
        return out
    apart = hashed.join(mixed, "_digest", "left_semi")
    exact = apart.groupBy("_digest", "_bare").agg(F.count("*").alias("_n"), best)
    return out.unionByName(_verdicts(apart, exact, ["_digest", "_bare"], id_col))
