"""Removal of lines that repeat an earlier line up to a few edits.

If two lines are within k edits and one is cut into k + 1 segments, at least one segment
stands unchanged in the other, and not far from its own place. So each line is filed under
its segments and looked up by the few substrings of its own that can match a segment of a
line of its length or slightly less. Digits tell readings, dates and prices apart, so only
lines with the same digits are compared. Where many different lines share a segment, those
whose characters and pairs of characters differ too much are told apart by a few bits each. What is left is compared by
a banded bit-parallel edit distance.

Lines that edits connect, directly or through others, form a class. Its first line in the
corpus stays, and those within the allowed edits of that line go. The rest of the class is
too far from what stays and goes only where it repeats word for word.
"""

from __future__ import annotations

import os
import sys
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolytics.llm import hashing
from aerolytics.llm.linking import classes
from aerolytics.llm.text import among, identified, same_row, small_or_not, small_set, stored

#: The most edits that a repeated line may have, and the characters that a line has for each edit.
EDITS, PER_EDIT = 2, 12
#: How many bits of ``parities`` an edit can turn.
TURNED = 6


def allowed(size: int, edits: int) -> int:
    """Edits that may part two lines of which the shorter has ``size`` characters."""
    return min(edits, size // PER_EDIT)


def digits(line: str) -> str:
    """All digits of ``line``."""
    return "".join(filter(str.isdigit, line))


def within(a: str, b: str, edits: int) -> bool:
    """Whether ``edits`` insertions, deletions and replacements turn ``a`` into ``b``.

    One machine word holds the differences along a band of the distance table: column by
    column it moves down the diagonal, then along the last row. What both lines begin with
    needs no edits.
    """
    alike = len(os.path.commonprefix([a, b]))
    a, b = a[alike:], b[alike:]
    if len(a) < len(b):
        a, b = b, a
    n, m = len(a), len(b)
    if n - m > edits or edits == 0:
        return a == b
    width = 2 * edits + 2
    full, top = (1 << width) - 1, 1 << (width - 1)
    # Bit `width - 1` is the diagonal on which a band of `edits` below ends.
    up, down, distance, along = full ^ ((1 << (width - edits - 1)) - 1), 0, edits, top >> 1
    for j, c in enumerate(b):
        shift = j + edits + 1 - width
        match, at = 0, a.find(c, max(shift, 0), shift + width)
        while at >= 0:
            match |= 1 << at - shift
            at = a.find(c, at + 1, shift + width)
        zero = ((((match & up) + up) ^ up) | match | down) & full
        right, left = (down | ~(zero | up)) & full, zero & up
        if j < n - edits:
            distance += not zero & top
        else:
            distance += bool(right & along) - bool(left & along)
            along >>= 1
        if distance > 2 * edits + 1:
            return False
        up, down = (left | ~((zero >> 1) | right)) & full, (zero >> 1) & right
    return distance <= edits


@lru_cache(1 << 14)
def _parts(size: int, edits: int) -> np.ndarray:
    """Where a line of ``size`` characters is looked at: rows of from, to, and which segment that is."""
    parts = []
    for length in range(size - edits, size + 1):
        shorter, most = size - length, allowed(length, edits)
        if shorter > most or not most:
            continue
        step, start = length // (most + 1), 0
        for i in range(most + 1):
            end = start + step + (i > most - length % (most + 1))
            low = max(0, start - i, start + shorter - (most - i))
            high = min(size - (end - start), start + i, start + shorter + (most - i))
            parts += [(at, at + end - start, length * (edits + 1) + i) for at in range(low, high + 1)]
            start = end
    return np.array(parts, "int64").reshape(-1, 3)


@lru_cache(1)
def _is_digit() -> np.ndarray:
    """Whether each code point is a digit."""
    return np.fromiter((chr(code).isdigit() for code in range(sys.maxunicode + 1)), bool)


def keys_of_lines(lines: list[str], edits: int) -> tuple[np.ndarray, np.ndarray]:
    """The keys under which lines are filed and by which they look for others, and how many each line has.

    A key is a hash of a segment, of which segment it is and of all digits of the line.
    """
    codes = np.frombuffer("".join(lines).encode("utf-32-le", "surrogatepass"), "uint32")
    bounds = np.cumsum([0, *map(len, lines)])
    digit = np.flatnonzero(_is_digit()[codes])
    cuts = np.searchsorted(digit, bounds)
    same = hashing.runs(codes[digit], hashing.WORD_BASES[1], cuts[:-1], cuts[1:])
    parts = [_parts(len(line), edits) for line in lines]
    many = [len(own) for own in parts]
    start, end, segment = np.concatenate(parts).T
    first = np.repeat(bounds[:-1], many)
    found = hashing.runs(codes, hashing.WORD_BASES[0], first + start, first + end)
    return hashing.mix(found + hashing.mix(np.repeat(same, many) + segment.astype("uint64"))).view("int64"), np.array(many)


def segment_keys(line: str, edits: int) -> set[int]:
    """The different keys of one line."""
    return set(keys_of_lines([line], edits)[0].tolist())


def parities(line: str) -> np.ndarray:
    """Five longs whose bits tell which characters and pairs of neighbours stand an odd number of times.

    An edit turns at most two bits of characters and four bits of pairs.
    """
    codes = np.frombuffer(line.encode("utf-32-le", "surrogatepass"), "uint32")
    pairs = (codes[:-1] * np.uint32(2654435761) ^ codes[1:] * np.uint32(2246822519)) >> 13
    odd = [np.bincount(codes & 63, minlength=64) & 1, np.bincount(pairs & 255, minlength=256) & 1]
    return np.packbits(np.concatenate(odd).astype("uint8")).view("int64")


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def near_lines(docs: DataFrame, edits: int = EDITS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: the ``row``, its ``text`` and ``gone``, the lines to remove.

    Lines end at line feeds and are numbered from 0. A line is removed if it equals an earlier
    one, of a document with a smaller id or before it in the same one, or if it has the digits
    of the first line of its class and few edits part the two: one for every ``PER_EDIT``
    characters, ``edits`` at most. Blank lines part paragraphs and stay. Missing and empty
    texts lose nothing. Rows that repeat an id and a text are one document; missing ids come
    first.
    """
    rows = identified(docs, id_col, text_col)
    places = rows.select("id", "tag", F.posexplode(_lines(F.col("text"))).alias("nth", "line")).where(F.col("line").rlike(r"\S"))
    places = places.withColumn("node", F.xxhash64("line"))
    long = places.where(F.char_length("line") >= PER_EDIT)

    def keyed(known: Broadcast | None) -> DataFrame:
        def keys_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            different = (batch.take(pa.array(np.unique(batch.column("node"), return_index=True)[1])) for batch in batches)
            for batch in hashing.parts(different, "line"):
                key, many = keys_of_lines(batch.column("line").to_pylist(), edits)
                of = np.repeat(batch.column("node").to_numpy(), many)
                if known:
                    stay = among(key, known.value)
                    key, of = key[stay], of[stay]
                yield pa.RecordBatch.from_pydict({"key": pa.array(key), "node": pa.array(of)})

        return long.select("node", "line").mapInArrow(keys_of, "key long, node long")

    # Most keys belong to one line and need no second look.
    shared = stored(keyed(None).groupBy("key").agg(F.min("node").alias("x"), F.max("node").alias("y")).where("x <> y").select("key"))
    known = small_set(shared)
    keys = keyed(known) if known else keyed(None).join(shared, "key")

    def texts_of(nodes: DataFrame) -> DataFrame:
        wanted = small_or_not(stored(nodes.select("node").distinct()))
        return long.join(wanted, "node").groupBy("node").agg(F.min("line").alias("line"))

    def marked(of: DataFrame) -> DataFrame:
        def marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                own = [parities(line) for line in batch.column("line").to_pylist()]
                yield pa.RecordBatch.from_pydict({"node": batch.column("node"), "marks": pa.array(own, pa.list_(pa.int64()))})

        of = stored(of)
        return of.join(texts_of(of).mapInArrow(marks, "node long, marks array<long>"), "node").withColumn(
            "room", F.lit(TURNED * edits / 2))

    def linked(pairs: DataFrame) -> DataFrame:
        def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                good = [digits(x) == digits(y) and within(x, y, allowed(min(len(x), len(y)), edits)) for x, y in zip(batch.column("x").to_pylist(), batch.column("y").to_pylist(), strict=True)]
                yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

        pairs = stored(pairs)
        texts = stored(texts_of(pairs.select(F.explode(F.array("a", "b")).alias("node"))))
        return (pairs.join(texts.select(F.col("node").alias("a"), F.col("line").alias("x")), "a")
                .join(texts.select(F.col("node").alias("b"), F.col("line").alias("y")), "b")
                .where(F.abs(F.char_length("x") - F.char_length("y")) <= edits)
                .select("a", "b", "x", "y").mapInArrow(near, "a long, b long"))

    at = places.select("node", F.struct("id", "tag", "nth").alias("at"))
    found = small_or_not(stored(classes(keys, linked, marked)))
    first = at.join(found, "node").groupBy("class").agg(F.min_by("node", "at").alias("a"))
    # Only lines near the first of their class repeat it; the others count for themselves.
    repeats = linked(found.join(first, "class").where("node <> a").select("a", F.col("node").alias("b")))
    repeats = small_or_not(stored(repeats.select(F.col("b").alias("node"), F.col("a").alias("class"))))
    at = at.join(repeats, "node", "left").select(F.coalesce("class", "node").alias("class"), "at")
    first = at.groupBy("class").agg(F.min("at").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    gone = (at.join(first, "class").where("at > first").groupBy("at.id", "at.tag")
            .agg(F.sort_array(F.collect_set("at.nth")).alias("gone")))
    gone = small_or_not(stored(gone), 2 + F.size("gone"))
    return rows.alias("a").join(gone.alias("b"), same_row("a", "b"), "left").select(
        "row", "text", F.coalesce("gone", F.array().cast("array<int>")).alias("gone"))


def remaining_text() -> Column:
    """``text`` without the lines whose numbers are in the sorted array ``gone``."""
    gaps = F.arrays_zip(F.concat(F.array(F.lit(0)), F.transform("gone", lambda x: x + 1)).alias("a"),
                        F.concat("gone", F.array(F.size(_lines(F.col("text"))))).alias("b"))
    lines = F.transform(F.array(_lines(F.col("text"))), lambda all_lines: F.flatten(F.transform(
        gaps, lambda g: F.slice(all_lines, g["a"] + 1, g["b"] - g["a"]))))
    return F.when(F.size("gone") == 0, F.col("text")).otherwise(F.array_join(lines[0], "\n"))


def without_near_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with every text cut; a document that loses all but white space goes.

    Columns and their types stay the same, and so do documents that lose no line.
    """
    found = near_lines(docs, id_col=id_col, text_col=text_col).withColumn("left", remaining_text())
    return found.where((F.size("gone") == 0) | F.col("left").rlike(r"\S")).select(*[
        (F.when(F.size("gone") == 0, F.col("row")[c]).otherwise(F.col("left")) if c == text_col else F.col("row")[c]).alias(c)
        for c in docs.columns])
