"""Removal of passages that already stand elsewhere in the corpus.

Every window of a fixed number of words gets a rolling hash. Spark counts the hashes, and
each window whose words occur earlier is removed; overlapping windows merge into maximal
intervals.

Most windows are unique, and it would be a waste to send them all across the network. The
smallest hash among the shorter grams inside a window is the same wherever the window
occurs. Neighbouring windows mostly share it, so there are far fewer of these anchors than
windows. They are counted first, and only windows whose anchor repeats are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolytics.llm import hashing
from aerolytics.llm.text import identified, same_row, small_or_not, stored, words_of


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive values."""
    have = 1
    while 2 * have <= width:
        values, have = np.minimum(values[:-have], values[have:]), 2 * have
    return np.minimum(values[:len(values) - (width - have)], values[width - have:])


def _anchored(rows: DataFrame, width: int, gram: int, with_windows: bool) -> DataFrame:
    """One row per place of an anchor, or per run of neighbouring windows that share one.

    ``anchor`` is the smallest gram hash of a window. With windows, ``start`` is the first
    word of the run and ``hashes`` has the hash of each of its windows.
    """
    span = width - gram + 1

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in hashing.parts(batches):
            words, bounds = hashing.words(batch.column("text"))
            hashes, starts = hashing.windows(words, bounds, width)
            if not len(starts):
                continue
            grams = np.zeros(len(words), "uint64")
            values, at = hashing.windows(words, bounds, gram, hashing.WORD_BASES[1])
            grams[at] = values
            anchors = _least(grams, span)[starts]
            if not with_windows:
                # A gram is an anchor if it is the smallest of any window around it.
                around = np.zeros(len(words) + span - 1, "uint64")
                around[starts + span - 1] = anchors
                places = grams[at][~_least(~around, span)[at] == grams[at]]
                yield pa.RecordBatch.from_pydict({"anchor": pa.array(places.view("int64"))})
                continue
            first = np.flatnonzero(np.r_[True, (anchors[1:] != anchors[:-1]) | (np.diff(starts) != 1)])
            text = np.searchsorted(bounds, starts[first], "right") - 1
            own = pa.array(text)
            yield pa.RecordBatch.from_pydict({
                "anchor": pa.array(anchors[first].view("int64")),
                "id": batch.column("id").take(own), "tag": batch.column("tag").take(own),
                "start": pa.array((starts[first] - bounds[text]).astype("int32")),
                "hashes": pa.ListArray.from_arrays(pa.array(np.r_[first, len(starts)].astype("int32")), pa.array(hashes.view("int64")))})

    schema = "anchor long"
    if with_windows:
        schema += f", id {rows.schema['id'].dataType.simpleString()}, tag long, start int, hashes array<long>"
    return rows.mapInArrow(runs, schema)


def _intervals(starts: Column, width: int) -> dict[str, Column]:
    """Where the merged windows begin and end, given their sorted starts."""
    return {"begins": F.filter(starts, lambda s, i: (i == 0) | (s - F.get("starts", i - 1) > width)),
            "ends": F.transform(F.filter(starts, lambda s, i: F.coalesce(F.get("starts", i + 1) - s > width, F.lit(True))), lambda s: s + width)}


def repeated_passages(docs: DataFrame, width: int = 20, gram: int = 8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``id``, its ``words`` and what to remove of them.

    ``begins`` and ``ends`` bound the intervals of words to remove. A window is removed if
    its words also start earlier: in a document with a smaller id, or before it in the same
    one. Earlier occurrences are judged on the input, so one that is itself removed counts.
    Texts of fewer than ``width`` words, empty and missing ones lose nothing. Where several
    texts share an id, one of them counts as the earlier; rows that repeat an id and a text
    are one document. Missing ids come first.

    Windows are equal if their 64-bit hashes and those of their anchors' grams are.
    """
    rows = identified(docs, id_col, text_col).drop("row")
    anchors = stored(_anchored(rows, width, gram, False).groupBy("anchor").count().where("count > 1").select("anchor"))
    runs = _anchored(rows, width, gram, True).join(small_or_not(anchors), "anchor")
    windows = runs.select("id", "tag", "start", F.posexplode("hashes").alias("nth", "hash")).select(
        "hash", F.struct("id", "tag", (F.col("start") + F.col("nth")).alias("start")).alias("at"))
    first = windows.groupBy("hash").agg(F.min("at").alias("first"))
    removed = (windows.join(first, "hash").where(F.col("at") > F.col("first"))
               .groupBy("at.id", "at.tag").agg(F.sort_array(F.collect_set("at.start")).alias("starts")))
    removed = stored(removed.select("id", "tag", *[c.alias(k) for k, c in _intervals(F.col("starts"), width).items()]))
    none = F.array().cast("array<int>")
    return rows.alias("a").join(small_or_not(removed, 2 + 2 * F.size("begins")).alias("b"), same_row("a", "b"), "left").select(
        "a.id", words_of(F.col("text")).alias("words"), F.coalesce("begins", none).alias("begins"), F.coalesce("ends", none).alias("ends"))


def remaining_words() -> Column:
    """What is left of ``words`` outside the intervals from ``begins`` to ``ends``."""
    gaps = F.arrays_zip(F.concat(F.array(F.lit(0)), "ends").alias("a"), F.concat("begins", F.array(F.size("words"))).alias("b"))
    return F.flatten(F.transform(gaps, lambda g: F.slice("words", g["a"] + 1, g["b"] - g["a"])))
