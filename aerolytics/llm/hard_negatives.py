"""Hard negatives: vectors of other labels that are almost as close to an anchor as its positives.

Components are rounded down to whole numbers, so scores are exact inner products. They are
added up from tables: for every eight dimensions of an anchor, a table holds the sums of all
256 subsets of its components. The bits of one rank of a candidate's eight components are a
byte that looks up such a sum. The sums of the highest rank are doubled and those of the next
rank added, down to the lowest.

Anchors go through all vectors in blocks of a fixed size. A task keeps only the best few rows
of each anchor, so little is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolytics.llm.text import stored

#: Whole steps of a component from 0 to 1, and the magnitude from which a component is no embedding's.
STEPS, TOO_LARGE = 256, 2.0**18
#: Anchors that are sent to the executors at once, anchors of a table and rows that look up in it.
BLOCK, TOGETHER, ROWS = 16_384, 64, 1024


def _whole(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Vectors as rows of whole numbers, short ones filled with zeros, and which are usable."""
    column = column.cast(pa.large_list(pa.float64()))
    sizes = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False).astype("int64")
    inside = np.arange(sizes.max(initial=0)) < sizes[:, None]
    matrix = np.zeros(inside.shape)
    matrix[inside] = column.flatten().to_numpy(zero_copy_only=False)
    good = (np.abs(matrix) < TOO_LARGE).all(1) & column.is_valid().to_numpy(zero_copy_only=False)
    return np.floor(STEPS * np.where(good[:, None], matrix, 0)).astype("int64"), good


class Candidates:
    """Rows of whole numbers, packed into one byte for each rank of bits and eight dimensions."""

    def __init__(self, matrix: np.ndarray) -> None:
        self.low = matrix.min(0) if len(matrix) else np.zeros(matrix.shape[1], "int64")
        above = matrix - self.low
        ranks = range(int(above.max(initial=0)).bit_length())
        self.ranks = [np.packbits((above >> r) & 1, axis=1, bitorder="little") for r in reversed(ranks)]

    def tables(self, anchors: np.ndarray) -> np.ndarray:
        """For every eight dimensions, the sum of each subset of the anchors' components."""
        # Narrow numbers are faster; no partial sum passes this bound.
        narrow = int(np.abs(anchors).sum(1).max(initial=0)) << len(self.ranks) < 2**31
        anchors = np.pad(anchors, ((0, 0), (0, -anchors.shape[1] % 8))).astype("int32" if narrow else "int64")
        groups = anchors.reshape(len(anchors), -1, 8).transpose(1, 2, 0)
        sums = np.zeros((len(groups), 256, len(anchors)), anchors.dtype)
        for i in range(8):
            sums[:, 1 << i:2 << i] = sums[:, :1 << i] + groups[:, i, None]
        return sums

    def scores(self, tables: np.ndarray, start: int, end: int) -> np.ndarray:
        """What the rows from ``start`` to ``end`` score with each anchor, less its product with ``low``."""
        total = np.zeros((end - start, tables.shape[2]), tables.dtype)
        found = np.empty_like(total)
        for packed in self.ranks:
            total += total
            for group, table in enumerate(tables):
                np.take(table, packed[start:end, group], axis=0, out=found, mode="clip")
                total += found
        return total


@dataclass
class Wanted:
    """Anchors, and for each of them ranges of scores, ``low`` to ``high``, whose best rows are wanted."""

    ids: np.ndarray
    labels: pa.Array
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray


class Best:
    """The best rows seen of every range, and from which score on a row is among them."""

    def __init__(self, wanted: Wanted, most: int) -> None:
        self.most, self.ranges = most, wanted.low.shape[1]
        self.least, self.high = wanted.low.copy(), wanted.high
        self.slot, self.id, self.score = (np.zeros(0, "int64") for _ in range(3))

    def add(self, scores: np.ndarray, fits: np.ndarray, ids: np.ndarray, anchors: np.ndarray) -> None:
        """Take in what rows ``ids`` score with ``anchors``, where that ``fits``."""
        slot, id_, score = [self.slot], [self.id], [self.score]
        for r in range(self.ranges):
            row, col = np.nonzero(fits & (scores >= self.least[anchors, r]) & (scores <= self.high[anchors, r]))
            slot.append(anchors[col] * self.ranges + r)
            id_.append(ids[row])
            score.append(scores[row, col])
        if sum(map(len, slot)) == len(self.slot):
            return
        slot, id_, score = np.concatenate(slot), np.concatenate(id_), np.concatenate(score)
        order = np.lexsort((id_, -score, slot))
        order = order[np.arange(len(order)) - np.searchsorted(slot[order], slot[order]) < self.most]
        self.slot, self.id, self.score = slot[order], id_[order], score[order]
        # A range that is full takes only rows at least as good as its last.
        full = np.flatnonzero(np.bincount(self.slot, minlength=self.least.size) == self.most)
        self.least.reshape(-1)[full] = self.score[np.searchsorted(self.slot, full, "right") - 1]


def _search(wanted: Wanted, same: bool, most: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Find the ``most`` best rows of each range in a task's rows, of the anchor's own label only or of others only."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, width = pc.unique(wanted.labels), wanted.vectors.shape[1]
        own, best = pc.index_in(wanted.labels, value_set=known).to_numpy(), Best(wanted, most)
        for batch in batches:
            matrix, good = _whole(batch.column("vector"))
            matrix = np.pad(matrix[:, :width], ((0, 0), (0, max(0, width - matrix.shape[1]))))
            labels = pc.fill_null(pc.index_in(batch.column("label"), value_set=known), -1).to_numpy()
            ids = pc.fill_null(batch.column("id"), 0).to_numpy()
            if same:
                parts = [(np.flatnonzero(good & (labels == x)), np.flatnonzero(own == x)) for x in np.unique(labels[labels >= 0])]
            else:
                parts = [(np.flatnonzero(good), np.arange(len(own)))] if len(own) else []
            for rows, anchors in parts:
                candidates = Candidates(matrix[rows])
                for some in np.split(anchors, range(TOGETHER, len(anchors), TOGETHER)):
                    tables, base = candidates.tables(wanted.vectors[some]), wanted.vectors[some] @ candidates.low
                    for start in range(0, len(rows), ROWS):
                        at = rows[start:start + ROWS]
                        fits = ids[at, None] != wanted.ids[some] if same else labels[at, None] != own[some]
                        best.add(candidates.scores(tables, start, start + len(at)) + base, fits, ids[at], some)
        anchor = best.slot // best.ranges
        yield pa.RecordBatch.from_pydict({
            "anchor": pa.array(anchor), "range": pa.array(best.slot % best.ranges), "anchor_id": pa.array(wanted.ids[anchor]),
            "id": pa.array(best.id), "score": pa.array(best.score)})

    return search


def hard_negatives(vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 5, percent: int = 80,
                   id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding") -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``, ``negative_score``.

    Anchors are the rows that fulfil ``anchor``. A row's score is its inner product with the
    anchor, of components times 256 rounded down; of equal scores, the smaller id comes first.
    An anchor's positives are its first other rows of the same label. For each positive, its
    negatives are the first rows of other labels that score at least ``percent`` percent of
    the positive and not more than it. ``rank`` counts them from 1; a positive without one has
    no row.

    Ids are whole numbers. Rows without an id, a label, a vector or one of its components take
    no part, nor do those with a component that is not finite or reaches 2**18. A short vector
    counts as filled up with zeros. Rows that share an id are rows of their own, but no
    positives of each other.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"),
                          F.col(vector_col).alias("vector"), anchor.alias("anchor")).where("id is not null and label is not null")
    anchors, rows = stored(rows.where("anchor").drop("anchor")), rows.drop("anchor")
    blocks = anchors.count() // BLOCK + 1
    order = Window.partitionBy("anchor", "range").orderBy(F.desc("score"), "id")

    def found(wanted: Wanted, same: bool, most: int) -> DataFrame:
        return (rows.mapInArrow(_search(wanted, same, most), "anchor long, range long, anchor_id long, id long, score long")
                .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most))

    def mined(block: int) -> DataFrame:
        some = anchors.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow()
        matrix, good = _whole(some.column("vector").combine_chunks())
        wanted = Wanted(some.column("id").to_numpy()[good], some.column("label").combine_chunks().filter(pa.array(good)), matrix[good],
                        np.full((good.sum(), 1), -2**62), np.full((good.sum(), 1), 2**62))
        close = stored(found(wanted, True, positives))
        at, rank, score = (close.select("anchor", "rank", "score").toArrow().column(i).to_numpy() for i in range(3))
        # No score lies in the range of a positive that is missing.
        ranges = replace(wanted, low=np.full((good.sum(), positives), 1), high=np.full((good.sum(), positives), 0))
        ranges.low[at, rank - 1], ranges.high[at, rank - 1] = -(-percent * score // 100), score
        near = found(ranges, False, negatives)
        return near.join(close.select("anchor", (F.col("rank") - 1).cast("long").alias("range"), F.col("id").alias("positive_id"),
                                      F.col("score").alias("positive_score")), ["anchor", "range"]).select(
            "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))

    return reduce(DataFrame.unionByName, map(mined, range(blocks)))
