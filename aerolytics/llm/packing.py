"""Packing documents into training sequences of a fixed length.

Documents are tokenized where they lie. How to fill the sequences depends only on how many
pieces there are of each length, and there are no more lengths than tokens in a sequence,
so one small table of counts reaches the driver at any size of the corpus. Bin completion
plans the fillings there, and Spark then gives every piece its place in the plan.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolytics.llm import hashing
from aerolytics.llm.text import stored, text_of

#: How the byte-level vocabulary splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The text that is a token of its own, with the id after those of the vocabulary.
MARKER = "<|endoftext|>"
#: Words whose ids a task remembers before it starts afresh.
REMEMBERED = 100_000
#: Fillings that the search for a better plan looks at.
EFFORT = 20_000


class WordIds:
    """Token ids of texts, as little-endian bytes of four per id.

    The vocabulary never merges across the start of " word", so the ids of a text are those
    of its words, each with the space before it, and those can be remembered. White space
    that stands together can merge; texts that have it are encoded whole.
    """

    def __init__(self, ranks_file: str):
        import re

        import tiktoken

        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._encoding = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={MARKER: len(ranks)})
        self._together = re.compile(r"\s\s").search
        self._known: dict[str, bytes] = {}

    def _bytes(self, text: str) -> bytes:
        ids = self._encoding.encode(text, allowed_special="all") if MARKER in text else self._encoding.encode_ordinary(text)
        return np.array(ids, "<u4").tobytes()

    def __call__(self, text: str) -> bytes:
        if self._together(text) or not text:
            return self._bytes(text)
        if len(self._known) > REMEMBERED:
            self._known.clear()
        known, out = self._known, []
        first, *rest = text.split(" ")
        if first:
            out.append(self._bytes(first))
        for word in rest:
            ids = known.get(word)
            if ids is None:
                ids = known[word] = self._bytes(" " + word)
            out.append(ids)
        return b"".join(out)


def _pieces(docs: DataFrame, ranks_file: str, size: int, with_ids: bool) -> DataFrame:
    """Every document's pieces; ``part`` and ``nth`` number the pieces of a length."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, seen = WordIds(ranks_file), TaskContext.get().partitionId(), np.zeros(size + 1, "int64")
        # The ids of few texts at a time keep what a task holds small.
        for batch in hashing.parts(batches):
            rows: list[list] = [[] for _ in range(8 + with_ids)]
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                ids = encode(text) + bytes(4)
                total = len(ids) // 4
                start, end, piece = 0, (total - 1) % size + 1, 0
                while start < total:
                    own = ids[4 * start:4 * end]
                    length = end - start
                    row = (doc, piece, start, length, zlib.crc32(own), part, int(seen[length]), total, own)
                    for column, value in zip(rows, row, strict=False):
                        column.append(value)
                    seen[length] += 1
                    start, end, piece = end, end + size, piece + 1
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(rows, types, strict=True)], names)

    id_type = docs.schema[0].dataType.simpleString()
    arrow = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[id_type]
    names = ["id", "piece", "start", "length", "crc32", "part", "nth", "total"] + ["ids"] * with_ids
    types = [arrow, pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64()] + [pa.binary()] * with_ids
    schema = f"id {id_type}, piece int, start long, length long, crc32 long, part int, nth long, total long"
    return docs.mapInArrow(cut, schema + ", ids binary" * with_ids)


class Sums:
    """Which sums the pieces that are left can make.

    Bit ``s`` of ``upto[x]`` tells whether pieces no longer than ``x`` add up to ``s``. From one
    call to the next, only what a changed count can change is computed again.
    """

    def __init__(self, size: int) -> None:
        self.size, self.upto = size, [1] * (size + 1)
        self.most = size // np.maximum(np.arange(size + 1), 1)
        self.counts = np.zeros(size + 1, "int64")

    def of(self, left: np.ndarray) -> None:
        counts = np.minimum(left, self.most)
        changed = np.flatnonzero(counts != self.counts)
        if not len(changed):
            return
        self.counts, full = counts, (1 << self.size + 1) - 1
        sums = self.upto[int(changed[0]) - 1]
        for x, n in enumerate(counts[changed[0]:].tolist(), int(changed[0])):
            step = 1
            while n > 0:
                sums |= sums << x * min(step, n) & full
                n, step = n - step, 2 * step
            self.upto[x] = sums

    def making(self, total: int, longest: int) -> Iterator[tuple[int, ...]]:
        """Every set of pieces up to ``longest`` that adds up to ``total``, the longest pieces first."""
        if not total:
            yield ()
        for x in range(min(total, longest), 0, -1):
            if not self.upto[x] >> total & 1:
                return
            for n in range(min(int(self.counts[x]), total // x), 0, -1):
                if self.upto[x - 1] >> total - n * x & 1:
                    for rest in self.making(total - n * x, x - 1):
                        yield (x,) * n + rest

    def improvable(self, sizes: tuple[int, ...], waste: int) -> bool:
        """Whether one longer piece could stand for some of ``sizes``, which then fit elsewhere instead of it."""
        one, several = 0, 0
        for x in sizes:
            several |= (one | several) << x
            one |= 1 << x
        there = sum(1 << x for x in np.flatnonzero(self.counts[:sum(sizes) + waste + 1]).tolist() if self.counts[x] > sizes.count(x))
        return any(several << w & there or w and one << w & there for w in range(waste + 1))

    def fillings(self, room: int) -> Iterator[tuple[int, ...] | None]:
        """The sets of pieces that fit into ``room``, least waste first, then the longest pieces.

        None stands for a set that is no better than another one.
        """
        for total in range(room, -1, -1):
            if self.upto[room] >> total & 1:
                for k, sizes in enumerate(self.making(total, room)):
                    yield sizes if not k and total == room or not self.improvable(sizes, room - total) else None


def fewest(counts: np.ndarray, size: int) -> int:
    """A number of sequences that no packing can go below."""
    lengths = np.arange(size + 1)
    best = -(-int((counts * lengths).sum()) // size)
    for small in range(1, size // 2 + 1):
        # Pieces too long to stand with one of length `small` need sequences of their own;
        # the others longer than half need one each and leave room for the rest.
        alone = int(counts[size - small + 1:].sum())
        large = counts[size // 2 + 1:size - small + 1]
        room = int((large * (size - lengths[size // 2 + 1:size - small + 1])).sum())
        rest = int((counts[small:size // 2 + 1] * lengths[small:size // 2 + 1]).sum())
        best = max(best, alone + int(large.sum()) + max(0, -(-(rest - room) // size)))
    return best


Plan = list[tuple[tuple[int, ...], int]]


def _search(counts: np.ndarray, size: int, waste: float, turns: int, sums: Sums, effort: float) -> tuple[Plan | None, float]:
    """A plan that loses ``waste`` at most and departs from best fit ``turns`` times, and the effort left.

    Every sequence begins with the longest piece left. Best fit gives it the first filling,
    as often as the counts allow. Each later filling is one more turn, and so is each halving
    of how often it is used; with enough turns that reaches every plan.
    """
    steps: Plan = []
    # What to try at each step, the best last: counts, waste and turns before it, its filling and how often.
    ahead: list[list[tuple]] = []
    left = counts
    while True:
        there = np.flatnonzero(left)
        if not len(there):
            return steps, effort
        longest, options = int(there[-1]), []
        after = left.copy()
        after[longest] -= 1
        sums.of(after)
        k = 0
        for filling in sums.fillings(size - longest):
            effort -= 1
            lost = size - longest - sum(filling or ())
            if effort < 0 or k > turns or filling is not None and lost > waste:
                break
            if filling is None:
                continue
            sizes = (longest, *filling)
            often = min(int(left[x]) // sizes.count(x) for x in set(sizes))
            for halved in range(min(turns - k, often.bit_length() - 1) + 1):
                if (often >> halved) * lost <= waste:
                    options.append((k + halved, sizes, often >> halved, lost))
            k += 1
        if effort < 0:
            return None, effort
        options.sort(key=lambda o: -o[0])
        ahead.append([(left, waste, turns, *o) for o in options])
        while ahead and not ahead[-1]:
            ahead.pop()
        if not ahead:
            return None, effort
        left, waste, turns, used, sizes, often, lost = ahead[-1].pop()
        del steps[len(ahead) - 1:]
        left = left.copy()
        for x in sizes:
            left[x] -= often
        waste, turns = waste - often * lost, turns - used
        steps.append((sizes, often))


def plan(counts: np.ndarray, size: int, effort: int = EFFORT) -> Plan:
    """Fillings and how often to use each, so that ``counts[n]`` pieces of each length n fit.

    Completes the sequence of the longest piece first, with the filling that wastes least,
    as often as the counts allow. That best fit is the first solution. While it needs more
    sequences than the lower bound, the search branches at every step, first into plans that
    depart from best fit once, then twice and so on, and drops a branch once its waste rules
    out a better total. ``effort`` is how many fillings it looks at after the first solution.
    """
    total, bound, sums = int((counts * np.arange(size + 1)).sum()), fewest(counts, size), Sums(size)
    number = lambda steps: sum(times for _, times in steps)
    best, _ = _search(counts, size, np.inf, 0, sums, np.inf)
    turns, left = 1, float(effort)
    while number(best) > bound and left > 0:
        better, left = _search(counts, size, (number(best) - 1) * size - total, turns, sums, left)
        best, turns = better or best, turns if better else turns + 1
    return best


def packed(docs: DataFrame, ranks_file: str | None = None, size: int = 2048, id_col: str = "doc_id",
           text_col: str = "text", with_ids: bool = False, effort: int = EFFORT) -> DataFrame:
    """Where every piece of every document stands: one row per piece.

    A document is its token ids and a final 0. One longer than ``size`` is cut into pieces
    of ``size``, the first of which may be shorter. ``id``, ``piece``, ``start``, ``length``,
    ``crc32`` describe the piece, ``sequence_id`` and ``offset`` its place, and ``ids`` holds
    its token ids if asked for. A missing or empty text is the single id 0. Repeated rows
    and ids are packed once each. An empty table gives an empty result.
    ``effort`` is the number of fillings that the search for a better plan looks at.
    """
    ranks_file = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = stored(_pieces(docs.select(F.col(id_col).alias("id"), text_of(text_col).alias("text")), ranks_file, size, with_ids))
    per_part = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    counts = np.zeros(size + 1, "int64")
    for length, n in per_part.groupBy("length").agg(F.sum("n")).collect():  # at most `size` rows
        counts[length] = n
    # For each length, the pieces number `first` and on go to sequences `sequence` and on.
    slots: dict[int, list[tuple[int, int, int]]] = {}
    given, sequence = np.zeros(size + 1, "int64"), 0
    for sizes, times in plan(counts, size, effort):
        offset = 0
        for x in sizes:
            slots.setdefault(x, []).append((int(given[x]), sequence, offset))
            given[x] += times
            offset += x
        sequence += times
    table = {x: np.array(rows).T for x, rows in slots.items()}

    # Only lengths and numbers leave the JVM; the token ids, by far the most bytes, stay there.
    @F.arrow_udf("sequence_id long, offset long")
    def place(length: pa.Array, nth: pa.Array) -> pa.Array:
        length, nth = length.to_numpy(zero_copy_only=False), nth.to_numpy(zero_copy_only=False)
        at, offset = np.empty(len(nth), "int64"), np.empty(len(nth), "int64")
        for x in np.unique(length):
            own = length == x
            first, sequences, offsets = table[int(x)]
            k = np.searchsorted(first, nth[own], "right") - 1
            at[own], offset[own] = sequences[k] + nth[own] - first[k], offsets[k]
        return pa.StructArray.from_arrays([pa.array(at), pa.array(offset)], ["sequence_id", "offset"])

    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = per_part.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    placed = pieces.join(earlier, ["length", "part"]).withColumn("place", place("length", F.col("nth") + F.col("earlier")))
    return placed.select(*[c for c in pieces.columns if c not in ("nth", "part")], "place.*")
