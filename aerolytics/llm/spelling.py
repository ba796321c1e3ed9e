"""Spelling variants: words of the corpus one edit apart, and the form that each is a variant of.

Listing all edits of a word makes hundreds of strings, of which few are words. So the edits
are made as hashes only and looked up in Bloom filters of the vocabulary, one shard for each
length, which every executor holds. What the filters let through is joined to the vocabulary
itself, which removes their errors.

Every pair of near words is found once: from the longer word by deleting a letter, or, of
equal length, from the word whose letter comes later by putting in an earlier one.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolytics.llm.hashing import mix
from aerolytics.llm.text import stored

#: Letters of a word, in code-point order: a to z and the Latin letters U+00C0 to U+00FF.
LETTERS = "".join(map(chr, [*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)]))
#: Bits of filter per word, and the most 64-bit cells that the filters take together (64 MB).
#: A vocabulary too large for that makes more false positives, not other results.
BITS, CELLS = 16, 1 << 23
#: Different words that a task counts before it passes the counts on.
_COUNTED = 500_000
#: Words whose edits one task looks up, about.
PROBED = 100_000
#: Letters of the words whose edits are looked up at once.
_AT_ONCE = 1 << 16
_RUN = re.compile(f"[{LETTERS}]+")

_BASE = 0x9E3779B97F4A7C15
_VALUES = np.random.default_rng(11).integers(1, 2**63, 256, "uint64")


def word_counts(docs: DataFrame, text_col: str = "text", least_letters: int = 6, least_count: int = 5) -> DataFrame:
    """``word``, ``n`` of the words long and common enough.

    A word is a longest run of letters, with A to Z in lower case. Missing texts have none.
    """
    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out() -> pa.RecordBatch:
            words = {w: n for w, n in seen.items() if len(w) >= least_letters}
            return pa.RecordBatch.from_pydict({"word": pa.array(list(words), pa.string()), "n": pa.array(list(words.values()), pa.int64())})

        seen: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column("text").cast(pa.binary()):
                # In UTF-8, only A to Z change here.
                if text.is_valid:
                    seen.update(_RUN.findall(text.as_py().lower().decode()))
                if len(seen) >= _COUNTED:
                    yield out()
                    seen.clear()
        yield out()

    texts = docs.select(F.col(text_col).cast("string").alias("text"))
    return (texts.mapInArrow(counts, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
            .where(F.col("n") >= least_count))


class Filters:
    """Blocked Bloom filters, one for each length of words.

    A word sets one bit in each of the eight cells of one block. ``start`` and ``blocks`` tell
    by length where a shard begins and how many blocks it has.
    """

    def __init__(self, start: dict[int, int], blocks: dict[int, int], cells: np.ndarray) -> None:
        self.start, self.blocks, self.cells = start, blocks, cells

    def places(self, length: int, raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The first cell of each word's block, and the hash that chooses its bits."""
        hashes = mix(raw)
        block = ((hashes >> np.uint64(32)) * np.uint64(self.blocks[length])) >> np.uint64(32)
        return (self.start[length] + block.astype("int64")) * 8, mix(hashes + np.uint64(_BASE))

    def maybe(self, length: int, raw: np.ndarray) -> np.ndarray:
        """Positions of the hashes ``raw`` that may be words of ``length`` letters."""
        if length not in self.blocks:
            return np.zeros(0, "int64")
        at, bits = self.places(length, raw)
        left = np.arange(len(raw))
        for i in range(8):
            bit = (bits[left] >> np.uint64(6 * i)) & np.uint64(63)
            left = left[(self.cells[at[left] + i] >> bit) & np.uint64(1) == 1]
        return left


def _codes(words: list[str]) -> np.ndarray:
    """Words of one length as a matrix of code points."""
    return np.frombuffer("".join(words).encode("latin-1"), "uint8").reshape(len(words), -1)


def _powers(n: int) -> np.ndarray:
    powers = np.full(n, _BASE, "uint64")
    powers[0] = 1
    return np.cumprod(powers)


def _by_length(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[str], list[int]]]:
    """The words of all batches with their counts, few letters at once, all of one length."""
    for batch in batches:
        groups: dict[int, list[tuple[str, int]]] = {}
        for word, n in zip(batch.column("word").to_pylist(), batch.column("n").to_pylist(), strict=True):
            groups.setdefault(len(word), []).append((word, n))
        for length, rows in groups.items():
            step = max(1, _AT_ONCE // length)
            for i in range(0, len(rows), step):
                yield length, [w for w, _ in rows[i:i + step]], [n for _, n in rows[i:i + step]]


def filters_of(words: DataFrame) -> Filters:
    """The filters of the stored table ``words``, whose size does not pass ``CELLS``."""
    sizes = dict(sorted(tuple(r) for r in words.groupBy(F.char_length("word")).count().collect()))
    share = min(1.0, CELLS * 64 / max(1, BITS * sum(sizes.values())))
    start, blocks, total = {}, {}, 0
    for length, n in sizes.items():
        start[length], blocks[length] = total, int(n * BITS * share) // 512 + 1
        total += blocks[length]
    empty = Filters(start, blocks, np.zeros(0, "uint64"))

    def set_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for length, some, _ in _by_length(batches):
            at, bits = empty.places(length, (_VALUES[_codes(some)] * _powers(length)).sum(1, dtype="uint64"))
            for i in range(8):
                bit = np.uint64(1) << ((bits >> np.uint64(6 * i)) & np.uint64(63))
                yield pa.RecordBatch.from_pydict({"cell": pa.array(at + i), "bits": pa.array(bit.view("int64"))})

    found = words.mapInArrow(set_bits, "cell long, bits long").groupBy("cell").agg(F.bit_or("bits").alias("bits")).toArrow()
    cells = np.zeros(total * 8, "uint64")
    cells[found.column("cell").to_numpy()] = found.column("bits").to_numpy().view("uint64")
    return Filters(start, blocks, cells)


def _edits(words: list[str], length: int, filters: Filters) -> Iterator[tuple[str, int]]:
    """Edits of ``words`` that may be words, each with the number of the word it comes from."""
    codes, powers = _codes(words), _powers(length)
    terms = _VALUES[codes] * powers
    sums = np.cumsum(terms, axis=1, dtype="uint64")
    # Deleting any letter of a run of equal ones gives the same word.
    one = np.ones(codes.shape, bool)
    one[:, 1:] = codes[:, 1:] != codes[:, :-1]
    which, at = np.nonzero(one)
    after = (sums[which, -1] - sums[which, at]) * np.uint64(pow(_BASE, -1, 2**64))
    for i in filters.maybe(length - 1, sums[which, at] - terms[which, at] + after):
        yield words[which[i]][:at[i]] + words[which[i]][at[i] + 1:], which[i]
    for letter in LETTERS[:-1]:
        which, at = np.nonzero(codes > ord(letter))
        for i in filters.maybe(length, sums[which, -1] - terms[which, at] + _VALUES[ord(letter)] * powers[at]):
            yield words[which[i]][:at[i]] + letter + words[which[i]][at[i] + 1:], which[i]


def near_words(words: DataFrame) -> DataFrame:
    """``a``, ``n_a``, ``b``, ``n_b``: each pair of the stored table ``words`` that one edit parts, once."""
    filters: Broadcast = words.sparkSession.sparkContext.broadcast(filters_of(words))

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for length, some, counts in _by_length(batches):
            edits, of = [], []
            for edit, which in _edits(some, length, filters.value):
                edits.append(edit)
                of.append(which)
            yield pa.RecordBatch.from_pydict({
                "a": pa.array(edits, pa.string()), "b": pa.array([some[i] for i in of], pa.string()),
                "n_b": pa.array([counts[i] for i in of], pa.int64())})

    tasks = max(words.sparkSession.sparkContext.defaultParallelism, words.count() // PROBED + 1)
    maybe = words.repartition(tasks, "word").mapInArrow(probe, "a string, b string, n_b long")
    return maybe.join(words.select(F.col("word").alias("a"), F.col("n").alias("n_a")), "a").select("a", "n_a", "b", "n_b")


def spelling_variants(words: DataFrame, ratio: int = 5) -> DataFrame:
    """One row per row of ``words`` (``word``, ``n``): also ``n_near``, ``form``, ``form_n`` and ``root``.

    Two words are near if one letter inserted, deleted or replaced parts them; ``n_near``
    counts the near words. The ``form`` is the most frequent of them, the first in code-point
    order among equals, if it is ``ratio`` times as frequent as the word; otherwise it is
    missing. Following forms leads to the ``root``, which is the word itself if it has no
    form. Words are distinct and made of ``LETTERS``.
    """
    words = stored(words.select("word", "n"))
    side = lambda word, other: F.struct(F.col(word).alias("word"), (-F.col(f"n_{other}")).alias("less"), F.col(other).alias("other"))
    near = (near_words(words).select(F.explode(F.array(side("a", "b"), side("b", "a"))).alias("x")).select("x.*")
            .groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct("less", "other")).alias("best")))
    common = -F.col("best.less") >= ratio * F.col("n")
    found = stored(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(common, F.col("best.other")).alias("form"), F.when(common, -F.col("best.less")).alias("form_n")))
    roots = found.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root"))
    # A form is several times as frequent as its variant, so chains are short; each step doubles the way.
    while True:
        on = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = stored(roots.join(on, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        roots = further.select("word", "root")
        if further.where(F.col("next").isNotNull()).isEmpty():
            break
    return found.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
