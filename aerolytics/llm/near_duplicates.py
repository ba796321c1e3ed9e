"""Near duplicates: documents whose sets of five-word shingles overlap by 80 percent.

Documents with equal sets are one node. Two sets that overlap enough share a shingle among
the first fifth of each, in any one order of all shingles, and differ in size by a quarter
at most. So nodes meet in tiles, one for each such shingle and size band. Shingles that many
documents share come late in the order, which keeps common passages from filling tiles. How
common they are is counted by the first bits of their hashes, in a table whose size does not
grow with the corpus: shingles that share a counter raise all counters alike.

Pairs in a tile are compared by bitmaps first. A bit tells whether an odd number of shingles
hash to it, so every bit in which two differ stands for a shingle in only one of the sets,
which bounds the overlap from above. Larger sets have longer bitmaps. What passes is decided
by intersecting the sets themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolytics.llm import hashing
from aerolytics.llm.linking import classes, differing
from aerolytics.llm.text import among, identified, same_row, small_or_not, small_set, stored

#: Words of a shingle, and the overlap in percent from which two sets link.
SHINGLE, PERCENT = 5, 80
#: Bits of a hash that choose a shingle's counter, and how many counters travel in one row.
_COUNTER_BITS, _IN_ROW = 20, 1 << 12
#: Bits of the smallest bitmap.
_BITS = 512


def _sets(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    """The sorted hashes of every text's distinct shingles."""
    words, bounds = hashing.words(batch.column("text"), fold_case=True)
    values, starts = hashing.windows(words, bounds, SHINGLE)
    cuts = np.searchsorted(starts, bounds)
    for i in range(len(bounds) - 1):
        own = values[cuts[i]:cuts[i + 1]]
        if not len(own) and bounds[i + 1] > bounds[i]:
            own = hashing.windows(words[bounds[i]:bounds[i + 1]], np.array([0, bounds[i + 1] - bounds[i]]), int(bounds[i + 1] - bounds[i]))[0]
        yield np.unique(own)


def _nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every document's set as a node: its hash, size and bitmap."""
    for batch in hashing.parts(batches):
        node, size, bits = [], [], []
        for own in _sets(batch):
            node.append(int(np.bitwise_xor.reduce(hashing.mix(own)).view("int64")) if len(own) else None)
            size.append(len(own))
            # At least one bit for each shingle; powers of two, so that a longer bitmap folds into a shorter one.
            width = max(_BITS, 1 << max(0, len(own) - 1).bit_length())
            odd = np.bincount((own % np.uint64(width)).astype("int64"), minlength=width) & 1
            bits.append(np.packbits(odd.astype("uint8")).view("int64").tolist())
        yield pa.RecordBatch.from_pydict({
            "id": batch.column("id"), "tag": batch.column("tag"), "node": pa.array(node, pa.int64()),
            "n": pa.array(size, pa.int64()), "bits": pa.array(bits, pa.list_(pa.int64()))})


def _counter(shingles: np.ndarray) -> np.ndarray:
    """The counter of every shingle."""
    return (shingles >> np.uint64(64 - _COUNTER_BITS)).astype("int64")


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The counters for the texts at hand, in rows of ``_IN_ROW``."""
    counts = np.zeros(1 << _COUNTER_BITS, "int32")
    for batch in hashing.parts(batches):
        np.add.at(counts, _counter(np.concatenate(list(_sets(batch)))), 1)
    rows = [row.tobytes() for row in counts.reshape(-1, _IN_ROW)]
    yield pa.RecordBatch.from_pydict({"place": pa.array(range(len(rows)), pa.int64()), "counts": pa.array(rows, pa.binary())})


def _total(rows: pa.Table) -> pa.Table:
    """The sum of rows of counters for the same place."""
    total = sum(np.frombuffer(row.as_py(), "int32").astype("int64") for row in rows.column("counts"))
    return pa.table({"place": rows.column("place")[:1], "counts": pa.array([total.tobytes()], pa.binary())})


def _firsts(own: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Those shingles of a sorted set of which it shares one with every set it links to.

    Sets that link meet in any one order of all shingles. This one, by ``counts`` and then by
    hash, decides in how large tiles.
    """
    return own[np.argsort(counts[_counter(own)], kind="stable")[:len(own) * (100 - PERCENT) // 100 + 1]].view("int64")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``id``, ``tag``, ``n_shingles``, ``component_id`` and ``component_tag``.

    Words are runs without white space, with A to Z in lower case. A text of fewer than five
    words is one shingle. Two documents link when their sets overlap by 80 percent or more
    of their union. ``component_id`` is the smallest id that links reach, the document's own
    included. A document without words links to nothing. A missing id is never the smallest
    where another exists. Tags tell texts of one id apart, so ``component_id`` and
    ``component_tag`` together name one document. Sets are compared by 64-bit hashes of their
    shingles.
    """
    rows = identified(docs, id_col, text_col).drop("row")
    id_type = rows.schema["id"].dataType.simpleString()
    nodes = stored(rows.mapInArrow(_nodes, f"id {id_type}, tag long, node long, n long, bits array<long>"))
    # One document stands for all with the same set.
    sets = stored(nodes.where("n > 0").groupBy("node").agg(
        F.min(F.struct(F.col("id").isNull(), "id", "tag")).alias("as"), F.min("n").alias("n"), F.min("bits").alias("bits")))
    picked = small_or_not(stored(sets.select("node", F.col("as.id").alias("_id"), F.col("as.tag").alias("_tag"))))

    def texts(of: DataFrame) -> DataFrame:
        return rows.join(of, F.col("id").eqNullSafe(F.col("_id")) & (F.col("tag") == F.col("_tag"))).select("node", "text")

    counted = texts(picked).select("text").mapInArrow(_counts, "place long, counts binary").groupBy("place").applyInArrow(
        _total, "place long, counts binary").toArrow().sort_by("place")
    counts = docs.sparkSession.sparkContext.broadcast(np.frombuffer(b"".join(counted.column("counts").to_pylist()), "int64"))

    def firsts(known: Broadcast | None) -> DataFrame:
        """``shingle``, ``node``, ``n`` for the first shingles of every set, or the ``known`` of them."""
        def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in hashing.parts(batches):
                sets = list(_sets(batch))
                own = [_firsts(x, counts.value) for x in sets]
                many, shingle = [len(x) for x in own], np.concatenate(own)
                stay = among(shingle, known.value) if known else np.ones(len(shingle), bool)
                yield pa.RecordBatch.from_pydict({
                    "shingle": pa.array(shingle[stay]), "node": pa.array(np.repeat(batch.column("node").to_numpy(), many)[stay]),
                    "n": pa.array(np.repeat([len(x) for x in sets], many)[stay].astype("int64"))})

        return texts(picked).mapInArrow(places, "shingle long, node long, n long")

    # What is in one set only meets nothing.
    repeated = stored(firsts(None).groupBy("shingle").count().where("count > 1"))
    known = small_set(repeated.select("shingle"))
    places = firsts(known)
    if not known:
        places = places.join(repeated.select("shingle"), "shingle")
    # Sets that link differ by one band at most, so each also stands in the next band's tile.
    band = F.floor(F.log(F.col("n").cast("double")) / F.log(F.lit(100.0 / PERCENT)) + 1e-9)
    keys = places.select(F.explode(F.array(band, band + 1)).alias("band"), "shingle", "node").select(
        F.xxhash64("band", "shingle").alias("key"), "node")

    def linked(pairs: DataFrame) -> DataFrame:
        side = lambda of, name: of.select(*[F.col(c).alias(name if c == "node" else f"{c}_{name}") for c in of.columns])
        small = sets.select("node", "n", "bits")
        both = F.col("n_a") + F.col("n_b")
        apart = differing("bits_a", "bits_b")
        # 100 * overlap >= PERCENT * union, where union = both - overlap.
        enough = lambda overlap: (100 + PERCENT) * overlap >= PERCENT * both
        close = (pairs.join(side(small, "a"), "a").join(side(small, "b"), "b")
                 .where(enough((both - apart) / 2) & enough(F.least("n_a", "n_b"))).select("a", "b", "n_a", "n_b"))
        close = stored(close)
        wanted = close.select(F.col("a").alias("node")).unionByName(close.select(F.col("b").alias("node"))).distinct()
        wanted = small_or_not(stored(wanted.join(picked, "node")))
        hashes = stored(texts(wanted).mapInArrow(_hashes, "node long, own array<long>"))
        return (close.join(side(hashes, "a"), "a").join(side(hashes, "b"), "b")
                .where(enough(F.size(F.array_intersect("own_a", "own_b")))).select("a", "b"))

    # Sets of n and m shingles that link differ in (n + m) * (100 - PERCENT) / (100 + PERCENT) at most.
    room = (F.col("n") * ((100 - PERCENT) / (100 + PERCENT))).alias("room")
    found = classes(keys, linked, lambda of: of.join(sets.select("node", F.col("bits").alias("marks"), room), "node"))
    named = (sets.select("node", "as").join(found, "node", "left").withColumn("class", F.coalesce("class", "node")))
    smallest = named.groupBy("class").agg(F.min("as").alias("first"))
    names = named.join(smallest, "class").select("node", F.col("first.id").alias("component_id"), F.col("first.tag").alias("component_tag"))
    return nodes.join(names, "node", "left").select("id", "tag", F.col("n").alias("n_shingles"), *[
        F.when(F.col("n") > 0, F.col(f"component_{c}")).otherwise(F.col(c)).alias(f"component_{c}") for c in ("id", "tag")])


def _hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The whole set of every text."""
    for batch in hashing.parts(batches):
        own = list(_sets(batch))
        ends = np.cumsum([0, *map(len, own)]).astype("int32")
        yield pa.RecordBatch.from_pydict({
            "node": batch.column("node"), "own": pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(own).view("int64")))})


def keep_one(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each component, the one with the smallest id.

    Where texts share that id, one of them stays. Of rows that repeat both id and text, the
    smallest by all their columns stays.
    """
    found = stored(near_duplicates(docs, id_col, text_col))
    first = F.col("id").eqNullSafe(F.col("component_id")) & (F.col("tag") == F.col("component_tag"))
    gone = small_or_not(stored(found.where(~first).select("id", "tag").distinct()))
    left = identified(docs, id_col, text_col).alias("a").join(gone.alias("b"), same_row("a", "b"), "left_anti").select("row", "id", "tag")
    repeated = stored(found.where(first).groupBy("id", "tag").count().where("count > 1").select("id", "tag"))
    if not repeated.isEmpty():
        repeated = small_or_not(repeated).alias("b")
        several = left.alias("a").join(repeated, same_row("a", "b"), "left_semi").groupBy("id", "tag").agg(F.min("row").alias("row"))
        left = left.alias("a").join(repeated, same_row("a", "b"), "left_anti").select("row").unionByName(several.select("row"))
    return left.select("row.*")
