"""Near duplicates by fingerprint: documents whose 64-bit SimHashes differ in three bits at most.

Two fingerprints that differ in three bits meet half way: one turns two of the bits, the
other turns the third. So every fingerprint is filed under itself and its variants, and
those that link share a variant. Of three bits, two lie in the same half of a fingerprint,
and fingerprints that differ in an odd number of bits differ in parity. It is therefore
enough if even fingerprints turn two bits of the low half and odd ones two of the high half,
which halves the variants.

Fingerprints are filed once each, however many documents have them. Only those within two
bits of a variant can be filed under it, so no group is larger than that, whatever the
corpus. Members that turned one bit at most link to all others of their group; one of them
stands for the group, and no pairs are listed. Variants travel in buckets, packed as the
fingerprint and the number of the bits to turn.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolytics.llm import hashing
from aerolytics.llm.linking import components
from aerolytics.llm.text import stored

#: Words of a shingle, seed of its hash, and bits in which linked fingerprints may differ.
SHINGLE, SEED, RADIUS = 3, 42, 3
#: Variants of a bucket, about, which one task compares at once.
BUCKET = 4_000_000
#: Hashes whose bits are counted at once, and fingerprints that are filed at once.
_AT_ONCE, _FILED = 1 << 16, 1 << 11


def fingerprint(text: bytes | None) -> int:
    """The fingerprint of a UTF-8 text: each bit that more than half of its shingles' hashes have."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined, sizes = b" ".join(words), np.fromiter(map(len, words), "int64", len(words))
    ends = np.cumsum(sizes + 1) - 1
    starts, ends = (ends - sizes).tolist(), ends[min(SHINGLE, len(words)) - 1:].tolist()
    shingles = map(joined.__getitem__, map(slice, starts, ends))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "uint64", len(ends))
    votes = np.zeros(64, "int64")
    for start in range(0, len(hashes), _AT_ONCE):
        part = hashes[start:start + _AT_ONCE].astype("<u8").view("uint8").reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype="int64")
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in hashing.parts(batches):
        prints = np.array([fingerprint(t) for t in batch.column("text").cast(pa.binary()).to_pylist()], "uint64")
        yield pa.RecordBatch.from_pydict({"id": batch.column("id"), "fingerprint": pa.array(prints.view("int64"))})


def _masks() -> np.ndarray:
    """The bits to turn: none, any one, and two of the low half (first row) or of the high half."""
    near = [0, *(1 << i for i in range(64))]
    return np.array([near + [1 << i | 1 << j for i, j in combinations(half, 2)] for half in (range(32), range(32, 64))], "uint64")


def _variants(prints: np.ndarray, turned: np.ndarray) -> np.ndarray:
    """``prints`` with bits turned, as the numbers ``turned`` tell for each."""
    return prints ^ _masks()[np.bitwise_count(prints) & 1, turned]


def _filed(buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """File fingerprints under their variants, of which each belongs to one of ``buckets``."""
    def filed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            every = batch.column("fingerprint").to_numpy().view("uint64")
            for prints in np.split(every, range(_FILED, len(every), _FILED)):
                which, turned = (x.ravel() for x in np.indices((len(prints), _masks().shape[1]), "int32"))
                bucket = (hashing.mix(_variants(prints[which], turned)) % np.uint64(buckets)).astype("uint32")
                order = np.argsort(bucket, kind="stable")
                there, starts = np.unique(bucket[order], return_index=True)
                packed = lambda x: [part.tobytes() for part in np.split(x[order], starts[1:])]
                yield pa.RecordBatch.from_pydict({
                    "bucket": pa.array(there.astype("int64")), "prints": pa.array(packed(prints[which]), pa.binary()),
                    "turned": pa.array(packed(turned.astype("uint16")), pa.binary())})

    return filed


def _met(bucket: pa.Table) -> pa.Table:
    """The links between fingerprints that are filed under the same variants of a bucket."""
    prints, turned = (np.frombuffer(b"".join(bucket.column(c).to_pylist()), t) for c, t in (("prints", "uint64"), ("turned", "uint16")))
    variants = _variants(prints, turned)
    order = np.argsort(variants)
    variants = variants[order]
    same = variants[1:] == variants[:-1]
    shared = order[np.append(same, False) | np.insert(same, 0, False)] if len(order) else order
    prints, variants = prints[shared], _variants(prints[shared], turned[shared])
    # Those that turned fewest bits come first; the first of a variant stands for all.
    away = np.bitwise_count(prints ^ variants)
    order = np.lexsort((prints, away, variants))
    prints, away, variants = prints[order], away[order], variants[order]
    first = np.searchsorted(variants, variants)
    link = (away[first] <= RADIUS // 2) & (prints != prints[first]) & (np.bitwise_count(prints ^ prints[first]) <= RADIUS)
    pairs = np.unique(np.stack([prints[first][link], prints[link]]), axis=1).view("int64")
    return pa.table({"a": pairs[0], "b": pairs[1]})


def links(prints: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of the distinct ``fingerprint`` values that connect all that link, directly or through others."""
    buckets = prints.count() * _masks().shape[1] // BUCKET + 1
    tasks = buckets + prints.sparkSession.sparkContext.defaultParallelism
    return (prints.repartition(tasks, "fingerprint").mapInArrow(_filed(buckets), "bucket long, prints binary, turned binary")
            .groupBy("bucket").applyInArrow(_met, "a long, b long"))


def fingerprint_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``id``, ``fingerprint`` (64 bits as a long) and ``component_id``.

    Words are runs without white space, with A to Z in lower case. A text's shingles are all
    its runs of three words, repeats included; fewer words are one shingle. Texts that are
    missing, empty or blank have the fingerprint 0, which links like any other.
    ``component_id`` is the smallest id that links reach, the document's own included; a
    missing id is never the smallest where another exists. Rows that repeat an id each have
    their own fingerprint.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    prints = stored(docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
                    .mapInArrow(_fingerprints, f"id {id_type}, fingerprint long"))
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("id").alias("least")))
    found = components(links(distinct.select("fingerprint"))).withColumnRenamed("node", "fingerprint")
    placed = distinct.join(found, "fingerprint", "left").withColumn("class", F.coalesce("class", "fingerprint"))
    named = placed.join(placed.groupBy("class").agg(F.min("least").alias("component_id")), "class")
    return prints.join(named.select("fingerprint", "component_id"), "fingerprint").select("id", "fingerprint", "component_id")
