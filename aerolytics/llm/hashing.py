"""Rolling hashes over the words of a batch of texts, without a loop over words.

A run of items has the hash sum(item[i] * base**i), so the hash of every word, and then of
every window of words, is a difference of two running sums, brought to the same power of
the base. Everything is arithmetic modulo 2**64; a final mix spreads the bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BYTE_BASE, WORD_BASES = 0x9E3779B97F4A7C15, (0xD1342543DE82EF95, 0xA0761D6478BD642F)
_BYTES = np.random.default_rng(7).integers(1, 2**63, 256, "uint64")
#: The characters that separate words: the space and tab to carriage return.
_SPACES = np.isin(np.arange(256), [32, *range(9, 14)])
_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


#: Bytes of text that are hashed at once; the arithmetic takes about fifty times as much memory.
AT_ONCE = 1 << 18


def parts(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in order, as batches with few bytes of text each."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype("int64"))
        start = 0
        while start < len(ends):
            before = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + AT_ONCE, "right")))
            yield batch.slice(start, end - start)
            start = end


def mix(x: np.ndarray) -> np.ndarray:
    """``x`` with every bit spread over all bits; different values stay different."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of ``base`` and of its inverse."""
    if base not in _POWERS or len(_POWERS[base][0]) < n:
        size = max(n, 1 << 16)
        up, down = np.full(size, base, "uint64"), np.full(size, pow(base, -1, 2**64), "uint64")
        up[0] = down[0] = 1
        _POWERS[base] = np.cumprod(up), np.cumprod(down)
    up, down = _POWERS[base]
    return up[:n], down[:n]


def runs(items: np.ndarray, base: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hash of the items from each of ``starts`` up to each of ``ends``."""
    up, down = _powers(base, len(items) + 1)
    sums = np.zeros(len(items) + 1, "uint64")
    np.cumsum(items * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def words(texts: pa.StringArray, fold_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, and where each text's words begin; the last entry is the end.

    Words are the longest runs without white space. A missing text has none. With
    ``fold_case``, A to Z count as a to z.
    """
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], "int64")[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", "uint8")[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    table = _BYTES
    if fold_case:
        table = table.copy()
        table[65:91] = table[97:123]
    space = np.ones(len(data) + 2, bool)
    space[1:-1] = _SPACES[data]
    # A text's first byte begins a word even where the text before it ends in one.
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    starts = np.flatnonzero(~space[1:] & (space[:-1] | cut))
    ends = np.flatnonzero(~space[:-1] & (space[1:] | cut))
    return runs(table[data], _BYTE_BASE, starts, ends), np.searchsorted(starts, offsets)


def windows(hashes: np.ndarray, bounds: np.ndarray, width: int, base: int = WORD_BASES[0]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every window of ``width`` words within one text, and its first word."""
    starts = np.arange(max(0, len(hashes) - width + 1))
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[:len(starts)]
    starts = starts[starts + width <= bounds[text + 1]]
    return runs(hashes, base, starts, starts + width), starts
