"""Memory that hashing the words of many texts takes."""

import tracemalloc

import pyarrow as pa

from aerolytics.llm import near_duplicates


def test_long_batches_are_hashed_in_little_memory():
    batch = pa.RecordBatch.from_pydict({"text": [" ".join(f"w{i}x{j}" for j in range(3000)) for i in range(200)]})
    list(near_duplicates._counts(iter([batch.slice(0, 1)])))
    tracemalloc.start()
    list(near_duplicates._counts(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 24 << 20
