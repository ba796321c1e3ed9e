"""Plans that need many pieces in a sequence, or more than one departure from best fit."""

import random

import numpy as np

from aerolytics.llm import packing


def planned(pieces, size):
    counts = np.bincount(pieces, minlength=size + 1)
    steps, used = packing.plan(counts, size), np.zeros(size + 1, "int64")
    for sizes, times in steps:
        assert sum(sizes) <= size and times > 0
        np.add.at(used, list(sizes), times)
    assert (used == counts).all()
    return sum(times for _, times in steps)


def least(pieces, size):
    """The fewest sequences, by trying every place for every piece."""
    best = len(pieces)

    def put(i, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(pieces):
            best = len(rooms)
            return
        for room in {r for r in rooms if r >= pieces[i]}:
            k = rooms.index(room)
            put(i + 1, [*rooms[:k], room - pieces[i], *rooms[k + 1:]])
        put(i + 1, [*rooms, size - pieces[i]])

    pieces = sorted(pieces, reverse=True)
    put(0, [])
    return best


def test_five_pieces_fill_a_sequence():
    assert planned([1028, 345, 225, 225, 225] * 1000, 2048) == 1000


def test_small_plans_are_the_best():
    pick = random.Random(3)
    for _ in range(150):
        pieces = [pick.randint(3, 16) for _ in range(pick.randint(6, 11))]
        assert planned(pieces, 30) == least(pieces, 30)


def test_markers_are_tokens_of_their_own():
    import os

    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    ids_of = packing.WordIds(os.path.join(folder, "byte_bpe_50k.tiktoken"))
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    for text in ("end <|endoftext|> start", "<|endoftext|>", "a<|endoftext|>b  <|endoftext|>\n", "x <|endoftext|><|endoftext|> y", "<|endoftext| >"):
        assert list(memoryview(ids_of(text)).cast("I")) == tokenizer.encode(text, add_special_tokens=False).ids


def test_token_ids_are_placed_without_leaving_the_jvm(spark):
    docs = spark.createDataFrame([(i, f"text number {i}") for i in range(20)], "doc_id long, text string")
    placed = packing.packed(docs, size=16, with_ids=True)
    steps = [line for line in placed._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Arrow" in line]
    assert len(steps) == 1 and "place(length" in steps[0] and "ids" not in steps[0].split("place(")[1].split(")")[0]
    assert len({(row.sequence_id, row.offset) for row in placed.collect()}) == 20
