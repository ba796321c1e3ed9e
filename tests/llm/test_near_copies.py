"""Which row of a group of near copies stays, with missing and repeated ids."""

import pyarrow as pa

from aerolytics.llm import near_duplicates
from aerolytics.llm.linking import differing


def test_one_row_of_each_group_stays(spark):
    copy, twin = " ".join(f"a{i}" for i in range(60)), " ".join(f"b{i}" for i in range(60))
    rows = [(1, copy, "x"), (None, copy + " end", "x"), (None, "a text that only one row without an id has", "x"),
            (2, copy + " stop", "x"), (2, "another text that stands under the same id", "x"),
            (3, twin, "y"), (3, twin, "x"), (3, twin + " end", "x"), (None, "the same words twice and no id", "x"),
            (None, "the same words twice and no id", "x"), (4, None, "x"), (5, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    left = [tuple(r) for r in near_duplicates.keep_one(docs).collect()]
    twins = [r for r in left if r[1] and r[1].startswith(twin)]
    assert len(twins) == 1 and twins[0][0] == 3 and twins[0][2] == "x"
    assert sorted(map(str, set(left) - set(twins))) == sorted(map(str, [rows[0], rows[2], rows[4], rows[8], rows[10], rows[11]]))
    assert len(left) == 7


def test_counts_of_shingles_do_not_grow_with_the_texts():
    def rows(texts):
        batch = pa.RecordBatch.from_pydict({"text": [" ".join(f"w{i}x{j}" for j in range(300)) for i in range(texts)]})
        return sum(counted.num_rows for counted in near_duplicates._counts(iter([batch])))

    assert rows(1) == rows(100)


def test_bitmaps_of_two_lengths_are_compared(spark):
    rows = [([1, 2, 4, 8], [5, 10]), ([5, 10], [1, 2, 4, 8]), ([5, 11], [1, 2, 4, 8]), ([1, 2], [3, 2])]
    found = spark.createDataFrame(rows, "x array<long>, y array<long>").select(differing("x", "y")).collect()
    assert [r[0] for r in found] == [0, 0, 1, 1]


def test_sets_with_bitmaps_of_two_lengths_link(spark):
    words = [f"w{i}" for i in range(560)]
    rows = [(1, " ".join(words[:505])), (2, " ".join(words[:530])), (3, " ".join(words[300:]))]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.id: r.component_id for r in found} == {1: 1, 2: 1, 3: 3}
