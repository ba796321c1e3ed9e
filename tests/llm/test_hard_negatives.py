"""Hard negatives against scores of all pairs of made-up vectors."""

import math
import random

import pytest
from pyspark.sql import functions as F

from aerolytics.llm import hard_negatives as mining


def plain_negatives(rows, is_anchor):
    """Every anchor's positives with their negatives, from all pairs."""
    usable = [(i, x, [math.floor(256 * c) for c in v]) for i, x, v in rows
              if i is not None and x is not None and v is not None and all(c is not None and math.isfinite(c) for c in v)]
    found = []
    for anchor, own, a in filter(lambda row: is_anchor(row[0]), usable):
        scores = [(sum(p * q for p, q in zip(a, v)), i, x) for i, x, v in usable]
        ranked = sorted(scores, key=lambda s: (-s[0], s[1]))
        for p, positive, _ in [s for s in ranked if s[2] == own and s[1] != anchor][:5]:
            hard = [s for s in ranked if s[2] != own and 80 * p <= 100 * s[0] <= 100 * p][:5]
            found += [(anchor, positive, k + 1, i, p, s) for k, (s, i, _) in enumerate(hard)]
    return sorted(found)


def made_up_vectors(size=11, n=400):
    pick = random.Random(4)
    centers = [[pick.gauss(0, 0.4) for _ in range(size)] for _ in range(4)]
    rows = [(i, i % 5, [c + pick.gauss(0, 0.1) for c in pick.choice(centers)]) for i in range(n)]
    rows += [(n + i, 1, rows[3][2]) for i in range(12)] + [(n + 20, 2, rows[3][2][:4]), (n + 30, 3, [])]
    odd = [None, rows[0][2][:-1] + [None], rows[0][2][:-1] + [math.nan], [math.inf] * size]
    return rows + [(1000 + 10 * i, 1, v) for i, v in enumerate(odd)] + [(2000, None, rows[0][2]), (None, 1, rows[0][2])]


@pytest.mark.parametrize("block", [16_384, 16])
def test_negatives(spark, monkeypatch, block):
    monkeypatch.setattr(mining, "BLOCK", block)
    rows = made_up_vectors()
    vectors = spark.createDataFrame([(*r, "x", 1) for r in rows], "vec_id long, label int, embedding array<double>, score string, id int")
    got = mining.hard_negatives(vectors, F.col("vec_id") % 10 == 0)
    expected = plain_negatives(rows, lambda i: i % 10 == 0)
    assert sorted(tuple(r) for r in got.collect()) == expected and len(expected) > 300


def test_large_components_and_empty_tables(spark):
    rows = [(i, i % 2, [1000.0 + i, -2000.0, 100_000.0 - i]) for i in range(30)] + [(40, 1, [3e5, 0.0, 0.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")
    got = mining.hard_negatives(vectors, F.col("vec_id") < 3).collect()
    assert sorted(tuple(r) for r in got) == plain_negatives(rows[:-1], lambda i: i < 3)
    assert mining.hard_negatives(vectors, F.col("vec_id") > 99).count() == 0
    assert mining.hard_negatives(vectors.limit(0), F.col("vec_id") > 0).count() == 0
