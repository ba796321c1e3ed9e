"""Classes of things that links connect, found without comparing every pair of a large group.

A similarity join first finds keys such that two things that link share at least one. A
group of near copies shares its keys many times over, and its pairs grow with the square
of its size. So every member is first compared with one pivot of each of its keys, which
usually connects the whole group. Only pairs that share a key and are still apart are
compared after that. Nothing is skipped: a pair within one class can add no connection.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolytics.llm.text import stored

#: Each node knows so many of its keys, the smallest.
_LEAST = 32


def components(links: DataFrame) -> DataFrame:
    """``node``, ``class`` of every node of the links ``a``, ``b``; a class is its smallest node.

    Each round hangs the neighbours of a node on the smallest of them, first the larger and
    then the smaller ones, until every node hangs on the smallest of its class. Long chains
    shorten by more than half in a round, and the rounds end when nothing moves.
    """
    def hung(edges: DataFrame, larger: bool) -> DataFrame:
        if larger:
            edges = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        moved = edges.join(least, "a")
        if larger:
            return moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        return (moved.select(F.col("b").alias("a"), F.col("least").alias("b"))
                .unionByName(least.select("a", F.col("least").alias("b"))).where("a <> b").distinct())

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    now, before = state(edges), None
    while now != before:
        edges = stored(hung(hung(edges, True), False))
        now, before = state(edges), now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("class")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("class"))).distinct()


def classes(keys: DataFrame, linked: Callable[[DataFrame], DataFrame], marked: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``node``, ``class`` of every node that links to another.

    ``keys`` has ``key`` and ``node``. ``linked`` takes pairs ``a`` < ``b`` and returns those
    that link. ``marked`` adds ``marks``, an array of longs, and ``room`` to a table with
    ``node``. Two nodes link only if their marks differ in no more bits than both have room.
    """
    keys = stored(keys.distinct())
    pivots = keys.groupBy("key").agg(F.min("node").alias("a"), F.max("node").alias("z")).where("a <> z").drop("z")
    stars = stored(keys.join(pivots, "key").where("node <> a").select("a", F.col("node").alias("b")).distinct())
    links = stored(linked(stars))
    found = components(links)
    placed = keys.join(found, "node", "left").select("key", "node", F.coalesce("class", "node").alias("class"))
    # Of keys under which the same nodes meet, one is enough.
    same = [F.count("*").alias("n"), *[F.bit_xor(F.xxhash64("node", F.lit(i))).alias(f"h{i}") for i in range(2)]]
    apart = (placed.groupBy("key").agg(F.min("class").alias("x"), F.max("class").alias("y"), *same).where("x <> y")
             .groupBy("n", "h0", "h1").agg(F.min("key").alias("key")).select("key"))
    placed = stored(placed.join(apart, "key"))
    least = placed.groupBy("node").agg(F.slice(F.sort_array(F.collect_set("key")), 1, _LEAST).alias("least"))
    placed = stored(marked(placed.join(least, "node")))
    side = lambda name: placed.select("key", *[F.col(c).alias(f"{c}_{name}") for c in ("node", "class", "marks", "room", "least")])
    # A pair that meets under several keys is compared under the first that both know, if there is one.
    first = F.coalesce(F.array_min(F.array_intersect("least_x", "least_y")), "key")
    pairs = (side("x").join(side("y"), "key").where(F.col("class_x") < F.col("class_y"))
             .where(differing("marks_x", "marks_y") <= F.col("room_x") + F.col("room_y") + 1e-6)
             .where(F.col("key") <= first)
             .select(F.least("node_x", "node_y").alias("a"), F.greatest("node_x", "node_y").alias("b")).distinct()
             .join(stars, ["a", "b"], "left_anti"))
    more = stored(linked(pairs))
    return found if more.isEmpty() else components(links.unionByName(more))


def differing(x: str, y: str) -> Column:
    """The number of bits in which two bitmaps, arrays of longs, differ.

    One of them may be twice as long; its halves are then laid over each other, as a bitmap
    of half the length would have both bits in one place.
    """
    xor = lambda a, b: F.zip_with(a, b, lambda i, j: i.bitwiseXOR(j))

    def folded(of: str, other: str) -> Column:
        half = F.size(other)
        return F.when(F.size(of) > half, xor(F.slice(of, 1, half), F.slice(of, half + 1, half))).otherwise(F.col(of))

    return F.aggregate(xor(folded(x, y), folded(y, x)), F.lit(0), lambda total, n: total + F.bit_count(n))
