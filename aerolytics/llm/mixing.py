"""Mixing sources to target weights by budgets that flow down a tree.

A budget of tokens is divided among the domains by their weights, each domain's share among
its languages and each of those among its sources. A branch that cannot use its share,
even when it repeats its documents, leaves the rest to its siblings; only what a whole
branch cannot use goes back to the level above. Each source then gives the first documents
of a seeded order, as many as its budget holds, after as many whole passes as fit.

The order is a hash of the id. Documents are counted per slice of the hash range, so the
slice in which a budget ends is found from sums, and only the documents of that one slice
are put in order. No source, however large, is sorted or gathered by one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolytics.llm.text import stored, text_of, words_of

#: Slices of the hash range of each source.
SLICES = 1 << 16


def _weight(level: int, weights: dict[tuple[str, ...], float], path: list[str]) -> Column:
    """The weight of the node that ``path`` names at ``level``; 1 where none is given."""
    out = F.lit(1.0)
    for key, value in weights.items():
        if len(key) == level + 1:
            same = reduce(lambda a, b: a & b, [F.col(c) == v for c, v in zip(path, key, strict=True)])
            out = F.when(same, float(value)).otherwise(out)
    return out


def _share_out(nodes: DataFrame, parents: list[str]) -> DataFrame:
    """``nodes`` plus ``budget``: each parent's ``given`` divided by weight, up to ``room``.

    Children are looked at in order of how little room they have for their weight. A child
    is full if its share of what is left, after the full ones before it, exceeds its room.
    """
    order = Window.partitionBy(*parents).orderBy(F.col("room") / F.col("weight"), "node")
    family = Window.partitionBy(*parents)
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    left = F.col("given") - F.coalesce(F.sum("room").over(before), F.lit(0.0))
    full = left * F.col("weight") >= F.col("room") * F.sum("weight").over(after)
    nodes = nodes.withColumn("full", full)
    rest = F.col("given") - F.sum(F.when(F.col("full"), F.col("room")).otherwise(0.0)).over(family)
    open_weight = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(family)
    return nodes.withColumn("budget", F.when(F.col("full"), F.col("room")).otherwise(
        rest * F.col("weight") / F.nullif(open_weight, F.lit(0.0))))


def leaf_budgets(leaves: DataFrame, levels: list[str], weights: dict[tuple[str, ...], float],
                 budget_share: float, max_epochs: int) -> DataFrame:
    """``levels``, ``tokens``, ``budget`` for every leaf of the tree.

    ``leaves`` has the columns ``levels`` and ``tokens``. The whole budget is
    ``budget_share`` of all tokens; no leaf gets more than ``max_epochs`` times its own.
    ``weights`` maps paths such as ``("books",)`` or ``("books", "en")`` to weights above 0.
    """
    given = (leaves.select(*levels, "tokens", (F.col("tokens") * float(max_epochs)).alias("room"))
             .join(F.broadcast(leaves.agg((F.sum("tokens") * budget_share).alias("given"))), F.lit(True)))
    for i, level in enumerate(levels):
        path, parents = levels[: i + 1], levels[:i]
        nodes = (given.groupBy(*path, "given").agg(F.sum("room").alias("room"))
                 .withColumns({"weight": _weight(i, weights, path), "node": F.col(level)}))
        shares = _share_out(nodes, parents).select(*path, F.col("budget").alias("share"))
        given = given.join(shares, path).withColumn("given", F.col("share")).drop("share")
    return given.select(*levels, "tokens", F.col("given").alias("budget"))


def mixed(docs: DataFrame, levels: dict[str, Column], weights: dict[tuple[str, ...], float],
          budget_share: float = 1.0, max_epochs: int = 4, seed: int = 0, id_col: str = "doc_id",
          text_col: str = "text") -> DataFrame:
    """``row``, the levels, ``tokens`` and ``epoch`` for every time that a document is used.

    ``levels`` names the tree's levels from the top and says how a row's node is found. A
    missing value is a node named "unknown". A word counts as a token. The document in
    which a source's budget ends is used if half of it or more fits, so what sources miss and
    what they exceed cancels out over many of them. Documents
    without words cost nothing and are used as often as their source's whole passes, or
    once where their place in the order lies within the budget. Repeated rows tie and are
    used or left out one by one. Documents without an id are ordered by their text. An empty table gives an empty result.
    """
    names = list(levels)
    # A missing value leaves a hash as it is.
    unnamed = F.when(F.col(id_col).isNull(), F.col(text_col))
    fraction = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col), unnamed), 1)
    rows = docs.select(F.struct("*").alias("row"), fraction.alias("at"), text_of(text_col).alias("text"),
                       *[F.coalesce(c.cast("string"), F.lit("unknown")).alias(k) for k, c in levels.items()])
    rows = rows.withColumns({
        "tokens": F.size(words_of(F.col("text"))).cast("long"),
        "slice": F.shiftright("at", 63 - (SLICES.bit_length() - 1))}).drop("text")
    slices = stored(rows.groupBy(*names, "slice").agg(F.sum("tokens").alias("tokens")))
    budgets = leaf_budgets(slices.groupBy(*names).agg(F.sum("tokens").alias("tokens")), names, weights,
                           budget_share, max_epochs)
    # Whole passes, and what is left for the first documents of one more.
    passes = F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens") + 1e-9)).otherwise(0).cast("int")
    # Rounding can leave a budget of whole passes just below them.
    rest = F.greatest(F.col("budget") - F.col("passes") * F.col("tokens"), F.lit(0.0))
    budgets = budgets.withColumn("passes", passes).select(*names, "passes", rest.alias("rest"))
    so_far = Window.partitionBy(*names).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    ends = (slices.withColumn("before", F.coalesce(F.sum("tokens").over(so_far), F.lit(0)))
            .join(budgets, names).where(F.col("before") <= F.col("rest"))
            .groupBy(*names, "passes", "rest")
            .agg(F.max(F.struct("slice", "before")).alias("last")))
    ends = stored(ends.select(*names, "passes", F.col("last.slice").alias("last"),
                              (F.col("rest") - F.col("last.before")).alias("rest")))
    placed = rows.join(ends, names)
    used = ["row", *names, "tokens", "epoch"]
    whole = placed.where((F.col("passes") > 0) | (F.col("slice") < F.col("last"))).withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), F.col("passes") - F.when(F.col("slice") < F.col("last"), 0).otherwise(1))))
    one_by_one = Window.partitionBy(*names).orderBy("at", "tokens").rowsBetween(Window.unboundedPreceding, 0)
    edge = (placed.where(F.col("slice") == F.col("last")).withColumn("sum", F.sum("tokens").over(one_by_one))
            .where(F.col("sum") - F.col("tokens") / 2 <= F.col("rest")).withColumn("epoch", F.col("passes")))
    return whole.select(*used).unionByName(edge.select(*used))
