"""Averages explained by categories: an additive model fitted with group-bys.

The expected value of a row is the overall mean plus one effect for each of its categories,
such as its route and its hour. An effect is the average of what the other categories leave
unexplained, drawn towards zero the more, the fewer rows speak for it and the less the
category's values differ. Whether they differ at all is judged on two halves of the rows:
differences of one half must show again in the other. One extreme row can't pass for an
effect that way, and categories that tell nothing get none.

Rows are first counted per combination of categories. Everything after that works on these
counts, whose number depends on the network of flights and not on how many rows were sold.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from math import sqrt
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolytics.session import work_root

#: How many standard errors beyond chance the two halves must agree for a category to matter.
CERTAIN = 3.0


@dataclass
class EffectsModel:
    """The overall mean, and for each category a table of its values and their effects."""

    mean: float
    effects: dict[str, DataFrame]

    def transform(self, rows: DataFrame) -> DataFrame:
        """``rows`` plus ``prediction``; a value never seen, or NULL, has no effect."""
        names = {c: f"_effect_of_{c}" for c in self.effects}
        out = rows
        for c, table in self.effects.items():
            out = out.join(table.withColumnRenamed("effect", names[c]), c, "left")
        total = reduce(add, [F.coalesce(n, F.lit(0.0)) for n in names.values()], F.lit(self.mean))
        return out.withColumn("prediction", total).drop(*names.values())


def category_counts(rows: DataFrame, categories: tuple[str, ...], n: Column, total: Column, squares: Column,
                    unit: str = "flight_id") -> DataFrame:
    """Sums of ``n``, ``total`` and ``squares`` for every combination of ``categories``.

    They are the number of values that a row stands for, their sum and the sum of their
    squares. ``half`` tells two halves apart; rows of one ``unit`` stay together.
    """
    return rows.groupBy(*categories, F.pmod(F.xxhash64(unit), F.lit(2)).alias("half")).agg(
        F.sum(n).alias("n"), F.sum(total.cast("double")).alias("total"), F.sum(squares.cast("double")).alias("squares"))


def fit_effects(counts: DataFrame, categories: tuple[str, ...], rounds: int = 2) -> EffectsModel:
    """Fit the effects of ``categories`` to a table made by ``category_counts``.

    Each round visits every category once and replaces its effects by the shrunken averages
    of what the others leave. Without any rows the mean is 0 and nothing has an effect.
    """
    work_root(counts.sparkSession)
    cells = counts.checkpoint()
    whole = cells.agg(F.sum("n").alias("n"), F.sum("total").alias("total")).first()
    mean = whole.total / whole.n if whole.n else 0.0
    effects: dict[str, DataFrame] = {}
    rest, fit = F.col("total") - F.col("prediction") * F.col("n"), F.col("prediction")
    squares = F.col("squares") - 2 * fit * F.col("total") + fit * fit * F.col("n")
    of_half = lambda value, half: F.sum(F.when(F.col("half") == half, value).otherwise(0))
    for _ in range(rounds):
        for c in categories:
            others = EffectsModel(mean, {k: v for k, v in effects.items() if k != c}).transform(cells)
            levels = others.where(F.col(c).isNotNull()).groupBy(c).agg(
                F.sum("n").alias("n"), F.sum(rest).alias("rest"), F.sum(squares).alias("squares"),
                F.sqrt(of_half(F.col("n"), 0) * of_half(F.col("n"), 1)).alias("both"),
                (of_half(rest, 0) * of_half(rest, 1)).alias("product")).checkpoint()
            effects[c] = levels.select(c, _shrunken(levels).alias("effect"))
    return EffectsModel(mean, effects)


def _shrunken(levels: DataFrame) -> Column:
    """The effect of each value of a category, from its ``rest`` and ``n``."""
    seen = levels.agg(
        F.count("*").alias("levels"), F.sum("n").alias("n"), F.count_if(F.col("both") > 0).alias("paired"),
        F.sum(F.col("squares") - F.col("rest") * F.col("rest") / F.col("n")).alias("within"),
        F.sum("both").alias("both"), F.sum(F.col("product") / F.nullif("both", F.lit(0.0))).alias("agreement")).first()
    if not seen.paired or seen.n == seen.levels:
        return F.lit(0.0)
    within = max(seen.within, 0.0) / (seen.n - seen.levels)
    # By chance alone the agreement is 0, with a variance of within ** 2 for each value.
    if seen.agreement <= CERTAIN * within * sqrt(seen.paired):
        return F.lit(0.0)
    return F.col("rest") / (F.col("n") + within * seen.both / seen.agreement)
