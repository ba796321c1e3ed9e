"""Quality rules whose verdict weighs a document's host.

Every document gets measures of its words, symbols and repeats, and fails or passes a few
rules on them. Failures are counted per host. A host's failure rate is shrunk towards the
rate of all hosts by a beta prior fitted to the hosts themselves, so a host with few
documents is not judged by chance. Back at the document, the host's rate is the prior
chance that a page is junk and each rule moves it: a symbol-laden page of a careful host
can pass where the same page of a junk host does not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolytics.llm.text import SPACE, stored, text_of, words_of

#: Fewest words of a document, and the largest share of words in repeated three-word windows.
MIN_WORDS, MAX_REPEATED = 50, 0.5
#: A rule fails above its limit; the factor is what a failure does to the odds of junk.
MAX_SYMBOLS_PER_WORD, SYMBOL_FACTOR = 0.1, 20.0
MAX_DUPLICATE_LINES, LINE_FACTOR = 0.5, 20.0
MAX_CAPITALS, CAPITAL_FACTOR = 0.3, 20.0
#: What passing every rule does to those odds.
CLEAN_FACTOR = 0.02


def _covered(starts: Column, width: int) -> Column:
    """How many positions windows of ``width`` cover that begin at the ascending ``starts``."""
    return F.aggregate(
        starts, F.struct(F.lit(-width).alias("last"), F.lit(0).alias("total")),
        lambda acc, at: F.struct(at.alias("last"), (acc["total"] + F.least(F.lit(width), at - acc["last"])).alias("total")),
        lambda acc: acc["total"])


def _repeated_words(words: str, width: int = 3) -> Column:
    """Words inside windows of ``width`` words that occur twice or more in the array ``words``.

    Windows are compared by 64-bit hashes. Sorting them with their positions brings equal
    ones together, so the cost is n log n even for a very long text.
    """
    at = lambda i: F.get(F.col(words), i)
    hashed = F.slice(F.transform(words, lambda w, i: F.struct(
        F.xxhash64(w, *[at(i + k) for k in range(1, width)]).alias("h"), i.alias("i"))),
        F.lit(1), F.greatest(F.size(words) - (width - 1), F.lit(0)))
    # The sorted array is bound to a name, as it is looked at three times per window.
    repeated = F.flatten(F.transform(F.array(F.sort_array(hashed)), lambda s: F.filter(
        s, lambda x, k: (x["h"] == F.get(s, k - 1)["h"]).eqNullSafe(True) | (x["h"] == F.get(s, k + 1)["h"]).eqNullSafe(True))))
    return _covered(F.sort_array(F.transform(repeated, lambda x: x["i"])), width)


def measured(docs: DataFrame, text_col: str = "text", host_col: str = "source") -> DataFrame:
    """``row``, ``host``, ``quality``: each row of ``docs`` whole, its host and its measures.

    A missing or empty text has no words and fails. A missing host is a host of its own.
    No row is dropped or repeated, and columns of ``docs`` may have any name.
    """
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(f"[^{SPACE}]"))
    lost = lambda pattern: F.char_length("text") - F.char_length(F.regexp_replace("text", pattern, ""))
    rows = docs.select(F.struct("*").alias("row"), F.col(host_col).cast("string").alias("host"),
                       text_of(text_col).alias("text"))
    q = F.col("quality")
    failed = (q["n_words"] < MIN_WORDS) | (q["n_repeat_words"] > MAX_REPEATED * q["n_words"])
    return (rows.withColumns({"words": words_of(F.col("text")), "lines": lines})
            # Exploding an array of one keeps later filters from repeating this work.
            .select("row", "host", F.explode(F.array(F.struct(
                F.size("words").cast("long").alias("n_words"),
                F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
                lost("[#*$%&|<>]").cast("long").alias("n_symbols"),
                (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                _repeated_words("words").cast("long").alias("n_repeat_words"),
                F.size("lines").cast("long").alias("n_lines"),
                lost(r"\p{Lu}").cast("long").alias("n_capitals")))).alias("quality"))
            .withColumn("base_failed", failed))


def _rules() -> list[tuple[Column, float]]:
    q = F.col("quality")
    return [(q["n_symbols"] > MAX_SYMBOLS_PER_WORD * q["n_words"], SYMBOL_FACTOR),
            (q["n_dup_lines"] > MAX_DUPLICATE_LINES * q["n_lines"], LINE_FACTOR),
            (q["n_capitals"] > MAX_CAPITALS * q["word_chars"], CAPITAL_FACTOR)]


def host_rates(rows: DataFrame) -> DataFrame:
    """``host``, ``rate``: each host's share of failing documents, shrunk by an empirical beta prior.

    ``rows`` comes from ``measured``. The prior's two parameters follow from the mean and
    the variance of the hosts' shares; the variance that chance alone gives to hosts of
    their sizes is taken off first. The prior counts as one to a thousand documents, which
    keeps it sensible when all hosts are alike or only one exists.
    """
    failed = F.col("base_failed")
    for fails, _ in _rules():
        failed = failed | fails
    hosts = stored(rows.groupBy("host").agg(F.count("*").alias("n"), F.count_if(failed).alias("failed")))
    share = F.col("failed") / F.col("n")
    chance = F.col("mean") * (1 - F.col("mean"))
    prior = (hosts.agg(F.avg(share).alias("mean"), F.coalesce(F.var_samp(share), F.lit(0.0)).alias("variance"),
                       F.avg(1 / F.col("n")).alias("inverse"))
             .withColumn("excess", F.col("variance") - chance * F.col("inverse")))
    # The prior is a single row, so joining it to every host multiplies nothing.
    weight = F.greatest(F.lit(0.0), chance / F.col("excess") - 1)
    return hosts.join(F.broadcast(prior), F.lit(True)).select("host", F.when(
        F.col("excess") > 0, (F.col("failed") + F.col("mean") * weight) / (F.col("n") + weight)).otherwise(F.col("mean")).alias("rate"))


def judged(rows: DataFrame, hosts: DataFrame) -> DataFrame:
    """``rows`` plus ``kept``: false where a base rule fails or the odds say junk."""
    odds, clean = F.col("rate") / (1 - F.col("rate")), F.lit(True)
    for fails, factor in _rules():
        odds = odds * F.when(fails, factor).otherwise(1.0)
        clean = clean & ~fails
    junk = F.when(clean, odds * CLEAN_FACTOR).otherwise(odds) > 1
    hosts = hosts.withColumnRenamed("host", "of")
    return (rows.join(hosts, F.col("host").eqNullSafe(F.col("of")), "left")
            # Where everything on a host fails, its odds have no value and nothing is kept.
            .withColumn("kept", ~F.col("base_failed") & F.when(F.col("rate") < 1, ~junk).otherwise(False))
            .drop("of", "rate"))


def keep_good(docs: DataFrame, text_col: str = "text", host_col: str = "source") -> DataFrame:
    """The rows of ``docs`` that pass, with their columns unchanged."""
    rows = measured(docs, text_col, host_col)
    return judged(rows, host_rates(rows)).where("kept").select("row.*")
