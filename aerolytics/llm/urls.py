"""URL filters: fixed rules, and a tree of path templates for the URLs that no rule covers.

Each host has a tree of its paths. Segments that vary from page to page become wildcards,
so "/en/825.html" and "/en/77" are both "/en/*", and so are the pages of a folder with many
different names. Every node counts the labelled URLs below it. Branches of one node that the
labels do not tell apart are merged, and so is a branch that behaves like its parent: its
purity is only its own where the labels show a difference. A template is rejected when most of what is labelled
there is bad, after smoothing with what is known about the branch above it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolytics.llm.text import small_or_not, stored, text_of

#: How many labelled URLs the parent's purity counts for, and how many standard errors a
#: branch must differ from its parent to keep a purity of its own.
PRIOR, APART = 4.0, 2.0
#: How bad a place is thought to be of which nothing is known.
UNKNOWN = 0.2
#: A folder's names are wildcards if it has so many different ones and most stand for one URL.
VARIED = 10
#: Words in a host name that label its pages as bad.
BAD_WORDS = ["spam", "casino", "pills", "bets", "adult", "ads", "porn", "viagra", "payday"]


def with_parts(pages: DataFrame, url_col: str = "url") -> DataFrame:
    """``row``, ``host`` and ``path`` of every URL; both are empty without "://".

    The host ends at the first of ``/?#`` and has A to Z in lower case; the path ends at the
    first of ``?#``. A missing URL counts as empty.
    """
    url = text_of(url_col)
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.char_length(url))).otherwise("")
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return pages.select(F.struct("*").alias("row"), rest.alias("rest")).select(
        "row", F.translate(F.regexp_extract("rest", "^[^/?#]*", 0), upper, upper.lower()).alias("host"),
        F.regexp_extract("rest", "^[^/?#]*([^?#]*)", 1).alias("path"))


def ruled(parts: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    """``parts`` plus ``rule`` and its ``verdict``, both NULL where no rule fits.

    A rule is ("allow" or "block", host and path such as "example.com/en/"). It fits its host
    and all subdomains where the path starts with the rule's. The longest fitting rule wins.
    """
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for what, text in sorted(rules, key=lambda r: len(r[1])):
        host, slash, path = text.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(slash + path)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, what).otherwise(verdict)
    return parts.withColumns({"rule": rule, "verdict": verdict})


def _segments() -> Column:
    """The path's segments; one with a digit varies from page to page."""
    return F.transform(F.array_remove(F.split("path", "/"), ""), lambda s: F.when(s.rlike("[0-9]"), "*").otherwise(s))


def _node(template: str, depth: Column) -> Column:
    """A digest of the first segments, which contain no "/"."""
    return F.md5(F.array_join(F.slice(template, 1, depth), "/").cast("binary"))


def _generalised(counted: DataFrame) -> DataFrame:
    """``counted`` plus ``general``: its template with a wildcard for every name in a varied folder."""
    folder = ["host", "nth", "folder"]
    names = (counted.select("host", "template", "size", F.posexplode("template").alias("nth", "name"))
             .withColumn("folder", _node("template", F.col("nth"))))
    varied = (names.groupBy(*folder, "name").agg(F.sum("size").alias("size")).groupBy(*folder)
              .agg(F.count("*").alias("names"), F.sum("size").alias("size"))
              .where((F.col("names") >= VARIED) & (2 * F.col("names") > F.col("size"))).select(*folder))
    wild = names.join(small_or_not(stored(varied)), folder).groupBy("host", "template").agg(F.collect_set("nth").alias("wild"))
    is_wild = lambda nth: F.coalesce(F.array_contains("wild", nth), F.lit(False))
    return counted.join(wild, ["host", "template"], "left").withColumn(
        "general", F.transform("template", lambda name, nth: F.when(is_wild(nth), "*").otherwise(name))).drop("wild")


def _with_siblings(nodes: DataFrame) -> DataFrame:
    """``nodes`` plus ``all_n`` and ``all_bad``, the labels of a node and the siblings merged with it.

    Siblings are lined up by purity, equal ones together. Neighbours in the line are merged
    unless they differ by more than ``APART`` standard errors.
    """
    family = ["host", "depth", "parent"]
    nodes = nodes.withColumn("purity", F.when(F.col("n") > 0, F.col("bad") / F.col("n")))
    line = Window.partitionBy(*family).orderBy("purity")
    before = {c: F.lag(c).over(line) for c in ("n", "bad", "purity")}
    both = (F.col("bad") + before["bad"] + 0.5) / (F.col("n") + before["n"] + 1)
    error = F.sqrt(both * (1 - both) * (1 / F.col("n") + 1 / before["n"]))
    levels = (nodes.where("n > 0").groupBy(*family, "purity").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
              .withColumn("apart", F.coalesce(F.col("purity") - before["purity"] > APART * error, F.lit(False)).cast("int"))
              .withColumn("group", F.sum("apart").over(line)))
    group = Window.partitionBy(*family, "group")
    levels = levels.select(*family, "purity", F.sum("n").over(group).alias("all_n"), F.sum("bad").over(group).alias("all_bad"))
    return nodes.join(levels, [*family, "purity"], "left").fillna(0, ["all_n", "all_bad"])


def template_purity(urls: DataFrame) -> DataFrame:
    """``host``, ``template``, ``badness`` for every template of every host.

    ``urls`` has ``host``, ``template`` (an array of segments) and ``bad`` (1, 0 or NULL). A
    template's badness is worked out from the root of its host's tree down to its own node,
    however deep. A node speaks for the branches below it only where half of its URLs or more
    are labelled; elsewhere a branch starts from ``UNKNOWN``.
    """
    counted = stored(urls.groupBy("host", "template").agg(
        F.count("*").alias("size"), F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad")))
    depths = F.explode(F.sequence(F.lit(0), F.size("general"))).alias("depth")
    depth = F.col("depth")
    places = stored(_generalised(counted)).select("*", depths).withColumns(
        {"node": _node("general", depth), "parent": F.when(depth > 0, _node("general", depth - 1)).otherwise("")})
    nodes = places.groupBy("host", "depth", "parent", "node").agg(*[F.sum(c).alias(c) for c in ("size", "n", "bad")])
    nodes = small_or_not(stored(_with_siblings(stored(nodes)).select("host", "depth", "node", "size", "n", "all_n", "all_bad")))
    ways = (places.select("host", "template", "depth", "node").join(nodes, ["host", "depth", "node"])
            .groupBy("host", "template").agg(F.sort_array(F.collect_list(F.struct("depth", "size", "n", "all_n", "all_bad"))).alias("way")))

    def down(known: Column, x: Column) -> Column:
        above, n, bad = known["above"], x["all_n"], x["all_bad"]
        smooth = (bad + PRIOR * above) / (n + PRIOR)
        error = F.sqrt((above * (1 - above) + 0.25 / (n + 1)) / (n + 1))
        alike = F.abs(bad / F.greatest(n, F.lit(1)) - above) <= APART * error
        badness = F.when((n == 0) | alike, above).otherwise(smooth)
        return F.struct(F.when(2 * x["n"] >= x["size"], badness).otherwise(UNKNOWN).alias("above"), badness.alias("badness"))

    start = F.struct(F.lit(UNKNOWN).alias("above"), F.lit(UNKNOWN).alias("badness"))
    return ways.select("host", "template", F.aggregate("way", start, down, lambda known: known["badness"]).alias("badness"))


def judged_urls(pages: DataFrame, rules: list[tuple[str, str]], url_col: str = "url",
                bad_words: list[str] = BAD_WORDS) -> DataFrame:
    """``row``, ``host``, ``path``, ``rule``, ``verdict`` and ``badness`` of every URL.

    The URLs that a rule decides are the labels from which the templates of the others are
    judged, with those whose host name has one of ``bad_words`` between its dots and hyphens.
    URLs without a host, and templates of which no label speaks, are allowed. Repeated rows are judged alike; an empty table gives an empty result.
    """
    named_bad = F.arrays_overlap(F.split("host", "[.-]"), F.array(*map(F.lit, bad_words)))
    urls = ruled(with_parts(pages, url_col), rules).withColumns({
        "template": _segments(),
        "bad": F.when(named_bad | (F.col("verdict") == "block"), 1).when(F.col("verdict") == "allow", 0)})
    purity = template_purity(urls.select("host", "template", "bad"))
    return urls.join(purity, ["host", "template"], "left").select(
        "row", "host", "path", "rule",
        F.coalesce("verdict", F.when(F.col("badness") > 0.5, "block").otherwise("allow")).alias("verdict"), "badness")
