"""Route-network algorithms as iterated DataFrame joins.

The graph has one node per airport and an edge per distinct route, so its size is
bounded by the airport dimension (at most ``airports**2`` edges) however many flights
there are: the flight table is reduced to edges by one partial aggregation first.
Every iteration's result is checkpointed to the shared folder, which cuts the lineage
and lets a lost executor recompute only the current step.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolytics.operators.facts import known_route
from aerolytics.session import work_root


def route_edges(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """``src, dst, flights``: directed routes between different known airports."""
    return (known_route(flights.select("departure_airport", "arrival_airport"), airports)
            .where(F.col("departure_airport") != F.col("arrival_airport"))
            .groupBy(F.col("departure_airport").alias("src"), F.col("arrival_airport").alias("dst"))
            .agg(F.count("*").alias("flights")))


def _freeze(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and cut its lineage."""
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def reachability(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """``origin_airport, destination_airport, min_hops`` for every reachable ordered pair.

    Breadth-first search from all origins at once: each round extends only the pairs
    first reached in the previous round (the frontier) by one edge and keeps the pairs
    not seen before, so every pair is produced once, at its shortest distance.
    """
    edges = _freeze(route_edges(flights, airports).select("src", "dst"))
    frontier = _freeze(edges.select(F.col("src").alias("origin_airport"),
                                    F.col("dst").alias("destination_airport"),
                                    F.lit(1).alias("min_hops")))
    # Every round's new pairs are stored once; the pairs reached so far are the union
    # of those stored rounds, read back rather than written again.
    rounds = [frontier]
    hops = 1
    while True:
        reach = reduce(DataFrame.unionByName, rounds)
        step = (frontier.join(edges, frontier["destination_airport"] == edges["src"])
                .select("origin_airport", F.col("dst").alias("destination_airport"))
                .where(F.col("origin_airport") != F.col("destination_airport"))
                .distinct()
                .join(reach, ["origin_airport", "destination_airport"], "left_anti")
                .withColumn("min_hops", F.lit(hops + 1)))
        step = _freeze(step)
        if step.isEmpty():
            break
        rounds.append(step)
        frontier = step
        hops += 1
    return reduce(DataFrame.unionByName, rounds)


def hub_rank(flights: DataFrame, airports: DataFrame, damping: float = 0.85,
             tol: float = 1e-10, check_every: int = 6) -> DataFrame:
    """``airport_code, hub_rank``: PageRank of the flight-weighted route graph.

    Edge ``u -> v`` carries ``w(u, v) / W(u)`` of ``u``'s rank; an airport without
    outgoing routes spreads its rank evenly over all airports. Ranks always sum to 1,
    so the rank held by such airports is one minus the rank that flowed along edges;
    that sum is a window over the per-airport rows. The power iteration runs in blocks
    of ``check_every`` steps, each block checkpointed, until the L1 change over a block
    falls below ``tol``.
    """
    nodes = _freeze(airports.select(F.col("airport_code").alias("node")).distinct())
    n = nodes.count()
    if n == 0:
        return nodes.select(F.col("node").alias("airport_code"), F.lit(None).cast("double").alias("hub_rank"))
    edges = route_edges(flights, airports)
    out_w = edges.groupBy("src").agg(F.sum("flights").alias("w_out"))
    transition = _freeze(edges.join(out_w, "src")
                         .select("src", "dst", (F.col("flights") / F.col("w_out")).alias("p")))
    ranks = _freeze(nodes.select("node", F.lit(1.0 / n).alias("rank")))
    base = (1.0 - damping) / n
    zeros = nodes.select("node", F.lit(0.0).alias("flow"))
    # The sum runs over one row per airport, a set bounded by the airport table.
    everything = Window.partitionBy()
    while True:
        current = ranks
        for _ in range(check_every):
            # Flow along edges plus a zero for every airport, summed per airport in
            # one aggregate: airports nobody flies to still get a row.
            flow = (ranks.join(transition, ranks["node"] == transition["src"])
                    .select(F.col("dst").alias("node"), (F.col("rank") * F.col("p")).alias("flow"))
                    .unionByName(zeros))
            inflow = flow.groupBy("node").agg(F.sum("flow").alias("inflow"))
            ranks = (inflow
                     .withColumn("stranded", F.lit(1.0) - F.sum("inflow").over(everything))
                     .select("node", (F.lit(base) + F.lit(damping) * (F.col("inflow") + F.col("stranded") / n))
                             .alias("rank")))
        ranks = _freeze(ranks)
        change = (ranks.join(current.withColumnRenamed("rank", "old"), "node")
                  .agg(F.sum(F.abs(F.col("rank") - F.col("old")))).first()[0])
        if change is None or change < tol:
            break
    return ranks.select(F.col("node").alias("airport_code"), F.col("rank").alias("hub_rank"))


def connected_components(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """``airport_code, component_id, component_size`` of the undirected route graph.

    Minimum-label propagation: every airport starts with its own code and repeatedly
    takes the smallest label among itself and its neighbours, until no label changes.
    The final label is the smallest code in the component.
    """
    e = route_edges(flights, airports).select("src", "dst")
    undirected = _freeze(e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
                         .distinct())
    labels = _freeze(airports.select(F.col("airport_code").alias("node")).distinct()
                     .withColumn("label", F.col("node")))
    while True:
        offered = (labels.join(undirected, labels["node"] == undirected["src"])
                   .groupBy(F.col("dst").alias("node")).agg(F.min("label").alias("offer")))
        updated = _freeze(labels.join(offered, "node", "left")
                          .select("node", F.least("label", F.coalesce("offer", "label")).alias("label"),
                                  (F.col("offer") < F.col("label")).alias("_changed")))
        labels = updated.select("node", "label")
        if updated.where(F.col("_changed")).isEmpty():
            break
    sizes = labels.groupBy("label").agg(F.count("*").alias("component_size"))
    return (labels.join(sizes, "label")
            .select(F.col("node").alias("airport_code"), F.col("label").alias("component_id"),
                    "component_size"))
