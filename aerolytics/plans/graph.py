"""Route-network jobs: reachability, hub importance and connected parts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerolytics.operators import graph as ops
from aerolytics.session import work_root
from aerolytics.sources.tables import read_tables


def airport_reachability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fewest flights from each airport to every other reachable airport."""
    work_root(spark)
    airports, flights = read_tables(spark, data_dir, "airports_data", "flights")
    return ops.reachability(flights, airports)


def airport_hub_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airports ranked by PageRank over the flight-weighted route graph."""
    work_root(spark)
    airports, flights = read_tables(spark, data_dir, "airports_data", "flights")
    return ops.hub_rank(flights, airports)


def route_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected parts of the route network, ignoring direction."""
    work_root(spark)
    airports, flights = read_tables(spark, data_dir, "airports_data", "flights")
    return ops.connected_components(flights, airports)


_EDGES = """
SELECT DISTINCT f.departure_airport AS src, f.arrival_airport AS dst
FROM flights f JOIN airports_data a ON a.airport_code = f.departure_airport
JOIN airports_data b ON b.airport_code = f.arrival_airport
WHERE f.departure_airport <> f.arrival_airport
"""

ROUTE_NETWORK_COMPONENTS_SQL = f"""
WITH RECURSIVE e AS ({_EDGES}),
u AS (SELECT src, dst FROM e UNION SELECT dst, src FROM e),
walk(node, root) AS (
  SELECT airport_code, airport_code FROM airports_data
  UNION
  SELECT u.dst, walk.root FROM walk JOIN u ON u.src = walk.node),
comp AS (SELECT node AS airport_code, min(root) AS component_id FROM walk GROUP BY 1)
SELECT airport_code, component_id, count(*) OVER (PARTITION BY component_id) AS component_size FROM comp
"""

# Breadth-first search as a keyed recursive query: each round extends only the pairs
# found in the previous round and keeps pairs not reached before.
AIRPORT_REACHABILITY_SQL = f"""
WITH RECURSIVE e AS ({_EDGES}),
reach(origin_airport, destination_airport, min_hops) USING KEY (origin_airport, destination_airport) AS (
  SELECT src, dst, 1 FROM e
  UNION
  SELECT r.origin_airport, e.dst, min(r.min_hops) + 1
  FROM reach r JOIN e ON e.src = r.destination_airport
  WHERE r.origin_airport <> e.dst
    AND NOT EXISTS (SELECT 1 FROM recurring.reach x
                    WHERE x.origin_airport = r.origin_airport AND x.destination_airport = e.dst)
  GROUP BY 1, 2)
SELECT origin_airport, destination_airport, CAST(min_hops AS INTEGER) AS min_hops FROM reach
"""
