"""Route-network jobs against plain-Python breadth-first search and power iteration."""

import collections

import duckdb
import numpy as np
import pytest

from aerolytics.plans import graph


def _edges(data_dir):
    con = duckdb.connect()
    nodes = [r[0] for r in con.execute(
        f"SELECT airport_code FROM '{data_dir}/airports_data.parquet'").fetchall()]
    edges = con.execute(f"""
        SELECT departure_airport, arrival_airport, count(*) FROM '{data_dir}/flights.parquet'
        WHERE departure_airport IN (SELECT airport_code FROM '{data_dir}/airports_data.parquet')
          AND arrival_airport IN (SELECT airport_code FROM '{data_dir}/airports_data.parquet')
          AND departure_airport <> arrival_airport GROUP BY 1, 2""").fetchall()
    return nodes, edges


@pytest.fixture(scope="module")
def network(sf001):
    return _edges(sf001)


def test_reachability_is_breadth_first(spark, sf001, network):
    nodes, edges = network
    adj = collections.defaultdict(list)
    for a, b, _ in edges:
        adj[a].append(b)
    expected = {}
    for s in nodes:
        dist, queue = {s: 0}, [s]
        for u in queue:
            for v in adj[u]:
                if v not in dist:
                    dist[v] = dist[u] + 1
                    queue.append(v)
        expected.update({(s, v): h for v, h in dist.items() if v != s})
    got = {(r[0], r[1]): r[2] for r in graph.airport_reachability(spark, sf001).collect()}
    assert got == expected


def test_hub_rank_is_the_stationary_vector(spark, sf001, network):
    nodes, edges = network
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for a, b, c in edges:
        w[idx[a], idx[b]] += c
    out = w.sum(axis=1)
    p = np.where(out[:, None] > 0, w / np.where(out > 0, out, 1)[:, None], 1.0 / n)
    r = np.full(n, 1.0 / n)
    for _ in range(500):
        r = 0.15 / n + 0.85 * r @ p
    got = {row[0]: row[1] for row in graph.airport_hub_rank(spark, sf001).collect()}
    assert len(got) == n
    assert max(abs(got[k] - r[idx[k]]) for k in nodes) < 1e-9
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_components_match_union_find(spark, sf001, network):
    nodes, edges = network
    parent = {v: v for v in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b, _ in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = collections.defaultdict(list)
    for v in nodes:
        members[find(v)].append(v)
    expected = {v: (min(m), len(m)) for m in members.values() for v in m}
    got = {r[0]: (r[1], r[2]) for r in graph.route_network_components(spark, sf001).collect()}
    assert got == expected


def test_graph_jobs_on_empty_tables(spark):
    from aerolytics.operators import graph as ops
    from aerolytics.schemas import AIRPORTS, FLIGHTS

    airports = spark.createDataFrame([], AIRPORTS)
    flights = spark.createDataFrame([], FLIGHTS)
    assert ops.hub_rank(flights, airports).count() == 0
    assert ops.reachability(flights, airports).count() == 0
    assert ops.connected_components(flights, airports).count() == 0
