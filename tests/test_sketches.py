"""Approximate aggregates stay inside their stated error against exact answers."""

import math
import os

import duckdb
import pytest

from aerolytics.plans import approx


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_passengers_within_five_percent(spark, data_root, folder):
    # The odd tables repeat legs and keys; a sketch must count a passenger once anyway.
    d = os.path.join(data_root, folder)
    exact = dict(duckdb.connect().execute(f"""
        SELECT f.departure_airport, count(DISTINCT t.passenger_id)
        FROM '{d}/ticket_flights.parquet' tf JOIN '{d}/flights.parquet' f USING (flight_id)
        JOIN '{d}/tickets.parquet' t USING (ticket_no) GROUP BY 1""").fetchall())
    got = {r[0]: r[1] for r in approx.approx_distinct_passengers_by_airport(spark, d).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v, (k, got[k], v)


def test_delay_quantiles_within_rank_bounds(spark, sf001):
    rows = duckdb.connect().execute(f"""
        SELECT departure_airport, arrival_airport,
               list(date_diff('second', TRY_CAST(substr(scheduled_departure, 1, 19) AS TIMESTAMP),
                              TRY_CAST(substr(actual_departure, 1, 19) AS TIMESTAMP)) // 60)
        FROM '{sf001}/flights.parquet' GROUP BY 1, 2""").fetchall()
    delays = {(a, b): sorted(x for x in d if x is not None) for a, b, d in rows}
    delays = {k: v for k, v in delays.items() if v}
    got = {(r[0], r[1]): r for r in approx.approx_delay_quantiles_by_route(spark, sf001).collect()}
    assert set(got) == set(delays)
    for key, values in delays.items():
        n = len(values)
        assert got[key].departed_flights == n
        for q, value in ((0.5, got[key].p50_delay), (0.9, got[key].p90_delay)):
            lo = min(max(math.floor((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert value in values[lo - 1:hi], (key, q, value)


def test_top_routes_within_bounds(spark, sf001):
    exact = duckdb.connect().execute(f"""
        SELECT f.departure_airport, f.arrival_airport, count(*)
        FROM (SELECT DISTINCT * FROM '{sf001}/ticket_flights.parquet') tf
        JOIN '{sf001}/flights.parquet' f USING (flight_id) GROUP BY 1, 2 ORDER BY 3 DESC""").fetchall()
    counts = {(a, b): c for a, b, c in exact}
    total = sum(counts.values())
    kth = exact[min(20, len(exact)) - 1][2]
    got = approx.approx_top_routes(spark, sf001).collect()
    assert len(got) == min(20, len(exact))
    for r in got:
        true = counts[(r[0], r[1])]
        assert abs(r[2] - true) <= 0.01 * total
        assert true >= kth - 0.02 * total


def test_small_groups_of_passengers_are_counted_within_five_percent(spark):
    # Made-up tickets: 500 airports with 19 passengers each, and one without passenger ids.
    from pyspark.sql import functions as F

    from aerolytics.operators import sketches

    ids = spark.range(501 * 19)
    flights = spark.range(501).select(F.col("id").alias("flight_id"), F.concat(F.lit("A"), "id").alias("departure_airport"))
    legs = ids.select(F.col("id").cast("string").alias("ticket_no"), F.expr("id div 19").alias("flight_id"))
    tickets = ids.select(F.col("id").cast("string").alias("ticket_no"), F.when(
        F.col("id") < 500 * 19, F.concat(F.lit("P"), "id")).alias("passenger_id"))
    got = {r[0]: r[1] for r in sketches.approx_distinct_passengers_by_airport(flights, legs, tickets).collect()}
    assert got.pop("A500") == 0
    assert len(got) == 500 and all(abs(n - 19) <= 0.05 * 19 for n in got.values())
