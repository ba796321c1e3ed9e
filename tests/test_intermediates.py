"""Intermediate tables: hand-worked cases and the unordered preview.

All rows below are made up for the tests.
"""

import os

from aerolytics.operators import intermediates as inter
from aerolytics.plans import intermediates as jobs
from builders import airport, flight, table


def test_movements_keep_both_directions_of_a_self_loop(spark):
    flights = table(spark, "flights", [flight(1, dep="AAA", arr="BBB"), flight(2, dep="AAA", arr="AAA")])
    got = sorted(tuple(r) for r in inter.airport_movements(flights).collect())
    assert got == [("AAA", "inbound", 1), ("AAA", "outbound", 2), ("BBB", "inbound", 1)]


def test_flight_sales_count_repeated_legs_once(spark):
    flights = table(spark, "flights", [flight(1), flight(2)])
    legs = table(spark, "ticket_flights", [("T1", 1, "Economy", 100), ("T1", 1, "Economy", 100),
                                           ("T2", 1, "Business", 300)])
    got = [tuple(r) for r in inter.flight_sales(flights, legs).collect()]
    assert got == [(1, "AAA", "BBB", 400, 2)]


def test_endpoint_sales_credit_each_distinct_endpoint_once(spark):
    airports = table(spark, "airports_data", [airport("AAA"), airport("BBB"), airport("CCC")])
    flights = table(spark, "flights", [flight(1, dep="AAA", arr="BBB"), flight(2, dep="AAA", arr="AAA")])
    legs = table(spark, "ticket_flights", [("T1", 1, "Economy", 100), ("T2", 2, "Economy", 51),
                                           ("T3", 2, "Economy", 50)])
    got = {r.airport_code: (r.total_revenue, r.total_passengers, r.avg_ticket_price)
           for r in inter.airport_endpoint_sales(airports, flights, legs).collect()}
    assert got == {"AAA": (201, 3, 67), "BBB": (100, 1, 100), "CCC": (None, None, None)}


def test_left_join_keeps_flights_nobody_boarded(spark):
    flights = table(spark, "flights", [flight(1), flight(2)])
    passes = table(spark, "boarding_passes", [("T1", 1, 1, "1A"), ("T1", 1, 1, "1A"), ("T2", 1, 2, "1B")])
    got = sorted(tuple(r) for r in inter.flight_boardings(flights, passes).collect())
    assert got == [(1, "SV0001", 2), (2, "SV0001", None)]


def test_role_playing_join_drops_unknown_airports(spark):
    airports = table(spark, "airports_data", [airport("AAA", city_en="North"), airport("BBB", city_en="South")])
    flights = table(spark, "flights", [flight(1, dep="AAA", arr="BBB"), flight(2, dep="AAA", arr="ZZZ")])
    got = [(r.flight_id, r.departure_city, r.arrival_city)
           for r in inter.flight_endpoint_cities(flights, airports).collect()]
    assert got == [(1, "North", "South")]


def test_row_numbers_follow_flight_then_boarding(spark):
    passes = table(spark, "boarding_passes", [("T1", 2, 1, "1A"), ("T1", 1, 5, "2C"), ("T1", 1, 3, "2B"),
                                              (None, 7, 1, "9Z"), ("T2", 1, 4, "3A")])
    got = sorted((r.ticket_no or "", r.flight_id, r.row_num)
                 for r in inter.numbered_boarding_passes(passes).collect())
    assert got == [("", 7, 1), ("T1", 1, 1), ("T1", 1, 2), ("T1", 2, 3), ("T2", 1, 1)]


def test_glance_returns_twenty_rows_of_the_table(spark, sf001):
    got = jobs.bookings_glance(spark, sf001)
    rows = got.collect()
    assert len(rows) == 20 and got.columns == ["book_ref", "book_date", "total_amount"]
    whole = spark.read.parquet(os.path.join(sf001, "bookings.parquet")).select(*got.columns)
    assert spark.createDataFrame(rows, got.schema).exceptAll(whole).isEmpty()
