"""Laws that tie the reports together."""

import duckdb
import pytest

from aerolytics.plans import audit, demand, intermediates, revenue


@pytest.fixture(scope="module")
def totals(spark, sf001):
    return revenue.total_revenue(spark, sf001).first().total_revenue


def test_revenue_reports_sum_to_total(spark, sf001, totals):
    assert revenue.monthly_class_sales(spark, sf001).groupBy().sum("total_sales").first()[0] <= totals
    known = revenue.route_revenue(spark, sf001).groupBy().sum("revenue").first()[0]
    by_class = revenue.class_popularity(spark, sf001).groupBy().sum("revenue").first()[0]
    assert by_class == totals
    assert known <= totals


def test_booking_sizes_cover_every_ticket(spark, sf001):
    rows = demand.booking_size_distribution(spark, sf001).collect()
    tickets = spark.read.parquet(f"{sf001}/tickets.parquet").count()
    assert sum(r.ticket_count * r.number_of_bookings for r in rows) == tickets


def test_duplicate_count_matches_cardinality_without_null_keys(spark, sf001):
    card = audit.key_cardinality(spark, sf001).first()
    dup = audit.duplicate_count(spark, sf001).first().duplicate_rows
    nulls = spark.read.parquet(f"{sf001}/boarding_passes.parquet").where("ticket_no IS NULL").count()
    assert dup == card.total - card.unique_values + max(nulls - 1, 0)


def test_reconciliation_difference(spark, sf001, totals):
    r = revenue.revenue_reconciliation(spark, sf001).first()
    assert r.leg_revenue == totals
    assert r.difference == r.booking_revenue - r.leg_revenue


def test_sorted_reports_are_sorted(spark, sf001):
    rev = [r.total_revenue for r in revenue.aircraft_revenue(spark, sf001).collect()]
    assert rev == sorted(rev, reverse=True)
    sizes = [r.ticket_count for r in demand.booking_size_distribution(spark, sf001).collect()]
    assert sizes == sorted(sizes)


def test_intermediate_tables_add_up(spark, sf001, totals):
    flights = spark.read.parquet(f"{sf001}/flights.parquet")
    moves = intermediates.airport_movements(spark, sf001)
    assert moves.groupBy().sum("flight_count").first()[0] == 2 * flights.count()
    outbound = intermediates.outbound_movements(spark, sf001).groupBy().sum("flight_count").first()[0]
    assert outbound == flights.count()
    sales = intermediates.flight_sales(spark, sf001).groupBy().sum("flight_revenue").first()[0]
    assert sales <= totals
    chain = intermediates.booking_legs(spark, sf001).groupBy().sum("amount").first()[0]
    assert chain <= totals
    boarded = intermediates.flight_boardings(spark, sf001)
    assert boarded.count() == flights.count()


def test_airport_credit_adds_up(spark, sf001):
    # Each flight with sales is credited once to each distinct endpoint that is a known
    # airport; movements count every flight once at each known end.
    con = duckdb.connect()
    known = f"(SELECT airport_code FROM '{sf001}/airports_data.parquet')"
    legs = f"(SELECT DISTINCT * FROM '{sf001}/ticket_flights.parquet')"
    credited, outbound, inbound = con.execute(f"""
        WITH sales AS (SELECT flight_id, sum(amount) AS revenue FROM {legs} GROUP BY 1),
        f AS (SELECT flight_id, departure_airport IN {known} AS dep_known,
                     arrival_airport IN {known} AS arr_known,
                     departure_airport = arrival_airport AS loop
              FROM '{sf001}/flights.parquet')
        SELECT (SELECT sum(s.revenue * (CAST(f.dep_known AS INT) + CAST(f.arr_known AND NOT f.loop AS INT)))
                FROM f JOIN sales s USING (flight_id)),
               (SELECT count(*) FILTER (WHERE dep_known) FROM f),
               (SELECT count(*) FILTER (WHERE arr_known) FROM f)""").fetchone()
    rows = revenue.airport_summary(spark, sf001).collect()
    assert sum(r.total_revenue or 0 for r in rows) == credited
    assert sum(r.outbound_flights for r in rows) == outbound
    assert sum(r.inbound_flights for r in rows) == inbound
    ends = intermediates.airport_endpoint_sales(spark, sf001).collect()
    assert sum(r.total_revenue or 0 for r in ends) == credited
