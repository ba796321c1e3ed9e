"""Hand-worked cases for connections, rebooking, passengers, fares and code repair.

All rows below are made up for the tests.
"""

import glob
import random

import pytest
from pyspark.sql import functions as F

from aerolytics.functions.expressions import english_name
from aerolytics.operators import cleaning, dashboard, passengers, planning, revenue
from aerolytics.operators.windows import total_before
from aerolytics.plans import operations as seat_jobs
from aerolytics.plans import revenue as revenue_jobs
from aerolytics.plans.imports import compare_tables, import_csv_tables
from aerolytics.schemas import FLIGHTS, SCHEMAS, TABLE_NAMES
from aerolytics.sources.csv import read_csv, write_csv
from aerolytics.sources.tables import read_table
from builders import airport, flight, table


def at(hour, minute=0, day=1):
    return f"2026-07-{day:02} {hour:02}:{minute:02}:00+03"


def test_cancelled_flights_count_as_sold(spark):
    aircrafts = table(spark, "aircrafts_data", [("C01", '{"en": "Jet", "ru": "x"}', 3000)])
    flights = table(spark, "flights", [flight(1), flight(2, status="Cancelled")])
    legs = table(spark, "ticket_flights", [("T1", 1, "Economy", 100), ("T2", 2, "Economy", 50)])
    row = revenue.aircraft_revenue(aircrafts, flights, legs).first()
    assert (row.total_flights, row.total_revenue, row.revenue_per_flight) == (2, 150, 75)


def test_two_objects_are_no_name(spark):
    texts = ['{"en":"A"}', '{"en":"A"},{"en":"B"}', '{"en":"A"},null', '{"en":"A"} x', None, '{"en":null}', "{}"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(english_name("t")).collect()] == ["A"] + [None] * 6


def test_fastest_trip_with_one_change(spark):
    airports = table(spark, "airports_data", [airport(c) for c in ("AAA", "BBB", "CCC", "DDD")])
    rows = [
        flight(1, dep="AAA", arr="BBB", sched=at(8), sched_arr=at(10)),
        flight(2, dep="BBB", arr="CCC", sched=at(10, 59), sched_arr=at(11, 30)),  # too soon to reach
        flight(3, dep="BBB", arr="CCC", sched=at(11), sched_arr=at(15)),
        flight(4, dep="BBB", arr="CCC", sched=at(12), sched_arr=at(14)),  # leaves later, arrives first
        flight(5, dep="AAA", arr="DDD", sched=at(20), sched_arr=at(23)),
        flight(6, dep="DDD", arr="CCC", sched=at(0, day=2), sched_arr=at(2, day=2)),  # the next day, just as fast
        flight(7, dep="CCC", arr="AAA", sched=at(5), sched_arr=at(4)),  # arrives before it leaves
        flight(8, dep="BBB", arr="DDD", sched=at(13), sched_arr=at(14), status="Cancelled"),
    ]
    got = planning.one_stop_connections(table(spark, "flights", rows), airports).collect()
    assert [tuple(r) for r in got] == [("AAA", "CCC", "BBB", 360.0)]


def test_passengers_of_a_cancelled_flight(spark):
    seats = table(spark, "seats", [("C01", f"{i}A", "Economy") for i in range(3)])
    rows = [flight(1, status="Cancelled", sched=at(8)), flight(2, sched=at(8)), flight(3, sched=at(9)), flight(4, sched=at(9)),
            flight(5, sched=at(10), status="Cancelled"), flight(6, sched=at(11)), flight(7, sched="\\N", status="Cancelled")]
    sold = {1: 4, 3: 2, 4: 3, 6: 0, 7: 1}
    legs = [(f"T{f}{i}", f, "Economy", 10) for f, n in sold.items() for i in range(n)]
    got = {r.flight_id: tuple(r)[2:5] + (str(r.last_departure),) for r in planning.cancelled_flight_rebooking(
        table(spark, "flights", rows), table(spark, "ticket_flights", legs), seats).collect()}
    # Later flights have 1, 0 and 3 free seats.
    assert got == {1: (4, 40, 2, "2026-07-01 11:00:00"), 5: (0, 0, 0, "None"), 7: (1, 10, None, "None")}


def test_overlaps_of_a_busy_passenger(spark):
    pick = random.Random(1)
    times = {i: (s := pick.randint(0, 600), s + pick.randint(1, 60)) for i in range(200)}
    clock = lambda m: at(m // 60, m % 60)
    flights = table(spark, "flights", [flight(i, sched=clock(s), sched_arr=clock(e)) for i, (s, e) in times.items()])
    legs = table(spark, "ticket_flights", [(f"T{i % 7}", i, "Economy", i) for i in times] * 2)
    tickets = table(spark, "tickets", [(f"T{i}", "B", "0001 000001") for i in range(6)] + [("T6", "B", None)])
    got = {r.flight_id: r.clashes for r in passengers.double_booked_passengers(tickets, legs, flights).collect()}
    own = {i: t for i, t in times.items() if i % 7 < 6}
    expected = {i: sum(a < f and s < b for j, (s, f) in own.items() if j != i) for i, (a, b) in own.items()}
    assert got == {i: n for i, n in expected.items() if n}


def test_scores_of_equal_passengers(spark):
    bookings = table(spark, "bookings", [(f"B{i}", at(8, day=1 + i // 5), 0) for i in range(10)])
    tickets = table(spark, "tickets", [(f"T{i}", f"B{i}", f"P{i}") for i in range(10)])
    legs = table(spark, "ticket_flights", [(f"T{i}", 1, "Economy", 10 * i) for i in range(1, 10)])
    rows = {r.passenger_id: r for r in passengers.passenger_segments(bookings, tickets, legs).collect()}
    assert [rows[f"P{i}"].recency_score for i in range(10)] == [1] * 5 + [3] * 5
    assert {r.frequency_score for r in rows.values()} == {1}
    assert [rows[f"P{i}"].monetary_score for i in range(10)] == [1, 1, 2, 2, 3, 3, 4, 4, 5, 5] and rows["P0"].spend == 0


@pytest.mark.parametrize("partitions", [1, 7, 64])
def test_totals_before_a_value(spark, partitions):
    df = spark.range(0, 300, 3).selectExpr("id", "id % 5 as n")
    rows = total_before(df, "id", "n", "below", partitions).collect()
    assert {r.id: r.below for r in rows} == {i: sum(j % 5 for j in range(0, i, 3)) for i in range(0, 300, 3)}


def test_fares_outside_the_quartiles(spark):
    flights = table(spark, "flights", [flight(1), flight(2, arr="CCC")])
    fares = [100, 100, 110, 110, 120, 120, 135, 136, 84]  # quartiles 100 and 120, usual from 70 to 150
    legs = [(f"T{i}", 1, "Economy", a) for i, a in enumerate([*fares, 150, 151])] + [("T9", 2, "Economy", 9000)]
    got = revenue.fare_outliers(flights, table(spark, "ticket_flights", legs)).collect()
    ranked = sorted([*fares, 150, 151])
    low, high = ranked[2], ranked[8]
    limits = low - 1.5 * (high - low), high + 1.5 * (high - low)
    assert sorted(r.amount for r in got) == [a for a in ranked if not limits[0] <= a <= limits[1]]
    assert all((r.usual_low, r.usual_high) == limits for r in got)


def test_repair_of_codes_is_final(spark):
    airports = table(spark, "airports_data", [airport(c) for c in ("AAA", "BBB", "bbb", "CCC")])
    rows = [flight(1, dep=" aaa ", arr="BBB"), flight(2, dep="Bbb", arr="XXX"), flight(3, dep="ccc", arr="AAA")]
    once = cleaning.repair_airport_codes(table(spark, "flights", rows), airports)
    got = {r.flight_id: (r.departure_airport, r.departure_result, r.arrival_airport, r.arrival_result) for r in once.collect()}
    assert got == {1: ("AAA", "repaired", "BBB", "exact"), 2: ("Bbb", "unknown", "XXX", "unknown"), 3: ("CCC", "repaired", "AAA", "exact")}
    again = cleaning.repair_airport_codes(once.select(*FLIGHTS.names), airports)
    assert again.where("'repaired' in (departure_result, arrival_result)").isEmpty()
    assert again.select(*FLIGHTS.names).exceptAll(once.select(*FLIGHTS.names)).isEmpty()


def test_reports_run_from_csv(spark, odd, scratch):
    for name in TABLE_NAMES:
        write_csv(read_table(spark, odd, name), f"{scratch}/csv/{name}.csv")
    for _ in range(2):  # a second run replaces the tables
        import_csv_tables(spark, f"{scratch}/csv", f"{scratch}/tables")
    found = compare_tables(spark, odd, f"{scratch}/tables").collect()
    assert len(found) == 8 and all(r.rows_in_source == r.rows_loaded and r.mismatched_rows == 0 for r in found)
    for job in (seat_jobs.aircraft_seat_capacity, revenue_jobs.aircraft_revenue):
        assert job(spark, f"{scratch}/tables").collect() == job(spark, odd).collect()


def test_csv_columns_are_found_by_name_and_files_are_shared(spark, scratch):
    rows = [(f"T{i:06}", ["", None, "\\N", " x "][i % 4], i) for i in range(20_000)]
    df = spark.createDataFrame(rows, "ticket_no string, fare_conditions string, amount long")
    write_csv(df.select("amount", F.lit("more").alias("other"), "fare_conditions", F.lit(7).alias("flight_id"), "ticket_no").coalesce(1), scratch + "/x")
    (path,) = glob.glob(scratch + "/x/*.csv")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100000")
    try:
        back = read_csv(spark, path, SCHEMAS["ticket_flights"], line_breaks=False)
        assert back.rdd.getNumPartitions() > 3
        assert back.columns == SCHEMAS["ticket_flights"].names
        assert back.select(*df.columns).exceptAll(df).isEmpty()
        assert back.count() == len(rows)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    with pytest.raises(ValueError, match="seat_no"):
        read_csv(spark, path, SCHEMAS["seats"])


def test_dashboard_keeps_every_leg_and_splits_the_busiest_flight(spark, sf001):
    names = ("ticket_flights", "tickets", "bookings", "flights", "airports_data", "aircrafts_data", "boarding_passes")
    tables = [read_table(spark, sf001, n) for n in names]
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        wide = dashboard.dashboard_leg_table(*tables)
        plan = wide._jdf.queryExecution().executedPlan().toString()
        total = wide.agg(F.sum("amount")).first()[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert total == revenue.total_revenue(tables[0]).first()[0]
    shuffles = [line.split("hashpartitioning(")[1] for line in plan.split("\n") if "hashpartitioning(flight_id" in line]
    assert shuffles and all("_copy" in s.split(")")[0] for s in shuffles)


def test_dashboard_finds_boarding_passes_without_moving_legs_again(spark, sf001):
    names = ("ticket_flights", "tickets", "bookings", "flights", "airports_data", "aircrafts_data", "boarding_passes")
    plan = dashboard.dashboard_leg_table(*[read_table(spark, sf001, n) for n in names])._jdf.queryExecution().executedPlan().toString()
    shuffles = [line.split("hashpartitioning(")[1].split(")")[0] for line in plan.split("\n") if "Exchange hashpartitioning(" in line]
    assert shuffles and not any("ticket_no" in s and "flight_id" in s for s in shuffles)


def test_boarding_of_odd_legs(spark):
    legs = [("T1", 1, "Economy", 10), ("T1", 1, "Business", 20), ("T1", 2, "Economy", 10), ("T2", 1, "Economy", 10), (None, 1, "Economy", 10),
            ("T3", None, "Economy", 10), ("T4", 9, "Economy", 10)]
    passes = [("T1", 1, 1, "1A"), ("T1", 1, 2, "1B"), (None, 1, 3, "1C"), ("T3", None, 4, "1D"), ("T4", 9, 5, "1E"), ("T5", 1, 6, "1F")]
    rows = {"ticket_flights": legs * 2, "boarding_passes": passes * 2, "flights": [flight(1), flight(2)], "tickets": [("T1", "B1", "P1")],
            "bookings": [], "airports_data": [], "aircrafts_data": []}
    names = ("ticket_flights", "tickets", "bookings", "flights", "airports_data", "aircrafts_data", "boarding_passes")
    got = dashboard.dashboard_leg_table(*[table(spark, n, rows[n]) for n in names]).collect()
    boarded = {("T1", 1), ("T4", 9)}
    assert sorted(map(str, [(r.ticket_no, r.flight_id, r.booking_class, r.amount, r.boarded) for r in got])) == sorted(
        str((*leg, leg[:2] in boarded)) for leg in legs)


def test_legs_are_shuffled_once_before_bookings(spark, sf001):
    for job in (revenue_jobs.monthly_class_sales, revenue_jobs.monthly_class_overview):
        plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        # The lines from the scan of the legs up to the join with the tickets.
        lines = plan.split("\n")
        scan = next(i for i, line in enumerate(lines) if "FileScan" in line and "fare_conditions" in line)
        join = max(i for i, line in enumerate(lines[:scan]) if "Join" in line)
        assert sum("Exchange hashpartitioning" in line for line in lines[join:scan]) == 1


def test_legs_by_ticket_keep_their_partitions(spark):
    from aerolytics.operators.facts import legs_by_ticket

    legs = spark.range(100).selectExpr("cast(id as string) as ticket_no", "1L as flight_id", "'Economy' as fare_conditions", "5 as amount")
    parts = legs_by_ticket(legs.union(legs))
    assert parts.count() == 100 and parts.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
