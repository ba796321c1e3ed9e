"""Hand-worked cases for the timetable, journeys, flight updates and stand-ins.

All rows below are made up for the tests.
"""

import hashlib
import hmac
import random
from pathlib import Path

from pyspark.sql import functions as F

from aerolytics.operators import dashboard, demand, schedule
from aerolytics.plans.publishing import stand_in
from aerolytics.plans.updates import apply_flight_updates
from builders import flight, table


def at(hour, minute=0, day=1):
    return f"2026-07-{day:02} {hour:02}:{minute:02}:00+03"


def test_aircraft_are_used_again_after_an_hour(spark):
    rows = [flight(1, sched=at(8), sched_arr=at(10)),
            flight(2, dep="BBB", arr="AAA", sched=at(11), sched_arr=at(13)),  # takes the aircraft of flight 1
            flight(3, dep="BBB", arr="AAA", sched=at(11, 30), sched_arr=at(12, 30)),  # needs one of its own
            flight(4, sched=at(8, day=2), sched_arr=at(10, day=2)),  # takes one that came the day before
            flight(5, sched=at(8), sched_arr=at(10), status="Cancelled"), flight(6, sched=at(9), sched_arr=at(8))]
    got = schedule.fleet_size_needed(table(spark, "flights", rows)).collect()
    assert sorted(map(tuple, got)) == [("C01", "AAA", 2, 2, 1), ("C01", "BBB", 2, 2, 1)]
    assert schedule.fleet_size_needed(table(spark, "flights", [])).count() == 0


def test_flights_around_a_departure(spark):
    rows = [flight(1, sched=at(10), actual=at(10, 10)),
            flight(2, sched=at(10, 30), actual=at(10, 20)),
            flight(3, dep="DDD", arr="AAA", sched=at(9), sched_arr=at(10, 31)),
            flight(4, sched=at(10), actual=at(10), status="Cancelled"),
            flight(5, arr="AAA", sched=at(23, 50), sched_arr=at(0, 10, 2), actual=at(23, 55)),  # back at its origin
            flight(6, dep="DDD", arr="AAA", sched=at(22), sched_arr=at(0, 15, 2))]
    got = schedule.delay_by_congestion(table(spark, "flights", rows)).collect()
    assert sorted(map(tuple, got)) == [("AAA", 1, 2, 7.5), ("AAA", 2, 1, -10.0)]


def test_journeys_of_a_ticket_number_with_many_legs(spark):
    pick = random.Random(4)
    trips = []
    for i in range(400):
        start = pick.randint(0, 27 * 24 * 60)
        trips.append((start, i, pick.choice("ABC") * 3, pick.choice("ABC") * 3, start + pick.randint(30, 300)))
    clock = lambda m: at(m // 60 % 24, m % 60, 1 + m // 1440)
    flights = table(spark, "flights", [flight(i, dep=a, arr=b, sched=clock(s), sched_arr=clock(e)) for s, i, a, b, e in trips])
    legs = table(spark, "ticket_flights", [("0", i, "Economy", i) for i in range(400)] * 2)
    journeys, before = [], None
    for s, i, a, b, e in sorted(trips):
        if before and before[1] == a and before[0] != b and 0 <= s - before[2] <= 1440:
            journeys[-1] = (journeys[-1][0], b, journeys[-1][2] + 1, journeys[-1][3] + i)
        else:
            journeys.append((a, b, 1, i))
        before = (a, b, e)
    expected = {}
    for a, b, n, amount in journeys:
        old = expected.get((a, b), (0, 0, 0))
        expected[a, b] = (old[0] + 1, old[1] + (n == 1), old[2] + amount)
    got = demand.market_demand(legs, flights).collect()
    assert {tuple(r)[:2]: tuple(r)[2:] for r in got} == expected


def test_totals_count_a_flight_with_two_classes_once(spark):
    flights = table(spark, "flights", [flight(1), flight(2, dep="CCC")])
    legs = table(spark, "ticket_flights", [("T1", 1, "Economy", 10), ("T2", 1, "Business", 50), ("T3", 2, "Economy", 5)])
    got = dashboard.dashboard_cube(flights, legs)
    whole = got.where("summed_over = 'month,departure_airport,aircraft_code,booking_class'").collect()
    assert [tuple(r)[5:] for r in whole] == [(2, 3, 65)]
    sums = got.groupBy("summed_over").agg(F.sum("revenue").alias("revenue")).collect()
    assert len(sums) == 16 and {r.revenue for r in sums} == {65}


def test_updates_survive_a_stop_and_a_repeat(spark, tmp_path):
    folder = str(tmp_path / "flights")
    outcomes = lambda df: {r.flight_id: r.outcome for r in df.collect()}
    first = table(spark, "flights", [flight(i) for i in (1, 2, 3)])
    assert outcomes(apply_flight_updates(spark, folder, first)) == dict.fromkeys((1, 2, 3), "added")
    (Path(folder) / "1").mkdir()  # what an update leaves that was stopped
    delivery = table(spark, "flights", [flight(2, actual=None), flight(3), flight(4), flight(4)])
    assert outcomes(apply_flight_updates(spark, folder, delivery)) == {1: "kept", 2: "changed", 3: "unchanged", 4: "added"}
    again = apply_flight_updates(spark, folder, delivery)
    assert outcomes(again) == {1: "kept", 2: "unchanged", 3: "unchanged", 4: "unchanged"}


def test_stand_ins_are_keyed_hashes(spark):
    values = ["7", "8", "7", "", "N/A", None]
    got = [r[0] for r in spark.createDataFrame([(v,) for v in values], "ticket_no string").select(stand_in("ticket_no", b"made up")).collect()]
    hashed = lambda v: hmac.new(b"made up", b"ticket_no:" + v, hashlib.sha256).hexdigest()
    assert got == [hashed(b"7"), hashed(b"8"), hashed(b"7"), "", "N/A", None]
