"""Hand-worked cases for the semantics every report relies on.

All rows below are made up for the tests.
"""


from aerolytics.functions.expressions import delay_minutes, english_name, ratio_round, wall_clock
from aerolytics.operators import demand, network, operations, quality, revenue
from builders import airport, flight, table


def test_revenue_per_sold_flight(spark):
    aircrafts = table(spark, "aircrafts_data", [("C01", '{"en": "Jet", "ru": "x"}', 3000)])
    flights = table(spark, "flights", [flight(1), flight(2), flight(3)])
    legs = table(spark, "ticket_flights", [("T1", 1, "Economy", 100), ("T2", 2, "Economy", 101)])
    row = revenue.aircraft_revenue(aircrafts, flights, legs).first()
    assert (row.total_flights, row.total_revenue, row.revenue_per_flight) == (2, 201, 100)


def test_delays_truncate_toward_zero(spark):
    df = spark.createDataFrame(
        [(1, T, a) for T, a in [("2026-07-01 10:00:00+03", "2026-07-01 10:01:59+03"),
                                ("2026-07-01 10:00:00+03", "2026-07-01 09:58:30+03"),
                                ("2026-07-01 10:00:00+03", "\\N")]],
        "k int, s string, a string")
    got = [r[0] for r in df.select(delay_minutes(wall_clock("s"), wall_clock("a"))).collect()]
    assert got == [1, -1, None]


def test_wall_clock_ignores_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/Los_Angeles", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            bookings = table(spark, "bookings", [("B1", "2024-07-01 01:30:00+03", 10)])
            tickets = table(spark, "tickets", [("T1", "B1", "0001 000001")])
            legs = table(spark, "ticket_flights", [("T1", 1, "Economy", 10)])
            assert demand.tickets_by_weekday(bookings, tickets).first().day_name == "Monday"
            assert revenue.monthly_class_overview(bookings, tickets, legs).first().month == "07"
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_representative_and_longest_delays(spark):
    airports = table(spark, "airports_data", [airport("AAA"), airport("BBB")])
    flights = table(spark, "flights", [
        flight(1, actual="2026-07-01 10:05:00+03"),
        flight(2, actual="2026-07-01 13:20:00+03"),
        flight(3, no="SV0002", arr="zzz", actual="2026-07-01 10:30:00+03"),
    ])
    svc = network.service_delays(flights, airports).collect()
    assert [(r.flight_no, r.delay_in_minutes) for r in svc] == [("SV0001", 5)]
    longest = network.longest_delays(flights, airports).collect()
    assert [(r.flight_id, r.delay_in_minutes) for r in longest] == [(2, 200), (3, 30), (1, 5)]
    assert network.city_departures(flights, airports).first().number_of_flights == 2


def test_one_fare_versus_summed_revenue(spark):
    aircrafts = table(spark, "aircrafts_data", [("C01", '{"en": "Jet", "ru": "x"}', 3000)])
    flights = table(spark, "flights", [flight(1)])
    legs = table(spark, "ticket_flights", [("T1", 1, "Economy", 100), ("T2", 1, "Economy", 300),
                                           ("T2", 1, "Economy", 300)])
    pop = revenue.model_class_popularity(aircrafts, flights, legs).first()
    assert (pop.number_of_flights, pop.revenue) == (2, 100)
    rev = revenue.model_class_revenue(aircrafts, flights, legs).first()
    assert (rev.flights, rev.legs, rev.revenue) == (1, 2, 400)


def test_airport_credit_and_self_loops(spark):
    airports = table(spark, "airports_data", [airport("AAA"), airport("BBB"), airport("CCC")])
    flights = table(spark, "flights", [flight(1, dep="AAA", arr="BBB"), flight(2, dep="AAA", arr="AAA")])
    legs = table(spark, "ticket_flights", [("T1", 1, "Economy", 100), ("T2", 2, "Economy", 40)])
    rows = {r.airport_code: r for r in revenue.airport_summary(airports, flights, legs).collect()}
    a, b, c = rows["AAA"], rows["BBB"], rows["CCC"]
    assert (a.outbound_flights, a.inbound_flights, a.total_flights) == (2, 1, 3)
    assert (a.total_revenue, a.total_passengers, a.avg_ticket_price) == (140, 2, 70)
    assert b.total_revenue == 100
    assert (c.outbound_flights, c.inbound_flights, c.total_flights, c.total_revenue) == (0, 0, None, None)


def test_overview_repeats_booking_total_per_leg(spark):
    bookings = table(spark, "bookings", [("B1", "2026-01-15 09:00:00+03", 300)])
    tickets = table(spark, "tickets", [("T1", "B1", "0001 000001")])
    legs = table(spark, "ticket_flights", [("T1", 1, "Economy", 100), ("T1", 2, "Economy", 200)])
    q4 = revenue.monthly_class_overview(bookings, tickets, legs).first()
    assert (q4.month_name, q4.tickets_count, q4.total_sales) == (None, 2, 600)
    q14 = revenue.monthly_class_sales(bookings, tickets, legs).first()
    assert (q14.tickets_count, q14.legs_count, q14.total_sales) == (1, 2, 300)


def test_occupancy_is_a_ratio_of_sums(spark):
    seats = table(spark, "seats", [("C01", f"1{x}", "Economy") for x in "ABCD"])
    flights = table(spark, "flights", [flight(1), flight(2), flight(3, no="SV0009"),
                                       flight(4, no="SV0010", craft="NOSEATS")])
    passes = table(spark, "boarding_passes", [("T1", 1, 1, "1A"), ("T2", 1, 2, "1B"), ("T3", 1, 3, "1C"),
                                              ("T3", 1, 3, "1C"), (None, 3, 1, "1A")])
    svc = {r.flight_no: r.avg_occupancy_rate
           for r in operations.service_occupancy(flights, seats, passes).collect()}
    assert svc == {"SV0001": 37.5, "SV0009": None}
    per = {r.flight_id: r.occupancy_rate for r in operations.flight_occupancy(flights, seats, passes).collect()}
    assert per == {1: 75.0, 2: 0.0, 3: 0.0, 4: None}


def test_key_counts(spark):
    df = spark.createDataFrame([(k,) for k in ["a", "a", "a", "b", None, None]], "ticket_no string")
    card = quality.key_cardinality(df, "ticket_no").first()
    assert (card.total, card.unique_values) == (4, 2)
    assert quality.duplicate_count(df, ["ticket_no"]).first().duplicate_rows == 3


def test_half_up_rounding(spark):
    df = spark.createDataFrame([(201, 200), (1, 8), (2, 3), (-1, 8), (5, 0)], "a bigint, b bigint")
    got = [r[0] for r in df.select(ratio_round("a", "b")).collect()]
    assert got == [1.01, 0.13, 0.67, -0.13, None]


def test_sentinel_presence(spark):
    df = spark.createDataFrame([("t", "t"), ("t", "\\N"), ("\\N", "\\N"), (None, "\\N")], "d string, a string")
    assert quality.sentinel_presence(df, ["d", "a"]).first().present_rows == 2


def test_placeholder_profile(spark):
    values = [None, "", "N/A", "-", "unknown", "0", "Unknown", " ", "\\N"]
    df = spark.createDataFrame([(v,) for v in values], "ticket_no string")
    r = quality.placeholder_profile(df, "ticket_no").first()
    assert (r.total_rows, r.null_count, r.empty_string_count, r.placeholder_count) == (9, 1, 1, 4)
    empty = quality.placeholder_profile(df.where("false"), "ticket_no").first()
    assert tuple(empty) == (0, None, None, None)


def test_english_names(spark):
    df = spark.createDataFrame([('{"ru": "x"}',), ('{"en": null}',), ('{"en": "A", "ru": "Б',),
                                ('{"en": " Zürich d\'Or ", "ru": "x"}',)], "j string")
    got = [r[0] for r in df.select(english_name("j")).collect()]
    assert got == [None, None, None, " Zürich d'Or "]


def test_unusable_keys_are_quarantined(spark):
    from aerolytics.operators.cleaning import split_unusable

    df = spark.createDataFrame([(v, 1) for v in [None, "", " n/a ", "-", "UNKNOWN", "0", "\\N", "0005"]],
                               "ticket_no string, flight_id bigint")
    kept, bad = split_unusable(df, ["ticket_no", "flight_id"])
    assert [r.ticket_no for r in kept.collect()] == ["0005"]
    assert bad.count() == 7


def test_status_profile_counts_parsed_times(spark):
    flights = table(spark, "flights", [flight(1, status="Arrived", actual="2026-07-01 10:00:00+03",
                                              actual_arr="2026-07-01 12:00:00+03"),
                                       flight(2, status="Arrived", actual=None)])
    rows = {(r.status, r.has_actual_departure, r.has_actual_arrival): r.flights
            for r in network.status_time_profile(flights).collect()}
    assert rows == {("Arrived", True, True): 1, ("Arrived", False, False): 1}


def test_no_self_loop_or_unknown_code_in_orientation(spark):
    airports = spark.createDataFrame(
        [("AAA", "{}", "{}", "(0,0)", "UTC"), ("BBB", "{}", "{}", "(10,1)", "UTC"),
         ("CCC", "{}", "{}", "(0.5,20)", "UTC"), ("DDD", "{}", "{}", "(,)", "UTC"),
         ("EEE", "{}", "{}", "(179,0)", "UTC"), ("FFF", "{}", "{}", "(-179,1)", "UTC")],
        "airport_code string, airport_name string, city string, coordinates string, timezone string")
    flights = table(spark, "flights", [flight(1, dep="AAA", arr="BBB"), flight(2, dep="AAA", arr="BBB"),
                                       flight(3, dep="AAA", arr="CCC"), flight(4, dep="AAA", arr="AAA"),
                                       flight(5, dep="AAA", arr="DDD"), flight(6, dep="EEE", arr="FFF")])
    got = {r.orientation: (r.routes, r.flights) for r in network.route_orientation(airports, flights).collect()}
    assert got == {"east-west": (2, 3), "north-south": (1, 1)}


def test_seat_map_coverage_finds_off_map_seats(spark):
    seats = table(spark, "seats", [("C01", "1A", "Economy"), ("C01", "1B", "Economy")])
    flights = table(spark, "flights", [flight(1), flight(2, craft="NOSEATS")])
    passes = table(spark, "boarding_passes", [("T1", 1, 1, "1A"), ("T2", 1, 2, "9Z"), ("T3", 1, 3, "9Z"),
                                              ("T3", 1, 3, "9Z"), ("T4", 2, 1, "5C")])
    rows = [tuple(r) for r in operations.seat_map_coverage(flights, seats, passes).collect()]
    assert rows == [(1, "C01", 2, 1)]


def test_connection_times(spark):
    flights = table(spark, "flights", [
        flight(1, dep="AAA", arr="BBB", sched="2026-07-01 08:00:00+03", sched_arr="2026-07-01 10:00:00+03"),
        flight(2, dep="BBB", arr="CCC", sched="2026-07-01 10:45:00+03", sched_arr="2026-07-01 12:00:00+03"),
        flight(3, dep="DDD", arr="EEE", sched="2026-07-02 09:00:00+03", sched_arr="2026-07-02 11:00:00+03"),
    ])
    legs = table(spark, "ticket_flights", [("T1", 2, "Economy", 10), ("T1", 1, "Economy", 10),
                                           ("T1", 3, "Economy", 10), ("T2", 1, "Economy", 10)])
    tickets = table(spark, "tickets", [("T1", "B1", "0001 000001"), ("T2", "B1", None)])
    rows = {r.airport_code: r for r in demand.connection_times(tickets, legs, flights).collect()}
    b, c = rows["BBB"], rows["CCC"]
    assert (b.connections, b.broken_connections, b.tight_connections, b.min_ground_minutes) == (1, 0, 1, 45)
    assert (c.connections, c.broken_connections, c.avg_ground_minutes) == (1, 1, None)


def test_route_class_capacity_skips_cancelled_flights_and_keeps_seatless_classes(spark):
    flights = table(spark, "flights", [flight(1, craft="C01"), flight(2, craft="C01", status="Cancelled")])
    seats = table(spark, "seats", [("C01", "1A", "Business"), ("C01", "2A", "Economy"), ("C01", "2B", "Economy")])
    legs = table(spark, "ticket_flights", [("T1", 1, "Economy", 10), ("T1", 1, "Economy", 10),
                                           ("T2", 1, "Comfort", 20), ("T3", 2, "Economy", 30)])
    got = {r.booking_class: (r.flights, r.seats_offered, r.legs_sold, r.sold_pct)
           for r in operations.route_class_capacity(flights, seats, legs).collect()}
    assert got == {"Business": (1, 1, 0, 0.0), "Economy": (1, 2, 1, 50.0), "Comfort": (0, 0, 1, None)}
