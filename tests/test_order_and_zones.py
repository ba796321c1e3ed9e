"""Row order of sorted reports, and results that do not depend on the session time zone."""

import pytest

from aerolytics.plans import demand, network, operations, revenue
from registry import CHECKED

# Report, sort column, descending: the order each report promises.
SORTED = [
    (revenue.aircraft_revenue, "total_revenue", True),
    (revenue.airport_summary, "total_revenue", True),
    (operations.service_occupancy, "avg_occupancy_rate", True),
    (network.service_delays, "delay_in_minutes", True),
    (network.longest_delays, "delay_in_minutes", True),
    (network.city_departures, "number_of_flights", True),
    (network.city_arrivals, "number_of_flights", True),
    (demand.tickets_by_weekday, "ticket_count", True),
    (demand.booking_size_distribution, "ticket_count", False),
    (revenue.model_class_popularity, "number_of_flights", True),
    (operations.flight_occupancy, "flight_id", False),
]


@pytest.mark.parametrize("job,column,descending", SORTED)
def test_report_order(spark, sf001, job, column, descending):
    values = [r[column] for r in job(spark, sf001).collect()]
    present = [v for v in values if v is not None]
    assert present == sorted(present, reverse=descending)
    # NULL measures come last in descending reports.
    if descending and None in values:
        assert values[values.index(None):] == [None] * (len(values) - values.index(None))


def test_monthly_overview_is_ordered_by_month_then_class(spark, sf001):
    rows = [(r.month or "", r.booking_class) for r in revenue.monthly_class_overview(spark, sf001).collect()]
    assert rows == sorted(rows)


@pytest.mark.parametrize("name", ["traffic_by_hour", "traffic_timeline", "traffic_by_weekday",
                                  "tickets_by_weekday", "monthly_class_sales", "booking_lead_time",
                                  "route_block_times", "stream_airport_daily_traffic"])
def test_results_ignore_session_time_zone(spark, odd, name):
    previous = spark.conf.get("spark.sql.session.timeZone")
    results = []
    try:
        for zone in ("UTC", "America/Los_Angeles", "Asia/Kathmandu"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append(sorted(map(str, CHECKED[name][0](spark, odd).collect())))
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert results[0] == results[1] == results[2]
