"""Physical plans: no Python in the hot path, no cartesian products, pruned scans."""

import pytest

from aerolytics.plans import planning, revenue
from registry import CHECKED


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(n for n in CHECKED if not n.startswith(("stream_", "clean_",
                                                                                   "ingest_", "export_"))))
def test_plan_has_no_python_or_cartesian(spark, sf001, name):
    plan = _plan(CHECKED[name][0](spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name}: {bad}"


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(CHECKED["total_revenue"][0](spark, sf001))
    assert "ReadSchema: struct<ticket_no:string,flight_id:bigint,fare_conditions:string,amount:bigint>" in plan
    plan = _plan(CHECKED["route_delays"][0](spark, sf001))
    assert "status" not in plan.split("ReadSchema:")[1].split(">")[0]


def test_legs_are_reduced_per_flight_before_joining_flights(spark, sf001):
    plan = _plan(revenue.aircraft_revenue(spark, sf001))
    # The per-flight aggregate sits below the first join: its keys are flight_id only.
    first_join = plan.find("Join")
    assert first_join > 0
    assert "HashAggregate(keys=[flight_id" in plan[first_join:]


def test_filters_reach_the_scan(spark, sf001):
    plan = _plan(planning.one_stop_connections(spark, sf001))
    flights_scan = [line for line in plan.split("\n") if "FileScan" in line and "status" in line]
    assert flights_scan and "Cancelled" in flights_scan[0].split("DataFilters:")[1]


def test_duplicate_rows_range_partitions_hot_groups(spark, sf001):
    # The rows are range-partitioned once and stored with their part number; numbering
    # then runs per (part, key), so one key's rows are spread over many tasks.
    plan = _plan(CHECKED["duplicate_rows"][0](spark, sf001))
    assert "Scan ExistingRDD" in plan and "_pid" in plan.split("Scan ExistingRDD")[1].split("\n")[0]
    windows = [line for line in plan.split("\n") if "Window [" in line]
    numbering = [line for line in windows if "row_number" in line]
    assert numbering and all("], [_pid" in line for line in numbering)


def test_departed_filter_is_pushed_to_the_scan(spark, sf001):
    plan = CHECKED["route_delays"][0](spark, sf001)._jdf.queryExecution().executedPlan().toString()
    pushed = [line for line in plan.split("\n") if "PushedFilters" in line][0]
    assert "IsNotNull(actual_departure)" in pushed and "Not(EqualTo(actual_departure" in pushed


def test_connection_times_splits_hot_tickets(spark, sf001):
    # The previous leg is taken per (part, ticket): no window gathers a whole ticket.
    plan = _plan(CHECKED["connection_times"][0](spark, sf001))
    lags = [line for line in plan.split("\n") if "Window [" in line and "lag(" in line]
    assert lags and all("], [_pid" in line for line in lags)


def test_passenger_sketch_reads_legs_without_deduplicating(spark, sf001):
    from aerolytics.plans import approx

    plan = _plan(approx.approx_distinct_passengers_by_airport(spark, sf001))
    aggregates = [line for line in plan.split("\n") if "HashAggregate(" in line]
    assert aggregates and all("hll_sketch_agg" in line for line in aggregates)


def test_reference_check_scans_each_table_at_most_twice(spark, sf001):
    # Once as a child holding references, once as a parent of others.
    plan = _plan(CHECKED["referential_integrity"][0](spark, sf001))
    scans = [line for line in plan.split("\n") if "FileScan" in line]
    for table in ("flights", "ticket_flights", "tickets"):
        assert 1 <= sum(f"/{table}.parquet" in line for line in scans) <= 2, table
