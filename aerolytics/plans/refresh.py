"""One restartable run: audit, clean, export, then every business report.

Each step writes its result as a Parquet table under the run folder and finishes with
Spark's ``_SUCCESS`` marker. A rerun over unchanged tables skips every step whose marker
exists, so a run stopped half-way resumes with the first unfinished step and never writes
a report twice. Once a table's files change, every step runs again.

Audits and cleaning read the raw tables, repeats included. Before the reports, the
sold legs and boarding passes are deduplicated once and written as tables bucketed on
all their columns. What many reports begin with is kept while they run: the different legs,
also dealt by ticket, and the totals per flight. Spark finds these parts in the reports'
plans and reads them instead of computing them again. Reports do not depend on each other,
so a few run at once, and the short ones fill the pauses of the long ones.
"""

from __future__ import annotations

import contextlib
import hashlib
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolytics.plans import (
    approx,
    audit,
    cleaning,
    dashboard,
    demand,
    graph,
    models,
    network,
    operations,
    passengers,
    planning,
    revenue,
    schedule,
)
from aerolytics import __version__
from aerolytics.operators.facts import (
    LEG_COLUMNS,
    PASS_COLUMNS,
    boarded_per_flight,
    distinct_legs,
    flight_class_totals,
    flight_leg_totals,
    legs_by_ticket,
)
from aerolytics.schemas import TABLE_NAMES
from aerolytics.session import job_dir, path_tag
from aerolytics.sources.tables import read_table, substituted, table_path

Job = Callable[[SparkSession, str], DataFrame]

# Steps in run order: audits first, then cleaning and export, then the reports.
RAW_STEPS: tuple[tuple[str, Job], ...] = (
    ("audit_data_quality", audit.audit_data_quality),
    ("key_uniqueness_audit", audit.key_uniqueness_audit),
    ("referential_integrity", audit.referential_integrity),
    ("clean_aircrafts", cleaning.clean_aircrafts),
    ("clean_airports", cleaning.clean_airports),
    ("clean_flights", cleaning.clean_flights),
    ("ingest_fact_tables", cleaning.ingest_fact_tables),
    ("export_cleaned_tables", cleaning.export_cleaned_tables),
    ("repair_airport_codes", cleaning.repair_airport_codes),
)

REPORT_STEPS: tuple[tuple[str, Job], ...] = (
    ("total_revenue", revenue.total_revenue),
    ("revenue_reconciliation", revenue.revenue_reconciliation),
    ("headline_kpis", revenue.headline_kpis),
    ("aircraft_revenue", revenue.aircraft_revenue),
    ("airport_summary", revenue.airport_summary),
    ("monthly_class_overview", revenue.monthly_class_overview),
    ("monthly_class_sales", revenue.monthly_class_sales),
    ("model_class_popularity", revenue.model_class_popularity),
    ("model_class_revenue", revenue.model_class_revenue),
    ("class_popularity", revenue.class_popularity),
    ("class_revenue_by_range", revenue.class_revenue_by_range),
    ("booking_amount_mismatch", revenue.booking_amount_mismatch),
    ("route_revenue", revenue.route_revenue),
    ("route_fare_bands", revenue.route_fare_bands),
    ("airport_monthly_revenue", revenue.airport_monthly_revenue),
    ("airport_service_revenue", revenue.airport_service_revenue),
    ("city_departures", network.city_departures),
    ("city_arrivals", network.city_arrivals),
    ("service_delays", network.service_delays),
    ("longest_delays", network.longest_delays),
    ("route_delays", network.route_delays),
    ("airport_delays", network.airport_delays),
    ("airport_map", network.airport_map),
    ("route_orientation", network.route_orientation),
    ("traffic_by_weekday", network.traffic_by_weekday),
    ("traffic_by_hour", network.traffic_by_hour),
    ("traffic_timeline", network.traffic_timeline),
    ("fleet_utilization", network.fleet_utilization),
    ("route_block_times", network.route_block_times),
    ("status_time_profile", network.status_time_profile),
    ("aircraft_seat_capacity", operations.aircraft_seat_capacity),
    ("service_occupancy", operations.service_occupancy),
    ("flight_occupancy", operations.flight_occupancy),
    ("overbooked_flights", operations.overbooked_flights),
    ("no_show_by_service", operations.no_show_by_service),
    ("seat_double_assignment", operations.seat_double_assignment),
    ("class_mismatch_legs", operations.class_mismatch_legs),
    ("seat_map_coverage", operations.seat_map_coverage),
    ("route_load_factor", operations.route_load_factor),
    ("route_class_capacity", operations.route_class_capacity),
    ("service_on_time_rate", network.service_on_time_rate),
    ("route_unit_revenue", network.route_unit_revenue),
    ("fare_outliers", revenue.fare_outliers),
    ("one_stop_connections", planning.one_stop_connections),
    ("cancelled_flight_rebooking", planning.cancelled_flight_rebooking),
    ("double_booked_passengers", passengers.double_booked_passengers),
    ("passenger_segments", passengers.passenger_segments),
    ("dashboard_leg_table", dashboard.dashboard_leg_table),
    ("booking_class_mix_by_lead_time", demand.booking_class_mix_by_lead_time),
    ("route_fare_curve", demand.route_fare_curve),
    ("market_demand", demand.market_demand),
    ("dashboard_cube", dashboard.dashboard_cube),
    ("fleet_size_needed", schedule.fleet_size_needed),
    ("delay_by_congestion", schedule.delay_by_congestion),
    ("tickets_by_weekday", demand.tickets_by_weekday),
    ("booking_size_distribution", demand.booking_size_distribution),
    ("booking_lead_time", demand.booking_lead_time),
    ("ticket_itineraries", demand.ticket_itineraries),
    ("frequent_passengers", demand.frequent_passengers),
    ("connection_times", demand.connection_times),
    ("passenger_repeat_routes", demand.passenger_repeat_routes),
    ("airport_reachability", graph.airport_reachability),
    ("airport_hub_rank", graph.airport_hub_rank),
    ("route_network_components", graph.route_network_components),
    ("approx_distinct_passengers_by_airport", approx.approx_distinct_passengers_by_airport),
    ("approx_delay_quantiles_by_route", approx.approx_delay_quantiles_by_route),
    ("approx_top_routes", approx.approx_top_routes),
    ("delay_prediction", models.delay_prediction),
    ("booking_demand_forecast", models.booking_demand_forecast),
)

STEPS: tuple[tuple[str, Job], ...] = RAW_STEPS + REPORT_STEPS

# Fact tables the reports read deduplicated: name and the columns of a row.
SHARED = {"ticket_flights": LEG_COLUMNS, "boarding_passes": PASS_COLUMNS}

#: Reports that run at the same time.
AT_ONCE = 4


def _done(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(path + "/_SUCCESS")
    fs = marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(marker)


def _input_tag(spark: SparkSession, data_dir: str) -> str:
    """A tag for the input as it is now, from its files' paths, sizes and times."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load([table_path(data_dir, name) for name in TABLE_NAMES]))
    count, mark = files.agg(F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
    return f"input-{count}-{mark & (2**64 - 1):016x}"


def _shared_tables(spark: SparkSession, data_dir: str, base: str) -> dict[str, DataFrame]:
    """Write the deduplicated, bucketed fact tables of this run and return them."""
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    run = hashlib.sha1(base.encode()).hexdigest()[:10]
    out = {}
    for name, cols in SHARED.items():
        table = f"aerolytics_shared_{name}_{run}"
        (read_table(spark, data_dir, name).select(*cols).distinct()
         .write.mode("overwrite").bucketBy(buckets, *cols)
         .option("path", f"{base}/_shared/{name}").saveAsTable(table))
        out[name] = spark.table(table)
    return out


@contextlib.contextmanager
def _kept_facts(tables: dict[str, DataFrame]) -> Iterator[None]:
    """Within the block, Spark computes what many reports begin with only once.

    The rows lie on the executors' disks, so the reports keep their memory.
    """
    legs, passes = tables["ticket_flights"], tables["boarding_passes"]
    facts = [distinct_legs(legs), legs_by_ticket(legs), flight_leg_totals(legs), flight_class_totals(legs), boarded_per_flight(passes)]
    for fact in facts:
        fact.persist(StorageLevel.DISK_ONLY)
    try:
        yield
    finally:
        for fact in reversed(facts):
            fact.unpersist()


def analysis_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                     steps: tuple[tuple[str, Job], ...] = STEPS) -> DataFrame:
    """Run every step not yet finished and return ``step, path, rows`` for all of them.

    Results lie in a folder of their own for each state of the input, so changed tables
    give new reports, and those of earlier tables can still be read.
    """
    base = out_dir.rstrip("/") if out_dir else job_dir(spark, "refresh", f"v{__version__}", path_tag(data_dir))
    base += "/" + _input_tag(spark, data_dir)
    raw_names = {name for name, _ in RAW_STEPS}
    pending = [(name, job) for name, job in steps if not _done(spark, f"{base}/{name}")]
    for name, job in pending:
        if name in raw_names:
            job(spark, data_dir).write.mode("overwrite").parquet(f"{base}/{name}")
    reports = [(name, job) for name, job in pending if name not in raw_names]
    if reports:
        def write(report: tuple[str, Job]) -> None:
            name, job = report
            job(spark, data_dir).write.mode("overwrite").parquet(f"{base}/{name}")

        tables = _shared_tables(spark, data_dir, base)
        with substituted(data_dir, tables), _kept_facts(tables), ThreadPoolExecutor(AT_ONCE) as pool:
            list(pool.map(inheritable_thread_target(spark)(write), reports))
    summaries = [spark.read.parquet(f"{base}/{name}").agg(F.count("*").alias("rows"))
                 .select(F.lit(name).alias("step"), F.lit(f"{base}/{name}").alias("path"), "rows")
                 for name, _ in steps]
    return reduce(DataFrame.unionByName, summaries)
