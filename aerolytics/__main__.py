"""Command line: ``python -m aerolytics JOB DATA_DIR [OUT_DIR]``.

Runs one report (or ``analysis_refresh`` for all of them) over the tables in
``DATA_DIR`` and writes the result as Parquet to ``OUT_DIR/JOB``; without ``OUT_DIR`` it
prints the first rows instead. ``python -m aerolytics list`` names the jobs.

``python -m aerolytics import_csv_tables CSV_DIR OUT_DIR`` loads the tables from CSV files;
``OUT_DIR`` is then the data folder of the other jobs.
"""

from __future__ import annotations

import sys

from aerolytics.plans import audit, intermediates
from aerolytics.plans.imports import import_csv_tables
from aerolytics.plans.publishing import pseudonymize_tables
from aerolytics.plans.refresh import STEPS, analysis_refresh
from aerolytics.session import build_session
from aerolytics.streaming import jobs as streams

JOBS = dict(STEPS)
JOBS.update({
    "analysis_refresh": analysis_refresh,
    "import_csv_tables": import_csv_tables,
    "pseudonymize_tables": pseudonymize_tables,
    "schema_overview": audit.schema_overview,
    "table_preview": audit.table_preview,
    "preview_tables": audit.preview_tables,
    "key_cardinality": audit.key_cardinality,
    "duplicate_count": audit.duplicate_count,
    "duplicate_rows": audit.duplicate_rows,
    "surplus_rows": audit.surplus_rows,
    "placeholder_profile": audit.placeholder_profile,
    "sentinel_presence": audit.sentinel_presence,
    "stream_daily_bookings": streams.daily_bookings,
    "stream_flight_boarding": streams.flight_boarding,
    "stream_hourly_departure_delays": streams.hourly_departure_delays,
    "stream_dedup_boarding_passes": streams.dedup_boarding_passes,
    "stream_airport_daily_traffic": streams.airport_daily_traffic,
    "outbound_movements": intermediates.outbound_movements,
    "airport_movements": intermediates.airport_movements,
    "airports_with_english_names": intermediates.airports_with_english_names,
    "aircraft_english_models": intermediates.aircraft_english_models,
    "flight_sales": intermediates.flight_sales,
    "booking_legs": intermediates.booking_legs,
    "flight_boardings": intermediates.flight_boardings,
    "flight_endpoint_cities": intermediates.flight_endpoint_cities,
    "airport_endpoint_sales": intermediates.airport_endpoint_sales,
    "aircraft_seat_counts": intermediates.aircraft_seat_counts,
    "numbered_boarding_passes": intermediates.numbered_boarding_passes,
    "bookings_glance": intermediates.bookings_glance,
})


def main(argv: list[str]) -> int:
    if not argv or argv[0] in ("-h", "--help"):
        print(__doc__)
        return 0
    if argv[0] == "list":
        print("\n".join(sorted(JOBS)))
        return 0
    if len(argv) < 2 or argv[0] not in JOBS:
        print(__doc__)
        return 2
    spark = build_session()
    if argv[0] == "import_csv_tables" and len(argv) > 2:
        import_csv_tables(spark, argv[1], argv[2]).show(truncate=False)
        return 0
    result = JOBS[argv[0]](spark, argv[1])
    if len(argv) > 2:
        result.write.mode("overwrite").parquet(f"{argv[2].rstrip('/')}/{argv[0]}")
    else:
        result.show(40, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
