"""Jobs paired with the reference SQL that states their result."""

from aerolytics.plans import (
    audit,
    cleaning,
    dashboard,
    demand,
    graph,
    intermediates,
    network,
    operations,
    passengers,
    planning,
    revenue,
    schedule,
    tables,
)
from aerolytics.streaming import jobs as streams

CHECKED = {
    "total_revenue": (revenue.total_revenue, revenue.TOTAL_REVENUE_SQL),
    "airport_summary": (revenue.airport_summary, revenue.AIRPORT_SUMMARY_SQL),
    "monthly_class_sales": (revenue.monthly_class_sales, revenue.MONTHLY_CLASS_SALES_SQL),
    "model_class_revenue": (revenue.model_class_revenue, revenue.MODEL_CLASS_REVENUE_SQL),
    "class_popularity": (revenue.class_popularity, revenue.CLASS_POPULARITY_SQL),
    "class_revenue_by_range": (revenue.class_revenue_by_range, revenue.CLASS_REVENUE_BY_RANGE_SQL),
    "revenue_reconciliation": (revenue.revenue_reconciliation, revenue.REVENUE_RECONCILIATION_SQL),
    "headline_kpis": (revenue.headline_kpis, revenue.HEADLINE_KPIS_SQL),
    "booking_amount_mismatch": (revenue.booking_amount_mismatch, revenue.BOOKING_AMOUNT_MISMATCH_SQL),
    "route_revenue": (revenue.route_revenue, revenue.ROUTE_REVENUE_SQL),
    "route_fare_bands": (revenue.route_fare_bands, revenue.ROUTE_FARE_BANDS_SQL),
    "airport_monthly_revenue": (revenue.airport_monthly_revenue, revenue.AIRPORT_MONTHLY_REVENUE_SQL),
    "airport_service_revenue": (revenue.airport_service_revenue, revenue.AIRPORT_SERVICE_REVENUE_SQL),
    "route_delays": (network.route_delays, network.ROUTE_DELAYS_SQL),
    "airport_delays": (network.airport_delays, network.AIRPORT_DELAYS_SQL),
    "airport_map": (network.airport_map, network.AIRPORT_MAP_SQL),
    "route_orientation": (network.route_orientation, network.ROUTE_ORIENTATION_SQL),
    "traffic_by_weekday": (network.traffic_by_weekday, network.TRAFFIC_BY_WEEKDAY_SQL),
    "traffic_by_hour": (network.traffic_by_hour, network.TRAFFIC_BY_HOUR_SQL),
    "traffic_timeline": (network.traffic_timeline, network.TRAFFIC_TIMELINE_SQL),
    "fleet_utilization": (network.fleet_utilization, network.FLEET_UTILIZATION_SQL),
    "route_block_times": (network.route_block_times, network.ROUTE_BLOCK_TIMES_SQL),
    "status_time_profile": (network.status_time_profile, network.STATUS_TIME_PROFILE_SQL),
    "aircraft_seat_capacity": (operations.aircraft_seat_capacity, operations.AIRCRAFT_SEAT_CAPACITY_SQL),
    "service_occupancy": (operations.service_occupancy, operations.SERVICE_OCCUPANCY_SQL),
    "flight_occupancy": (operations.flight_occupancy, operations.FLIGHT_OCCUPANCY_SQL),
    "overbooked_flights": (operations.overbooked_flights, operations.OVERBOOKED_FLIGHTS_SQL),
    "no_show_by_service": (operations.no_show_by_service, operations.NO_SHOW_BY_SERVICE_SQL),
    "seat_double_assignment": (operations.seat_double_assignment, operations.SEAT_DOUBLE_ASSIGNMENT_SQL),
    "class_mismatch_legs": (operations.class_mismatch_legs, operations.CLASS_MISMATCH_LEGS_SQL),
    "tickets_by_weekday": (demand.tickets_by_weekday, demand.TICKETS_BY_WEEKDAY_SQL),
    "booking_size_distribution": (demand.booking_size_distribution, demand.BOOKING_SIZE_DISTRIBUTION_SQL),
    "booking_lead_time": (demand.booking_lead_time, demand.BOOKING_LEAD_TIME_SQL),
    "ticket_itineraries": (demand.ticket_itineraries, demand.TICKET_ITINERARIES_SQL),
    "frequent_passengers": (demand.frequent_passengers, demand.FREQUENT_PASSENGERS_SQL),
    "schema_overview": (audit.schema_overview, audit.SCHEMA_OVERVIEW_SQL),
    "audit_data_quality": (audit.audit_data_quality, audit.AUDIT_DATA_QUALITY_SQL),
    "table_preview": (audit.table_preview, audit.TABLE_PREVIEW_SQL),
    "duplicate_count": (audit.duplicate_count, audit.DUPLICATE_COUNT_SQL),
    "duplicate_rows": (audit.duplicate_rows, audit.DUPLICATE_ROWS_SQL),
    "referential_integrity": (audit.referential_integrity, audit.REFERENTIAL_INTEGRITY_SQL),
    "key_uniqueness_audit": (audit.key_uniqueness_audit, audit.KEY_UNIQUENESS_AUDIT_SQL),
    "clean_aircrafts": (cleaning.clean_aircrafts, cleaning.CLEAN_AIRCRAFTS_SQL),
    "clean_airports": (cleaning.clean_airports, cleaning.CLEAN_AIRPORTS_SQL),
    "clean_flights": (cleaning.clean_flights, cleaning.CLEAN_FLIGHTS_SQL),
    "ingest_fact_tables": (cleaning.ingest_fact_tables, cleaning.INGEST_FACT_TABLES_SQL),
    "export_cleaned_tables": (cleaning.export_cleaned_tables, cleaning.EXPORT_CLEANED_TABLES_SQL),
    "stream_daily_bookings": (streams.daily_bookings, streams.DAILY_BOOKINGS_SQL),
    "stream_flight_boarding": (streams.flight_boarding, streams.FLIGHT_BOARDING_SQL),
    "stream_hourly_departure_delays": (streams.hourly_departure_delays, streams.HOURLY_DEPARTURE_DELAYS_SQL),
    "stream_dedup_boarding_passes": (streams.dedup_boarding_passes, streams.DEDUP_BOARDING_PASSES_SQL),
    "stream_airport_daily_traffic": (streams.airport_daily_traffic, streams.AIRPORT_DAILY_TRAFFIC_SQL),
    "route_network_components": (graph.route_network_components, graph.ROUTE_NETWORK_COMPONENTS_SQL),
    "airport_reachability": (graph.airport_reachability, graph.AIRPORT_REACHABILITY_SQL),
    "table_scan": (tables.table_scan, tables.TABLE_SCAN_SQL),
    "csv_export": (tables.csv_export, tables.CSV_EXPORT_SQL),
    "seat_map_coverage": (operations.seat_map_coverage, operations.SEAT_MAP_COVERAGE_SQL),
    "connection_times": (demand.connection_times, demand.CONNECTION_TIMES_SQL),
    "passenger_repeat_routes": (demand.passenger_repeat_routes, demand.PASSENGER_REPEAT_ROUTES_SQL),
    "route_load_factor": (operations.route_load_factor, operations.ROUTE_LOAD_FACTOR_SQL),
    "route_class_capacity": (operations.route_class_capacity, operations.ROUTE_CLASS_CAPACITY_SQL),
    "one_stop_connections": (planning.one_stop_connections, planning.ONE_STOP_CONNECTIONS_SQL),
    "double_booked_passengers": (passengers.double_booked_passengers, passengers.DOUBLE_BOOKED_PASSENGERS_SQL),
    "cancelled_flight_rebooking": (planning.cancelled_flight_rebooking, planning.CANCELLED_FLIGHT_REBOOKING_SQL),
    "fare_outliers": (revenue.fare_outliers, revenue.FARE_OUTLIERS_SQL),
    "passenger_segments": (passengers.passenger_segments, passengers.PASSENGER_SEGMENTS_SQL),
    "repair_airport_codes": (cleaning.repair_airport_codes, cleaning.REPAIR_AIRPORT_CODES_SQL),
    "dashboard_leg_table": (dashboard.dashboard_leg_table, dashboard.DASHBOARD_LEG_TABLE_SQL),
    "booking_class_mix_by_lead_time": (demand.booking_class_mix_by_lead_time, demand.BOOKING_CLASS_MIX_BY_LEAD_TIME_SQL),
    "route_fare_curve": (demand.route_fare_curve, demand.ROUTE_FARE_CURVE_SQL),
    "market_demand": (demand.market_demand, demand.MARKET_DEMAND_SQL),
    "dashboard_cube": (dashboard.dashboard_cube, dashboard.DASHBOARD_CUBE_SQL),
    "fleet_size_needed": (schedule.fleet_size_needed, schedule.FLEET_SIZE_NEEDED_SQL),
    "delay_by_congestion": (schedule.delay_by_congestion, schedule.DELAY_BY_CONGESTION_SQL),
    "surplus_rows": (audit.surplus_rows, audit.SURPLUS_ROWS_SQL),
    "preview_tables": (audit.preview_tables, audit.PREVIEW_TABLES_SQL),
    "service_on_time_rate": (network.service_on_time_rate, network.SERVICE_ON_TIME_RATE_SQL),
    "route_unit_revenue": (network.route_unit_revenue, network.ROUTE_UNIT_REVENUE_SQL),
    "airports_with_english_names": (intermediates.airports_with_english_names,
                                    intermediates.AIRPORTS_WITH_ENGLISH_NAMES_SQL),
    "aircraft_english_models": (intermediates.aircraft_english_models, intermediates.AIRCRAFT_ENGLISH_MODELS_SQL),
    "booking_legs": (intermediates.booking_legs, intermediates.BOOKING_LEGS_SQL),
    "aircraft_seat_counts": (intermediates.aircraft_seat_counts, intermediates.AIRCRAFT_SEAT_COUNTS_SQL),
    "numbered_boarding_passes": (intermediates.numbered_boarding_passes,
                                 intermediates.NUMBERED_BOARDING_PASSES_SQL),
}

# Reports whose row order is part of the result: (name, sort columns, descending flags).
ORDERED = {
    "table_preview": None,
    "service_delays": None,
    "longest_delays": None,
}
