"""Declared schemas and keys of the eight airline tables.

Tables are always read with these schemas, never inferred, so a file with extra
columns or a reordered layout still yields the documented columns and types.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


S, L, I = T.StringType(), T.LongType(), T.IntegerType()

AIRPORTS = _schema(
    ("airport_code", S), ("airport_name", S), ("city", S), ("coordinates", S), ("timezone", S)
)
AIRCRAFTS = _schema(("aircraft_code", S), ("model", S), ("range", I))
SEATS = _schema(("aircraft_code", S), ("seat_no", S), ("fare_conditions", S))
FLIGHTS = _schema(
    ("flight_id", L),
    ("flight_no", S),
    ("scheduled_departure", S),
    ("scheduled_arrival", S),
    ("departure_airport", S),
    ("arrival_airport", S),
    ("status", S),
    ("aircraft_code", S),
    ("actual_departure", S),
    ("actual_arrival", S),
)
BOOKINGS = _schema(("book_ref", S), ("book_date", S), ("total_amount", L))
TICKETS = _schema(("ticket_no", S), ("book_ref", S), ("passenger_id", S))
TICKET_FLIGHTS = _schema(
    ("ticket_no", S), ("flight_id", L), ("fare_conditions", S), ("amount", L)
)
BOARDING_PASSES = _schema(
    ("ticket_no", S), ("flight_id", L), ("boarding_no", I), ("seat_no", S)
)

SCHEMAS: dict[str, T.StructType] = {
    "airports_data": AIRPORTS,
    "aircrafts_data": AIRCRAFTS,
    "seats": SEATS,
    "flights": FLIGHTS,
    "bookings": BOOKINGS,
    "tickets": TICKETS,
    "ticket_flights": TICKET_FLIGHTS,
    "boarding_passes": BOARDING_PASSES,
}

# The eight tables in the order reports list them.
TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)

# The five fact tables and the columns that identify a row of each.
FACT_KEYS: dict[str, tuple[str, ...]] = {
    "flights": ("flight_id",),
    "bookings": ("book_ref",),
    "tickets": ("ticket_no",),
    "ticket_flights": ("ticket_no", "flight_id"),
    "boarding_passes": ("ticket_no", "flight_id"),
}

# Candidate keys checked by the uniqueness audit, in report order.
CANDIDATE_KEYS: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("flights", ("flight_id",)),
    ("bookings", ("book_ref",)),
    ("tickets", ("ticket_no",)),
    ("ticket_flights", ("ticket_no", "flight_id")),
    ("boarding_passes", ("ticket_no",)),
    ("boarding_passes", ("ticket_no", "flight_id")),
    ("airports_data", ("airport_code", "airport_name")),
)

# References between tables: (child, child columns, parent, parent columns).
REFERENCES: tuple[tuple[str, tuple[str, ...], str, tuple[str, ...]], ...] = (
    ("tickets", ("book_ref",), "bookings", ("book_ref",)),
    ("ticket_flights", ("ticket_no",), "tickets", ("ticket_no",)),
    ("ticket_flights", ("flight_id",), "flights", ("flight_id",)),
    ("boarding_passes", ("ticket_no", "flight_id"), "ticket_flights", ("ticket_no", "flight_id")),
    ("flights", ("departure_airport",), "airports_data", ("airport_code",)),
    ("flights", ("arrival_airport",), "airports_data", ("airport_code",)),
    ("flights", ("aircraft_code",), "aircrafts_data", ("aircraft_code",)),
    ("seats", ("aircraft_code",), "aircrafts_data", ("aircraft_code",)),
)
