"""Jobs on single passengers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerolytics.operators import passengers as ops
from aerolytics.plans.sql import LEGS, ts
from aerolytics.sources.tables import read_tables


def double_booked_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legs that their passenger cannot fly, because another of their flights overlaps."""
    tickets, legs, flights = read_tables(spark, data_dir, "tickets", "ticket_flights", "flights")
    return ops.double_booked_passengers(tickets, legs, flights)


DOUBLE_BOOKED_PASSENGERS_SQL = f"""
WITH held AS (
  SELECT passenger_id, t.ticket_no, t.flight_id, t.amount, t.fare_conditions,
         {ts('scheduled_departure')} AS starts, {ts('scheduled_arrival')} AS ends
  FROM {LEGS} t JOIN tickets USING (ticket_no) JOIN flights f ON f.flight_id = t.flight_id
  WHERE passenger_id IS NOT NULL AND status IS DISTINCT FROM 'Cancelled'
)
SELECT x.passenger_id, x.ticket_no, x.flight_id, x.amount, count(*) AS clashes
FROM held x JOIN held y ON y.passenger_id = x.passenger_id AND x.starts < y.ends AND y.starts < x.ends
 AND (y.ticket_no, y.flight_id, y.fare_conditions, y.amount) <> (x.ticket_no, x.flight_id, x.fare_conditions, x.amount)
WHERE x.ends > x.starts AND y.ends > y.starts
GROUP BY x.passenger_id, x.ticket_no, x.flight_id, x.amount, x.fare_conditions
"""


def passenger_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """How recently, how often and for how much every passenger booked, with scores from 1 to 5."""
    bookings, tickets, legs = read_tables(spark, data_dir, "bookings", "tickets", "ticket_flights")
    return ops.passenger_segments(bookings, tickets, legs)


def _score(value: str) -> str:
    return f"CAST(1 + 5 * (rank() OVER (ORDER BY {value}) - 1) // count(*) OVER () AS INTEGER)"


PASSENGER_SEGMENTS_SQL = f"""
WITH people AS (
  SELECT passenger_id, max({ts('book_date')}) AS last_booking, count(DISTINCT book_ref) AS bookings,
         CAST(coalesce(sum(amount), 0) AS BIGINT) AS spend
  FROM tickets JOIN bookings USING (book_ref)
  LEFT JOIN (SELECT ticket_no, sum(amount) AS amount FROM {LEGS} GROUP BY 1) USING (ticket_no)
  WHERE passenger_id IS NOT NULL AND {ts('book_date')} IS NOT NULL GROUP BY 1
)
SELECT *, {_score('last_booking')} AS recency_score, {_score('bookings')} AS frequency_score,
       {_score('spend')} AS monetary_score
FROM people
"""
