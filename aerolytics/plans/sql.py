"""SQL fragments shared by the reference statements of the jobs (DuckDB dialect)."""


def en(col: str) -> str:
    """English text under key ``en`` of a JSON column; NULL when malformed or absent."""
    return f"(CASE WHEN json_valid({col}) THEN json_extract_string({col}, '$.en') END)"


def ts(col: str) -> str:
    """Wall-clock timestamp from the first 19 characters; NULL when unparseable."""
    return f"TRY_CAST(substr({col}, 1, 19) AS TIMESTAMP)"


def half_up(num: str, den: str, factor: int = 1) -> str:
    """``factor * num / den`` rounded half up to two decimals, exactly, as a double."""
    m = 100 * factor
    return (f"(CASE WHEN ({den}) <> 0 THEN sign({num}) * floor((abs(CAST({num} AS HUGEINT)) * {2 * m}"
            f" + ({den})) / (2 * CAST({den} AS HUGEINT))) / 100.0 END)")


def delay(sched: str = "scheduled_departure", actual: str = "actual_departure") -> str:
    """Departure delay in minutes, truncated toward zero."""
    return f"(date_diff('second', {ts(sched)}, {ts(actual)}) // 60)"


LEGS = "(SELECT DISTINCT ticket_no, flight_id, fare_conditions, amount FROM ticket_flights)"
