"""Built-in column expressions for the airline data.

Everything here compiles to JVM expressions inside whole-stage codegen; no Python
runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two-character text the source systems write for a missing time.
ANY_SENTINEL = "\\N"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def wall_clock(col: str | Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss+03`` text as a wall-clock ``timestamp_ntz``.

    Only the first 19 characters are read; the zone suffix is deliberately not applied,
    so a time just after midnight keeps its calendar date in any session time zone.
    The sentinel ``\\N``, NULL, a date without a time and unparseable text all give NULL.
    """
    text = F.substring(_c(col), 1, 19)
    return F.when(F.char_length(text) == 19, text.try_cast("timestamp_ntz"))


def english_name(col: str | Column, lang: str = "en") -> Column:
    """The text under key ``lang`` of a JSON object, as stored.

    NULL when the key is absent, its value is JSON null, or the JSON is malformed; a bad
    row never fails the job.
    """
    # As the only element of an array, text after the object makes the whole malformed,
    # and a second object shows as a second element.
    parsed = F.try_parse_json(F.concat(F.lit("["), _c(col), F.lit("]")))
    alone = F.try_variant_get(parsed, "$[1]", "variant").isNull()
    return F.when(alone, F.try_variant_get(parsed, f"$[0].{lang}", "string"))


def int_div(num: str | Column, den: str | Column) -> Column:
    """Integer division truncated toward zero (-90 div 60 is -1).

    NULL for a zero or NULL divisor instead of an error, so one empty group cannot stop
    a job running with ANSI mode on.
    """
    return F.call_function("div", _c(num).cast("bigint"), F.nullif(_c(den).cast("bigint"), F.lit(0)))


def ratio_round(num: str | Column, den: str | Column, scale: int = 2, factor: int = 1) -> Column:
    """``factor * num / den`` rounded half up to ``scale`` decimals, as a double.

    The rounding is done exactly on integers, ``floor((2 m |num| + den) / (2 den))`` with
    ``m = factor * 10**scale``, then the sign is restored; floating-point division
    followed by ``round`` would misplace some ties. Inputs are integral counts or sums.
    NULL when ``den`` is zero or NULL.
    """
    m = factor * 10 ** scale
    n = _c(num).cast("decimal(38,0)")
    d = F.nullif(_c(den).cast("decimal(38,0)"), F.lit(0).cast("decimal(38,0)"))
    q = F.call_function("div", F.abs(n) * F.lit(2 * m) + d, d * F.lit(2))
    return (F.signum(n) * q.cast("double")) / F.lit(float(10 ** scale))


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Whole seconds from ``start`` to ``end`` (wall-clock timestamps); NULL if either is."""
    return F.timestamp_diff("SECOND", _c(start), _c(end))


def delay_minutes(scheduled: str | Column, actual: str | Column) -> Column:
    """Departure delay in minutes: actual minus scheduled seconds, ``div`` 60.

    Truncates toward zero, so 90 s early is -1; early departures are negative. Both
    arguments are wall-clock timestamps; NULL if either is NULL.
    """
    return int_div(seconds_between(scheduled, actual), F.lit(60))


def weekday_name(ts: str | Column) -> Column:
    """Full English weekday name of a timestamp or date (Sunday ... Saturday)."""
    return F.date_format(_c(ts), "EEEE")


_POINT = r"^\(([^,()]*),([^,()]*)\)$"


def longitude(coordinates: str | Column) -> Column:
    """Longitude from ``(longitude,latitude)`` text; NULL if missing or not a number."""
    return _point_part(coordinates, 1)


def latitude(coordinates: str | Column) -> Column:
    """Latitude from ``(longitude,latitude)`` text; NULL if missing or not a number."""
    return _point_part(coordinates, 2)


def _point_part(coordinates: str | Column, idx: int) -> Column:
    """One part of a point; half a point is no point, so both parts must be numbers."""
    return F.when(_number(coordinates, 3 - idx).isNotNull(), _number(coordinates, idx))


def _number(coordinates: str | Column, idx: int) -> Column:
    text = F.trim(F.regexp_extract(_c(coordinates), _POINT, idx))
    value = text.try_cast("double")
    # Reject the special spellings Spark accepts for non-finite doubles.
    return F.when(F.isnan(value) | (F.abs(value) == float("inf")), None).otherwise(value)
