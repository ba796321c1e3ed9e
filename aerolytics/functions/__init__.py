"""Column expressions shared by the jobs."""

from aerolytics.functions.expressions import (
    ANY_SENTINEL,
    delay_minutes,
    english_name,
    int_div,
    latitude,
    longitude,
    ratio_round,
    seconds_between,
    wall_clock,
    weekday_name,
)

__all__ = [
    "ANY_SENTINEL",
    "delay_minutes",
    "english_name",
    "int_div",
    "latitude",
    "longitude",
    "ratio_round",
    "seconds_between",
    "wall_clock",
    "weekday_name",
]
