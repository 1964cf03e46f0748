"""Column expressions shared by the operators. All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from sessionflow.functions.text import country_list, is_single_line, length_outside
from sessionflow.functions.time import (
    PLAY_TIME_FORMAT,
    epoch_seconds,
    is_strict_play_time,
    parse_play_time,
    utc_date,
    utc_hour_start,
    utc_month,
)

__all__ = [
    "PLAY_TIME_FORMAT",
    "country_list",
    "epoch_seconds",
    "is_single_line",
    "is_strict_play_time",
    "length_outside",
    "parse_play_time",
    "utc_date",
    "utc_hour_start",
    "utc_month",
]
