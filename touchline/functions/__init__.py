"""Column expressions shared by the jobs."""

from touchline.functions.calendar import season_of, utc_day_start_micros, week_start
from touchline.functions.numbers import is_readable_number, numeric_measure, whole_number

__all__ = [
    "is_readable_number",
    "numeric_measure",
    "season_of",
    "utc_day_start_micros",
    "week_start",
    "whole_number",
]
