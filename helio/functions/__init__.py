"""Column expressions shared by every job: number and time parsing, rounding, formatting."""

from helio.functions.numbers import (
    NUMBER_PATTERN,
    exact_avg,
    exact_state,
    exact_sum,
    merge_exact_state,
    is_number,
    nonzero,
    parse_number,
    py_round,
    round_half_up,
    round_or_null,
    state_mean,
    state_sum,
)
from helio.functions.times import (
    clock_seconds,
    date_of,
    hhmm,
    hhmm_hours,
    hour_of,
    iso_date,
    month_of,
    parse_date,
    parse_hour,
    parse_seconds,
    parse_utc,
    year_month,
)

__all__ = [
    "NUMBER_PATTERN",
    "clock_seconds",
    "date_of",
    "exact_avg",
    "exact_state",
    "exact_sum",
    "merge_exact_state",
    "hhmm",
    "hhmm_hours",
    "hour_of",
    "is_number",
    "iso_date",
    "month_of",
    "nonzero",
    "parse_date",
    "parse_hour",
    "parse_number",
    "parse_seconds",
    "parse_utc",
    "py_round",
    "round_half_up",
    "round_or_null",
    "state_mean",
    "state_sum",
    "year_month",
]
