"""Column-level building blocks: time parsing, code normalization and money."""

from refinery.functions.codes import normalize_code
from refinery.functions.money import (
    EXACT_AMOUNT,
    exact,
    exact_sum,
    is_finite,
    is_valid_amount,
    round_cents,
    rounded_average,
    rounded_mean,
    rounded_total,
)
from refinery.functions.times import INSTANT_PATTERN, hours_between, parse_instant, session_date, utc_date

__all__ = [
    "EXACT_AMOUNT",
    "INSTANT_PATTERN",
    "exact",
    "exact_sum",
    "hours_between",
    "is_finite",
    "is_valid_amount",
    "normalize_code",
    "parse_instant",
    "round_cents",
    "rounded_average",
    "rounded_mean",
    "rounded_total",
    "session_date",
    "utc_date",
]
