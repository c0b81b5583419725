"""Column expressions for order times.

Senders write order times in several ISO-8601 shapes. One accepted grammar
covers them all:

    yyyy-mm-dd [ ('T' | ' ') hh:mm:ss [ '.' fraction ] ] [ 'Z' | ('+' | '-') hh:mm ]

Text outside the grammar, and text inside it that names an impossible
instant (month 13, February 30, hour 24, ...), becomes NULL. A missing zone
means UTC, a missing time means midnight, and fractions keep microseconds.

Everything here is a native Spark expression, so it stays inside whole-stage
code generation and never raises under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The accepted grammar, anchored. In Java, ``\z`` is the very end, while ``$`` also
# matches before a final line break.
INSTANT_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2})"
    r"(?:[T ](\d{2}:\d{2}:\d{2})(?:\.(\d+))?)?"
    r"(Z|[+-]\d{2}:\d{2})?\z"
)

# Canonical text handed to Spark's strict datetime parser.
_CANONICAL_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSSXXX"

_MICROS_PER_DAY = 86_400_000_000


def parse_instant(text: Column | str) -> Column:
    """Parse order-time text into a TIMESTAMP instant, NULL when invalid.

    The text is first checked against the grammar with one anchored regular
    expression. Text that passes has fixed positions (date, separator, time),
    so it is rewritten into one canonical layout with explicit fraction and
    offset using plain substrings, and handed to ``try_to_timestamp``.
    Spark's parser resolves dates strictly, so calendar impossibilities
    yield NULL rather than an error or a rolled-over day. The session time
    zone plays no part in the result.
    """
    s = F.col(text) if isinstance(text, str) else text
    n = F.length(s)
    has_time = F.substring(s, 11, 1).isin("T", " ")
    zone = (
        F.when(s.endswith("Z"), F.lit("Z"))
        .when((n >= 16) & F.substring(s, -6, 1).isin("+", "-"), F.substring(s, -6, 6))
        .otherwise(F.lit(""))
    )
    # Whatever follows the seconds (or the date): an optional ".fraction", then the zone.
    tail_start = F.when(has_time, F.lit(20)).otherwise(F.lit(11))
    frac_len = n - tail_start - F.length(zone)
    frac = F.when(frac_len > 0, s.substr(tail_start + F.lit(1), frac_len)).otherwise(F.lit(""))
    canonical = F.concat(
        F.substring(s, 1, 10),
        F.lit(" "),
        F.when(has_time, F.substring(s, 12, 8)).otherwise(F.lit("00:00:00")),
        F.lit("."),
        F.rpad(F.substring(frac, 1, 6), 6, "0"),
        F.when((zone == "") | (zone == "Z"), F.lit("+00:00")).otherwise(zone),
    )
    return F.when(s.rlike(INSTANT_PATTERN), F.try_to_timestamp(canonical, F.lit(_CANONICAL_FORMAT)))


def utc_date(ts: Column | str) -> Column:
    """Calendar day of an instant in UTC, whatever the session time zone.

    Computed from microseconds since the epoch, so it is exact and cheap.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    micros = F.unix_micros(c)
    day = F.lit(_MICROS_PER_DAY)
    # micros - pmod(micros, day) is an exact multiple of a day, so the
    # division is an integer up to floating error and rounding recovers it.
    days = F.round((micros - F.pmod(micros, day)) / day).cast("int")
    return F.date_from_unix_date(days)


def session_date(ts: Column | str) -> Column:
    """Calendar day of an instant in the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(c)


def hours_between(later: Column | str, earlier: Column | str) -> Column:
    """Signed difference of two instants in hours, as DOUBLE."""
    a = F.col(later) if isinstance(later, str) else later
    b = F.col(earlier) if isinstance(earlier, str) else earlier
    return (F.unix_micros(a) - F.unix_micros(b)) / F.lit(3_600_000_000.0)
