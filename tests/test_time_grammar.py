"""Order-time parsing against a direct Python reading of the same grammar, on generated text."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F

from refinery.functions.times import parse_instant

UTC = dt.timezone.utc
_GRAMMAR = re.compile(
    r"(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2}):(\d{2})(?:\.(\d+))?)?(Z|([+-])(\d{2}):(\d{2}))?"
)


def _days_from_civil(y: int, m: int, d: int) -> int:
    """Days since 1970-01-01 in the proleptic Gregorian calendar (year 0 included)."""
    y -= m <= 2
    era = y // 400
    yoe = y - era * 400
    doy = (153 * (m + (-3 if m > 2 else 9)) + 2) // 5 + d - 1
    doe = yoe * 365 + yoe // 4 - yoe // 100 + doy
    return era * 146097 + doe - 719468


def _valid_day(y: int, m: int, d: int) -> bool:
    if not 1 <= m <= 12:
        return False
    leap = y % 4 == 0 and (y % 100 != 0 or y % 400 == 0)
    days = [31, 29 if leap else 28, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31][m - 1]
    return 1 <= d <= days


def reference(text: str | None) -> int | None:
    """The grammar read directly, as microseconds since the epoch; impossible values give None.

    Dates follow the proleptic Gregorian calendar, in which year 0000 exists.
    """
    if text is None:
        return None
    m = _GRAMMAR.fullmatch(text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac, zone, sign, zh, zm = m.groups()
    try:
        offset = dt.timedelta(0)
        if sign:
            if int(zh) > 18 or int(zm) > 59:
                return None
            offset = dt.timedelta(hours=int(zh), minutes=int(zm)) * (1 if sign == "+" else -1)
            if abs(offset) > dt.timedelta(hours=18):
                return None
        micros = int((frac or "").ljust(6, "0")[:6])
        year, month, day = int(y), int(mo), int(d)
        hour, minute, second = int(h or 0), int(mi or 0), int(s or 0)
        if not _valid_day(year, month, day) or hour > 23 or minute > 59 or second > 59:
            return None
        seconds = _days_from_civil(year, month, day) * 86400 + hour * 3600 + minute * 60 + second
        return seconds * 1_000_000 + micros - offset // dt.timedelta(microseconds=1)
    except (ValueError, OverflowError):
        return None


two = st.integers(0, 99).map(lambda v: f"{v:02d}")
years = st.sampled_from(["0000", "0001", "1969", "2019", "2020", "2023", "2025", "9999"])
times = st.one_of(st.just(""), st.builds(lambda sep, h, m, s: f"{sep}{h}:{m}:{s}", st.sampled_from(["T", " "]), two, two, two))
fracs = st.one_of(st.just(""), st.text("0123456789", min_size=1, max_size=9).map(lambda f: "." + f))
zones = st.one_of(
    st.just(""), st.just("Z"), st.builds(lambda sg, h, m: f"{sg}{h}:{m}", st.sampled_from("+-"), two, two)
)


@st.composite
def grammar_like(draw):
    text = f"{draw(years)}-{draw(two)}-{draw(two)}"
    time = draw(times)
    if time:
        text += time + draw(fracs)
    return text + draw(zones)


noise = st.one_of(grammar_like(), st.text(max_size=30), st.none(), grammar_like().map(lambda t: t + " "), grammar_like().map(lambda t: t + "\n"))


@settings(max_examples=25, deadline=None)
@given(st.lists(noise, min_size=20, max_size=60))
def test_parse_matches_reference(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(F.unix_micros(parse_instant("s"))).collect()]
    assert got == [reference(t) for t in texts]
