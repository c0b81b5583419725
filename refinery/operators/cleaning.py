"""Row-wise cleaning operators: lineage stamps, parsing, normalizing, projecting.

Every operator is a lazy ``DataFrame -> DataFrame`` function built from native
column expressions, so Catalyst collapses a chain of them into one projection
and they compose with ``DataFrame.transform``.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refinery.functions.codes import normalize_code
from refinery.functions.times import parse_instant, session_date, utc_date


def _instant(at: datetime | None) -> Column:
    """A fixed instant when given, else the query's start time."""
    if at is None:
        return F.current_timestamp()
    return F.lit(at).cast("timestamp")


def stamp_ingestion(df: DataFrame, run_id: str, at: datetime | None = None) -> DataFrame:
    """Append ``ingestion_run_id`` and ``ingested_at`` to every row.

    Pass ``at`` to make reruns reproduce identical rows; without it the
    ingestion time is the wall-clock start of the query.
    """
    return df.withColumns({"ingestion_run_id": F.lit(run_id), "ingested_at": _instant(at)})


def stamp_calculation(df: DataFrame, at: datetime | None = None) -> DataFrame:
    """Append (or replace) ``calculated_at`` on an aggregate."""
    return df.withColumn("calculated_at", _instant(at))


def parse_timestamp(df: DataFrame, src: str, dst: str) -> DataFrame:
    """Add ``dst``, the instant parsed from the text column ``src``.

    Unparseable text becomes NULL without error; see
    :func:`refinery.functions.times.parse_instant` for the accepted forms.
    """
    return df.withColumn(dst, parse_instant(src))


def normalize_codes(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Trim ASCII spaces and upper-case the given code columns in place."""
    return df.withColumns({c: normalize_code(c) for c in cols})


def derive_date(df: DataFrame, src: str, dst: str, zone: str | None = "UTC") -> DataFrame:
    """Add ``dst``, the calendar day of instant ``src``.

    ``zone="UTC"`` takes the UTC day regardless of the session; ``zone=None``
    follows the session time zone.
    """
    if zone is None:
        return df.withColumn(dst, session_date(src))
    if zone.upper() != "UTC":
        raise ValueError(f"zone must be 'UTC' or None, not {zone!r}")
    return df.withColumn(dst, utc_date(src))


def project_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep exactly ``cols`` in that order."""
    return df.select(*cols)
