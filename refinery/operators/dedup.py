"""Keep one row per key.

The ordered form ranks rows within each key with ``row_number`` and keeps
rank 1. Spark plans this as a partial per-partition top-1
(``WindowGroupLimit``) before the shuffle on the key, so even a hot key, such
as the one group all NULL ids form, reaches the reducer as at most one row
per map partition. The unordered form is ``dropDuplicates``, a hash
aggregate with map-side combine.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__refinery_rank"


def dedup_by_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column] | None = None) -> DataFrame:
    """One row per distinct ``keys`` value; NULL keys form one group.

    Without ``order_by`` the surviving row is arbitrary among the copies,
    which is right only when copies are identical. With ``order_by`` the
    first row in that order survives; make the order total (end it with
    every remaining column) when the choice must be repeatable.
    """
    if not order_by:
        return df.dropDuplicates(list(keys))
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(_RANK, F.row_number().over(window)).filter(F.col(_RANK) == 1).drop(_RANK)


def latest_first(time_col: str, tie_breakers: Sequence[str]) -> list[Column]:
    """Order: latest ``time_col`` first (NULL last), then tie-breakers ascending, NULL last."""
    return [F.col(time_col).desc_nulls_last(), *(F.col(c).asc_nulls_last() for c in tie_breakers)]
