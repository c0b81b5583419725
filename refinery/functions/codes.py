"""Column expressions for short code columns such as country and status."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_code(col: Column | str) -> Column:
    """Trim ASCII spaces from both ends and upper-case.

    Spark's ``trim`` removes only the space character, so tabs and no-break
    spaces stay: a tab-prefixed code remains distinct from the clean one.
    NULL stays NULL and empty text stays empty.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(F.trim(c))
