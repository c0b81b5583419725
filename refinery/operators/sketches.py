"""Approximate and frequency aggregates with bounded memory per group.

Both aggregate partially on every map task and merge after the shuffle
like any other aggregate; no group is ever collected whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Percentile sketch accuracy: rank error at most n / accuracy, a tenth of the
# 1% of n that quantile reports tolerate, with a summary of a few thousand entries.
PERCENTILE_ACCURACY = 1_000


def approx_quantiles(col: str, quantiles: Sequence[float], accuracy: int = PERCENTILE_ACCURACY) -> Column:
    """Aggregate: ARRAY of values at the given quantiles, each a value of the group."""
    return F.percentile_approx(F.col(col), list(quantiles), accuracy)


def frequent_values(df: DataFrame, col: str, min_share: float, count_name: str = "approx_rows") -> DataFrame:
    """Values of ``col`` holding at least ``min_share`` of all rows, with their counts.

    Counts are aggregated per value with map-side combine, so a value that
    holds a large share of the rows collapses to one partial count per task.
    The per-value counts are checkpointed once; the total is summed from
    them and only that one number comes to the driver, so the input is
    computed a single time.
    """
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias(count_name)).checkpoint()
    total = counts.agg(F.coalesce(F.sum(count_name), F.lit(0))).first()[0]
    return counts.filter(F.col(count_name) >= F.lit(min_share * total))
