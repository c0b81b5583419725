"""Grouped and whole-table measures.

Measures are aggregate Columns, so a flow combines several in one ``agg``
and Spark computes them in a single hash aggregate with a partial,
map-side stage before the shuffle. Skewed groups (one country with a
quarter of the rows) are therefore pre-aggregated on every map task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refinery.functions.money import exact_sum, huge_sum, rounded_average, rounded_total, total_of
from refinery.operators.filters import Rule, rule_column


def row_count() -> Column:
    """Aggregate: number of rows."""
    return F.count(F.lit(1))


def distinct_count(col: str) -> Column:
    """Aggregate: exact number of distinct non-NULL values."""
    return F.count_distinct(F.col(col))


def count_where(rule: Rule) -> Column:
    """Aggregate: rows where the predicate is TRUE; NULL results are not counted."""
    return F.count_if(F.coalesce(rule_column(rule), F.lit(False)))


def total(col: str, scale: int = 2) -> Column:
    """Aggregate: exact sum rounded half-up to ``scale`` places after summing, as DOUBLE."""
    if scale == 2:
        return rounded_total(col)
    return total_of(F.round(exact_sum(col), scale).cast("double"), huge_sum(col))


def average(col: str) -> Column:
    """Aggregate: exact mean of non-NULL values, rounded half-up to cents."""
    return rounded_average(col)


def group_distinct_count(df: DataFrame, keys: Sequence[str], col: str, name: str = "order_count") -> DataFrame:
    """Exact distinct non-NULL ``col`` values per group of ``keys``."""
    return df.groupBy(*keys).agg(distinct_count(col).alias(name))


def group_total(df: DataFrame, keys: Sequence[str], col: str, name: str = "revenue", scale: int = 2) -> DataFrame:
    """Sum of ``col`` per group, rounded after summing."""
    return df.groupBy(*keys).agg(total(col, scale).alias(name))


def group_average(df: DataFrame, keys: Sequence[str], col: str, name: str = "average_order_value") -> DataFrame:
    """Mean of ``col`` per group, rounded half-up to cents."""
    return df.groupBy(*keys).agg(average(col).alias(name))


def sales_measures(id_col: str, amount_col: str, ids_unique: bool) -> list[Column]:
    """``order_count``, ``revenue`` and ``average_order_value`` in one pass.

    ``order_count`` counts distinct non-NULL ids. When every id occurs at most
    once in the input (as in deduplicated silver), a plain ``count`` gives
    the same number without the extra shuffle a distinct aggregate costs.
    The mean is taken over rows, so a NULL-id row adds to revenue and the
    mean but not to the count.
    """
    ids = F.count(F.col(id_col)) if ids_unique else F.count_distinct(F.col(id_col))
    return [
        ids.alias("order_count"),
        rounded_total(amount_col).alias("revenue"),
        rounded_average(amount_col).alias("average_order_value"),
    ]


def table_metrics(df: DataFrame, measures: Mapping[str, Column]) -> DataFrame:
    """One row of whole-table measures, computed in a single scan."""
    return df.agg(*(m.alias(n) for n, m in measures.items()))


def count_violations(df: DataFrame, rules: Mapping[str, Rule]) -> DataFrame:
    """Rows ``(rule, violations)``: how many rows match each bad condition.

    One aggregate over ``df``; a NULL condition result is not counted, and an
    empty table gives 0 for every rule.
    """
    structs = [F.struct(F.lit(n).alias("rule"), count_where(r).alias("violations")) for n, r in rules.items()]
    return df.agg(F.array(*structs).alias("_v")).select(F.inline("_v"))
