"""Row filters and named expectations.

A rule keeps a row only when it evaluates to TRUE: FALSE and NULL both drop
it. All filters are plain ``filter`` calls, so Catalyst merges them into one
predicate and pushes whatever touches raw columns into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refinery.functions.codes import normalize_code

Rule = Column | str


def rule_column(rule: Rule) -> Column:
    """A rule given as SQL text or as a Column, as a boolean Column."""
    return F.expr(rule) if isinstance(rule, str) else rule


def require_not_null(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Keep rows where every listed column is set. Empty text passes."""
    conds = [F.col(c).isNotNull() for c in cols]
    return df.filter(reduce(lambda a, b: a & b, conds)) if conds else df


def require_positive(df: DataFrame, col: str) -> DataFrame:
    """Keep rows with ``col > 0`` by Spark's literal comparison.

    Spark orders NaN above every number, so NaN and +Infinity pass; zero,
    negatives, -Infinity and NULL go. Flows that need finite amounts use
    :func:`refinery.functions.money.is_valid_amount` instead.
    """
    return df.filter(F.col(col) > F.lit(0))


def require_allowed(df: DataFrame, col: str, values: Iterable[str], normalize: bool = False) -> DataFrame:
    """Keep rows whose ``col`` is on the allow-list; NULL goes.

    With ``normalize=True`` the column is first trimmed of ASCII spaces and
    upper-cased in place, and the normalized value is kept.
    """
    allowed = list(values)
    if normalize:
        df = df.withColumn(col, normalize_code(col))
    return df.filter(F.col(col).isin(allowed))


def all_rules(rules: Mapping[str, Rule]) -> Column:
    """TRUE only when every rule is TRUE."""
    cols = [rule_column(r) for r in rules.values()]
    if not cols:
        return F.lit(True)
    return reduce(lambda a, b: a & b, cols)


def expect_or_drop(df: DataFrame, rules: Mapping[str, Rule]) -> DataFrame:
    """Keep rows that meet every named rule.

    Rules are SQL predicates (or Columns) over ``df`` itself, so they may use
    columns derived earlier in the same dataset. A NULL result drops the row.
    """
    if not rules:
        return df
    return df.filter(all_rules(rules))


def failed_rules(rules: Mapping[str, Rule]) -> Column:
    """ARRAY<STRING> of the names of rules that are not TRUE, in rule order."""
    flags = [F.when(~F.coalesce(rule_column(r), F.lit(False)), F.lit(name)) for name, r in rules.items()]
    return F.array_compact(F.array(*flags))


def fails_any(rules: Mapping[str, Rule]) -> Column:
    """TRUE when at least one rule is not TRUE (never NULL)."""
    return ~F.coalesce(all_rules(rules), F.lit(False))


def rule_failure_counts(df: DataFrame, rules: Mapping[str, Rule]) -> DataFrame:
    """Rows ``(rule, failed)`` per rule, plus ``dropped`` and ``kept`` rows.

    One aggregate pass over ``df``: a rule fails on a row when it is not TRUE.
    ``dropped`` counts rows failing at least one rule; ``kept`` the rest.
    """
    measures = [
        F.struct(F.lit(name).alias("rule"), F.count_if(~F.coalesce(rule_column(r), F.lit(False))).alias("failed"))
        for name, r in rules.items()
    ]
    measures.append(F.struct(F.lit("dropped").alias("rule"), F.count_if(fails_any(rules)).alias("failed")))
    measures.append(F.struct(F.lit("kept").alias("rule"), F.count_if(~fails_any(rules)).alias("failed")))
    return df.agg(F.array(*measures).alias("_m")).select(F.inline("_m"))
