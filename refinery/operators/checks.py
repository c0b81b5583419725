"""Table-level quality checks and the gate that enforces them.

Each check is an aggregate measure plus an expectation. All checks of a
gate are evaluated together in one aggregate over the table, so a gate costs
one scan however many checks it holds. The result is a tiny DataFrame of
``(check, observed, expected, passed)`` rows; enforcing it collects only
those rows to the driver.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from refinery.operators.filters import Rule
from refinery.operators.measures import count_where, row_count, total

log = logging.getLogger(__name__)

CHECK_SCHEMA = "check STRING, observed DOUBLE, expected DOUBLE, passed BOOLEAN"


class QualityGateError(RuntimeError):
    """Raised once, after reporting, when any check of a gate fails."""

    def __init__(self, failures: Sequence[Row]):
        self.failures = list(failures)
        names = ", ".join(f"{r['check']} (observed {r['observed']}, expected {r['expected']})" for r in self.failures)
        super().__init__(f"quality gate failed: {names}")


@dataclass(frozen=True)
class Check:
    """A named aggregate ``observed`` compared with ``expected``.

    ``mode`` is ``"positive"`` (pass when observed > 0) or ``"equals"`` (pass
    when observed equals expected exactly).
    """

    name: str
    observed: Column
    expected: float | None
    mode: str = "equals"

    def passed(self, observed: Column) -> Column:
        if self.mode == "positive":
            return F.coalesce(observed > 0, F.lit(False))
        return F.coalesce(observed == F.lit(self.expected).cast("double"), F.lit(False))


def check_not_empty(name: str = "not_empty") -> Check:
    """Fails when the table has no rows."""
    return Check(name, row_count().cast("double"), None, "positive")


def check_no_violations(predicate: Rule, name: str = "no_bad_revenue") -> Check:
    """Fails when any row matches the bad condition (NULL results do not count)."""
    return Check(name, count_where(predicate).cast("double"), 0.0)


def check_control_total(col: str, expected: float, name: str, scale: int | None = None) -> Check:
    """Fails when the column's total is not exactly ``expected``.

    NULLs are skipped and an empty table totals 0. With ``scale`` the total
    is an exact decimal sum rounded half-up to that many places.
    """
    if scale is None:
        observed = F.coalesce(F.sum(F.col(col)), F.lit(0)).cast("double")
    else:
        observed = F.coalesce(total(col, scale), F.lit(0.0))
    return Check(name, observed, float(expected))


def check_no_nulls(col: str, name: str) -> Check:
    """Fails when any row has NULL ``col``."""
    return Check(name, F.count_if(F.col(col).isNull()).cast("double"), 0.0)


def check_unique(col: str, name: str) -> Check:
    """Fails when a non-NULL value of ``col`` occurs on more than one row.

    Observed is rows minus distinct non-NULL values minus NULL rows, that is
    the number of surplus copies.
    """
    observed = (
        F.count(F.lit(1)) - F.count_distinct(F.col(col)) - F.count_if(F.col(col).isNull())
    ).cast("double")
    return Check(name, observed, 0.0)


def evaluate_checks(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """All checks in one aggregate over ``df``, one result row per check."""
    names = [c.name for c in checks]
    if len(set(names)) != len(names):
        raise ValueError(f"check names must be unique: {names}")
    metrics = df.agg(*(c.observed.alias(f"_o{i}") for i, c in enumerate(checks)))
    rows = [
        F.struct(
            F.lit(c.name).alias("check"),
            F.col(f"_o{i}").alias("observed"),
            F.lit(c.expected).cast("double").alias("expected"),
            c.passed(F.col(f"_o{i}")).alias("passed"),
        )
        for i, c in enumerate(checks)
    ]
    return metrics.select(F.inline(F.array(*rows)))


def enforce(results: DataFrame, raise_on_failure: bool = True) -> DataFrame:
    """Report every check, then raise one error naming all that failed, if asked to.

    Collects only the result rows, one per check. Returns the results as a
    local DataFrame so callers do not scan the table again.
    """
    rows = results.collect()
    for r in rows:
        level = logging.INFO if r["passed"] else logging.ERROR
        log.log(level, "check %s observed=%s expected=%s passed=%s", r["check"], r["observed"], r["expected"], r["passed"])
    failures = [r for r in rows if not r["passed"]]
    if failures and raise_on_failure:
        raise QualityGateError(failures)
    return results.sparkSession.createDataFrame(rows, CHECK_SCHEMA)


def quality_gate(df: DataFrame, checks: Sequence[Check], raise_on_failure: bool = True) -> DataFrame:
    """Evaluate all checks in one scan, log every result and return the rows.

    With ``raise_on_failure``, :class:`QualityGateError` is raised once, after
    the report, if any check failed. The checked table is never modified.
    """
    return enforce(evaluate_checks(df, checks), raise_on_failure)
