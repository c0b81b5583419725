"""Quality checks and gates: passing, failing and empty tables, one scan per gate.

The daily sales rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from refinery.operators.checks import QualityGateError, evaluate_checks, quality_gate
from refinery.operators.measures import count_violations
from refinery.plans.stored_sales import DAILY_SALES_SCHEMA, daily_sales_rules, gold_checks

AT = dt.datetime(2025, 7, 1, 6, tzinfo=dt.timezone.utc)
GOLD3 = [
    (dt.date(2025, 3, 3), "FR", 1, 90.5, 90.5, AT),
    (dt.date(2025, 3, 3), "IT", 1, 60.25, 60.25, AT),
    (dt.date(2025, 3, 4), "FR", 1, 24.25, 24.25, AT),
]


def results(df):
    return {r.check: (r.observed, r.expected, r.passed) for r in df.collect()}


def test_gate_passes_on_expected_gold(spark):
    gold = spark.createDataFrame(GOLD3, DAILY_SALES_SCHEMA)
    got = results(quality_gate(gold, gold_checks()))
    assert got == {
        "not_empty": (3.0, None, True),
        "no_bad_revenue": (0.0, 0.0, True),
        "order_total": (3.0, 3.0, True),
        "revenue_total": (175.0, 175.0, True),
    }


def test_empty_gold_reports_every_failure(spark):
    empty = spark.createDataFrame([], DAILY_SALES_SCHEMA)
    got = results(evaluate_checks(empty, gold_checks()))
    assert got == {
        "not_empty": (0.0, None, False),
        "no_bad_revenue": (0.0, 0.0, True),
        "order_total": (0.0, 3.0, False),
        "revenue_total": (0.0, 175.0, False),
    }
    with pytest.raises(QualityGateError) as err:
        quality_gate(empty, gold_checks())
    names = {r["check"] for r in err.value.failures}
    assert names == {"not_empty", "order_total", "revenue_total"}
    for name in names:
        assert name in str(err.value)


def test_one_error_names_both_failures(spark):
    rows = GOLD3 + [(dt.date(2026, 1, 17), "AT", 2, 0.0, 0.0, AT)]
    gold = spark.createDataFrame(rows, DAILY_SALES_SCHEMA)
    with pytest.raises(QualityGateError) as err:
        quality_gate(gold, gold_checks())
    assert {r["check"] for r in err.value.failures} == {"no_bad_revenue", "order_total"}
    assert gold.count() == 4


def test_gate_is_one_scan(spark, tmp_path):
    path = str(tmp_path / "gold")
    spark.createDataFrame(GOLD3, DAILY_SALES_SCHEMA).write.parquet(path)
    plan = evaluate_checks(spark.read.parquet(path), gold_checks())._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1


def test_violation_counts_skip_null_results(spark):
    rows = GOLD3 + [
        (dt.date(2026, 1, 17), None, 0, None, None, AT),
        (dt.date(2026, 1, 18), "AT", 1, -5.0, -5.0, AT),
    ]
    got = dict(map(tuple, count_violations(spark.createDataFrame(rows, DAILY_SALES_SCHEMA), daily_sales_rules()).collect()))
    assert got == {"non_positive_revenue": 1, "zero_orders": 1, "missing_country": 1, "missing_revenue": 1}
    empty = count_violations(spark.createDataFrame([], DAILY_SALES_SCHEMA), daily_sales_rules())
    assert dict(map(tuple, empty.collect())) == dict.fromkeys(daily_sales_rules(), 0)


def test_report_cut_keeps_the_earliest_days_on_ties(spark):
    from refinery.plans.orders import sales_report

    rows = [(dt.date(2026, 1, 1) + dt.timedelta(days=i), "HU", 1, 50.0, 50.0, AT) for i in range(101)]
    rows.append((dt.date(2026, 6, 1), None, 1, 50.0, 50.0, AT))
    rows.append((dt.date(2026, 6, 2), "\tAT", 1, 50.0, 50.0, AT))
    rows.append((dt.date(2026, 6, 3), "AT", 1, None, None, AT))
    report = sales_report(spark.createDataFrame(rows, DAILY_SALES_SCHEMA)).orderBy("position").collect()
    assert [r.position for r in report] == list(range(1, 101))
    assert (report[0].country, report[1].country) == (None, "\tAT")
    assert report[-1].order_date == dt.date(2026, 1, 1) + dt.timedelta(days=97)
    assert all(r.revenue is not None for r in report)


def test_every_check_is_logged_once(spark, caplog):
    gold = spark.createDataFrame([(1, 5.0)], "order_count bigint, revenue double")
    with caplog.at_level("INFO", logger="refinery.operators.checks"):
        rows = quality_gate(gold, gold_checks(), raise_on_failure=False).collect()
    assert len(caplog.records) == len(rows) and [r.levelname == "INFO" for r in caplog.records] == [r.passed for r in rows]
