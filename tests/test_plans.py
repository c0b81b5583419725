"""Physical plans: no Python in the hot path, pushdown and pruning reach the scan, top-k stays top-k."""

from __future__ import annotations

from refinery.plans import layers, steps, stored_sales


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_stays_in_the_jvm(spark, data_root):
    plan = _plan(layers.daily_sales_flagship(spark, f"{data_root}/sf0.001"))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan


def test_amount_rule_reaches_the_parquet_scan(spark, data_root):
    plan = _plan(layers.daily_sales_flagship(spark, f"{data_root}/sf0.001"))
    assert "GreaterThan(amount,0.0)" in plan
    assert "IsNotNull(customer_id)" in plan


def test_dedup_limits_each_key_before_the_shuffle(spark, data_root):
    plan = _plan(steps.dedup_latest_by_key(spark, f"{data_root}/sf0.001"))
    assert "WindowGroupLimit" in plan


def test_scan_reads_only_needed_columns(spark, data_root):
    plan = _plan(steps.revenue_total_per_group(spark, f"{data_root}/sf0.001"))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "ReadSchema: struct<country:string,amount:double>" in scan


def test_report_is_a_top_k(spark, data_root):
    plan = _plan(stored_sales.gold_sales_report(spark, f"{data_root}/sf0.001"))
    assert "TakeOrderedAndProject" in plan


def test_frequent_values_read_the_input_once(spark, data_root):
    from refinery.plans import profiles

    plan = _plan(profiles.approx_top_customers(spark, f"{data_root}/sf0.001"))
    assert "Subquery" not in plan
    assert "FileScan parquet" not in plan


def test_rejects_parse_times_only_after_cheap_rules(spark, data_root):
    from refinery.plans.layers import load_raw_orders
    from refinery.plans.orders import rejected_orders

    plan = _plan(rejected_orders(load_raw_orders(spark, f"{data_root}/sf0.001")))
    condition = next(line for line in plan.splitlines() if "Filter" in line and "RLIKE" in line)
    assert condition.index("customer_id") < condition.index("RLIKE")
