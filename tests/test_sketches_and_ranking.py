"""Approximate measures against exact answers, and positions against a brute-force ranking."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from refinery.operators.ranking import top_n, with_position
from refinery.plans import profiles
from refinery.plans.layers import load_raw_orders
from refinery.plans.orders import bronze_orders, silver_orders
from refinery.functions.times import utc_date


def _silver(spark, tables_dir):
    return silver_orders(bronze_orders(load_raw_orders(spark, tables_dir)))


def test_daily_distinct_estimate_within_ten_percent(spark, data_root):
    tables_dir = f"{data_root}/sf0.01"
    approx = profiles.approx_daily_distinct_orders(spark, tables_dir)
    exact = _silver(spark, tables_dir).groupBy(utc_date("order_timestamp").alias("order_date"), "country").agg(
        F.count_distinct("order_id").alias("exact")
    )
    on = (approx["order_date"] == exact["order_date"]) & approx["country"].eqNullSafe(exact["country"])
    joined = approx.join(exact, on, "full")
    rows = joined.select("approx_order_count", "exact").collect()
    assert len(rows) == approx.count() == exact.count()
    for r in rows:
        if r.exact <= 1:
            assert r.approx_order_count == r.exact
        else:
            assert abs(r.approx_order_count - r.exact) <= 0.1 * r.exact


def test_quantiles_are_group_values_within_rank_tolerance(spark, data_root):
    tables_dir = f"{data_root}/odd"
    got = {r.country: r for r in profiles.amount_quantiles_by_country(spark, tables_dir).collect()}
    amounts = {}
    for r in _silver(spark, tables_dir).select("country", "amount").collect():
        amounts.setdefault(r.country, []).append(r.amount)
    assert set(got) == set(amounts)
    for country, values in amounts.items():
        values.sort()
        n = len(values)
        assert got[country].n == n
        for q, v in ((0.5, got[country].p50), (0.9, got[country].p90), (0.99, got[country].p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, f"{v} is not an amount of {country}"
            assert min(abs(rank - target) for rank in ranks) <= 0.01 * n + 1e-9


def test_top_customers_by_share(spark, data_root):
    tables_dir = f"{data_root}/odd"
    silver = _silver(spark, tables_dir)
    total = silver.count()
    exact = {r.customer_id: r[1] for r in silver.groupBy("customer_id").count().collect()}
    got = {r.customer_id: r.approx_rows for r in profiles.approx_top_customers(spark, tables_dir).collect()}
    for customer, n in exact.items():
        if n >= 0.01 * total:
            assert customer in got
        if n < 0.009 * total:
            assert customer not in got
    for customer, approx in got.items():
        assert abs(approx - exact[customer]) <= 0.001 * total


def test_positions_match_a_brute_force_sort(spark):
    rng = random.Random(7)
    # Made-up rows with many ties in the leading key and NULLs in both keys.
    rows = [(rng.choice([None, 1.0, 2.0, 3.0]), rng.choice([None, "a", "b", "\tc"]), i) for i in range(500)]
    df = spark.createDataFrame(rows, "v double, k string, i int").repartition(7)
    order = [F.col("v").desc_nulls_last(), F.col("k").asc_nulls_first(), F.col("i").asc()]
    got = [(r.i, r.position) for r in with_position(df, order).collect()]

    def key(r):
        v, k, i = r
        return (v is None, -(v or 0), k is not None, k or "", i)

    want = [(r[2], p + 1) for p, r in enumerate(sorted(rows, key=key))]
    assert sorted(got) == sorted(want)
    head = [(r.i, r.position) for r in top_n(df, order, 25).collect()]
    assert sorted(head) == sorted(want[:25])


def test_positions_on_an_empty_table(spark):
    df = spark.createDataFrame([], "v double")
    assert with_position(df, [F.col("v").desc()]).count() == 0
    assert top_n(df, [F.col("v").desc()], 10).count() == 0
