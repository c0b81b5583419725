"""The order flows on small hand-made samples: layered refinement and the web pipeline.

All records below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest

from refinery.plans import orders, web
from refinery.plans.stored_sales import gold_drift
from refinery.sources.tables import ingest_typed

LANDED = dt.datetime(2026, 1, 17, tzinfo=dt.timezone.utc)


def raw(spark, rows):
    full = [(*r, LANDED, "landing/test.json") for r in rows]
    return ingest_typed(spark, full, orders.RAW_ORDER_SCHEMA)


def silver_of(spark, rows):
    return orders.silver_orders(orders.bronze_orders(raw(spark, rows)))


def gold_rows(spark, rows):
    gold = orders.daily_sales_from_raw(raw(spark, rows))
    return sorted((tuple(r)[:5] for r in gold.collect()), key=lambda t: (t[0], t[1] or ""))


def order(order_id, time="2021-06-15T12:00:00Z", customer="C-1", country="NL", amount=10.0, status="COMPLETED"):
    """A valid order record, but for what a test changes."""
    return order_id, time, customer, country, amount, status


def test_layers_add_up_what_the_rules_keep(spark):
    """Twenty orders over two days and two countries, the n-th worth n euros and a quarter."""
    sent = [order(f"O-{n}", f"2021-06-{15 + n % 2}T0{n % 10}:00:00Z", country="NL" if n <= 12 else "SE", amount=n + 0.25) for n in range(1, 21)]
    bronze = orders.bronze_orders(raw(spark, sent))
    assert bronze.count() == 20
    assert bronze.columns == orders.RAW_COLUMNS + ["ingestion_run_id", "ingested_at"]
    assert silver_of(spark, sent).columns == orders.SILVER_COLUMNS
    totals = {}
    for n in range(1, 21):
        totals.setdefault((dt.date(2021, 6, 15 + n % 2), "NL" if n <= 12 else "SE"), []).append(n + 0.25)
    found = gold_rows(spark, sent)
    assert {(day, country): (count, revenue) for day, country, count, revenue, _ in found} == {k: (len(v), sum(v)) for k, v in totals.items()}
    report = orders.sales_report(orders.daily_sales_from_raw(raw(spark, sent)), 3).collect()
    assert [(r.revenue, r.position) for r in report] == [(r, i) for i, r in enumerate(sorted(map(sum, totals.values()), reverse=True)[:3], 1)]


@pytest.mark.parametrize(
    ("change", "kept"),
    [
        ({}, True),
        ({"status": " pending"}, True),
        ({"customer": ""}, True),
        ({"status": "CANCELLED"}, False),
        ({"status": None}, False),
        ({"amount": -0.01}, False),
        ({"amount": None}, False),
        ({"customer": None}, False),
        ({"time": "tomorrow"}, False),
        ({"time": None}, False),
    ],
)
def test_each_silver_rule_alone(spark, change, kept):
    assert silver_of(spark, [order("O-1", **change)]).count() == kept


def test_filters_run_before_dedup(spark):
    rows = [
        ("O-1", "2020-01-01T10:00:00Z", "C-1", "HU", 5.0, "COMPLETED"),
        ("O-1", "2020-01-02T10:00:00Z", "C-1", "HU", 5.0, "CANCELLED"),
    ]
    assert [(r.order_id, r.status) for r in silver_of(spark, rows).collect()] == [("O-1", "COMPLETED")]


def test_latest_valid_copy_wins_in_any_order(spark):
    rows = [
        ("O-1", "2020-01-01T10:00:00Z", "C-1", "HU", 5.0, "COMPLETED"),
        ("O-1", "2020-01-03T10:00:00Z", "C-1", "HU", 7.0, "PENDING"),
        ("O-1", "2020-01-03T10:00:00Z", "C-1", "DE", 7.0, "PENDING"),
        ("O-1", "2020-01-02T10:00:00Z", "C-1", "HU", 9.0, "COMPLETED"),
    ]
    for seed in range(3):
        shuffled = rows[:]
        random.Random(seed).shuffle(shuffled)
        got = [(r.country, r.amount) for r in silver_of(spark, shuffled).repartition(3).collect()]
        assert got == [("DE", 7.0)]


def test_normalization_and_untrimmed_ids(spark):
    rows = [
        ("O-1", "2020-01-01", "C-1", " fr ", 5.0, " pending "),
        ("O-1 ", "2020-01-01", "C-1", "fr", 6.0, "completed"),
        ("O-2", "2020-01-01", "C-1", "FR", 6.0, "\tCOMPLETED"),
    ]
    got = sorted((r.order_id, r.country, r.status) for r in silver_of(spark, rows).collect())
    assert got == [("O-1", "FR", "PENDING"), ("O-1 ", "FR", "COMPLETED")]


def test_null_ids_collapse_and_count_only_in_money(spark):
    rows = [
        (None, "2020-01-01T10:00:00Z", "C-1", "HU", 8.0, "COMPLETED"),
        (None, "2020-01-01T10:00:00Z", "C-1", "HU", 8.0, "COMPLETED"),
        ("O-9", "2020-01-01T11:00:00Z", "", None, 4.0, "COMPLETED"),
    ]
    assert silver_of(spark, rows).count() == 2
    assert gold_rows(spark, rows) == [
        (dt.date(2020, 1, 1), None, 1, 4.0, 4.0),
        (dt.date(2020, 1, 1), "HU", 0, 8.0, 8.0),
    ]


def test_offset_moves_the_day_and_non_finite_amounts_go(spark):
    rows = [
        ("O-1", "2020-03-01T00:30:00+02:00", "C-1", "HU", 1.0, "COMPLETED"),
        ("O-2", "2020-03-01T00:30:00Z", "C-1", "HU", 1.01, "COMPLETED"),
        ("O-3", "2020-03-01", "C-1", "HU", float("nan"), "COMPLETED"),
        ("O-4", "2020-03-01", "C-1", "HU", float("inf"), "COMPLETED"),
        ("O-5", "2020-03-01", "C-1", "HU", 0.0, "COMPLETED"),
        ("O-6", "2020-03-01", "C-1", "HU", None, "COMPLETED"),
        ("O-7", "junk", "C-1", "HU", 1.0, "COMPLETED"),
    ]
    assert gold_rows(spark, rows) == [
        (dt.date(2020, 2, 29), "HU", 1, 1.0, 1.0),
        (dt.date(2020, 3, 1), "HU", 1, 1.01, 1.01),
    ]


def test_rounding_of_group_money(spark):
    rows = [
        ("O-1", "2020-01-01", "C-1", "HU", 1.00, "COMPLETED"),
        ("O-2", "2020-01-01", "C-1", "HU", 1.01, "COMPLETED"),
        ("O-3", "2020-01-02", "C-1", "HU", 0.004, "COMPLETED"),
        ("O-4", "2020-01-02", "C-1", "HU", 0.004, "COMPLETED"),
    ]
    assert gold_rows(spark, rows) == [
        (dt.date(2020, 1, 1), "HU", 2, 2.01, 1.01),
        (dt.date(2020, 1, 2), "HU", 2, 0.01, 0.0),
    ]


def test_silver_is_idempotent_under_repeated_input(spark):
    sent = [order(f"O-{n % 4}", f"2021-06-{10 + n}", amount=float(n % 3)) for n in range(9)]
    once, twice = silver_of(spark, sent), silver_of(spark, sent + sent)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_rejects_list_failed_rules_in_order(spark):
    rows = [
        ("O-1", "junk", None, "HU", -1.0, "CANCELLED"),
        ("O-2", "2020-01-01", "C-1", "HU", 1.0, "COMPLETED"),
        ("O-3", "2020-01-01", "C-1", "HU", float("nan"), "pending"),
    ]
    got = sorted((r.order_id, tuple(r.reasons)) for r in orders.rejected_orders(raw(spark, rows)).collect())
    assert got == [("O-1", ("time", "customer", "amount", "status")), ("O-3", ("amount",))]


def test_web_orders_are_summed_per_country_as_sent(spark):
    sent = [(f"W-{n}", f"2022-02-0{1 + n % 9}", ("PT", "pt", None)[n % 3], 1.5 * n) for n in range(10)]  # the first is worth nothing
    clean = web.clean_web_orders(ingest_typed(spark, sent, web.WEB_ORDER_SCHEMA))
    assert clean.columns == ["order_id", "order_ts", "country", "amount", "order_timestamp"]
    summary = {r.country: (r.order_count, r.revenue) for r in web.country_summary(clean).collect()}
    assert summary == {"PT": (3, 27.0), "pt": (3, 18.0), None: (3, 22.5)}


@pytest.mark.parametrize(
    "row",
    [
        ("P-1", "junk", "HU", 5.0),
        ("P-1", "2020-01-01", "HU", -5.0),
        ("P-1", "2020-01-01", "HU", None),
        ("P-1", "2020-01-01", "HU", float("nan")),
    ],
)
def test_each_web_rule_drops_alone(spark, row):
    assert web.clean_web_orders(ingest_typed(spark, [row], web.WEB_ORDER_SCHEMA)).count() == 0


def test_web_repeats_count_once_in_orders_twice_in_revenue(spark):
    rows = [("P-1", "2020-01-01", " hu ", 8.0), ("P-1", "2020-01-01", " hu ", 8.0), ("P-2", "2020-01-01", "HU", 1.0)]
    summary = sorted(map(tuple, web.country_summary(web.clean_web_orders(ingest_typed(spark, rows, web.WEB_ORDER_SCHEMA))).collect()))
    assert summary == [(" hu ", 1, 16.0), ("HU", 1, 1.0)]
    rows += [("P-3", "never", "HU", 0.0), ("P-4", "never", "HU", 2.0), ("P-5", "2020-01-01", "HU", -2.0)]
    failures = dict(map(tuple, web.expectation_failures(ingest_typed(spark, rows, web.WEB_ORDER_SCHEMA)).collect()))
    assert failures == {"valid_amount": 2, "valid_timestamp": 2, "dropped": 3, "kept": 3}


def test_conflicting_web_orders_only_count_amounts_that_reach_revenue(spark):
    day = "2025-03-03"
    rows = [("W-1", day, "FR", 8.0), ("W-1", day, "FR", 9.0), ("W-2", day, "FR", 8.0), ("W-2", day, "FR", -1.0), ("W-2", "soon", "FR", 9.0)]
    rows += [("W-3", day, "FR", 8.0), ("W-3", day, "IT", 9.0), ("W-4", day, None, 1.0), ("W-4", day, None, 2.0), (None, day, "FR", 1.0), (None, day, "FR", 2.0)]
    found = web.conflicting_orders(web.clean_web_orders(ingest_typed(spark, rows, web.WEB_ORDER_SCHEMA)))
    assert sorted(map(tuple, found.collect()), key=str) == [("FR", "W-1", 2, 8.0, 9.0), (None, "W-4", 2, 1.0, 2.0)]


def test_drift_does_not_depend_on_row_order(spark):
    schema = "order_date date, country string, order_count bigint, revenue double, average_order_value double"
    day = dt.date(2025, 3, 3)
    rows = [(day, "FR", 1, 5.0, 5.0), (day, "FR", 2, 9.0, 4.5), (day, "IT", 1, 3.0, 3.0), (day, "IT", 1, 3.0, 3.0)]
    built = spark.createDataFrame([(day, "FR", 2, 9.0, 4.5), (day, "IT", 1, 3.0, 3.0)], schema)
    for stored in (rows, rows[::-1]):
        found = gold_drift(spark.createDataFrame(stored, schema).coalesce(1), built).collect()
        assert [(r.country, r.drift) for r in found] == [("FR", ["conflicting_rows", "order_count", "revenue", "average_order_value"])]
