"""Silver and gold against a plain-Python model of the same rules, on generated feeds.

The generated records are made up for the test: ids repeat, times come in
every accepted form and some junk, codes are padded or lower-case, amounts
include NaN, infinities, zero, negatives and sub-cent values.
"""

from __future__ import annotations

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

import pytest

from refinery.plans.orders import RAW_ORDER_SCHEMA, bronze_orders, daily_sales_from_raw, silver_orders
from tests.test_time_grammar import reference

LANDED = dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc)
_EPOCH = dt.datetime(1970, 1, 1)


def _feed(seed: int, n: int = 300):
    rng = random.Random(seed)
    times = [
        "2024-03-01T10:00:00Z", "2024-03-01T23:30:00-02:00", "2024-03-02 08:15:00", "2024-03-02",
        "2024-03-01T00:30:00+02:00", "2024-03-03T12:00:00.5Z", "2024-02-30", "junk", "", None,
    ]
    rows = []
    for _ in range(n):
        rows.append((
            rng.choice([f"O-{rng.randint(1, 60)}", f"O-{rng.randint(1, 60)} ", None]),
            rng.choice(times),
            rng.choice(["C-1", "C-2", "", None]),
            rng.choice(["HU", " hu ", "\tHU", "DE", "de", None]),
            rng.choice([10.0, 0.004, 1.005, 2.5, 0.0, -3.0, None, float("nan"), float("inf"), 99.99]),
            rng.choice(["COMPLETED", " completed ", "PENDING", "CANCELLED", "\tCOMPLETED", None]),
            LANDED,
            "f",
        ))
    return rows


def _norm(v):
    return None if v is None else v.strip(" ").upper()


def _model_silver(rows):
    valid = []
    for oid, ts, cust, country, amount, status, _, _ in rows:
        micros = reference(ts)
        ok_amount = amount is not None and amount == amount and 0 < amount < float("inf")
        if micros is None or cust is None or not ok_amount or _norm(status) not in ("COMPLETED", "PENDING"):
            continue
        valid.append((oid, micros, cust, _norm(country), amount, _norm(status)))

    def key(r):
        oid, micros, cust, country, amount, status = r
        return (-micros, cust is None, cust or "", country is None, country or "", amount, status)

    best = {}
    for r in valid:
        if r[0] not in best or key(r) < key(best[r[0]]):
            best[r[0]] = r
    return list(best.values())


def _half_up(value: Decimal) -> float:
    return float(value.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def _model_gold(silver):
    groups = {}
    for oid, micros, _, country, amount, _ in silver:
        day = (_EPOCH + dt.timedelta(microseconds=micros)).date()
        groups.setdefault((day, country), []).append((oid, Decimal(repr(amount))))
    out = set()
    for (day, country), members in groups.items():
        total = sum((a for _, a in members), Decimal(0))
        out.add((day, country, sum(1 for o, _ in members if o is not None), _half_up(total), _half_up(total / len(members))))
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_silver_and_gold_match_the_model(spark, seed):
    rows = _feed(seed)
    raw = spark.createDataFrame(rows, RAW_ORDER_SCHEMA).repartition(5)
    silver = silver_orders(bronze_orders(raw))
    got_silver = {
        (r.order_id, r.country, r.amount, r.status, r.customer_id)
        for r in silver.collect()
    }
    want_silver = {(oid, country, amount, status, cust) for oid, _, cust, country, amount, status in _model_silver(rows)}
    assert got_silver == want_silver
    got_gold = {tuple(r)[:5] for r in daily_sales_from_raw(raw).collect()}
    assert got_gold == _model_gold(_model_silver(rows))
