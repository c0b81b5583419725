"""Column functions: time parsing, UTC days, code normalizing and exact money."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from refinery.functions import (
    is_valid_amount,
    normalize_code,
    parse_instant,
    rounded_average,
    rounded_mean,
    rounded_total,
    utc_date,
)

UTC = dt.timezone.utc


def _parse(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    return [r[0] for r in df.select(parse_instant("s")).collect()]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2023-04-05T08:30:00Z", dt.datetime(2023, 4, 5, 8, 30)),
        ("2023-04-05 08:30:00", dt.datetime(2023, 4, 5, 8, 30)),
        ("2023-04-05T08:30:00", dt.datetime(2023, 4, 5, 8, 30)),
        ("2020-03-01T00:30:00+02:00", dt.datetime(2020, 2, 29, 22, 30)),
        ("2019-01-09T17:49:57-03:00", dt.datetime(2019, 1, 9, 20, 49, 57)),
        ("2019-01-02T22:35:06+05:30", dt.datetime(2019, 1, 2, 17, 5, 6)),
        ("2019-01-06T00:18:38.839105Z", dt.datetime(2019, 1, 6, 0, 18, 38, 839105)),
        ("2019-01-06T00:18:38.5Z", dt.datetime(2019, 1, 6, 0, 18, 38, 500000)),
        ("2019-01-02", dt.datetime(2019, 1, 2)),
        ("2020-02-29", dt.datetime(2020, 2, 29)),
    ],
)
def test_parse_accepts_grammar(spark, text, expected):
    assert _parse(spark, [text]) == [expected]


@pytest.mark.parametrize(
    "text",
    [
        "junk", "not-a-time", "", "N/A", "TBD", "yesterday", "null", None,
        "2020-02-30", "2021-02-29", "0000-00-00 00:00:00", "2020-13-01", "2020-01-01 24:00:00",
        "31/12/2022 10:15", "2020-01-01T10:00", "2020-01-01T10:00:00+0200", " 2020-01-01", "2020-01-01 ",
    ],
)
def test_parse_rejects_everything_else_without_error(spark, text):
    assert _parse(spark, [text]) == [None]


def test_parse_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2020-03-01T00:30:00+02:00",), ("2020-03-01",)], "s string")
        micros = [r[0] for r in df.select(F.unix_micros(parse_instant("s"))).collect()]
        days = [r[0] for r in df.select(utc_date(parse_instant("s"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert micros == [1583015400000000, 1583020800000000]
    assert days == [dt.date(2020, 2, 29), dt.date(2020, 3, 1)]


def test_utc_date_at_day_edges(spark):
    instants = [
        dt.datetime(2020, 2, 29, 23, 59, 59, 999999, tzinfo=UTC),
        dt.datetime(2020, 3, 1, 0, 0, 0, tzinfo=UTC),
        dt.datetime(1969, 12, 31, 23, 59, 59, 999999, tzinfo=UTC),
        dt.datetime(1970, 1, 1, tzinfo=UTC),
    ]
    df = spark.createDataFrame([(t,) for t in instants], "t timestamp")
    got = [r[0] for r in df.select(utc_date("t")).collect()]
    assert got == [dt.date(2020, 2, 29), dt.date(2020, 3, 1), dt.date(1969, 12, 31), dt.date(1970, 1, 1)]


def test_normalize_trims_only_ascii_spaces(spark):
    texts = [" hu ", "\tHU", "HU ", " completed ", "Pending ", "", None, "hu"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    once = [r[0] for r in df.select(normalize_code("s")).collect()]
    assert once == ["HU", "\tHU", "HU ", "COMPLETED", "PENDING", "", None, "HU"]
    twice = [r[0] for r in df.select(normalize_code(normalize_code("s"))).collect()]
    assert twice == once


def test_valid_amount(spark):
    values = [1.0, 0.004, 0.0, -1.0, None, float("nan"), float("inf"), float("-inf")]
    df = spark.createDataFrame([(v,) for v in values], "a double")
    assert [r[0] for r in df.select(is_valid_amount("a")).collect()] == [True, True, False, False, None, False, False, False]


def _money(spark, amounts):
    df = spark.createDataFrame([(a,) for a in amounts], "a double")
    return df.agg(rounded_total("a"), rounded_average("a")).first()


def test_money_rounds_after_summing(spark):
    assert tuple(_money(spark, [1.00, 1.01])) == (2.01, 1.01)
    assert tuple(_money(spark, [0.004, 0.004])) == (0.01, 0.0)
    assert tuple(_money(spark, [0.005])) == (0.01, 0.01)
    assert tuple(_money(spark, [-0.005])) == (-0.01, -0.01)
    assert tuple(_money(spark, [0.1] * 10)) == (1.0, 0.1)


def test_mean_has_no_double_rounding(spark):
    # 2 * 0.005 + 1 * 0.004 over 3 rows is 0.004666..., which must round to 0.00,
    # and 200001 rows summing to 1000.005 - 0.000001 just below a half cent.
    df = spark.createDataFrame(
        [(dt_sum, n) for dt_sum, n in [("0.014000", 3), ("1000.004999", 200001), ("1000.005000", 100000)]],
        "s string, n long",
    )
    got = [r[0] for r in df.select(rounded_mean(F.col("s").cast("decimal(38,6)"), F.col("n"))).collect()]
    assert got == [0.0, 0.0, 0.01]


def test_mean_of_no_rows_is_null(spark):
    df = spark.createDataFrame([(None,)], "a double")
    assert df.agg(rounded_average("a")).first()[0] is None


def test_times_with_a_final_line_break_are_rejected(spark):
    texts = ["2020-01-01\n", "2020-01-01\r", "2020-01-01T10:00:00\n", "2020-01-01T10:00:00Z\r\n", "2020-01-01\u2028"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    assert df.where(parse_instant("s").isNotNull()).count() == 0


def test_huge_amounts_neither_fail_nor_vanish(spark):
    for huge in (1e16, 1e31, 1e33, 1e300):
        df = spark.createDataFrame([(1, 10.25), (1, huge), (1, None), (2, 0.1), (2, 0.2)], "g int, amount double")
        found = {r.g: (r.total, r.mean) for r in df.groupBy("g").agg(rounded_total("amount").alias("total"), rounded_average("amount").alias("mean")).collect()}
        assert found == {1: (huge + 10.25, (huge + 10.25) / 2), 2: (0.3, 0.15)}
