"""Streaming and incremental maintenance on small landed batches.

Every record here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import uuid

from refinery.plans import incremental as inc
from refinery.plans.orders import RAW_ORDER_SCHEMA, daily_sales_from_raw, silver_orders, bronze_orders
from refinery.plans.web import WEB_ORDER_SCHEMA
from refinery.sources.tables import overwrite_table, scan_table
from refinery.streaming.ingest import ingest_new_files, read_bronze, start_bronze_ingest
from refinery.streaming.web import current_country_summary, start_web_orders_stream

UTC = dt.timezone.utc


def _rows(day: int, version: int):
    landed = dt.datetime(2024, 1, day, 12, tzinfo=UTC)
    return [
        (f"O-{day}-1", f"2024-01-0{day}T10:00:00Z", "C-1", " hu ", 10.0 + version, "COMPLETED", landed, f"f{day}"),
        (f"O-{day}-2", f"2024-01-0{day}T11:00:00+02:00", "C-2", "DE", 5.5, "pending", landed, f"f{day}"),
        (f"O-{day}-3", "junk", "C-3", "AT", 1.0, "COMPLETED", landed, f"f{day}"),
        (None, f"2024-01-0{day}", "C-4", None, 2.25, "COMPLETED", landed, f"f{day}"),
        ("O-1-1", f"2024-01-0{day}T23:00:00Z", "C-1", "HU", 3.0 + day, "COMPLETED", landed, f"f{day}"),
    ]


def _land(spark, rows, landing):
    spark.createDataFrame(rows, RAW_ORDER_SCHEMA).coalesce(1).write.mode("append").parquet(landing)


def _table_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_incremental_ingest_takes_every_file_once(spark, tmp_path):
    landing, bronze, ckpt = str(tmp_path / "landing"), str(tmp_path / "bronze"), str(tmp_path / "ckpt")
    _land(spark, _rows(1, 0), landing)
    _land(spark, _rows(2, 0), landing)
    query = start_bronze_ingest(spark, landing, bronze, ckpt, "run-1", max_files_per_trigger=1)
    while query.isActive and not query.recentProgress:
        query.awaitTermination(0.2)
    query.stop()
    ingest_new_files(spark, landing, bronze, ckpt, "run-2")
    _land(spark, _rows(3, 0), landing)
    ingest_new_files(spark, landing, bronze, ckpt, "run-3")
    ingest_new_files(spark, landing, bronze, ckpt, "run-4")
    got = read_bronze(spark, bronze)
    assert got.count() == 15
    assert got.select("order_id", "order_ts", "source_file").distinct().count() == 15
    assert {r[0] for r in got.select("ingestion_run_id").distinct().collect()} <= {"run-1", "run-2", "run-3"}


def _files(folder):
    return {str(f): f.stat().st_mtime_ns for f in folder.glob("*.parquet")}


def _silver(spark, rows):
    return silver_orders(bronze_orders(spark.createDataFrame(rows, RAW_ORDER_SCHEMA)))


def test_silver_upsert_is_repeatable(spark):
    namespace = f"t_upsert_{uuid.uuid4().hex[:8]}"
    overwrite_table(_silver(spark, _rows(1, 0)), namespace, "s")
    want = _table_rows(_silver(spark, _rows(1, 0) + _rows(2, 0)))
    for _ in range(2):
        inc.upsert_silver(_silver(spark, _rows(2, 0)), namespace, "s")
        assert _table_rows(scan_table(spark, namespace, "s")) == want


def test_gold_refresh_touches_only_changed_days(spark):
    namespace = f"t_days_{uuid.uuid4().hex[:8]}"
    moved = lambda day: [("O-M", f"2024-01-0{day}T08:00:00Z", "C-1", "FR", 4.0, "COMPLETED", None, "f")]
    before, after = _silver(spark, _rows(1, 0) + moved(5)), _silver(spark, _rows(1, 0) + moved(6))
    inc.store_gold(inc.gold_daily_sales(before, dt.datetime(2020, 1, 1, tzinfo=UTC)), namespace, "g")
    days = inc.changed_days(before, after, inc.orders_in(after))
    assert sorted(r[0].day for r in days.collect()) == [5, 6]
    inc.refresh_gold_days(after, days, namespace, "g")
    found = inc.read_gold(spark, namespace, "g")
    assert _table_rows(found.drop("calculated_at")) == _table_rows(inc.gold_daily_sales(after).drop("calculated_at"))
    assert {r.order_date.day for r in found.where("year(calculated_at) > 2020").collect()} == {6}


def test_streamed_web_summary_equals_batch(spark, tmp_path):
    landing, clean, ckpt = str(tmp_path / "landing"), str(tmp_path / "clean"), str(tmp_path / "ckpt")
    rows = [("W-1", "2024-01-01", "HU", 2.5), ("W-1", "2024-01-01", "HU", 2.5), (None, "2024-01-01", None, 1.0), ("W-2", "junk", "HU", 1.0)]
    for part in (rows[:2], rows[1:], []):
        spark.createDataFrame(part, WEB_ORDER_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        start_web_orders_stream(spark, landing, clean, ckpt)
    assert _table_rows(current_country_summary(spark, clean)) == [("HU", 1, 7.5), (None, 0, 1.0)]
