"""Typed ingestion: declared schemas, bad values kept as NULL, every record kept.

The records below are made up for the tests.
"""

from __future__ import annotations

import json
import os

import pytest

from refinery.plans.orders import RAW_COLUMNS, RAW_ORDER_SCHEMA
from refinery.sources.tables import ingest_typed


def test_json_records_keep_rows_with_unreadable_values(spark, tmp_path):
    path = tmp_path / "orders.json"
    records = [
        {"order_id": "O-1", "order_ts": "2024-01-01", "amount": 12.5, "status": "COMPLETED"},
        {"order_id": "O-2", "order_ts": "junk", "amount": "not a number", "status": " pending "},
        {"order_id": "O-2", "order_ts": "junk", "amount": "not a number", "status": " pending "},
    ]
    path.write_text("\n".join(json.dumps(r) for r in records) + "\n")
    df = ingest_typed(spark, str(path), RAW_ORDER_SCHEMA, fmt="json")
    assert df.columns == RAW_COLUMNS
    rows = sorted((r.order_id, r.order_ts, r.amount, r.status) for r in df.collect())
    assert rows == [("O-1", "2024-01-01", 12.5, "COMPLETED"), ("O-2", "junk", None, " pending "), ("O-2", "junk", None, " pending ")]


def test_csv_is_read_under_the_declared_schema(spark, tmp_path):
    path = tmp_path / "orders.csv"
    path.write_text("O-1,2024-01-01,C-1,HU,7.25,COMPLETED,2024-01-02T00:00:00Z,f1\nO-2,x,C-2,DE,abc,PENDING,bad,f2\n")
    df = ingest_typed(spark, str(path), RAW_ORDER_SCHEMA, fmt="csv")
    got = sorted((r.order_id, r.amount, r.landed_at is None) for r in df.collect())
    assert got == [("O-1", 7.25, False), ("O-2", None, True)]


def test_parquet_with_other_types_is_conformed(spark, tmp_path):
    path = str(tmp_path / "orders.parquet")
    spark.createDataFrame([("O-1", "12.5", "extra"), ("O-2", "abc", "extra")], "order_id string, amount string, note string").write.parquet(path)
    df = ingest_typed(spark, path, RAW_ORDER_SCHEMA)
    assert df.columns == RAW_COLUMNS
    assert dict((r.order_id, r.amount) for r in df.collect()) == {"O-1": 12.5, "O-2": None}
    assert df.filter("status IS NULL").count() == 2


def test_in_memory_records(spark):
    df = ingest_typed(spark, [("O-1", "2024-01-01", None, "HU", float("nan"), "X", None, "f")], RAW_ORDER_SCHEMA)
    row = df.first()
    assert row.customer_id is None and row.amount != row.amount


def test_records_as_dicts_with_whole_number_amounts(spark):
    records = [
        {"order_id": "O-1", "order_ts": "2024-01-01", "customer_id": "C-1", "country": "HU", "amount": 100, "status": "COMPLETED"},
        {"order_id": "O-2", "amount": 25.5},
    ]
    rows = {r.order_id: r for r in ingest_typed(spark, records, RAW_ORDER_SCHEMA).collect()}
    assert rows["O-1"].amount == 100.0 and rows["O-1"].landed_at is None
    assert rows["O-2"].amount == 25.5 and rows["O-2"].country is None


def test_a_column_that_only_some_files_have_keeps_its_values(spark, tmp_path):
    path = str(tmp_path / "orders.parquet")
    spark.createDataFrame([("O-1",)], "order_id string").coalesce(1).write.parquet(path)
    spark.createDataFrame([("O-2", "PENDING")], "order_id string, status string").coalesce(1).write.mode("append").parquet(path)
    found = ingest_typed(spark, path, RAW_ORDER_SCHEMA)
    assert sorted((r.order_id, r.status) for r in found.collect()) == [("O-1", None), ("O-2", "PENDING")]
    assert "RoundRobin" not in found._jdf.queryExecution().toString()


@pytest.mark.parametrize("order", [1, -1])
def test_files_of_different_types_in_any_order(spark, tmp_path, order):
    folder = f"{tmp_path}/some orders"
    parts = [
        spark.createDataFrame([("O-1", 12.5), ("O-2", float("nan"))], "order_id string, amount double"),
        spark.createDataFrame([("O-3", "7.25"), ("O-4", "n/a"), ("O-5", None)], "order_id string, amount string"),
        spark.createDataFrame([("O-6", 3, "web")], "order_id string, amount int, channel string"),
        spark.createDataFrame([("O-7", 1.5)], "order_id string, amount double"),
    ]
    for part in parts[::order]:
        part.coalesce(1).write.mode("append").parquet(folder)
    for source in (folder, [f"{folder}/{f}" for f in os.listdir(folder) if f.endswith(".parquet")]):
        found = ingest_typed(spark, source, "order_id string, amount double, channel string", keep_unread=["amount"])
        assert found.columns == ["order_id", "amount", "channel", "unread_amount"]
        rows = sorted((r.order_id, str(r.amount), r.channel, r.unread_amount) for r in found.collect())
        assert rows == [
            ("O-1", "12.5", None, None),
            ("O-2", "nan", None, None),
            ("O-3", "7.25", None, None),
            ("O-4", "None", None, "n/a"),
            ("O-5", "None", None, None),
            ("O-6", "3.0", "web", None),
            ("O-7", "1.5", None, None),
        ]
