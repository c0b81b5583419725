"""Withdrawing records that should never have been delivered from stored silver and gold.

A faulty record may have displaced a good one, so deleting it is not enough: its
order is built again from the records that remain. Which orders and days that
touches follows from the delivered records alone, so an interrupted recall can
simply be repeated, and repeating a finished one changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.functions.times import utc_date
from refinery.plans.incremental import latest_orders, of_orders, on_days, orders_in, read_gold, refresh_gold_days, store_gold
from refinery.plans.layers import load_raw_orders
from refinery.plans.orders import SILVER_COLUMNS, bronze_orders, gold_daily_sales, silver_orders, valid_orders
from refinery.sources.tables import Namespace, drop_partitions, overwrite_partitions, overwrite_table, scan_table

SILVER_TABLE = "silver_orders_by_day"
GOLD_TABLE = "daily_sales"


def store_layers(raw: DataFrame, namespace: Namespace) -> None:
    """Store silver and gold from all records, both partitioned by UTC order day."""
    silver = silver_orders(bronze_orders(raw)).withColumn("order_date", utc_date("order_timestamp"))
    overwrite_table(silver, namespace, SILVER_TABLE, partition_by=["order_date"], retries=1)
    store_gold(gold_daily_sales(scan_table(raw.sparkSession, namespace, SILVER_TABLE)), namespace, GOLD_TABLE)


def gold_differences(before: DataFrame, after: DataFrame) -> DataFrame:
    """Gold rows whose count or revenue differs between two versions, side by side."""
    measures = {"orders": "order_count", "revenue": "revenue"}
    sides = {"before": before, "after": after}
    rows = [
        df.select("order_date", "country", *(F.when(F.lit(side == own), F.col(c)).alias(f"{m}_{side}") for m, c in measures.items() for side in sides))
        for own, df in sides.items()
    ]
    names = [f"{m}_{side}" for m in measures for side in sides]
    both = rows[0].unionByName(rows[1]).groupBy("order_date", "country").agg(*(F.max(n).alias(n) for n in names))
    same = F.lit(True)
    for m in measures:
        same &= F.col(f"{m}_before").eqNullSafe(F.col(f"{m}_after"))
    return both.where(~same)


def recall_records(raw: DataFrame, faulty: Column, namespace: Namespace) -> DataFrame:
    """Correct stored silver and gold as if the ``faulty`` records of ``raw`` had never come.

    Only orders in faulty records are built again, and only days on which any
    record places them are written. Returns the gold rows whose count or
    revenue changed, before and after; NULL where there is no row.
    """
    spark = raw.sparkSession
    valid = valid_orders(bronze_orders(raw).withColumn("faulty", F.coalesce(faulty, F.lit(False))))
    ids = orders_in(valid.where("faulty")).checkpoint()
    records = of_orders(valid, ids).withColumn("order_date", utc_date("order_timestamp")).checkpoint()
    days = records.select("order_date").distinct().checkpoint()
    before = read_gold(spark, namespace, GOLD_TABLE).join(days, "order_date", "left_semi").checkpoint()

    silver = scan_table(spark, namespace, SILVER_TABLE)
    others = of_orders(silver.join(days, "order_date", "left_semi"), ids, "left_anti").select(*SILVER_COLUMNS)
    rebuilt = others.unionByName(latest_orders(records.where("NOT faulty")))
    # A table can't be read and overwritten at once.
    rebuilt = rebuilt.withColumn("order_date", utc_date("order_timestamp")).checkpoint()
    overwrite_partitions(rebuilt, namespace, SILVER_TABLE)
    empty = days.join(rebuilt, "order_date", "left_anti")
    drop_partitions(spark, namespace, SILVER_TABLE, "order_date", [r.order_date for r in empty.collect()])

    refresh_gold_days(scan_table(spark, namespace, SILVER_TABLE), days, namespace, GOLD_TABLE)
    after = read_gold(spark, namespace, GOLD_TABLE).join(days, "order_date", "left_semi")
    return gold_differences(before, after)


# The deliveries of 6 o'clock in 2024, as an example of a sender's faulty batches.
FAULTY_FILES = "source_file LIKE 'landing/orders/2024/%' AND source_file LIKE '%/06/batch-%'"


def recall_faulty_delivery(
    spark: SparkSession, tables_dir: str, namespace: str = "refinery_recall", faulty: str = FAULTY_FILES
) -> DataFrame:
    """Store silver and gold from the raw feed, withdraw the faulty files, and return how gold changed."""
    raw = load_raw_orders(spark, tables_dir)
    store_layers(raw, namespace)
    return recall_records(raw, F.expr(faulty), namespace)
