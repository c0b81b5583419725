"""Bringing stored silver and gold up to date with a new batch.

Silver is replaced by stored silver and the batch under the silver rule, one
pass for both. Gold is stored by day: only the days whose silver rows changed
are computed again, and only their partitions are written.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.functions.times import utc_date
from refinery.operators.dedup import dedup_by_key, latest_first
from refinery.plans.layers import load_raw_orders
from refinery.plans.orders import (
    GOLD_COLUMNS,
    SILVER_COLUMNS,
    SILVER_TIE_BREAKERS,
    bronze_orders,
    gold_daily_sales,
    silver_orders,
    valid_orders,
)
from refinery.sources.tables import Namespace, overwrite_partitions, overwrite_table, scan_table


def silver_order() -> list[Column]:
    """The silver survival order: latest time, then tie-breakers, then lineage."""
    return latest_first("order_timestamp", [*SILVER_TIE_BREAKERS, "ingestion_run_id", "ingested_at"])


def latest_orders(candidates: DataFrame) -> DataFrame:
    """One row per order id among silver-shaped rows, whatever batches they came in."""
    return dedup_by_key(candidates.select(*SILVER_COLUMNS), ["order_id"], silver_order())


def upsert_silver(batch: DataFrame, namespace: Namespace, table: str) -> None:
    """Merge silver-shaped rows into stored silver by order id; the same rows again change nothing."""
    stored = scan_table(batch.sparkSession, namespace, table)
    merged = latest_orders(stored.select(*SILVER_COLUMNS).unionByName(batch.select(*SILVER_COLUMNS)))
    overwrite_table(merged, namespace, table, retries=1)


def orders_in(records: DataFrame) -> DataFrame:
    """The order ids in some records, NULL included; only these can change silver."""
    return records.select("order_id").distinct()


def of_orders(df: DataFrame, ids: DataFrame, how: str = "left_semi") -> DataFrame:
    """The rows of ``df`` with one of the order ids, or with ``left_anti`` all others."""
    return df.join(ids, df["order_id"].eqNullSafe(ids["order_id"]), how)


def changed_days(before: DataFrame, after: DataFrame, ids: DataFrame) -> DataFrame:
    """The UTC days on which two versions of silver differ, as ``order_date``.

    ``ids`` are the orders that may have changed; all others are left out
    before anything is compared.
    """
    sides = of_orders(before.select(*SILVER_COLUMNS, F.lit(-1).alias("side")), ids).unionByName(
        of_orders(after.select(*SILVER_COLUMNS, F.lit(1).alias("side")), ids)
    )
    differing = sides.groupBy(*SILVER_COLUMNS).agg(F.sum("side").alias("side")).where("side <> 0")
    return differing.select(utc_date("order_timestamp").alias("order_date")).distinct()


def store_gold(gold: DataFrame, namespace: Namespace, table: str) -> None:
    """Store daily sales with one partition per day, replacing the table."""
    overwrite_table(gold.select(*GOLD_COLUMNS), namespace, table, partition_by=["order_date"], retries=1)


def on_days(silver: DataFrame, days: DataFrame) -> DataFrame:
    """The silver rows of the given UTC days (``order_date``)."""
    return silver.join(days, utc_date(silver["order_timestamp"]) == days["order_date"], "left_semi")


def refresh_gold_days(silver: DataFrame, days: DataFrame, namespace: Namespace, table: str) -> None:
    """Compute the given days (``order_date``) from silver again and replace only their partitions.

    A day without orders left gets a row without revenue, which ``read_gold``
    leaves out: a partition can only be replaced by rows.
    """
    gold = gold_daily_sales(on_days(silver, days))
    nothing = days.join(gold, "order_date", "left_anti").select(
        *(F.col(c) if c == "order_date" else F.lit(None).cast(gold.schema[c].dataType).alias(c) for c in GOLD_COLUMNS)
    )
    overwrite_partitions(gold.unionByName(nothing), namespace, table)


def read_gold(spark: SparkSession, namespace: Namespace, table: str) -> DataFrame:
    """Daily sales as stored by day."""
    return scan_table(spark, namespace, table).where(F.col("revenue").isNotNull()).select(*GOLD_COLUMNS)


# Records landed before this instant form the stored history; the rest is the new batch.
BATCH_SPLIT = datetime.fromisoformat("2024-01-01T00:00:00+00:00")


def _split(raw: DataFrame, split: datetime) -> tuple[DataFrame, DataFrame]:
    at = F.lit(split).cast("timestamp")
    return raw.filter(F.col("landed_at") < at), raw.filter(F.col("landed_at") >= at)


def silver_upsert_batch(
    spark: SparkSession, tables_dir: str, namespace: str = "refinery_upsert", split: datetime = BATCH_SPLIT
) -> DataFrame:
    """Store silver from records landed before ``split``, merge the later batch in, read silver back."""
    earlier, batch = _split(load_raw_orders(spark, tables_dir), split)
    overwrite_table(silver_orders(bronze_orders(earlier)), namespace, "silver_orders")
    upsert_silver(valid_orders(bronze_orders(batch)), namespace, "silver_orders")
    return scan_table(spark, namespace, "silver_orders")


def gold_partition_refresh(
    spark: SparkSession, tables_dir: str, namespace: str = "refinery_gold_refresh", split: datetime = BATCH_SPLIT
) -> DataFrame:
    """Store silver and gold from earlier records, then refresh only the days that a later batch changes."""
    earlier, batch = _split(load_raw_orders(spark, tables_dir), split)
    overwrite_table(silver_orders(bronze_orders(earlier)), namespace, "silver_before")
    before = scan_table(spark, namespace, "silver_before")
    store_gold(gold_daily_sales(before), namespace, "daily_sales")
    news = valid_orders(bronze_orders(batch)).select(*SILVER_COLUMNS)
    merged = latest_orders(before.unionByName(news))
    overwrite_table(merged, namespace, "silver_orders")
    after = scan_table(spark, namespace, "silver_orders")
    refresh_gold_days(after, changed_days(before, after, orders_in(news)), namespace, "daily_sales")
    return read_gold(spark, namespace, "daily_sales")
