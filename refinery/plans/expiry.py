"""Removing the ids of long inactive customers from stored orders, which keep counting in sales."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.plans.layers import load_raw_orders, refresh_layers
from refinery.sources.tables import Namespace, drop_superseded, overwrite_table, scan_table

INACTIVE_SINCE = datetime.fromisoformat("2022-07-01T00:00:00+00:00")


def inactive_customers(bronze: DataFrame, since: datetime) -> DataFrame:
    """Customers with an id of whom no record, valid or not, landed at or after ``since``."""
    last = bronze.where("customer_id <> ''").groupBy("customer_id").agg(F.max("landed_at").alias("last"))
    return last.where(F.col("last") < F.lit(since)).select("customer_id")


def without_ids(df: DataFrame, expired: DataFrame) -> DataFrame:
    """``df`` with an empty ``customer_id`` for the expired ones; all else stays.

    A task keeps its expired ids in memory and passes the orders by them
    unsorted, so a customer with very many orders takes no more memory.
    """
    gone = expired.select(F.col("customer_id").alias("expired_id")).hint("shuffle_hash")
    marked = df.join(gone, df["customer_id"] == gone["expired_id"], "left")
    emptied = F.when(F.col("expired_id").isNotNull(), "").otherwise(df["customer_id"]).alias("customer_id")
    return marked.select(*(emptied if c == "customer_id" else df[c] for c in df.columns))


def expire_customers(spark: SparkSession, namespace: Namespace, since: datetime = INACTIVE_SINCE) -> None:
    """Empty the ids of inactive customers in stored bronze and silver.

    Bronze comes last, since it tells who is inactive: after a job died, the
    next run finds the same customers and completes it. Tables are replaced as a
    whole and the old files dropped, including those that a dead job left. If
    nobody is inactive any more, nothing is written.
    """
    expired = inactive_customers(scan_table(spark, namespace, "bronze_orders"), since).checkpoint()
    for table in ("silver_orders", "bronze_orders"):
        if not expired.isEmpty():
            overwrite_table(without_ids(scan_table(spark, namespace, table), expired), namespace, table, retries=1)
        drop_superseded(spark, namespace, table)


def expire_customer_ids(spark: SparkSession, tables_dir: str, namespace: str = "refinery_expiry") -> DataFrame:
    """Store all layers from the raw feed, expire inactive customers, and read silver back."""
    refresh_layers(load_raw_orders(spark, tables_dir), namespace)
    expire_customers(spark, namespace)
    return scan_table(spark, namespace, "silver_orders").drop("ingestion_run_id", "ingested_at")
