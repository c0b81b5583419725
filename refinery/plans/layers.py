"""Jobs that build, store, check and reconcile the bronze, silver and gold layers.

Every job takes the Spark session and the folder holding the source tables
(``raw_orders.parquet`` and friends). Jobs that store layers write them as
catalog tables in a namespace of their own, each layer read back from the
stored previous layer. Storing a layer cuts the lineage, so a lost executor
late in the refresh recomputes from the last stored table rather than from
the raw feed.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.functions.money import rounded_total
from refinery.operators.checks import (
    Check,
    check_no_nulls,
    check_no_violations,
    check_not_empty,
    check_unique,
    quality_gate,
)
from refinery.plans.orders import (
    DEFAULT_AT,
    DEFAULT_RUN_ID,
    GOLD_COLUMNS,
    RAW_ORDER_SCHEMA,
    SILVER_COLUMNS,
    bronze_orders,
    daily_sales_from_raw,
    gold_daily_sales,
    silver_orders,
)
from refinery.functions.times import utc_date
from refinery.sources.tables import (
    audit_rows,
    audit_write,
    ensure_namespace,
    overwrite_table,
    read_table_file,
    scan_table,
)


def load_raw_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw order feed under its declared schema."""
    return read_table_file(spark, tables_dir, "raw_orders", RAW_ORDER_SCHEMA)


def gold_gate_checks() -> list[Check]:
    """Checks run on freshly stored gold: not empty, no revenue at or below zero."""
    return [check_not_empty(), check_no_violations("revenue <= 0", "no_bad_revenue")]


@dataclass
class RefreshResult:
    """What a refresh stored: the audit rows and the gate results."""

    audit: DataFrame
    gate: DataFrame
    namespace: str


def refresh_layers(
    raw: DataFrame,
    namespace: str,
    run_id: str = DEFAULT_RUN_ID,
    at: datetime | None = DEFAULT_AT,
    checks: list[Check] | None = None,
    retries: int = 1,
    source_name: str = "raw_orders",
) -> RefreshResult:
    """Rebuild and store bronze, silver and gold in order, then gate gold.

    Each layer replaces its table (staged, so a failed write keeps the old
    table) and is counted on the write. Gold is gated after it is stored: a
    failing gate raises once every check is reported, and gold stays
    readable. Rerunning with the same ``run_id`` and ``at`` gives identical
    tables.
    """
    spark = raw.sparkSession
    ensure_namespace(spark, namespace)
    bronze = overwrite_table(bronze_orders(raw, run_id, at), namespace, "bronze_orders", retries=retries)
    silver = overwrite_table(
        silver_orders(scan_table(spark, namespace, "bronze_orders")), namespace, "silver_orders", retries=retries
    )
    gold = overwrite_table(
        gold_daily_sales(scan_table(spark, namespace, "silver_orders"), at),
        namespace,
        "gold_daily_sales",
        retries=retries,
    )
    audit = audit_rows(
        spark,
        [
            (source_name, bronze.name, run_id, bronze.rows_written),
            (bronze.name, silver.name, run_id, silver.rows_written),
            (silver.name, gold.name, run_id, gold.rows_written),
        ],
    )
    gate = quality_gate(
        scan_table(spark, namespace, "gold_daily_sales"), checks if checks is not None else gold_gate_checks()
    )
    return RefreshResult(audit, gate, namespace)


def daily_sales_flagship(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw feed to daily sales per country as one plan; nothing is stored."""
    return daily_sales_from_raw(load_raw_orders(spark, tables_dir))


def bronze_orders_load(spark: SparkSession, tables_dir: str, namespace: str = "refinery_bronze") -> DataFrame:
    """Land every raw record unchanged, with lineage, as table ``bronze_orders``; read it back."""
    bronze = bronze_orders(load_raw_orders(spark, tables_dir))
    audit_write(bronze, "raw_orders", namespace, "bronze_orders", DEFAULT_RUN_ID, retries=1)
    return scan_table(spark, namespace, "bronze_orders")


def silver_orders_refine(spark: SparkSession, tables_dir: str, namespace: str = "refinery_silver") -> DataFrame:
    """Refine bronze into one valid row per order id, stored as ``silver_orders``; read it back."""
    silver = silver_orders(bronze_orders(load_raw_orders(spark, tables_dir)))
    audit_write(silver, "raw_orders", namespace, "silver_orders", DEFAULT_RUN_ID, retries=1)
    return scan_table(spark, namespace, "silver_orders")


def gold_daily_sales_build(spark: SparkSession, tables_dir: str, namespace: str = "refinery_gold") -> DataFrame:
    """Daily sales per country from valid deduplicated orders, stored as ``gold_daily_sales``."""
    gold = daily_sales_from_raw(load_raw_orders(spark, tables_dir))
    audit_write(gold, "raw_orders", namespace, "gold_daily_sales", DEFAULT_RUN_ID, retries=1)
    return scan_table(spark, namespace, "gold_daily_sales")


def medallion_refresh(spark: SparkSession, tables_dir: str, namespace: str = "refinery_medallion") -> DataFrame:
    """Rebuild and store all three layers, gate gold, and return gold as stored."""
    refresh_layers(load_raw_orders(spark, tables_dir), namespace)
    return scan_table(spark, namespace, "gold_daily_sales")


def write_audit_rows(spark: SparkSession, tables_dir: str, namespace: str = "refinery_audit") -> DataFrame:
    """One audit row per layer write: source, target, run id and rows written."""
    return refresh_layers(load_raw_orders(spark, tables_dir), namespace).audit


def refresh_rerun_stability(spark: SparkSession, tables_dir: str, namespace: str = "refinery_rerun") -> DataFrame:
    """Refresh twice with different run ids and count business rows that differ.

    The first run's silver and gold business columns are checkpointed before
    the second run replaces the tables; the comparison is a multiset
    difference in both directions, so repeats count.
    """
    raw = load_raw_orders(spark, tables_dir)
    business = {
        "silver": [c for c in SILVER_COLUMNS if c not in ("ingestion_run_id", "ingested_at")],
        "gold": [c for c in GOLD_COLUMNS if c != "calculated_at"],
    }
    tables = {"silver": "silver_orders", "gold": "gold_daily_sales"}
    refresh_layers(raw, namespace, "run-0001", DEFAULT_AT)
    first = {k: scan_table(spark, namespace, t).select(*business[k]).checkpoint() for k, t in tables.items()}
    refresh_layers(raw, namespace, "run-0002", DEFAULT_AT + timedelta(days=1))
    second = {k: scan_table(spark, namespace, t).select(*business[k]) for k, t in tables.items()}
    parts = []
    for layer in ("silver", "gold"):
        a, b = first[layer], second[layer]
        tagged = a.withColumn("_side", F.lit(1)).unionByName(b.withColumn("_side", F.lit(2)))
        # Per distinct business row: copies on each side. Rows whose copy
        # counts differ contribute the difference to ``differing``.
        per_row = tagged.groupBy(*business[layer]).agg(
            F.count_if(F.col("_side") == 1).alias("na"), F.count_if(F.col("_side") == 2).alias("nb")
        )
        parts.append(
            per_row.agg(
                F.lit(layer).alias("layer"),
                F.coalesce(F.sum("na"), F.lit(0)).cast("long").alias("rows_a"),
                F.coalesce(F.sum("nb"), F.lit(0)).cast("long").alias("rows_b"),
                F.coalesce(F.sum(F.abs(F.col("na") - F.col("nb"))), F.lit(0)).cast("long").alias("differing"),
            )
        )
    return parts[0].unionByName(parts[1])


def layer_reconciliation(spark: SparkSession, tables_dir: str, namespace: str = "refinery_reconcile") -> DataFrame:
    """Row counts, order counts and revenue across the stored layers, in one row.

    The layers are refreshed, then read back and tagged into one union so a
    single aggregate reconciles them without joins.
    """
    refresh_layers(load_raw_orders(spark, tables_dir), namespace)
    return reconcile_layers(
        scan_table(spark, namespace, "bronze_orders"),
        scan_table(spark, namespace, "silver_orders"),
        scan_table(spark, namespace, "gold_daily_sales"),
    )


def reconcile_layers(bronze: DataFrame, silver: DataFrame, gold: DataFrame) -> DataFrame:
    """One row: bronze, silver and gold row counts, order counts and revenue."""
    tagged = (
        bronze.select(F.lit("b").alias("_l"), F.lit(None).cast("string").alias("id"),
                      F.lit(None).cast("double").alias("v"), F.lit(None).cast("long").alias("n"))
        .unionByName(silver.select(F.lit("s").alias("_l"), F.col("order_id").alias("id"),
                                   F.col("amount").alias("v"), F.lit(None).cast("long").alias("n")))
        .unionByName(gold.select(F.lit("g").alias("_l"), F.lit(None).cast("string").alias("id"),
                                 F.col("revenue").alias("v"), F.col("order_count").alias("n")))
    )
    layer = F.col("_l")
    return tagged.agg(
        F.count_if(layer == "b").alias("bronze_rows"),
        F.count_if(layer == "s").alias("silver_rows"),
        F.count_if(layer == "g").alias("gold_rows"),
        F.count_distinct(F.when(layer == "s", F.col("id"))).alias("silver_orders"),
        F.coalesce(F.sum(F.when(layer == "g", F.col("n"))), F.lit(0)).cast("long").alias("gold_orders"),
        rounded_total(F.when(layer == "s", F.col("v"))).alias("silver_revenue"),
        rounded_total(F.when(layer == "g", F.col("v"))).alias("gold_revenue"),
    )


def silver_partitioned_store(spark: SparkSession, tables_dir: str, namespace: str = "refinery_partitioned") -> DataFrame:
    """Store silver partitioned by UTC order date, replacing it, and read it back.

    The write rebalances rows on the partition column, so each date lands
    in few files while adaptive execution splits an oversized date across
    tasks.
    """
    silver = silver_orders(bronze_orders(load_raw_orders(spark, tables_dir)))
    dated = silver.withColumn("order_date", utc_date("order_timestamp"))
    overwrite_table(dated, namespace, "silver_orders_by_date", partition_by=["order_date"], retries=1)
    return scan_table(spark, namespace, "silver_orders_by_date").select(*SILVER_COLUMNS, "order_date")


def silver_checks() -> list[Check]:
    """Checks on refined orders: not empty, set and unique ids, valid times and amounts."""
    return [
        check_not_empty(),
        check_no_nulls("order_id", "null_order_id"),
        check_unique("order_id", "duplicate_order_id"),
        check_no_nulls("order_timestamp", "null_time"),
        check_no_violations("amount <= 0", "non_positive_amount"),
    ]


def silver_quality_gate(spark: SparkSession, tables_dir: str, raise_on_failure: bool = False) -> DataFrame:
    """Check refined orders in one pass and report each check.

    With ``raise_on_failure`` the job raises one error naming every failed
    check after reporting them all.
    """
    silver = silver_orders(bronze_orders(load_raw_orders(spark, tables_dir)))
    return quality_gate(silver, silver_checks(), raise_on_failure=raise_on_failure)
