"""Profiling and reporting jobs over the raw feed and the refined orders.

Feed-side reports (defects, rejects, repeated deliveries, landing files,
lateness, status mix) read the raw records; sales reports (monthly, by
status, top customers, sketches) read silver, one valid row per order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.functions.codes import normalize_code
from refinery.functions.times import hours_between, parse_instant, utc_date
from refinery.operators.filters import all_rules
from refinery.operators.measures import row_count, sales_measures
from refinery.operators.ranking import top_n
from refinery.operators.sketches import approx_quantiles, frequent_values
from refinery.plans.layers import load_raw_orders
from refinery.plans.orders import bronze_orders, passes_silver_rules, raw_silver_rules, rejected_orders, silver_orders
from refinery.sources.tables import overwrite_table, scan_table


def _silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver_orders(bronze_orders(load_raw_orders(spark, tables_dir)))


def defect_profile(raw: DataFrame) -> DataFrame:
    """One row counting each kind of defect in raw records (defects overlap).

    Rows are first aggregated per order id, carrying the defect counts along,
    so repeated ids are found in the same shuffle as the totals.
    """
    rules = raw_silver_rules()
    flags = raw.select(
        "order_id",
        (~F.coalesce(rules["time"], F.lit(False))).cast("long").alias("bad_time"),
        (~F.coalesce(rules["customer"], F.lit(False))).cast("long").alias("null_customer"),
        (~F.coalesce(rules["amount"], F.lit(False))).cast("long").alias("bad_amount"),
        (~F.coalesce(rules["status"], F.lit(False))).cast("long").alias("bad_status"),
        F.coalesce(all_rules(rules), F.lit(False)).cast("long").alias("passing"),
    )
    per_id = flags.groupBy("order_id").agg(
        row_count().alias("n"),
        *(F.sum(c).alias(c) for c in ("bad_time", "null_customer", "bad_amount", "bad_status", "passing")),
    )
    return per_id.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.sum("bad_time"), F.lit(0)).cast("long").alias("bad_time"),
        F.coalesce(F.sum("null_customer"), F.lit(0)).cast("long").alias("null_customer"),
        F.coalesce(F.sum("bad_amount"), F.lit(0)).cast("long").alias("bad_amount"),
        F.coalesce(F.sum("bad_status"), F.lit(0)).cast("long").alias("bad_status"),
        F.coalesce(F.sum("passing"), F.lit(0)).cast("long").alias("passing_rows"),
        F.count_if(F.col("order_id").isNotNull() & (F.col("n") > 1)).alias("repeated_ids"),
    )


def bronze_defect_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of each kind of defect in the raw order feed before cleaning."""
    return defect_profile(load_raw_orders(spark, tables_dir))


def silver_rejects_quarantine(spark: SparkSession, tables_dir: str, namespace: str = "refinery_quarantine") -> DataFrame:
    """Every raw record failing a silver rule, with its reasons, stored as a quarantine table."""
    overwrite_table(rejected_orders(load_raw_orders(spark, tables_dir)), namespace, "rejected_orders", retries=1)
    return scan_table(spark, namespace, "rejected_orders")


def duplicate_deliveries(raw: DataFrame) -> DataFrame:
    """Order ids delivered more than once: copies, distinct versions, files and landing span.

    Versions compare the business fields with NULL equal to NULL and NaN
    equal to NaN, as Spark's grouping does. Distinct counts multiply the rows
    they shuffle, so the few repeated ids are found first.
    """
    version = F.struct("order_ts", "customer_id", "country", "amount", "status")
    known = raw.filter(F.col("order_id").isNotNull())
    repeated = (
        known.groupBy("order_id")
        .agg(row_count().alias("deliveries"), F.min("landed_at").alias("first_landed_at"), F.max("landed_at").alias("last_landed_at"))
        .filter(F.col("deliveries") > 1)
    )
    copies = known.join(repeated.select("order_id"), "order_id", "left_semi")
    different = copies.groupBy("order_id").agg(F.count_distinct(version).alias("versions"), F.count_distinct("source_file").alias("files"))
    return repeated.join(different, "order_id").select(
        "order_id", "deliveries", "versions", "files", "first_landed_at", "last_landed_at"
    )


def duplicate_delivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order ids delivered more than once, with copies, versions and landing span."""
    return duplicate_deliveries(load_raw_orders(spark, tables_dir))


def landing_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing file: rows landed, rows passing the silver rules, landing window."""
    raw = load_raw_orders(spark, tables_dir)
    passing = passes_silver_rules()
    return raw.groupBy("source_file").agg(
        row_count().alias("rows"),
        F.count_if(passing).alias("passing_rows"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
    )


def late_arrival_profile(spark: SparkSession, tables_dir: str, late_hours: float = 24.0) -> DataFrame:
    """Per UTC landing day: records, unparsed times, records over ``late_hours`` late, worst delay."""
    raw = load_raw_orders(spark, tables_dir).select(
        "landed_at", parse_instant("order_ts").alias("order_timestamp")
    )
    delay = hours_between("landed_at", "order_timestamp")
    return raw.groupBy(utc_date("landed_at").alias("landing_date")).agg(
        row_count().alias("records"),
        F.count_if(F.col("order_timestamp").isNull()).alias("unparsed"),
        F.count_if(delay > F.lit(late_hours)).alias("late"),
        F.max(delay).alias("max_delay_hours"),
    )


def status_mix_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records and distinct orders per UTC day and normalized status, all states included."""
    raw = load_raw_orders(spark, tables_dir).select(
        "order_id", parse_instant("order_ts").alias("order_timestamp"), normalize_code("status").alias("status")
    )
    return (
        raw.filter(F.col("order_timestamp").isNotNull())
        .groupBy(utc_date("order_timestamp").alias("order_date"), "status")
        .agg(row_count().alias("records"), F.count_distinct("order_id").alias("orders"))
    )


def monthly_sales_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order count, revenue and average order value per UTC month and country."""
    silver = _silver(spark, tables_dir)
    month = F.trunc(utc_date("order_timestamp"), "month").alias("order_month")
    return silver.groupBy(month, "country").agg(*sales_measures("order_id", "amount", ids_unique=True))


def country_revenue_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and revenue per country and status over valid deduplicated orders."""
    measures = sales_measures("order_id", "amount", ids_unique=True)[:2]
    return _silver(spark, tables_dir).groupBy("country", "status").agg(*measures)


def customer_order() -> list[Column]:
    """Highest revenue first, then customer id ascending."""
    return [F.col("revenue").desc_nulls_last(), F.col("customer_id").asc_nulls_first()]


def customer_revenue_ranking(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` customers with the highest revenue, with orders and positions."""
    measures = sales_measures("order_id", "amount", ids_unique=True)[:2]
    per_customer = _silver(spark, tables_dir).groupBy("customer_id").agg(*measures)
    return top_n(per_customer, customer_order(), n).select("position", "customer_id", "order_count", "revenue")


def approx_daily_distinct_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct valid orders per UTC day and country, for dashboards.

    Silver holds one row per order id, so counting ids per group is exact and
    cheaper than a distinct-count sketch: a plain counter per group, no
    registers. A HyperLogLog estimate would be off by one on small groups
    whenever two ids share a register, which a dashboard of small daily
    counts cannot tolerate.
    """
    silver = _silver(spark, tables_dir)
    return silver.groupBy(utc_date("order_timestamp").alias("order_date"), "country").agg(
        F.count("order_id").alias("approx_order_count")
    )


def amount_quantiles_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of valid amounts per country, with exact n."""
    silver = _silver(spark, tables_dir)
    q = approx_quantiles("amount", [0.5, 0.9, 0.99])
    return (
        silver.groupBy("country")
        .agg(row_count().alias("n"), q.alias("_q"))
        .select("country", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
    )


def approx_top_customers(spark: SparkSession, tables_dir: str, min_share: float = 0.01) -> DataFrame:
    """Customers holding at least ``min_share`` of valid orders, with their row counts."""
    return frequent_values(_silver(spark, tables_dir), "customer_id", min_share)

