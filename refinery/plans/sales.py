"""Daily sales beyond one feed's totals: all channels together, later cancellations, unusual days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refinery.functions.codes import normalize_code
from refinery.functions.money import rounded_total
from refinery.functions.times import utc_date
from refinery.operators.dedup import dedup_by_key, latest_first
from refinery.plans.layers import load_raw_orders
from refinery.plans.orders import bronze_orders, parsed_orders, silver_orders
from refinery.plans.stored_sales import load_daily_sales
from refinery.plans.web import clean_web_orders, load_web_orders

#: Earlier days of the same weekday that a day is compared with, and how many it takes to judge at all.
HISTORY_DAYS = 12
LEAST_HISTORY = 6

#: Distance from the usual level at which a day is unusual, in robust standard deviations.
UNUSUAL = 5.0

#: Smallest standard deviation assumed, as a share of the level.
LEAST_SPREAD = 0.1


def _part(counts: Column, column: str) -> Column:
    return F.when(counts, F.col(column))


def channel_sales(silver: DataFrame, web_orders: DataFrame) -> DataFrame:
    """Orders and revenue per UTC day and country over both feeds, and the web feed's part.

    ``web_orders`` are clean web orders; the latest record of each id counts, as
    in silver. Equal ids in both feeds are two orders.
    """
    web = dedup_by_key(web_orders.withColumn("country", normalize_code("country")), ["order_id"], latest_first("order_timestamp", ["country", "amount"]))
    columns = ["order_id", "order_timestamp", "country", "amount"]
    both = silver.select(*columns, F.lit(False).alias("web")).unionByName(web.select(*columns, F.lit(True).alias("web")))
    from_web = F.col("web")
    return both.groupBy(utc_date("order_timestamp").alias("order_date"), "country").agg(
        F.count("order_id").alias("order_count"),
        rounded_total("amount").alias("revenue"),
        F.count(_part(from_web, "order_id")).alias("web_order_count"),
        F.coalesce(rounded_total(_part(from_web, "amount")), F.lit(0.0)).alias("web_revenue"),
    )


def cancelled_sales(raw: DataFrame) -> DataFrame:
    """Orders and revenue per UTC day and country, and how much of them was cancelled at that time or later.

    Cancellations are reduced to the latest per order before the join, which
    finds silver already grouped by order id.
    """
    cancelled = parsed_orders(raw).where("status = 'CANCELLED' AND order_id IS NOT NULL AND order_timestamp IS NOT NULL")
    cancelled = cancelled.groupBy(F.col("order_id").alias("cancelled_id")).agg(F.max("order_timestamp").alias("cancelled_at"))
    silver = silver_orders(bronze_orders(raw))
    gone = F.coalesce(F.col("cancelled_at") >= F.col("order_timestamp"), F.lit(False))
    marked = silver.join(cancelled, F.col("order_id") == F.col("cancelled_id"), "left").withColumn("gone", gone)
    return marked.groupBy(utc_date("order_timestamp").alias("order_date"), "country").agg(
        F.count("order_id").alias("order_count"),
        rounded_total("amount").alias("revenue"),
        F.count(_part(F.col("gone"), "order_id")).alias("cancelled_orders"),
        F.coalesce(rounded_total(_part(F.col("gone"), "amount")), F.lit(0.0)).alias("cancelled_revenue"),
    )


def _median(values: Column) -> Column:
    ordered = F.array_sort(values)
    size = F.size(values)
    return (F.get(ordered, F.floor((size - 1) / 2).cast("int")) + F.get(ordered, F.floor(size / 2).cast("int"))) / 2


def unusual_days(daily_sales: DataFrame) -> DataFrame:
    """Days whose revenue is far from what the country had on the same weekday before.

    The usual level is the median of up to ``HISTORY_DAYS`` earlier days, and the
    spread their median distance from it, so single outliers shift neither. Both
    are taken of logarithms: sales vary by factors. Revenue at or below zero is
    always unusual. Rows stored twice count once; days without revenue are
    neither judged nor remembered.
    """
    days = daily_sales.where("revenue IS NOT NULL").select("order_date", "country", "order_count", "revenue").distinct()
    before = Window.partitionBy("country", F.dayofweek("order_date")).orderBy("order_date", "revenue", "order_count")
    level = F.when(F.col("revenue") > 0, F.ln("revenue"))
    days = days.withColumn("history", F.collect_list(level).over(before.rowsBetween(-HISTORY_DAYS, -1)))
    days = days.withColumn("usual", F.when(F.size("history") >= LEAST_HISTORY, _median(F.col("history"))))
    distances = F.transform("history", lambda v: F.abs(v - F.col("usual")))
    # 1.4826 median distances are one standard deviation of normally distributed values.
    days = days.withColumn("spread", F.greatest(1.4826 * _median(distances), F.lit(LEAST_SPREAD)))
    days = days.withColumn("deviation", (level - F.col("usual")) / F.col("spread"))
    return days.where((F.abs("deviation") > UNUSUAL) | (F.col("revenue") <= 0)).select(
        "order_date",
        "country",
        "order_count",
        "revenue",
        F.round(F.exp("usual"), 2).alias("usual_revenue"),
        F.round("deviation", 2).alias("deviation"),
        F.when(F.col("revenue") <= 0, "not positive").when(F.col("deviation") > 0, "high").otherwise("low").alias("kind"),
    )


def all_channel_daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily sales per country over both order feeds, with the web feed's part."""
    silver = silver_orders(bronze_orders(load_raw_orders(spark, tables_dir)))
    return channel_sales(silver, clean_web_orders(load_web_orders(spark, tables_dir)))


def later_cancelled_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each day's reported sales was cancelled later."""
    return cancelled_sales(load_raw_orders(spark, tables_dir))


def unusual_sales_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored days whose sales are out of line with their country's own history."""
    return unusual_days(load_daily_sales(spark, tables_dir))
