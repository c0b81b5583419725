"""Customers over time: retention by first month, and how many were active lately."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refinery.functions.times import utc_date
from refinery.plans.layers import load_raw_orders
from refinery.plans.orders import bronze_orders, silver_orders

ACTIVE_DAYS = 28


def retention_cohorts(silver: DataFrame) -> DataFrame:
    """Per month of first order and months since then: customers of that cohort, and those who ordered again.

    A customer's months are collected before the shuffle, so one with very many
    orders arrives as one short list per task.
    """
    month = F.trunc(utc_date("order_timestamp"), "month")
    months = silver.groupBy("customer_id").agg(F.collect_set(month).alias("months"))
    active = months.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    offset = F.months_between("month", "cohort_month").cast("bigint")
    counted = active.groupBy("cohort_month", offset.alias("month_offset")).agg(F.count(F.lit(1)).alias("active_customers"))
    # All customers of a cohort ordered in its first month.
    size = F.first("active_customers").over(Window.partitionBy("cohort_month").orderBy("month_offset"))
    return counted.select("cohort_month", "month_offset", size.alias("cohort_size"), "active_customers")


def active_customers(silver: DataFrame, days: int = ACTIVE_DAYS) -> DataFrame:
    """Distinct customers per country with an order in the ``days`` days up to each day.

    An order makes its customer active from that day until ``days`` later or the
    customer's next order. These spans don't overlap, so counting where they
    begin and end, and adding up day by day, counts each customer once.
    """
    visits = silver.select("country", "customer_id", utc_date("order_timestamp").alias("day")).distinct()
    following = F.lead("day").over(Window.partitionBy("country", "customer_id").orderBy("day"))
    ends = F.least(F.date_add("day", days), following)
    edges = visits.select("country", "day", ends.alias("end")).select(
        "country",
        F.explode(F.array(F.struct(F.col("day"), F.lit(1).alias("n")), F.struct(F.col("end").alias("day"), F.lit(-1).alias("n")))).alias("edge"),
    )
    # From here on one row per country and day at most.
    changes = edges.groupBy("country", F.col("edge.day").alias("day")).agg(
        F.sum("edge.n").alias("change"), F.count_if(F.col("edge.n") > 0).alias("visits")
    )
    latest = changes.where("visits > 0").agg(F.max("day").alias("latest"))
    in_country = Window.partitionBy("country").orderBy("day")
    counted = changes.select(
        "country", "day", F.sum("change").over(in_country).alias("active_customers"), F.lead("day").over(in_country).alias("next")
    ).where("active_customers > 0")
    counted = counted.join(F.broadcast(latest), F.col("day") <= F.col("latest"))
    until = F.least(F.date_sub("next", 1), F.col("latest"))
    return counted.select(F.explode(F.sequence("day", until)).alias("day"), "country", "active_customers")


def customer_retention_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many customers of each first-order month order again in the months after."""
    return retention_cohorts(silver_orders(bronze_orders(load_raw_orders(spark, tables_dir))))


def active_customers_28_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers active in the 28 days up to each day, per country, each counted once."""
    return active_customers(silver_orders(bronze_orders(load_raw_orders(spark, tables_dir))))
