"""Orders over time: their states, what was known at a month's close, and what each refresh changed.

Records have two times: the order time that the sender gave, and the time at
which they landed. Each job first keeps the one record that can matter per
order and step of time, which Spark starts before the shuffle, so the many
records of one order (or of all without an id) reach a task as few rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refinery.functions.money import rounded_total
from refinery.functions.times import utc_date
from refinery.operators.dedup import dedup_by_key, latest_first
from refinery.plans.layers import load_raw_orders
from refinery.plans.orders import SILVER_TIE_BREAKERS, parsed_orders, valid_orders

STATE_COLUMNS = ["customer_id", "country", "amount", "status"]


def order_states(raw: DataFrame) -> DataFrame:
    """Every state each order went through, with the time span in which it held.

    Cancelled and invalid records count too, those without order id or time
    don't. Of several records for one order and time the latest landed counts.
    A record that changes no value continues the state before it; NULL equals
    NULL and NaN equals NaN.
    """
    timed = parsed_orders(raw).where("order_id IS NOT NULL AND order_timestamp IS NOT NULL")
    records = dedup_by_key(timed, ["order_id", "order_timestamp"], latest_first("landed_at", STATE_COLUMNS))
    in_time = Window.partitionBy("order_id").orderBy("order_timestamp")
    same = F.lit(True)
    for column in STATE_COLUMNS:
        same &= F.col(column).eqNullSafe(F.lag(column).over(in_time))
    first = F.row_number().over(in_time) == 1
    states = records.withColumn("begins", first | ~same).where("begins")
    return states.select(
        "order_id",
        F.row_number().over(in_time).cast("bigint").alias("version"),
        *STATE_COLUMNS,
        F.col("order_timestamp").alias("valid_from"),
        F.lead("order_timestamp").over(in_time).alias("valid_to"),
    )


def _best_landed(raw: DataFrame, step: Column) -> DataFrame:
    """The valid record per order id and step of landing time (``landed``) that silver would keep."""
    valid = valid_orders(raw).withColumn("landed", step)
    return dedup_by_key(valid, ["order_id", "landed"], _silver_order())


def _silver_order() -> list[Column]:
    return latest_first("order_timestamp", SILVER_TIE_BREAKERS)


def restated_months(raw: DataFrame) -> DataFrame:
    """Orders and revenue per UTC month and country: as known when the month ended, and as known now.

    A record counted at its month's close if it had landed by then and no
    record that silver prefers had. So each order is looked at once, not once
    for every month. Months that end after the latest landing are left out.
    """
    best = _best_landed(raw, F.trunc(utc_date("landed_at"), "month"))
    preferred = Window.partitionBy("order_id").orderBy(*_silver_order(), "landed")
    best = best.select(
        "order_id",
        "country",
        "amount",
        "landed",
        F.trunc(utc_date("order_timestamp"), "month").alias("order_month"),
        F.min("landed").over(preferred.rowsBetween(Window.unboundedPreceding, -1)).alias("better_landed"),
    )
    now = F.col("better_landed").isNull()
    at_close = (F.col("landed") <= F.col("order_month")) & (now | (F.col("better_landed") > F.col("order_month")))
    # One row.
    latest = raw.agg(F.trunc(utc_date(F.max("landed_at")), "month").alias("open_month"))
    closed = best.where(now | at_close).join(F.broadcast(latest), F.col("order_month") < F.col("open_month"))
    return closed.groupBy("order_month", "country").agg(
        F.count(F.when(at_close, F.col("order_id"))).alias("orders_at_close"),
        F.count(F.when(now, F.col("order_id"))).alias("orders_now"),
        F.coalesce(rounded_total(F.when(at_close, F.col("amount"))), F.lit(0.0)).alias("revenue_at_close"),
        F.coalesce(rounded_total(F.when(now, F.col("amount"))), F.lit(0.0)).alias("revenue_now"),
    )


def silver_changes(raw: DataFrame) -> DataFrame:
    """What a refresh at the end of each UTC landing day inserts into silver or updates there.

    Applied in order of ``refresh_date``, the changes build silver from
    nothing. A redelivery that changes no value gives no row.
    """
    best = _best_landed(raw, utc_date("landed_at"))
    by_order = Window.partitionBy("order_id")
    # Equal records rank equally, so only one that is better than all before it changes silver.
    ranked = best.withColumn("rank", F.dense_rank().over(by_order.orderBy(*_silver_order())))
    before = F.min("rank").over(by_order.orderBy("landed").rowsBetween(Window.unboundedPreceding, -1))
    changed = ranked.withColumn("before", before).where("before IS NULL OR rank < before")
    return changed.select(
        F.col("landed").alias("refresh_date"),
        "order_id",
        F.when(F.col("before").isNull(), "insert").otherwise("update").alias("change"),
        "order_timestamp",
        *STATE_COLUMNS,
    )


def order_state_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The states of every order in the raw feed, each with its time span."""
    return order_states(load_raw_orders(spark, tables_dir))


def month_close_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late and revised records changed the revenue of closed months."""
    return restated_months(load_raw_orders(spark, tables_dir))


def silver_change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every change of silver, day by day, for systems that apply only changes."""
    return silver_changes(load_raw_orders(spark, tables_dir))
