"""Jobs over a stored daily sales table: checks, metrics, ranking, report, table round trips.

The stored table may hold repeated rows, zero or negative revenues and
leading-tab country codes; every job counts repeats each time and compares
text by code point.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.functions.money import rounded_total
from refinery.operators.checks import (
    Check,
    check_control_total,
    check_no_violations,
    check_not_empty,
    evaluate_checks,
    quality_gate,
)
from refinery.operators.cleaning import stamp_calculation
from refinery.operators.measures import count_violations, count_where, row_count, table_metrics
from refinery.operators.ranking import top_n, with_position
from refinery.plans.layers import load_raw_orders
from refinery.plans.orders import DEFAULT_AT, GOLD_COLUMNS, daily_sales_from_raw, report_order, sales_report
from refinery.plans.web import load_web_orders
from refinery.sources.tables import overwrite_table, read_table_file, scan_table

DAILY_SALES_SCHEMA = (
    "order_date DATE, country STRING, order_count BIGINT, revenue DOUBLE, "
    "average_order_value DOUBLE, calculated_at TIMESTAMP"
)

# Control totals the gate expects of gold: three orders worth 175.0.
EXPECTED_ORDERS = 3
EXPECTED_REVENUE = 175.0


def load_daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored daily sales table; fails when it does not exist.

    One row per day and country, so it stays small and is read as stored.
    """
    return read_table_file(spark, tables_dir, "daily_sales", DAILY_SALES_SCHEMA)


def daily_sales_rules() -> dict[str, str]:
    """Bad conditions on stored daily sales, as SQL predicates."""
    return {
        "non_positive_revenue": "revenue <= 0",
        "zero_orders": "order_count = 0",
        "missing_country": "country IS NULL",
        "missing_revenue": "revenue IS NULL",
    }


def control_checks(orders: int = EXPECTED_ORDERS, revenue: float = EXPECTED_REVENUE) -> list[Check]:
    """Order and revenue totals compared exactly with expected control values."""
    return [
        check_control_total("order_count", orders, "order_total"),
        check_control_total("revenue", revenue, "revenue_total", scale=2),
    ]


def gold_checks(orders: int = EXPECTED_ORDERS, revenue: float = EXPECTED_REVENUE) -> list[Check]:
    """The full gold gate: not empty, no revenue at or below zero, control totals."""
    return [check_not_empty(), check_no_violations("revenue <= 0", "no_bad_revenue"), *control_checks(orders, revenue)]


def count_rule_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of stored daily sales matching each named bad condition."""
    return count_violations(load_daily_sales(spark, tables_dir), daily_sales_rules())


def check_table_not_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the stored daily sales table has any rows."""
    return evaluate_checks(load_daily_sales(spark, tables_dir), [check_not_empty()])


def check_no_bad_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether any stored daily sales row has revenue at or below zero."""
    return evaluate_checks(load_daily_sales(spark, tables_dir), [check_no_violations("revenue <= 0", "no_bad_revenue")])


def check_control_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored order and revenue totals against the expected control values."""
    return evaluate_checks(load_daily_sales(spark, tables_dir), control_checks())


def gold_quality_gate(spark: SparkSession, tables_dir: str, raise_on_failure: bool = False) -> DataFrame:
    """All four gold checks in one scan of the stored table, reported together.

    With ``raise_on_failure`` the gate raises one error naming every failed
    check once all are reported; the table is never touched.
    """
    return quality_gate(load_daily_sales(spark, tables_dir), gold_checks(), raise_on_failure=raise_on_failure)


def whole_table_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row of whole-table totals; an empty table gives zeros."""
    df = load_daily_sales(spark, tables_dir)
    return table_metrics(
        df,
        {
            "row_count": row_count(),
            "order_count": F.coalesce(F.sum("order_count"), F.lit(0)).cast("long"),
            "revenue": F.coalesce(rounded_total("revenue"), F.lit(0.0)),
            "invalid_revenue_rows": count_where("revenue <= 0"),
        },
    )


def sort_by_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored row in report order with its position 1..N."""
    return with_position(load_daily_sales(spark, tables_dir), report_order())


def busiest_order() -> list[Column]:
    """Busiest first: most orders, then revenue (NULL last), day, country (NULL first)."""
    return [
        F.col("order_count").desc(),
        F.col("revenue").desc_nulls_last(),
        F.col("order_date").asc(),
        F.col("country").asc_nulls_first(),
    ]


def top_n_by_revenue(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` stored rows with the most orders, with positions."""
    return top_n(load_daily_sales(spark, tables_dir), busiest_order(), n)


def gold_sales_report(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` stored rows with the highest revenue, all columns untruncated, with positions."""
    return sales_report(load_daily_sales(spark, tables_dir), n)


def stamp_calculation_time(spark: SparkSession, tables_dir: str, at: datetime = DEFAULT_AT) -> DataFrame:
    """Every stored row with a fixed ``calculated_at``."""
    return stamp_calculation(load_daily_sales(spark, tables_dir).drop("calculated_at"), at).select(*GOLD_COLUMNS)


def scan_named_table(spark: SparkSession, tables_dir: str, namespace: str = "refinery_scan") -> DataFrame:
    """Store daily sales as a table, then read it back by padded name parts."""
    overwrite_table(load_daily_sales(spark, tables_dir), namespace, "daily_sales")
    return scan_table(spark, f" {namespace} ", " daily_sales ")


def overwrite_named_table(spark: SparkSession, tables_dir: str, namespace: str = "refinery_ow") -> DataFrame:
    """Write daily sales, then web orders twice, to one table; read back what remains.

    Each write replaces rows and schema, so the table ends equal to web
    orders once, with no daily sales column left.
    """
    overwrite_table(load_daily_sales(spark, tables_dir), namespace, "target")
    web = load_web_orders(spark, tables_dir)
    overwrite_table(web, namespace, "target")
    overwrite_table(web, namespace, "target")
    return scan_table(spark, namespace, "target")


def gold_drift(stored: DataFrame, built: DataFrame) -> DataFrame:
    """Days and countries where stored daily sales differ from a fresh build.

    Equal stored copies of one day and country count once. Where stored rows
    contradict each other, ``drift`` says ``conflicting_rows`` and the
    smallest of them, measure by measure in order, stands for all. The two
    sides are joined on day and country (NULL country matches NULL); a row is
    reported when either side is missing or any measure differs, with
    ``drift`` naming what differs. Both sides hold one row per day and
    country, so the join never multiplies rows, and adaptive execution picks
    a broadcast only when a side proves small at run time.
    """
    measures = ["order_count", "revenue", "average_order_value"]
    versions = stored.select("order_date", "country", F.struct(*measures).alias("row")).groupBy("order_date", "country")
    versions = versions.agg(F.min("row").alias("row"), (F.min("row") != F.max("row")).alias("conflicting"))
    s = versions.select("order_date", "country", "row.*", "conflicting").alias("s")
    b = built.select("order_date", "country", *measures).alias("b")
    on = (F.col("s.order_date") == F.col("b.order_date")) & F.col("s.country").eqNullSafe(F.col("b.country"))
    joined = s.join(b, on, "full")
    in_stored = F.col("s.order_date").isNotNull()
    in_built = F.col("b.order_date").isNotNull()
    differs = [F.when(~F.col(f"s.{m}").eqNullSafe(F.col(f"b.{m}")), F.lit(m)) for m in measures]
    drift = (
        F.when(~in_built, F.array(F.lit("missing_in_build")))
        .when(~in_stored, F.array(F.lit("missing_in_stored")))
        .otherwise(F.array_compact(F.array(*differs)))
    )
    conflicting = F.when(F.col("s.conflicting"), F.array(F.lit("conflicting_rows"))).otherwise(F.array().cast("array<string>"))
    drift = F.concat(conflicting, drift)
    return joined.select(
        F.coalesce(F.col("s.order_date"), F.col("b.order_date")).alias("order_date"),
        F.coalesce(F.col("s.country"), F.col("b.country")).alias("country"),
        *(F.col(f"s.{m}").alias(f"stored_{m}") for m in measures),
        *(F.col(f"b.{m}").alias(f"built_{m}") for m in measures),
        drift.alias("drift"),
    ).filter(F.size("drift") > 0)


def stored_gold_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the stored daily sales disagree with daily sales rebuilt from the raw feed."""
    built = daily_sales_from_raw(load_raw_orders(spark, tables_dir))
    return gold_drift(load_daily_sales(spark, tables_dir), built)
