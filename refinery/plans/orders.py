"""The order domain: raw feed -> bronze -> silver -> gold, and the sales report.

Each layer is a lazy function of the one before, so a caller can run the
whole refinement as one plan without writes or store each layer in turn.

* bronze: every delivered record, unchanged, plus run lineage.
* silver: parsed, normalized, filtered, then one row per order id.
* gold: order count, revenue and average order value per UTC day and country.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refinery.functions.codes import normalize_code
from refinery.functions.money import is_valid_amount
from refinery.functions.times import parse_instant, utc_date
from refinery.operators.cleaning import stamp_calculation, stamp_ingestion
from refinery.operators.dedup import dedup_by_key, latest_first
from refinery.operators.filters import all_rules, failed_rules
from refinery.operators.measures import sales_measures
from refinery.operators.ranking import top_n

# Declared schema of a delivered order record, fixed rather than inferred.
RAW_ORDER_SCHEMA = (
    "order_id STRING, order_ts STRING, customer_id STRING, country STRING, "
    "amount DOUBLE, status STRING, landed_at TIMESTAMP, source_file STRING"
)
RAW_COLUMNS = ["order_id", "order_ts", "customer_id", "country", "amount", "status", "landed_at", "source_file"]

# Silver output columns, in order.
SILVER_COLUMNS = [
    "order_id",
    "order_timestamp",
    "customer_id",
    "country",
    "amount",
    "status",
    "ingestion_run_id",
    "ingested_at",
]

GOLD_COLUMNS = ["order_date", "country", "order_count", "revenue", "average_order_value", "calculated_at"]

# Order states that count as sales; pending orders count as revenue too.
ALLOWED_STATUSES = ("COMPLETED", "PENDING")

# Silver keeps the latest order time per id; equal times fall to these columns ascending.
SILVER_TIE_BREAKERS = ["customer_id", "country", "amount", "status"]

# Lineage pinned for reproducible refreshes.
DEFAULT_RUN_ID = "run-0001"
DEFAULT_AT = datetime(2025, 7, 1, 6, 0, 0, tzinfo=timezone.utc)


def silver_rules() -> dict[str, Column]:
    """The four silver rules, named, over parsed and normalized columns."""
    return {
        "time": F.col("order_timestamp").isNotNull(),
        "customer": F.col("customer_id").isNotNull(),
        "amount": is_valid_amount("amount"),
        "status": F.col("status").isin(*ALLOWED_STATUSES),
    }


def raw_silver_rules() -> dict[str, Column]:
    """The silver rules evaluated on raw columns, leaving the raw values unchanged."""
    return {
        "time": parse_instant("order_ts").isNotNull(),
        "customer": F.col("customer_id").isNotNull(),
        "amount": is_valid_amount("amount"),
        "status": normalize_code("status").isin(*ALLOWED_STATUSES),
    }


def passes_silver_rules() -> Column:
    """TRUE when a raw record passes all four silver rules (never NULL).

    The cheap rules are tested first, so the time text is parsed only for
    records that pass them.
    """
    rules = raw_silver_rules()
    return F.coalesce(all_rules({name: rules[name] for name in ("customer", "amount", "status", "time")}), F.lit(False))


def bronze_orders(raw: DataFrame, run_id: str = DEFAULT_RUN_ID, at: datetime | None = DEFAULT_AT) -> DataFrame:
    """Every raw record unchanged, plus ``ingestion_run_id`` and ``ingested_at``."""
    return stamp_ingestion(raw.select(*RAW_COLUMNS), run_id, at)


def parsed_orders(df: DataFrame) -> DataFrame:
    """Add ``order_timestamp`` and normalize ``country`` and ``status`` in place."""
    return df.withColumns(
        {
            "order_timestamp": parse_instant("order_ts"),
            "country": normalize_code("country"),
            "status": normalize_code("status"),
        }
    )


def valid_orders(bronze: DataFrame) -> DataFrame:
    """Parsed and normalized rows that pass all four silver rules, before deduplication.

    The time rule is tested last, so rows failing a cheap rule skip the parse.
    """
    rules = silver_rules()
    return parsed_orders(bronze).filter(all_rules({n: rules[n] for n in ("customer", "amount", "status", "time")}))


def silver_orders(bronze: DataFrame) -> DataFrame:
    """One valid row per order id, in silver columns.

    Filters take effect before deduplication, so an invalid or cancelled copy
    never displaces a valid one. The surviving row has the latest order
    time, ties going to the smallest customer, country, amount and status
    (NULLs last). Ids are compared as sent: ``'O-1 '`` and ``'O-1'`` are
    different orders, and all NULL ids form one group.

    The time rule is applied just after ranking rather than before: rows
    with no time rank last within their id, so the survivor is the same,
    and the parsed time is computed once per row instead of once in the
    filter and again in the projection.
    """
    rules = silver_rules()
    time_rule = rules.pop("time")
    candidates = parsed_orders(bronze).filter(all_rules(rules))
    kept = dedup_by_key(candidates, ["order_id"], latest_first("order_timestamp", SILVER_TIE_BREAKERS))
    return kept.filter(time_rule).select(*SILVER_COLUMNS)


def gold_daily_sales(silver: DataFrame, at: datetime | None = DEFAULT_AT) -> DataFrame:
    """Order count, revenue and average order value per UTC day and country.

    ``silver`` holds at most one row per order id, so counting ids counts
    distinct orders. NULL country is its own group.
    """
    daily = silver.groupBy(utc_date("order_timestamp").alias("order_date"), F.col("country")).agg(
        *sales_measures("order_id", "amount", ids_unique=True)
    )
    return stamp_calculation(daily, at).select(*GOLD_COLUMNS)


def daily_sales_from_raw(raw: DataFrame, run_id: str = DEFAULT_RUN_ID, at: datetime | None = DEFAULT_AT) -> DataFrame:
    """Raw feed to gold as one lazy plan, nothing stored."""
    return gold_daily_sales(silver_orders(bronze_orders(raw, run_id, at)), at)


def report_order() -> list[Column]:
    """Report order: revenue high to low (NULL last), then country (NULL first), then day."""
    return [F.col("revenue").desc_nulls_last(), F.col("country").asc_nulls_first(), F.col("order_date").asc()]


def sales_report(gold: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` gold rows with the highest revenue, all columns, with ``position``."""
    return top_n(gold, report_order(), n)


def rejected_orders(raw: DataFrame) -> DataFrame:
    """Raw records that fail at least one silver rule, with ``reasons``.

    Raw columns are unchanged; ``reasons`` names the failed rules in the
    order time, customer, amount, status. Rows that only lose to
    deduplication are not rejects.
    """
    # Reasons are built only for the rows the (cheap-first) rule test rejects.
    return raw.select(*RAW_COLUMNS).filter(~passes_silver_rules()).withColumn("reasons", failed_rules(raw_silver_rules()))
