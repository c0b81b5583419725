"""Jobs that apply one refinement step to the whole raw order feed.

Each job shows one operator at work on real data: typed ingestion, lineage,
parsing, normalizing, a single filter, named expectations, deduplication,
or one grouped measure. The layer flows in :mod:`refinery.plans.orders`
compose the same operators.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from refinery.functions.codes import normalize_code
from refinery.functions.money import is_valid_amount
from refinery.operators.cleaning import (
    derive_date,
    normalize_codes,
    parse_timestamp,
    project_columns,
    stamp_ingestion,
)
from refinery.operators.dedup import dedup_by_key, latest_first
from refinery.operators.filters import expect_or_drop, require_allowed, require_not_null, require_positive
from refinery.operators.measures import average, distinct_count, row_count, total
from refinery.plans.orders import (
    ALLOWED_STATUSES,
    DEFAULT_AT,
    DEFAULT_RUN_ID,
    RAW_COLUMNS,
    RAW_ORDER_SCHEMA,
    SILVER_COLUMNS,
)
from refinery.sources.tables import ingest_typed, read_table_file

# Expectations on raw orders with a parsed time; each rule is a SQL predicate.
RAW_EXPECTATIONS = {
    "positive_amount": "amount > 0 AND amount < CAST('Infinity' AS DOUBLE)",
    "known_customer": "customer_id IS NOT NULL",
    "parsed_time": "order_timestamp IS NOT NULL",
}

# Ties between rows with the same parsed time fall to every raw column, ascending.
DEDUP_TIE_BREAKERS = ["order_ts", "customer_id", "country", "amount", "status", "landed_at", "source_file"]


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table_file(spark, tables_dir, "raw_orders", RAW_ORDER_SCHEMA)


def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_timestamp(_raw(spark, tables_dir), "order_ts", "order_timestamp")


def ingest_typed_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw order files under the declared schema: every stored row, nothing cleaned."""
    return ingest_typed(spark, f"{tables_dir.rstrip('/')}/raw_orders.parquet", RAW_ORDER_SCHEMA)


def ingest_order_files(spark: SparkSession, source: str | list[str]) -> DataFrame:
    """Order files whose columns changed between deliveries, as one table.

    Beside the declared columns, files may have a text column ``channel``.
    Amounts that are no numbers are NULL, with their text in ``unread_amount``.
    """
    return ingest_typed(spark, source, f"{RAW_ORDER_SCHEMA}, channel STRING", keep_unread=["amount"])


def stamp_ingestion_lineage(
    spark: SparkSession, tables_dir: str, run_id: str = DEFAULT_RUN_ID, at: datetime = DEFAULT_AT
) -> DataFrame:
    """Every raw record with ``ingestion_run_id`` and ``ingested_at`` appended."""
    return stamp_ingestion(_raw(spark, tables_dir), run_id, at)


def parse_order_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order id, raw time text and the parsed instant for every record."""
    return _parsed(spark, tables_dir).select("order_id", "order_ts", "order_timestamp")


def normalize_code_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record with country and status trimmed of ASCII spaces and upper-cased."""
    return normalize_codes(_raw(spark, tables_dir), ["country", "status"])


def derive_order_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order id, parsed instant and its UTC calendar day for every record."""
    dated = derive_date(_parsed(spark, tables_dir), "order_timestamp", "order_date", zone="UTC")
    return dated.select("order_id", "order_timestamp", "order_date")


def project_silver_columns(
    spark: SparkSession, tables_dir: str, run_id: str = DEFAULT_RUN_ID, at: datetime = DEFAULT_AT
) -> DataFrame:
    """Every record, parsed, normalized and stamped, in exactly the silver columns."""
    prepared = normalize_codes(stamp_ingestion(_parsed(spark, tables_dir), run_id, at), ["country", "status"])
    return project_columns(prepared, SILVER_COLUMNS)


def require_not_null_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose parsed time and customer id are both set."""
    return require_not_null(_parsed(spark, tables_dir), ["order_timestamp", "customer_id"])


def require_positive_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose amount is above zero by the literal comparison (NaN, +Infinity pass)."""
    return require_positive(_raw(spark, tables_dir), "amount")


def require_allowed_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose normalized status is COMPLETED or PENDING, status shown normalized."""
    return require_allowed(_raw(spark, tables_dir), "status", ALLOWED_STATUSES, normalize=True)


def expect_or_drop_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records meeting every named expectation; a rule that is not TRUE drops the row."""
    return expect_or_drop(_parsed(spark, tables_dir), RAW_EXPECTATIONS)


def dedup_latest_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per order id: the latest parsed time, ties broken on every column."""
    parsed = _parsed(spark, tables_dir)
    return dedup_by_key(parsed, ["order_id"], latest_first("order_timestamp", DEDUP_TIE_BREAKERS)).select(
        *RAW_COLUMNS, "order_timestamp"
    )


def _normalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalize_codes(_raw(spark, tables_dir), ["country", "status"])


def distinct_orders_per_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct order ids per normalized country and status."""
    return _normalized(spark, tables_dir).groupBy("country", "status").agg(distinct_count("order_id").alias("order_count"))


def revenue_total_per_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact revenue of valid amounts per normalized country, rounded after summing."""
    valid = _normalized(spark, tables_dir).filter(is_valid_amount("amount"))
    return valid.groupBy("country").agg(total("amount").alias("revenue"), row_count().alias("rows"))


def average_order_value_per_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact mean of valid amounts per normalized country, rounded half-up to cents."""
    valid = _normalized(spark, tables_dir).filter(is_valid_amount("amount"))
    return valid.groupBy("country").agg(average("amount").alias("average_order_value"))


def country_code_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw country text, its normalized code and its row count."""
    raw = _raw(spark, tables_dir)
    return raw.groupBy("country").agg(row_count().alias("rows")).select(
        "country", normalize_code("country").alias("normalized"), "rows"
    )
