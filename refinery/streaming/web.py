"""The web country summary kept current as web orders land.

Clean web orders are appended as they arrive, each once. The summary is
computed from them when it is read, so a micro-batch writes only its own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from refinery.plans.web import WEB_ORDER_SCHEMA, clean_web_orders, country_summary
from refinery.streaming.landing import append_stream, landing_stream


def start_web_orders_stream(
    spark: SparkSession,
    landing_dir: str,
    clean_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    wait: bool = True,
) -> StreamingQuery:
    """Append the clean rows of newly landed web order files to ``clean_dir``."""
    records = landing_stream(spark, landing_dir, WEB_ORDER_SCHEMA, max_files_per_trigger=max_files_per_trigger)
    return append_stream(clean_web_orders(records), clean_dir, checkpoint_dir, wait)


def current_country_summary(spark: SparkSession, clean_dir: str) -> DataFrame:
    """Distinct orders and revenue per country over everything appended so far."""
    return country_summary(spark.read.parquet(clean_dir))
