"""Incremental bronze ingestion from a landing zone.

Each run takes every landed file not yet processed, stamps its records with
the run's lineage and appends them to bronze, then stops
(``trigger(availableNow=True)``). Progress lives in the query's checkpoint
and bronze is written by the exactly-once file sink, so a run stopped at any
point and restarted neither loses nor doubles a record, and a run with no
new files adds nothing.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from refinery.operators.cleaning import stamp_ingestion
from refinery.plans.orders import RAW_COLUMNS, RAW_ORDER_SCHEMA
from refinery.streaming.landing import landing_stream


def start_bronze_ingest(
    spark: SparkSession,
    landing_dir: str,
    bronze_dir: str,
    checkpoint_dir: str,
    run_id: str,
    at: datetime | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start one ingestion run over the files not yet processed; returns the running query."""
    stamped_at = at or datetime.now(timezone.utc)
    records = landing_stream(spark, landing_dir, RAW_ORDER_SCHEMA, max_files_per_trigger=max_files_per_trigger)
    return (
        stamp_ingestion(records.select(*RAW_COLUMNS), run_id, stamped_at)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start(bronze_dir)
    )


def ingest_new_files(
    spark: SparkSession,
    landing_dir: str,
    bronze_dir: str,
    checkpoint_dir: str,
    run_id: str,
    at: datetime | None = None,
) -> StreamingQuery:
    """Run one ingestion to completion and return the finished query."""
    query = start_bronze_ingest(spark, landing_dir, bronze_dir, checkpoint_dir, run_id, at)
    query.awaitTermination()
    return query


def read_bronze(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Bronze as committed by the ingestion runs (the sink's log hides partial files)."""
    return spark.read.parquet(bronze_dir)
