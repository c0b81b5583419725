"""Releasing tables to production: only after they passed their checks, and with a way back.

Where silver and gold are released together, each release is one partition of
both tables. Consumers read views that show the release which ``current_release``
names, so changing that one view switches both layers at once.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from refinery.functions.money import rounded_total
from refinery.plans.layers import load_raw_orders
from refinery.plans.orders import bronze_orders, daily_sales_from_raw, gold_daily_sales, silver_orders
from refinery.plans.stored_sales import load_daily_sales
from refinery.sources.names import quote_name
from refinery.sources.tables import Namespace, is_stored, overwrite_partitions, overwrite_table, run_statement, scan_table, table_exists

RELEASE_SCHEMA = (
    "release BIGINT, candidate_rows BIGINT, bad_revenue_rows BIGINT, published BOOLEAN, production_rows BIGINT, production_revenue DOUBLE"
)


def publish_daily_sales(candidate: DataFrame, staging: Namespace, production: Namespace, name: str = "daily_sales") -> Row:
    """Store daily sales in the schema ``staging``, check them there, and replace the production table if they pass.

    A release passes if it has rows and none with revenue at or below zero. Any
    other leaves production alone. What is published is what was checked: the
    stored staging table, not the plan behind it. Schemas may name a catalog
    too: ``("catalog", "schema")``.
    """
    spark = candidate.sparkSession
    overwrite_table(candidate, staging, name, retries=1)
    staged = scan_table(spark, staging, name)
    found = staged.agg(F.count(F.lit(1)).alias("candidate_rows"), F.count_if(F.col("revenue") <= 0).alias("bad_revenue_rows")).first()
    published = found.candidate_rows > 0 and found.bad_revenue_rows == 0
    if published:
        overwrite_table(staged, production, name, retries=1)
    return Row(**found.asDict(), published=published)


def _production_totals(spark: SparkSession, production: Namespace, name: str) -> tuple[int, float]:
    if not is_stored(spark, production, name):
        return 0, 0.0
    found = scan_table(spark, production, name).agg(F.count(F.lit(1)), rounded_total("revenue")).first()
    return found[0], found[1] or 0.0


def staged_release_publish(
    spark: SparkSession,
    tables_dir: str,
    staging: Namespace = ("spark_catalog", "refinery_staging"),
    production: Namespace | None = None,
) -> DataFrame:
    """Release gold built from the raw feed, then the stored daily sales; one row with the outcome of each.

    Without ``production`` the releases go to a new schema, which starts empty.
    """
    production = production or ("spark_catalog", f"refinery_production_{uuid.uuid4().hex[:12]}")
    releases = [daily_sales_from_raw(load_raw_orders(spark, tables_dir)), load_daily_sales(spark, tables_dir)]
    rows = []
    for number, candidate in enumerate(releases, 1):
        outcome = publish_daily_sales(candidate, staging, production)
        totals = _production_totals(spark, production, "daily_sales")
        rows.append((number, outcome.candidate_rows, outcome.bad_revenue_rows, outcome.published, *totals))
    return spark.createDataFrame(rows, RELEASE_SCHEMA)


LAYERS = ("silver_orders", "gold_daily_sales")


def _store_release(df: DataFrame, release: int, namespace: Namespace, layer: str) -> DataFrame:
    """Store a layer as one release of its table, replacing an unfinished one of that number; read it back."""
    spark, table = df.sparkSession, f"{layer}_releases"
    numbered = df.withColumn("release", F.lit(release))
    if table_exists(spark, namespace, table):
        overwrite_partitions(numbered, namespace, table)
    else:
        overwrite_table(numbered, namespace, table, partition_by=["release"])
    # A release without rows is one too.
    run_statement(spark, f"ALTER TABLE {quote_name(namespace, table)} ADD IF NOT EXISTS PARTITION (release = {release})")
    return scan_table(spark, namespace, table).where(F.col("release") == release).drop("release")


def release_layers(raw: DataFrame, release: int, at: datetime, namespace: Namespace) -> None:
    """Build silver and gold from raw orders and make them the current release."""
    spark = raw.sparkSession
    silver = _store_release(silver_orders(bronze_orders(raw, at=at)), release, namespace, LAYERS[0])
    gold = _store_release(gold_daily_sales(silver, at), release, namespace, LAYERS[1])
    restore_release(spark, release, namespace)
    for layer, df in zip(LAYERS, (silver, gold)):
        current = f"(SELECT release FROM {quote_name(namespace, 'current_release')})"
        columns = ", ".join(map(quote_name, df.columns))
        stored = quote_name(namespace, f"{layer}_releases")
        run_statement(spark, f"CREATE VIEW IF NOT EXISTS {quote_name(namespace, layer)} AS SELECT {columns} FROM {stored} WHERE release = {current}")


def restore_release(spark: SparkSession, release: int, namespace: Namespace) -> None:
    """Make a stored release of silver and gold the current one, as it was stored; others stay.

    A release that is not stored in full is an error, and changes nothing.
    """
    for layer in LAYERS:
        table = f"{layer}_releases"
        stored = spark.sql(f"SHOW PARTITIONS {quote_name(namespace, table)}").collect() if table_exists(spark, namespace, table) else []
        if f"release={release}" not in {r.partition for r in stored}:
            raise ValueError(f"release {release} of {layer} is not stored")
    run_statement(spark, f"CREATE OR REPLACE VIEW {quote_name(namespace, 'current_release')} AS SELECT {int(release)} AS release")


#: When each release was computed, and the end of the landing time that it covers.
YEARLY_RELEASES = {
    1: ("2023-01-01T06:00:00+00:00", "2023-01-01T00:00:00+00:00"),
    2: ("2024-01-01T06:00:00+00:00", "2024-01-01T00:00:00+00:00"),
    3: ("2025-07-01T06:00:00+00:00", None),
}


def restore_earlier_release(spark: SparkSession, tables_dir: str, namespace: Namespace | None = None, release: int = 2) -> DataFrame:
    """Release the raw feed as of three dates in turn, return to an earlier release, and read its gold.

    Without ``namespace`` the releases go to a new schema.
    """
    namespace = namespace or f"refinery_releases_{uuid.uuid4().hex[:12]}"
    raw = load_raw_orders(spark, tables_dir)
    for number, (at, until) in YEARLY_RELEASES.items():
        landed = raw if until is None else raw.where(F.col("landed_at") < F.lit(datetime.fromisoformat(until)))
        release_layers(landed, number, datetime.fromisoformat(at), namespace)
    restore_release(spark, release, namespace)
    return scan_table(spark, namespace, "gold_daily_sales")
