"""The web order pipeline: raw -> clean (named expectations) -> summary per country.

Three declared datasets, each stored as a described table for the next step.
The pipeline neither normalizes nor deduplicates: a country is grouped as
sent, and a repeated order counts once in ``order_count`` and each time in
``revenue``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.functions.money import rounded_total
from refinery.operators.cleaning import parse_timestamp
from refinery.operators.filters import expect_or_drop, rule_failure_counts
from refinery.operators.measures import distinct_count
from refinery.sources.tables import (
    ensure_namespace,
    materialize_dataset,
    publish_described,
    read_table_file,
    scan_table,
    table_description,
)

WEB_ORDER_SCHEMA = "order_id STRING, order_ts STRING, country STRING, amount DOUBLE"
WEB_COLUMNS = ["order_id", "order_ts", "country", "amount"]

# Named expectations on the clean dataset; a row stays only when all are TRUE.
WEB_EXPECTATIONS = {
    "valid_amount": "amount > 0 AND amount < CAST('Infinity' AS DOUBLE)",
    "valid_timestamp": "order_timestamp IS NOT NULL",
}

DATASET_DESCRIPTIONS = {
    "raw": "Web orders as delivered, unchanged",
    "clean": "Web orders that pass both rules",
    "summary": "Distinct web orders and revenue per country as sent",
}

DATASET_TABLES = {"raw": "raw_web_orders", "clean": "clean_web_orders", "summary": "web_country_summary"}


def load_web_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The web order feed under its declared schema."""
    return read_table_file(spark, tables_dir, "web_orders", WEB_ORDER_SCHEMA)


def clean_web_orders(raw: DataFrame) -> DataFrame:
    """Add ``order_timestamp`` after the raw columns and drop rows breaking an expectation."""
    return expect_or_drop(parse_timestamp(raw.select(*WEB_COLUMNS), "order_ts", "order_timestamp"), WEB_EXPECTATIONS)


def country_summary(clean: DataFrame) -> DataFrame:
    """Distinct non-NULL order ids and rounded revenue per country text as sent."""
    return clean.groupBy("country").agg(
        distinct_count("order_id").alias("order_count"), rounded_total("amount").alias("revenue")
    )


def expectation_failures(raw: DataFrame) -> DataFrame:
    """Rows failing each expectation, rows dropped and rows kept, in one pass."""
    return rule_failure_counts(parse_timestamp(raw.select(*WEB_COLUMNS), "order_ts", "order_timestamp"), WEB_EXPECTATIONS)


def refresh_web_datasets(raw: DataFrame, namespace: str) -> DataFrame:
    """Store raw, clean and summary in dependency order, each read from the stored one before.

    Returns one row per dataset with its stored row count and description.
    """
    spark = raw.sparkSession
    ensure_namespace(spark, namespace)
    materialize_dataset(raw.select(*WEB_COLUMNS), namespace, DATASET_TABLES["raw"], DATASET_DESCRIPTIONS["raw"])
    clean = clean_web_orders(scan_table(spark, namespace, DATASET_TABLES["raw"]))
    materialize_dataset(clean, namespace, DATASET_TABLES["clean"], DATASET_DESCRIPTIONS["clean"])
    summary = country_summary(scan_table(spark, namespace, DATASET_TABLES["clean"]))
    materialize_dataset(summary, namespace, DATASET_TABLES["summary"], DATASET_DESCRIPTIONS["summary"])
    parts = []
    for dataset in ("raw", "clean", "summary"):
        table = DATASET_TABLES[dataset]
        parts.append(
            scan_table(spark, namespace, table).agg(
                F.lit(dataset).alias("dataset"),
                F.count(F.lit(1)).alias("row_count"),
                F.lit(table_description(spark, namespace, table)).cast("string").alias("description"),
            )
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def web_orders_clean(spark: SparkSession, tables_dir: str, namespace: str = "refinery_web") -> DataFrame:
    """Clean web orders, published as a described table; the rows read back."""
    ensure_namespace(spark, namespace)
    clean = clean_web_orders(load_web_orders(spark, tables_dir))
    materialize_dataset(clean, namespace, DATASET_TABLES["clean"], DATASET_DESCRIPTIONS["clean"])
    return scan_table(spark, namespace, DATASET_TABLES["clean"])


def web_country_summary(spark: SparkSession, tables_dir: str, namespace: str = "refinery_web_summary") -> DataFrame:
    """Distinct orders and revenue per country text, published as a described table."""
    ensure_namespace(spark, namespace)
    summary = country_summary(clean_web_orders(load_web_orders(spark, tables_dir)))
    materialize_dataset(summary, namespace, DATASET_TABLES["summary"], DATASET_DESCRIPTIONS["summary"])
    return scan_table(spark, namespace, DATASET_TABLES["summary"])


def web_declared_refresh(spark: SparkSession, tables_dir: str, namespace: str = "refinery_web_declared") -> DataFrame:
    """Publish raw, clean and summary in dependency order; one row per dataset."""
    return refresh_web_datasets(load_web_orders(spark, tables_dir), namespace)


def expectation_drop_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-rule failure counts for the web expectations, plus dropped and kept rows."""
    return expectation_failures(load_web_orders(spark, tables_dir))


def publish_described_dataset(spark: SparkSession, tables_dir: str, namespace: str = "refinery_pub") -> DataFrame:
    """Store clean web orders as a described table; its name, description and row count."""
    clean = clean_web_orders(load_web_orders(spark, tables_dir))
    return publish_described(clean, namespace, "clean_web_orders", DATASET_DESCRIPTIONS["clean"])


def conflicting_orders(clean: DataFrame) -> DataFrame:
    """Orders of one country whose rows in clean web orders have different amounts.

    The summary counts such an order once but adds every one of its amounts
    to revenue, so these are where web revenue may be overstated. Rows that
    cleaning drops never reach revenue and don't count.
    """
    return (
        clean.filter(F.col("order_id").isNotNull())
        .groupBy("country", "order_id")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.min("amount").alias("min_amount"),
            F.max("amount").alias("max_amount"),
        )
        .filter(F.col("min_amount") < F.col("max_amount"))
    )


def web_conflicting_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Web orders that add different amounts to revenue, with their number of rows and amount range."""
    return conflicting_orders(clean_web_orders(load_web_orders(spark, tables_dir)))
