"""Merging the small files that frequent appends leave in a partitioned table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.sources.names import quote_name
from refinery.sources.tables import Namespace, run_statement

TARGET_BYTES = 128 * 1024 * 1024

#: Folder of merged files below that of their table.
_MERGED = "_merged"

#: Spark names the files of one write alike: ``part-<task>-<write>``.
_WRITE = r"^part-\d+-([0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})"


def partition_files(spark: SparkSession, namespace: Namespace, name: str, column: str) -> DataFrame:
    """Per value of the partition column: rows, data files, their bytes, and whether one merge wrote them all."""
    stored = spark.table(quote_name(namespace, name))
    files = stored.groupBy(column, "_metadata.file_path", "_metadata.file_name", "_metadata.file_size").agg(F.count(F.lit(1)).alias("n"))
    return files.groupBy(column).agg(
        F.sum("n").alias("row_count"),
        F.count(F.lit(1)).alias("files"),
        F.sum("file_size").alias("bytes"),
        (F.every(F.col("file_path").contains(f"/{_MERGED}/")) & (F.count_distinct(F.regexp_extract("file_name", _WRITE, 1)) == 1)).alias("merged"),
    )


def compact_partitions(
    spark: SparkSession, namespace: Namespace, name: str, column: str, target_bytes: int = TARGET_BYTES
) -> list:
    """Merge each partition's files into as few as ``target_bytes`` asks; the values of partitions rewritten.

    A partition's rows are written to a fresh folder, and one change in the
    catalog then makes that folder the partition's. So a job that dies leaves
    the partition as it was or merged, and readers see one or the other. The
    files from before stay in the table's folder, for readers that already
    started, until the table is replaced or dropped.

    Partitions that a merge wrote are left alone until rows are appended, so a
    second run rewrites nothing. Don't append while a partition is merged.
    """
    table = quote_name(namespace, name)
    location = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").first().data_type
    merged = []
    # One row per partition.
    for found in partition_files(spark, namespace, name, column).where("NOT merged").collect():
        wanted = -(-found.bytes // target_bytes)
        if found.files <= wanted:
            continue
        folder = f"{location.rstrip('/')}/{_MERGED}/{uuid.uuid4().hex}"
        rows = spark.table(table).where(F.col(column).eqNullSafe(F.lit(found[column]))).drop(column)
        # Without a shuffle: each task goes through several of the old files.
        rows.coalesce(wanted).write.parquet(folder)
        value = "NULL" if found[column] is None else f"'{found[column]}'"
        run_statement(spark, f"ALTER TABLE {table} PARTITION ({quote_name(column)} = {value}) SET LOCATION '{folder}'")
        merged.append(found[column])
    return merged
