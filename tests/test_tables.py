"""Table names, staged overwrites, descriptions and partition refreshes."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from refinery.sources import compaction, tables
from refinery.sources import (
    materialize_dataset,
    overwrite_partitions,
    overwrite_table,
    quote_name,
    scan_table,
    table_description,
)
from refinery.sources.compaction import compact_partitions, partition_files


def test_quote_name():
    assert quote_name(" sales ", " gold ") == "`sales`.`gold`"
    assert quote_name("a`b", "t") == "`a``b`.`t`"
    for bad in ["", "   ", None]:
        with pytest.raises(ValueError):
            quote_name("ns", bad)


def test_scan_rejects_blank_part(spark):
    with pytest.raises(ValueError):
        scan_table(spark, " ", "t")


def test_overwrite_replaces_rows_and_schema(spark):
    first = overwrite_table(spark.range(5).withColumn("x", F.lit("a")), "t_ow", "target")
    assert first.rows_written == 5
    second = overwrite_table(spark.createDataFrame([("p", 1.0)], "id string, amount double"), "t_ow", "target")
    again = overwrite_table(spark.createDataFrame([("p", 1.0)], "id string, amount double"), "t_ow", "target")
    stored = scan_table(spark, "t_ow", "target")
    assert (second.rows_written, again.rows_written) == (1, 1)
    assert stored.columns == ["id", "amount"]
    assert [tuple(r) for r in stored.collect()] == [("p", 1.0)]
    leftovers = [t.name for t in spark.catalog.listTables("t_ow") if t.name != "target"]
    assert leftovers == []


def test_failed_write_keeps_old_table(spark):
    overwrite_table(spark.createDataFrame([(1,), (2,)], "v int"), "t_fail", "target")
    failing = spark.range(100).select(F.when(F.col("id") == 99, F.raise_error(F.lit("boom"))).otherwise(F.col("id")).alias("v"))
    with pytest.raises(Exception):
        overwrite_table(failing, "t_fail", "target", retries=1)
    assert sorted(r.v for r in scan_table(spark, "t_fail", "target").collect()) == [1, 2]
    assert [t.name for t in spark.catalog.listTables("t_fail")] == ["target"]


def test_overwriting_a_table_from_itself(spark):
    overwrite_table(spark.createDataFrame([(1,), (2,)], "v int"), "t_self", "target")
    current = scan_table(spark, "t_self", "target")
    overwrite_table(current.withColumn("v", F.col("v") * 10), "t_self", "target")
    assert sorted(r.v for r in scan_table(spark, "t_self", "target").collect()) == [10, 20]


def test_described_dataset(spark):
    materialize_dataset(spark.range(3), "t_pub", "ds", "Three numbers for a test")
    assert table_description(spark, "t_pub", "ds") == "Three numbers for a test"
    with pytest.raises(ValueError):
        materialize_dataset(spark.range(3), "t_pub", "ds", " ")


def test_overwrite_partitions_replaces_only_touched_days(spark):
    base = spark.createDataFrame([("a", "2020-01-01"), ("b", "2020-01-02")], "v string, d string")
    overwrite_table(base, "t_part", "target", partition_by=["d"])
    overwrite_partitions(spark.createDataFrame([("c", "2020-01-02")], "v string, d string"), "t_part", "target")
    got = sorted(map(tuple, scan_table(spark, "t_part", "target").select("v", "d").collect()))
    assert got == [("a", "2020-01-01"), ("c", "2020-01-02")]


def test_replacing_a_partitioned_table_keeps_its_files(spark):
    df = spark.range(100).withColumn("b", F.col("id") % 4)
    overwrite_table(df, "t_part2", "target", partition_by=["b"])
    overwrite_table(df, "t_part2", "target", partition_by=["b"])
    overwrite_table(df.filter("b < 2"), "t_part2", "target", partition_by=["b"])
    assert scan_table(spark, "t_part2", "target").count() == 50
    assert scan_table(spark, "t_part2", "target").filter("b = 1").count() == 25


def test_names_of_three_parts(spark):
    assert quote_name(("spark_catalog", " sales "), "gold") == "`spark_catalog`.`sales`.`gold`"
    written = overwrite_table(spark.range(4), ("spark_catalog", "t_three"), "target", comment="Four numbers")
    assert (written.table, written.name, written.rows_written) == ("spark_catalog.t_three.target", "target", 4)
    assert scan_table(spark, ("spark_catalog", "t_three"), "target").count() == scan_table(spark, "t_three", "target").count() == 4
    assert table_description(spark, ("spark_catalog", "t_three"), "target") == "Four numbers"


class Stop(BaseException):
    """A job that dies: nothing catches it."""


def stop_at(monkeypatch, step):
    """Let the job die just before its catalog change number ``step``; returns the list of changes made."""
    made = []

    def execute(spark, statement):
        if len(made) == step:
            raise Stop
        made.append(statement)
        spark.sql(statement)

    monkeypatch.setattr(tables, "run_statement", execute)
    return made


@pytest.mark.parametrize("partition_by", [None, ["part"]])
def test_a_table_is_whole_whenever_replacements_stop(spark, monkeypatch, partition_by):
    """Two replacements in turn die at every pair of steps; readers see the rows of one write, never older ones."""
    namespace = ("spark_catalog", f"t_stop_{len(partition_by or [])}")

    def version(n):
        return spark.range(10 * n).withColumn("part", F.col("id") % 2)

    def stored():
        return scan_table(spark, namespace, "target").count() // 10

    for first, second in [(i, j) for i in range(4) for j in range(4)]:
        overwrite_table(version(1), namespace, "target", partition_by=partition_by)
        seen = {1}
        for n, step in ((2, first), (3, second)):
            stop_at(monkeypatch, step)
            try:
                overwrite_table(version(n), namespace, "target", partition_by=partition_by)
                assert stored() == n
            except Stop:
                pass
            monkeypatch.undo()
            assert stored() in seen | {n}, (first, second)
            seen = {stored()}
        overwrite_table(version(4), namespace, "target", partition_by=partition_by)
        assert stored() == 4
        # A table that someone drops on purpose stays dropped, whatever was left behind.
        spark.sql(f"DROP TABLE {quote_name(namespace, 'target')}")
        with pytest.raises(AnalysisException):
            scan_table(spark, namespace, "target")


def test_an_empty_partition_write_reports_no_rows(spark):
    base = spark.createDataFrame([("a", "x")], "v string, d string")
    overwrite_table(base, "t_none", "target", partition_by=["d"])
    assert overwrite_partitions(base.limit(0), "t_none", "target").rows_written == 0
    assert overwrite_partitions(base, "t_none", "target").rows_written == 1


def test_compaction_merges_each_partition_once(spark, monkeypatch):
    spark.sql("CREATE DATABASE IF NOT EXISTS t_compact")
    rows = spark.createDataFrame([(i, "x" * (i % 5), None if i % 7 == 0 else i % 3) for i in range(60)], "id int, text string, part int")
    for n in range(3):
        rows.where(f"id % 3 = {n} OR part = 1").repartition(2).write.mode("append").partitionBy("part").saveAsTable("t_compact.target")
    rows.where("part = 2").coalesce(1).write.mode("append").partitionBy("part").saveAsTable("t_compact.target")
    before = sorted(map(tuple, spark.table("t_compact.target").collect()), key=str)

    def files():
        return {r.part: r.files for r in partition_files(spark, "t_compact", "target", "part").collect()}

    def rows_now():
        return sorted(map(tuple, spark.table("t_compact.target").collect()), key=str)

    many = files()
    assert min(many.values()) > 1
    for step in range(4):  # dies before its first change of the catalog, then before later ones
        monkeypatch.setattr(compaction, "run_statement", tables.run_statement)
        stop_at(monkeypatch, step)
        monkeypatch.setattr(compaction, "run_statement", tables.run_statement)
        try:
            compact_partitions(spark, "t_compact", "target", "part")
        except Stop:
            pass
        monkeypatch.undo()
        assert rows_now() == before
    compact_partitions(spark, "t_compact", "target", "part")
    assert rows_now() == before and set(files().values()) == {1}
    assert compact_partitions(spark, "t_compact", "target", "part") == []
    # Rows appended later are merged with the rest.
    rows.where("part = 1").write.mode("append").partitionBy("part").saveAsTable("t_compact.target")
    assert compact_partitions(spark, "t_compact", "target", "part") == [1]
    assert len(rows_now()) == len(before) + rows.where("part = 1").count()
