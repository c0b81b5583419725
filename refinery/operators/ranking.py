"""Global sorts, positions and top-n.

A position over a whole table must not funnel every row through one task,
which is what ``row_number`` over an unpartitioned window does. Instead the
table is range-sorted across partitions, each row gets its offset within
its partition, the per-partition row counts (one small row per partition)
give each partition's starting position, and a broadcast join of those
offsets numbers every row. The sorted rows are checkpointed first so both
passes see the same partitioning.

Top-n keeps ``limit`` directly after the sort, which Spark plans as a
per-partition top-n followed by a merge of at most n rows per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PID = "__refinery_pid"
_MID = "__refinery_mid"
_OFF = "__refinery_offset"
_N = "__refinery_n"


def sort_rows(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Global sort on several keys in mixed directions."""
    return df.orderBy(*order_by)


def with_position(df: DataFrame, order_by: Sequence[Column], name: str = "position") -> DataFrame:
    """Every row of ``df`` with its 1-based position in ``order_by``.

    Rows equal in every sort key take adjacent positions in arbitrary order,
    so give a total order when positions must be repeatable. Positions are
    computed in parallel; the only data on the driver is one count per
    partition.
    """
    cols = df.columns
    staged = (
        df.orderBy(*order_by)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_MID, F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    # monotonically_increasing_id puts the partition id in the upper 31 bits
    # and the record number within the partition in the lower 33 bits.
    in_part = F.col(_MID) - F.shiftleft(F.col(_PID).cast("long"), 33)
    counts = staged.groupBy(_PID).agg(F.count(F.lit(1)).alias(_N))
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition of the sort: bounded by the partition count.
    offsets = counts.select(_PID, F.coalesce(F.sum(_N).over(before), F.lit(0)).alias(_OFF))
    return staged.join(F.broadcast(offsets), _PID).select(
        *cols, (F.col(_OFF) + in_part + F.lit(1)).cast("long").alias(name)
    )


def top_n(df: DataFrame, order_by: Sequence[Column], n: int = 100, name: str | None = "position") -> DataFrame:
    """The first ``n`` rows of ``order_by`` (all rows when fewer).

    With ``name`` the rows also carry their position 1..n; the numbering runs
    over at most ``n`` rows.
    """
    head = df.orderBy(*order_by).limit(n)
    if name is None:
        return head
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order_by)).cast("long"))
