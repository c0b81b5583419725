"""Mixing sources to target weights.

Every document gets a pseudo-random key. Within a source, documents count in
the order of their keys, so any stretch of that order is a random sample. The
source's budget is cut off at the exact word: whole passes over the source
first, then the stretch from the smallest key up to the cut.

The cut comes from prefix sums at two levels. Keys are uniform, so their
leading bits slice a source into ranges of like size, however large it is;
the slices' sums lead to the slice with the cut, and only that one is summed
document by document.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refinery.llm.columns import unused_name
from refinery.llm.storage import read_table, stored

#: Weights of the sources in order of their names, repeating.
WEIGHTS = (5, 2, 1)

#: Words in the mix, as a share of all words there are.
MIX_SHARE = 1.5

#: No document is used more often than this.
MAX_REPEATS = 2

#: Leading key bits that number the slices of a source.
SLICE_BITS = 10


def sized(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> Column:
    """A struct of a document's pseudo-random key and its size in words.

    Words are runs between ASCII white space; a NULL text has none. The key
    depends on the id and the text alone, so reruns mix alike.
    """
    size = F.coalesce(F.regexp_count(F.col(text_col), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")
    return F.struct(F.xxhash64(F.lit("mix"), id_col, text_col).alias("key"), size.alias("size"))


def source_targets(totals: DataFrame, weights: Sequence[int], share: float, max_repeats: int) -> DataFrame:
    """``totals`` (``source``, ``source_size``) with each source's ``target`` in words.

    Sources get their weight's part of the mix. Those that reach
    ``max_repeats`` times their size stop there, and the others share what is
    left by weight. Sources are filled up in order of limit over weight: one
    stops if, with all before it at their limits, its part exceeds its own.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    ranked = totals.withColumn("weight", weight).withColumn("limit", F.col("source_size") * max_repeats)
    everything = Window.partitionBy()
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    summed = ranked.select(
        "*",
        (F.sum("source_size").over(everything) * share - F.coalesce(F.sum("limit").over(before), F.lit(0))).alias("left"),
        (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))).alias("weight_left"),
    )
    part = F.col("left") / F.col("weight_left")
    # The first source that stays below its limit sets the words per weight of all after it.
    level = F.min(F.when(F.col("limit") > part * F.col("weight"), F.struct(F.col("limit") / F.col("weight"), part.alias("part")))).over(everything)
    target = F.least(F.col("limit").cast("double"), F.coalesce(level["part"] * F.col("weight"), F.col("limit").cast("double")))
    return summed.select("source", "source_size", target.alias("target"))


def mixing_plan(
    units: DataFrame,
    weights: Sequence[int] = WEIGHTS,
    share: float = MIX_SHARE,
    max_repeats: int = MAX_REPEATS,
) -> DataFrame:
    """One row per source: its size and target, and where the target cuts it off.

    ``units`` has ``source``, ``key`` and ``size`` for every document. The
    target is ``passes`` whole uses of the source, then all documents with a
    key below ``cut_key``, then the share ``cut_share`` of those with that key
    (one document, or its repeated rows).
    """
    keyed = units.withColumn("slice", F.shiftright("key", 64 - SLICE_BITS))
    slices = stored(keyed.groupBy("source", "slice").agg(F.sum("size").alias("size")), "slices")
    totals = slices.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(totals, weights, share, max_repeats)
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = stored(
        targets.withColumn("passes", passes).withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size")), "targets"
    )

    def reached(sizes: DataFrame, place: str, grouping: list[str]) -> DataFrame:
        """The row of each source in which its running sum reaches the rest of its target."""
        running = Window.partitionBy(*grouping).orderBy(place).rowsBetween(Window.unboundedPreceding, -1)
        before = F.coalesce(F.sum("size").over(running), F.lit(0))
        return sizes.withColumn("before", before).where((F.col("before") < F.col("rest")) & (F.col("before") + F.col("size") >= F.col("rest")))

    wanted = targets.where("rest > 0").select(F.col("source").alias("name"), "rest")
    cut_slice = reached(slices.join(wanted, F.col("source").eqNullSafe(F.col("name"))), "slice", ["source"])
    cut_slice = cut_slice.select("name", F.col("slice").alias("cut_slice"), (F.col("rest") - F.col("before")).alias("rest"))
    inside = keyed.join(cut_slice, F.col("source").eqNullSafe(F.col("name")) & (F.col("slice") == F.col("cut_slice")))
    inside = inside.groupBy("name", "key").agg(F.sum("size").alias("size"), F.first("rest").alias("rest"))
    cut = reached(inside, "key", ["name"]).select(
        "name", F.col("key").alias("cut_key"), ((F.col("rest") - F.col("before")) / F.col("size")).alias("cut_share")
    )
    planned = targets.join(cut, F.col("source").eqNullSafe(F.col("name")), "left")
    return stored(planned.select("source", "source_size", "target", "passes", "cut_key", "cut_share"), "mixing-plan")


def uses(key: Column, plan: DataFrame) -> Column:
    """How often the mix uses the document with this key; a fraction for the one that is cut."""
    further = F.when(key < plan["cut_key"], 1.0).when(key == plan["cut_key"], plan["cut_share"]).otherwise(0.0)
    return plan["passes"] + F.coalesce(further, F.lit(0.0))


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mix itself: rows of ``docs``, repeated or left out as their source's target asks.

    Texts stay whole: a document that the target cuts in two is used if half
    of it or more is inside. NULL is a source like any other.
    """
    unit, name = unused_name(docs, "unit"), unused_name(docs, "use")
    keyed = docs.withColumn(unit, sized(docs, text_col, id_col))
    plan = mixing_plan(stored(keyed.select(F.col(source_col).alias("source"), f"{unit}.*"), "sizes"))
    joined = keyed.join(plan, keyed[source_col].eqNullSafe(plan["source"]))
    times = F.round(uses(keyed[unit]["key"], plan)).cast("int")
    repeated = F.explode(F.array_repeat(F.lit(1), times)).alias(name)
    return joined.select(*(keyed[c] for c in docs.columns), repeated).drop(name)


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, its source's size and target and the words of it that the mix takes."""
    docs = read_table(spark, tables_dir, "documents")
    units = docs.withColumn("unit", sized(docs)).select("doc_id", "source", "unit.key", "unit.size")
    units = stored(units, "sizes")
    plan = mixing_plan(units)
    taken = F.round(uses(units["key"], plan) * units["size"]).cast("bigint")
    return units.join(plan, units["source"].eqNullSafe(plan["source"])).select(
        "doc_id", "size", "source_size", "target", taken.alias("taken")
    )
