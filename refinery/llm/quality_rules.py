"""Quality rules whose cutoffs follow the data.

Every text is measured: its words, symbols, repeated lines and repeated
passages. For each language and source, quantile sketches of these measures
give the range that is usual there, and documents far outside it are
rejected. A sketch is a table of row counts per bucket of values; sketches
merge by adding counts, so the work on a group is spread over many tasks
however many rows it has. Ranges of small groups, and of those that vary more
than their language does, are drawn toward that of the language and of all
documents, so that a source full of junk does not make junk usual. Two fixed
rules come first: a document needs 20 words, and at most 30 % of its words may
lie in repeated passages.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refinery.llm.storage import read_table, stored

SPACES = r"[\x20\x09-\x0D]+"
WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

#: Quartile distances beyond the upper quartile at which a measure is out of range.
FENCE = 3.0

#: Measures with the smallest quartile distance assumed, so that a group of
#: documents that are all alike still allows some variety.
LEAST_SPREAD = {"symbols_per_word": 0.05, "repeated_lines": 0.15, "repeated_words": 0.1, "word_length": 1.0}

#: A group of this many documents counts as much as its language.
FEW_ROWS = 4

#: Each bucket of a sketch ends at this multiple of its start, so quantiles are off by 2 % of their value at most.
BUCKET_GROWTH = 1.04


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def repeated_words(words: Column, size: int = WINDOW_WORDS) -> Column:
    """How many words lie in a window of ``size`` words that occurs more than once.

    Windows are hashed and sorted with their positions, so that equal ones are
    neighbours; texts without any stop before the sort.
    """

    def covered(starts: Column) -> Column:
        add = lambda done, start: F.struct(
            (start + size).alias("after"), (done["words"] + start + size - F.greatest(done["after"], start)).alias("words")
        )
        return F.aggregate(starts, F.struct(F.lit(0).alias("after"), F.lit(0).alias("words")), add, lambda done: done["words"])

    def repeated(sorted_windows: Column) -> Column:
        same = lambda window, at: F.coalesce(window["hash"] == F.get(sorted_windows, at)["hash"], F.lit(False))
        found = F.filter(sorted_windows, lambda window, i: same(window, i - 1) | same(window, i + 1))
        return covered(F.array_sort(F.transform(found, lambda window: window["at"])))

    def counted(hashes: Column) -> Column:
        placed = F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at")))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(_let(F.sort_array(placed), repeated))

    hashes = F.transform(F.sequence(F.lit(1), F.size(words) - size + 1), lambda i: F.xxhash64(F.slice(words, i, size)))
    return F.when(F.size(words) <= size, 0).otherwise(_let(hashes, counted)).cast("bigint")


def measures(text: Column) -> Column:
    """A struct of counts for one text; NULL counts as empty.

    Words are runs between ASCII white space. ``n_lines`` are the lines with
    a word and ``n_dup_lines`` those equal to an earlier one.
    """
    text = F.coalesce(text, F.lit(""))

    def counts(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("bigint").alias("n_words"),
            F.length(F.array_join(words, "")).cast("bigint").alias("word_chars"),
            F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("bigint").alias("n_symbols"),
            repeated_words(words).alias("n_repeat_words"),
        )

    def lines(found: Column) -> Column:
        return F.struct(
            F.size(found).cast("bigint").alias("n_lines"),
            (F.size(found) - F.size(F.array_distinct(found))).cast("bigint").alias("n_dup_lines"),
        )

    with_word = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    both = F.struct(
        _let(F.array_remove(F.split(text, SPACES), ""), counts).alias("words"), _let(with_word, lines).alias("lines")
    )
    return _let(both, lambda b: F.struct(*(b["words"][c].alias(c) for c in WORD_COUNTS), *(b["lines"][c].alias(c) for c in LINE_COUNTS)))


WORD_COUNTS = ("n_words", "word_chars", "n_symbols", "n_repeat_words")
LINE_COUNTS = ("n_lines", "n_dup_lines")


def _ratios(counts: Column) -> dict[str, Column]:
    words = F.greatest(counts["n_words"], F.lit(1))
    return {
        "symbols_per_word": counts["n_symbols"] / words,
        "repeated_lines": counts["n_dup_lines"] / F.greatest(counts["n_lines"], F.lit(1)),
        "repeated_words": counts["n_repeat_words"] / words,
        "word_length": counts["word_chars"] / words,
    }


def base_failed(counts: Column) -> Column:
    """Too few words, or too many of them in repeated passages."""
    return (counts["n_words"] < MIN_WORDS) | (100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * counts["n_words"])


def _bucket(value: Column) -> Column:
    """The bucket of a value above zero; NULL, which sorts first, for zero."""
    return F.when(value > 0, F.floor(F.log(value) / math.log(BUCKET_GROWTH)))


def sketches(measured: DataFrame, counts: str, lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """``(lang, source, ratio, bucket, rows)``: how many documents have each ratio in each bucket.

    Documents that fail the fixed rules don't count.
    """
    ratios = F.array(*(F.struct(F.lit(n).alias("ratio"), _bucket(r).alias("bucket")) for n, r in _ratios(F.col(counts)).items()))
    usual = measured.where(~base_failed(F.col(counts)))
    found = usual.select(F.col(lang_col).alias("lang"), F.col(source_col).alias("source"), F.inline(ratios))
    return found.groupBy("lang", "source", "ratio", "bucket").agg(F.count(F.lit(1)).alias("rows"))


def quartiles(sketched: DataFrame) -> DataFrame:
    """Number of documents and quartiles of each ratio per language and source, language, and overall.

    ``level`` is 0, 1 and 3 for these. Each ratio has a column of its own, an
    array of the lower and the upper quartile.
    """
    grouped = sketched.groupingSets(
        [["lang", "source", "ratio", "bucket"], ["lang", "ratio", "bucket"], ["ratio", "bucket"]], "lang", "source", "ratio", "bucket"
    ).agg(F.shiftright(F.grouping_id(), 2).alias("level"), F.sum("rows").alias("rows"))
    of_ratio = Window.partitionBy("level", "lang", "source", "ratio")
    placed = grouped.select(
        "*", F.sum("rows").over(of_ratio.orderBy("bucket")).alias("up_to"), F.sum("rows").over(of_ratio).alias("all")
    )
    value = F.coalesce(F.pow(F.lit(BUCKET_GROWTH), F.col("bucket") + 0.5), F.lit(0.0))

    def quartile(name: str, quarters: int) -> Column:
        return F.min(F.when((F.col("ratio") == name) & (4 * F.col("up_to") >= quarters * F.col("all")), value))

    found = [F.array(quartile(name, 1), quartile(name, 3)).alias(name) for name in LEAST_SPREAD]
    return placed.groupBy("level", "lang", "source").agg(F.max("all").alias("rows"), *found)


def usual_ranges(measured: DataFrame, counts: str, lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """``(lang, source, limits)``: the largest usual value of each ratio, per language and source."""
    found = quartiles(sketches(measured, counts, lang_col, source_col))
    found = stored(found.select("lang", "source", "level", "rows", *(_range(F.col(n), n).alias(n) for n in LEAST_SPREAD)), "quartiles")

    overall = found.where("level = 3").select(F.struct(*LEAST_SPREAD).alias("wider"))
    languages = found.where("level = 1").crossJoin(F.broadcast(overall))
    languages = languages.select(F.col("lang").alias("of_lang"), F.struct(*(_drawn(n).alias(n) for n in LEAST_SPREAD)).alias("wider"))
    groups = found.where("level = 0").join(languages, F.col("lang").eqNullSafe(F.col("of_lang")))
    limits = F.struct(*(_drawn(n)["limit"].alias(n) for n in LEAST_SPREAD))
    # Stored, its size is known before the join: texts are only moved if there are very many groups.
    return stored(groups.select("lang", "source", limits.alias("limits")), "ranges")


def _range(quartiles: Column, name: str) -> Column:
    """The limit that two quartiles give, and their distance."""
    spread = F.greatest(quartiles[1] - quartiles[0], F.lit(LEAST_SPREAD[name]))
    return F.struct((quartiles[1] + FENCE * spread).alias("limit"), spread.alias("spread"))


def _drawn(name: str) -> Column:
    """A group's range drawn toward the one in ``wider``, the more so the fewer rows it has and the more they vary."""
    own, wider = F.col(name), F.col("wider")[name]
    weight = F.col("rows") / (F.col("rows") + FEW_ROWS) * F.least(F.lit(1.0), wider["spread"] / own["spread"])
    return F.struct(*((weight * own[part] + (1 - weight) * wider[part]).alias(part) for part in ("limit", "spread")))


def passes(counts: Column, limits: Column) -> Column:
    """Whether a document's counts pass the fixed rules and stay within its group's limits; never NULL."""
    usual = ~base_failed(counts)
    for name, ratio in _ratios(counts).items():
        usual &= ratio <= limits[name]
    return F.coalesce(usual, F.lit(False))


def _with_limits(docs: DataFrame, ranges: DataFrame, lang_col: str, source_col: str) -> DataFrame:
    """``docs`` beside the range of their group; a group without one has NULL limits."""
    same = docs[lang_col].eqNullSafe(ranges["lang"]) & docs[source_col].eqNullSafe(ranges["source"])
    return docs.join(ranges, same, "left")


def judged(measured: DataFrame, counts: str, kept: str, lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """``measured`` with a boolean column ``kept``; ``counts`` names its column of ``measures``.

    NULL languages and sources are groups of their own. A group without any
    document that passes the fixed rules has no range, and keeps none.
    """
    ranges = usual_ranges(measured, counts, lang_col, source_col)
    found = _with_limits(measured, ranges, lang_col, source_col)
    return found.select(*(measured[c] for c in measured.columns), passes(measured[counts], ranges["limits"]).alias(kept))


def good_documents(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """The rows of ``docs`` that pass all rules.

    Texts are measured twice, for the ranges and for the verdict, rather than
    moved between tasks. The verdict is one expression, so that no part of it
    is split off and measures them again.
    """
    measured = docs.select(F.col(lang_col).alias("lang"), F.col(source_col).alias("source"), measures(F.col(text_col)).alias("counts"))
    ranges = usual_ranges(stored(measured, "measures"), "counts")
    found = _with_limits(docs, ranges, lang_col, source_col)
    kept = _let(measures(docs[text_col]), lambda counts: passes(counts, ranges["limits"]))
    return found.where(kept).select(*(docs[c] for c in docs.columns))


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict for every document."""
    docs = read_table(spark, tables_dir, "documents")
    measured = stored(docs.select("doc_id", "lang", "source", measures(F.col("text")).alias("counts")), "measures")
    found = judged(measured, "counts", "kept")
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    counts = [F.col(f"counts.{c}").alias(c) for c in names]
    return found.select("doc_id", *counts, base_failed(F.col("counts")).alias("base_failed"), "kept")
