"""Documents that contain passages of benchmark questions and answers.

Benchmark words are numbered, and one Aho-Corasick automaton holds every window
of consecutive ones. Each document is normalised like the benchmark and scanned
once, word by word; matches are mapped to offsets in the original text.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from itertools import repeat
from typing import NamedTuple

import ahocorasick
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, LongType, StructField, StructType

from refinery.llm.columns import unused_name, with_computed
from refinery.llm.storage import read_table, stored
from refinery.llm.words import lower_words

WINDOW_WORDS = 10

#: Characters of benchmark text in one automaton, which takes about 70 bytes for each in every Python worker.
BLOCK_CHARS = 5_000_000

#: A word: digits, letters without regard to ASCII case, anything beyond ASCII.
WORD = re.compile(r"[^\x00-/:-@\[-`{-\x7F]+")


class WindowSearch(NamedTuple):
    """Finds benchmark windows in a sequence of numbered words."""

    numbers: dict[bytes, int]  #: from 1; 0 stands for all words that the benchmark doesn't have
    automaton: ahocorasick.Automaton  #: gives a position in ``windows`` for each match
    windows: list[tuple[int, tuple]]  #: words in the window, and ids of the items that have it


def window_search(items: list[tuple], size: int = WINDOW_WORDS) -> WindowSearch | None:
    """Search for the windows of ``size`` words of ``(item_id, text)`` rows.

    A text of fewer words is one window. None if no text has a word.
    """
    numbers: dict[bytes, int] = {}
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS, ahocorasick.KEY_SEQUENCE)
    lengths: list[int] = []
    owners: list[list] = []
    for item_id, text in items:
        words = [numbers.setdefault(word, len(numbers) + 1) for word in lower_words(text)]
        for start in range(max(1, len(words) - size + 1)) if words else ():
            window = tuple(words[start : start + size])
            known = automaton.get(window, None)
            if known is None:
                automaton.add_word(window, len(owners))
                lengths.append(len(window))
                owners.append([item_id])
            elif owners[known][-1] != item_id:
                owners[known].append(item_id)
    if not owners:
        return None
    automaton.make_automaton()
    shared: dict[tuple, tuple] = {}  # neighbouring windows mostly have the same items
    windows = [shared.setdefault(w, w) for w in zip(lengths, map(tuple, owners))]
    return WindowSearch(numbers, automaton, windows)


def _merged(runs: list[tuple[int, int]]) -> list[list[int]]:
    """Overlapping or touching ``(first, after last)`` runs joined, in order."""
    out: list[list[int]] = []
    for first, after in sorted(runs):
        if out and first <= out[-1][1]:
            out[-1][1] = max(out[-1][1], after)
        else:
            out.append([first, after])
    return out


def passages(text: str | None, found_before: dict | None, search: WindowSearch | None) -> dict:
    """Benchmark passages in one text, joined with those that an earlier scan found.

    ``spans`` has the runs of covered words (``word`` is the first one's
    position, ``words`` their number) with their character offsets.
    """
    before = found_before or {"spans": [], "items": []}
    words = lower_words(text)
    runs, found = [], set()
    if search and words:
        for last, window in search.automaton.iter(tuple(map(search.numbers.get, words, repeat(0)))):
            runs.append((last + 1 - search.windows[window][0], last + 1))
            found.add(window)
    spans = before["spans"]
    if runs:
        runs = _merged(runs + [(s["word"], s["word"] + s["words"]) for s in spans])
        offsets = [m.span() for m in WORD.finditer(text)]
        spans = [
            {"word": a, "words": b - a, "start": offsets[a][0], "end": offsets[b - 1][1]} for a, b in runs
        ]
    items = set(before["items"]).union(*(search.windows[window][1] for window in found))
    return {"n_words": len(words), "spans": spans, "items": list(items)}


def _result_type(item_type: DataType) -> StructType:
    span = StructType([StructField(n, LongType()) for n in ("word", "words", "start", "end")])
    return StructType(
        [StructField("n_words", LongType()), StructField("spans", ArrayType(span)), StructField("items", ArrayType(item_type))]
    )


def with_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    name: str,
    text_col: str = "text",
    window_words: int = WINDOW_WORDS,
    block_chars: int = BLOCK_CHARS,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """``docs`` with a column ``name``: number of words, covered spans and ids of the items found.

    Only the columns ``keep`` of ``docs`` are returned beside it, if given.

    ``benchmark`` has ``item_id`` and ``text``. Its size is measured first: up
    to ``block_chars`` characters go into one automaton, sent to every
    executor; a larger benchmark is cut into blocks of about that size and the
    documents are scanned once for each, the results being joined. NULL texts
    have no words, and an item of NULL id hits words without being listed.
    """
    items = benchmark.select("item_id", "text")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-chars // block_chars) or 1
    kind = _result_type(items.schema["item_id"].dataType)
    keep = docs.columns if keep is None else list(keep)
    found = docs.withColumn(name, F.lit(None).cast(kind))
    for block in range(blocks):
        if block:
            found = stored(found, "scanned")
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block) if blocks > 1 else items
        columns = keep if block == blocks - 1 else docs.columns
        found = _scanned(found, columns, text_col, name, kind, [tuple(r) for r in part.collect()], window_words)
    return found


def _scanned(
    found: DataFrame, columns: list[str], text_col: str, name: str, kind: StructType, items: list[tuple], size: int
) -> DataFrame:
    search = found.sparkSession.sparkContext.broadcast(window_search(items, size))
    pair, merged = unused_name(found, "pair"), unused_name(found, "merged")

    def scan(rows: list[dict]) -> list[dict]:
        return [passages(r["text"], r["before"], search.value) for r in rows]

    paired = found.withColumn(pair, F.struct(F.col(text_col).alias("text"), F.col(name).alias("before")))
    return with_computed(paired, pair, merged, kind, scan, keep=columns).withColumnRenamed(merged, name)


def hit_words(found: Column) -> Column:
    """Number of words covered by the passages of a column made by ``with_passages``."""
    return F.aggregate(found["spans"], F.lit(0).cast("bigint"), lambda total, s: total + s["words"])


def without_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text has no benchmark passage."""
    name = unused_name(docs, "passages")
    return with_passages(docs, benchmark, name, text_col).where(hit_words(F.col(name)) == 0).select(*docs.columns)


def document_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats benchmark passages, and of how many items."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = with_passages(docs, read_table(spark, tables_dir, "benchmark"), "found", keep=["doc_id"])
    items = F.array_sort(F.array_compact(F.col("found.items")).cast("array<string>"))
    hit = hit_words(F.col("found"))
    return found.select(
        "doc_id",
        F.col("found.n_words").alias("n_words"),
        hit.alias("n_hit"),
        F.size(items).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
        F.col("found.spans").alias("spans"),
    )
