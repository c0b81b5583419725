"""Removing passages that repeat within and across documents, by windows of three lines.

Three consecutive lines are a window. Where a window occurs again later, its
words are covered; overlapping windows merge, so a long repeated passage goes as
a whole, while one common line between different neighbours stays. The first
occurrence always remains.

Long paragraphs often stand on one line of text, so a sentence's end counts as
a line's end too. Lines of more than nine words are halved, and those of more than
15 cut where the words themselves say so, hence at the same places wherever a
passage occurs.
Every passage of 50 words therefore holds a window, even if it starts and ends
inside a line; of such a passage up to 15 words may remain at either end.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType, StringType, StructField, StructType

from refinery.llm.columns import unused_name, with_computed
from refinery.llm.storage import read_table, stored

WINDOW_LINES = 3

#: Windows of fewer words, such as three headings of one word, repeat by chance and go on until they have as many.
LEAST_WORDS = 10

#: Longer lines are halved, and very long ones cut before the word of smallest hash among any ``CUT_AMONG``
#: neighbours. A passage of 50 words loses up to 15 to a line that it begins in, and as many to one that it ends in.
#: Three lines always fit into the rest.
LONG_LINE = 9
VERY_LONG_LINE = 15
CUT_AMONG = 11

#: Texts are split together up to about this many characters; a longer one is split alone.
CHARS_TOGETHER = 1_000_000

#: Any odd number of 64 bits.
_FACTOR = 0x9E3779B97F4A7C15

#: The constants of XXH64.
_XXH64_PRIMES = np.array(
    [0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5], np.uint64
)

#: White space beyond ASCII, and for each UTF-8 byte whether it belongs to a word once that is replaced.
_WIDE_SPACE = re.compile(r"[^\S\x00-\x7F]")
_IN_WORDS = bytes(not chr(c).isspace() or c >= 128 for c in range(256))

SPLIT = StructType([StructField("windows", ArrayType(LongType())), StructField("n_lines", LongType()), StructField("repeats", BooleanType())])
CLEANED = StructType([StructField("text", StringType()), StructField("n_lines", LongType()), StructField("n_removed", LongType())])


def _word_hashes(text: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The XXH64 of each word of a UTF-8 text, given where words start and end.

    Words of equal length are hashed together; those of 32 bytes or more, which
    XXH64 treats differently, one by one.
    """
    p1, p2, p3, p4, p5 = _XXH64_PRIMES
    padded = text + bytes(8)
    of_8, of_4, of_1 = (np.ndarray(len(text) + 1, kind, padded, strides=(1,)) for kind in ("<u8", "<u4", "u1"))
    lengths = np.minimum(ends - starts, 32).astype(np.uint8)
    order = np.argsort(lengths, kind="stable")
    found = np.empty(len(starts), np.uint64)
    borders = np.searchsorted(lengths[order], np.arange(33)).tolist()
    for length, (a, b) in enumerate(zip(borders, borders[1:])):
        if a == b:
            continue
        at = starts[order[a:b]]
        h = np.full(b - a, p5 + np.uint64(length))
        for i in range(0, length - 7, 8):
            h = _rotated(h ^ _rotated(of_8[at + i] * p2, 31) * p1, 27) * p1 + p4
        if length & 4:
            h = _rotated(h ^ of_4[at + (length & ~7)] * p1, 23) * p2 + p3
        for i in range(length & ~3, length):
            h = _rotated(h ^ of_1[at + i] * p5, 11) * p1
        h = (h ^ h >> np.uint64(33)) * p2
        h = (h ^ h >> np.uint64(29)) * p3
        found[order[a:b]] = h ^ h >> np.uint64(32)
    for i in order[borders[-1] :].tolist():
        found[i] = xxhash.xxh64_intdigest(text[starts[i] : ends[i]])
    return found


def _rotated(values: np.ndarray, bits: int) -> np.ndarray:
    return values << np.uint64(bits) | values >> np.uint64(64 - bits)


def _words(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All words: their hashes, where they start in the UTF-8 of their text, the first of each text and of each line.

    The lowest bit of a hash says whether the word ends a sentence. The first
    words of texts end with the number of all words.
    """
    parts = [(t if t.isascii() else _WIDE_SPACE.sub(_as_wide, t)).encode("utf-8", "surrogatepass") if t else b"" for t in texts]
    text = b"\n".join([*parts, b""])
    inside = np.frombuffer(b"\0" + text.translate(_IN_WORDS), bool)
    turns = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = turns[::2], turns[1::2]
    data = np.frombuffer(text, np.uint8)
    stops = np.isin(data[ends - 1], np.frombuffer(b".!?", np.uint8))
    hashes = _word_hashes(text, starts, ends) & ~np.uint64(1) | stops
    begins_text = np.cumsum([0, *(len(part) + 1 for part in parts)])
    of_texts = np.searchsorted(starts, begins_text)
    places = starts - np.repeat(begins_text[:-1], np.diff(of_texts))
    return hashes, places, of_texts, np.searchsorted(starts, np.flatnonzero(data == ord("\n")))


def _as_wide(space: re.Match) -> str:
    """Plain spaces of as many bytes, so that the words after them stay in place."""
    return " " * len(space[0].encode())


class Windows(NamedTuple):
    """The windows of some texts, in order, and the words and lines they consist of."""

    hashes: np.ndarray
    text: np.ndarray  # for each window the number of its text
    first: np.ndarray  # its first word, counted over all texts
    after: np.ndarray  # and the word after it
    texts: np.ndarray  # the first word of each text, and the end
    lines: np.ndarray  # for each word the number of its line, over all texts
    places: np.ndarray  # and where it starts in the UTF-8 of its text


def _cuts(words: np.ndarray, lines: np.ndarray) -> np.ndarray:
    """The words at which long lines are cut."""
    sizes = np.bincount(lines)
    long = np.flatnonzero((sizes > LONG_LINE) & (sizes <= VERY_LONG_LINE))
    halves = (np.cumsum(sizes) - sizes)[long] + sizes[long] // 2
    # In very long lines, the smallest of a hash and its position below it.
    at = np.flatnonzero((sizes > VERY_LONG_LINE)[lines])
    order = (words[at] >> np.uint64(33)).astype(np.int64) << 32 | at
    least = order[: max(len(order) - CUT_AMONG + 1, 0)]
    for shift in range(1, CUT_AMONG):
        least = np.minimum(least, order[shift : shift + len(least)])
    within = lines[at[: len(least)]] == lines[at[len(at) - len(least) :]]
    return np.concatenate([halves, least[within] & (1 << 32) - 1])


def windows(texts: list[str | None]) -> Windows:
    """All windows of some texts; white space makes no difference.

    A text of fewer than three lines is one window, unless it has fewer than
    ``LEAST_WORDS`` words.
    """
    words, places, starts_text, starts_line = _words(texts)
    begins = np.zeros(len(words) + 1, bool)
    begins[starts_text] = True
    begins[starts_line] = True
    begins[1:] |= words & np.uint64(1) == 1
    lines = np.cumsum(begins[:-1]) - 1
    begins[_cuts(words, lines)] = True
    begins[-1] = True
    borders = np.flatnonzero(begins)  # of the lines after cutting

    first = np.arange(len(borders) - 1)
    after = np.maximum(first + WINDOW_LINES, np.searchsorted(borders, borders[:-1] + LEAST_WORDS))
    text = np.searchsorted(starts_text, borders[:-1], "right") - 1
    end = np.searchsorted(borders, starts_text[text + 1])
    whole = (borders[:-1] == starts_text[text]) & (starts_text[text + 1] - borders[:-1] >= LEAST_WORDS)
    after = np.where(whole, np.minimum(after, end), after)
    kept = after <= end
    text, first, after = text[kept], borders[first[kept]], borders[after[kept]]
    # Sums of word hashes times powers of an odd number, shifted back to the window's start.
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * _powers(_FACTOR, len(words)), dtype=np.uint64)])
    hashes = (sums[after] - sums[first]) * _powers(pow(_FACTOR, -1, 1 << 64), len(words))[first]
    return Windows(hashes.view(np.int64), text, first, after, starts_text, lines, places)


def _powers(factor: int, n: int) -> np.ndarray:
    """``factor`` to the power of 0 to ``n`` - 1, modulo 2^64."""
    found = np.full(n, factor, np.uint64)
    found[:1] = 1
    return np.cumprod(found)


def _occurred(found: Windows) -> np.ndarray:
    """Whether each window occurs earlier in its own text."""
    order = np.lexsort([found.hashes, found.text])
    again = np.zeros(len(order), bool)
    same = (found.hashes[order[1:]] == found.hashes[order[:-1]]) & (found.text[order[1:]] == found.text[order[:-1]])
    again[order[1:]] = same
    return again


def _line_counts(found: Windows) -> np.ndarray:
    """How many lines each text has."""
    new = np.concatenate([[0], np.cumsum(np.diff(found.lines, prepend=-1) > 0)])
    return np.diff(new[found.texts])


def _together(texts: list[str | None]) -> Iterator[slice]:
    """Stretches of a list of texts that are split together."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text or "") > CHARS_TOGETHER:
            yield slice(start, i)
            start, size = i, 0
        size += len(text or "")
    yield slice(start, len(texts))


def split_texts(texts: list[str | None]) -> list[dict]:
    """A row of ``SPLIT`` for every text: its different windows, its lines, and whether a window repeats in it."""
    rows = []
    for part in _together(texts):
        found = windows(texts[part])
        again = _occurred(found)
        size = len(texts[part])
        repeats = np.bincount(found.text[again], minlength=size) > 0
        different = np.split(found.hashes[~again], np.searchsorted(found.text[~again], np.arange(1, size)))
        rows += [dict(zip(SPLIT.names, row)) for row in zip(different, _line_counts(found).tolist(), repeats.tolist())]
    return rows[: len(texts)]


def _remaining(text: str, places: np.ndarray, covered: np.ndarray) -> str:
    """A text without the covered words; white space goes with the word before it, or at the start with the first."""
    data = text.encode("utf-8", "surrogatepass")
    turns = np.flatnonzero(np.diff(covered, prepend=True, append=True))
    borders = np.concatenate([[0], places[1:], [len(data)]])[turns].tolist()
    return b"".join([data[a:b] for a, b in zip(borders[::2], borders[1::2])]).decode("utf-8", "surrogatepass")


def without_repeats(texts: list[str | None], seen_before: list[list[int] | None]) -> list[dict]:
    """A row of ``CLEANED`` for every text: without repeated words, its lines, and how many of them lost words.

    ``seen_before`` are hashes of each text's windows that an earlier document
    has; windows that repeat within a text are found here.
    """
    rows = []
    for part in _together(texts):
        found = windows(texts[part])
        repeated = _occurred(found)
        borders = np.searchsorted(found.text, np.arange(len(texts[part]) + 1)).tolist()
        for seen, a, b in zip(seen_before[part], borders, borders[1:]):
            if seen:
                repeated[a:b] |= np.isin(found.hashes[a:b], seen)
        change = np.zeros(len(found.lines) + 1, np.int64)
        np.add.at(change, found.first[repeated], 1)
        np.add.at(change, found.after[repeated], -1)
        covered = np.cumsum(change)[:-1] > 0
        for text, n_lines, a, b in zip(texts[part], _line_counts(found).tolist(), found.texts.tolist(), found.texts[1:].tolist()):
            gone = covered[a:b]
            n_removed = 0
            if gone.any():
                text, n_removed = _remaining(text, found.places[a:b], gone), len(np.unique(found.lines[a:b][gone]))
            rows.append({"text": text, "n_lines": n_lines, "n_removed": n_removed})
    return rows


def repeats_of_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, n_lines, repeats, seen)``: whether windows repeat in a document, and which one of smaller id has too.

    Counts and smallest ids are combined before the shuffle and joined back,
    so a passage may occur in any share of the documents.
    """
    split = with_computed(docs.where(F.col(id_col).isNotNull()), text_col, "split", SPLIT, split_texts, [id_col])
    split = stored(split.select(F.col(id_col).alias("doc_id"), "split.*"), "windows")
    found = split.select("doc_id", F.explode("windows").alias("window"))
    first = found.groupBy("window").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    later = found.join(first.select("window", "first"), "window").where(F.col("doc_id") > F.col("first"))
    both = split.select("doc_id", "n_lines", "repeats").unionByName(later.select("doc_id", "window"), allowMissingColumns=True)
    return both.groupBy("doc_id").agg(
        F.max("n_lines").alias("n_lines"), F.bool_or("repeats").alias("repeats"), F.collect_set("window").alias("seen")
    )


def deduplicated_lines(
    docs: DataFrame, name: str, keep: list[str] | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The columns ``keep`` of ``docs`` (None: all) and a struct ``name``: remaining text, lines, lines that lost words.

    Documents count in the order of their ids. Rows that share an id count as
    one document: neither loses what both have. Rows without an id only lose
    what repeats within themselves. NULL texts stay NULL. Only texts with a
    repeated window are split a second time.
    """
    known = repeats_of_documents(docs, id_col, text_col).withColumnRenamed("doc_id", unused_name(docs, "known_id"))
    both = docs.join(known, docs[id_col] == known[known.columns[0]], "left")
    row = unused_name(docs, "row")
    told = F.struct(docs[text_col].alias("text"), *(known[c] for c in ("n_lines", "repeats", "seen")))
    paired = both.select(*(docs[c] for c in docs.columns), told.alias(row))

    def cleaned(rows: list[dict]) -> list[dict]:
        found = [{"text": r["text"], "n_lines": r["n_lines"], "n_removed": 0} for r in rows]
        touched = [i for i, r in enumerate(rows) if r["seen"] or r["repeats"] is not False]
        for i, new in zip(touched, without_repeats([rows[i]["text"] for i in touched], [rows[i]["seen"] for i in touched])):
            found[i] = new
        return found

    return with_computed(paired, row, name, CLEANED, cleaned, docs.columns if keep is None else keep)


def document_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that it repeats."""
    found = deduplicated_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"), "found", ["doc_id"])
    return found.select("doc_id", "found.*")
