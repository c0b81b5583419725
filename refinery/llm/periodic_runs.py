"""Passages in which the same few words repeat over and over, and texts without the repeats.

A run is a stretch of words with a period: each word equals the one a period
before it. All runs of a text are found exactly, however long their periods.

For every period, pairs of words one period apart are tried on a grid so wide
that each run contains at least one of them. From there the run reaches as far as
the text equals itself one period later, which an index answers at once. The
index sorts only the suffixes that start at positions of a difference cover: any
two positions reach such places after the same few words, and from there the
common length is a minimum over the sorted neighbours.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from refinery.llm.columns import with_computed

LEAST_REPEATS = 4
LEAST_WORDS = 6

#: Documents are indexed together up to this many words; a longer one is indexed alone.
WORDS_TOGETHER = 100_000

#: Pairs of words tried at a time.
PAIRS_TOGETHER = 1_000_000

RUN = StructType([StructField(n, LongType()) for n in ("start", "length", "period")])
FOUND = StructType([StructField("runs", ArrayType(RUN)), StructField("collapsed", StringType())])

#: Every difference modulo 13 is one of two numbers in the cover.
_MODULUS, _COVER = 13, np.array([0, 1, 3, 9])


class CommonLengths:
    """How far a sequence equals itself from two positions on."""

    def __init__(self, codes: np.ndarray):
        residues = np.arange(_MODULUS)
        self.sampled = np.full(_MODULUS, -1)  # place of a residue in the cover
        self.sampled[_COVER] = np.arange(len(_COVER))
        #: Words from two residues to the next two in the cover.
        self.gap = np.zeros((_MODULUS, _MODULUS), np.int64)
        for gap in reversed(residues):
            both = self.sampled[(residues + gap) % _MODULUS] >= 0
            self.gap[np.ix_(both, both)] = gap
        # Values of their own at the end, so that no two suffixes are equal.
        self.codes = np.concatenate([codes, codes.max(initial=0) + 1 + np.arange(3 * _MODULUS)])
        starts = np.arange(0, len(codes) + _MODULUS, _MODULUS)[:, None] + _COVER
        self._sort(starts.ravel())

    def _sort(self, starts: np.ndarray) -> None:
        """Order the suffixes at ``starts``, by their first words and then by the ranks of later ones."""
        size = len(starts)
        bits = int(self.codes.max()).bit_length()
        packed = []
        for first in range(0, _MODULUS, 62 // bits):
            key = np.zeros(size, np.int64)
            for step in range(first, min(first + 62 // bits, _MODULUS)):
                key = key << bits | self.codes[starts + step]
            packed.append(key)
        order = np.lexsort(packed[::-1])
        new = np.ones(size + 1, bool)  # whether a suffix differs from the one before it
        new[1:-1] = np.any([key[order[1:]] != key[order[:-1]] for key in packed], axis=0)
        ranks, later = [], len(_COVER)
        while True:
            rank = np.full(size + later, -1)
            rank[order] = np.maximum.accumulate(np.where(new[:-1], np.arange(size), 0))
            ranks.append(rank)
            tied = np.flatnonzero(~(new[:-1] & new[1:]))
            if not len(tied):
                break
            own, after = rank[order[tied]], rank[order[tied] + later]
            sort = np.lexsort([after, own])
            order[tied] = order[tied][sort]
            after = after[sort]
            new[tied[1:]] |= (after[1:] != after[:-1]) & (tied[1:] == tied[:-1] + 1)
            later *= 2
        self.place = ranks[-1]
        self.least = self._minima(self._neighbours(starts, order, ranks))

    def _neighbours(self, starts: np.ndarray, order: np.ndarray, ranks: list[np.ndarray]) -> np.ndarray:
        """Words that each suffix has in common with the one sorted before it."""
        a, b = order[:-1].copy(), order[1:].copy()
        for level, rank in reversed(list(enumerate(ranks))):
            last = len(starts) - 1
            same = (a <= last) & (b <= last) & (rank[np.minimum(a, last)] == rank[np.minimum(b, last)])
            a[same] += len(_COVER) << level
            b[same] += len(_COVER) << level
        words = (a - order[:-1]) // len(_COVER) * _MODULUS
        a, b = starts[order[:-1]] + words, starts[order[1:]] + words
        return np.concatenate([[0], words + self._compared(a, b, np.full(len(a), _MODULUS))])

    def _compared(self, a: np.ndarray, b: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """Common words from ``a`` and ``b`` on, up to ``limit``, by comparing them."""
        found = np.zeros(len(a), np.int64)
        going = np.flatnonzero(limit > 0)
        while len(going):
            at = found[going]
            going = going[self.codes[a[going] + at] == self.codes[b[going] + at]]
            found[going] += 1
            going = going[found[going] < limit[going]]
        return found

    @staticmethod
    def _minima(values: np.ndarray) -> list[np.ndarray]:
        """Sparse table: minima of all stretches whose length is a power of two."""
        table = [values]
        while 2 ** len(table) <= len(values):
            half = 2 ** (len(table) - 1)
            table.append(np.minimum(table[-1][:-half], table[-1][half:]))
        return table

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Common words from the positions ``a`` and ``b`` on, which differ."""
        gap = self.gap[a % _MODULUS, b % _MODULUS]
        found = self._compared(a, b, gap)
        far = np.flatnonzero(found == gap)
        places = []
        for at in (a[far] + gap[far], b[far] + gap[far]):
            places.append(self.place[at // _MODULUS * len(_COVER) + self.sampled[at % _MODULUS]])
        first, last = np.minimum(*places) + 1, np.maximum(*places) + 1
        level = np.frexp(last - first)[1] - 1  # the largest power of two that fits
        for k in np.unique(level):
            at = level == k
            found[far[at]] += np.minimum(self.least[k][first[at]], self.least[k][last[at] - (1 << int(k))])
        return found


def _pairs(sizes: np.ndarray, least_repeats: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """``(text, word, period)``: the grid of every period that a text has room for, a bounded number at a time."""
    periods = sizes // least_repeats
    text = np.repeat(np.arange(len(sizes)), periods)
    period = np.arange(len(text)) - np.repeat(np.cumsum(periods) - periods, periods) + 1
    width = (least_repeats - 1) * period
    points = -(-(sizes[text] - period) // width)
    block = np.cumsum(points) // PAIRS_TOGETHER
    for rows in np.split(np.arange(len(text)), np.flatnonzero(np.diff(block)) + 1):
        n = points[rows]
        row = np.repeat(rows, n)
        nth = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
        yield text[row], nth * width[row], period[row]


def runs(texts: list[list[bytes]], least_repeats: int = LEAST_REPEATS, least_words: int = LEAST_WORDS) -> list[np.ndarray]:
    """For each list of words its runs as rows ``(start, length, period)``, ordered by start and period.

    Runs have their smallest period, ``least_repeats`` periods or more and
    ``least_words`` words or more, and no neighbouring word continues them.
    """
    if least_repeats < 2:
        raise ValueError("a run has two periods or more")
    sizes = np.array([len(words) for words in texts], np.int64)
    numbers = defaultdict(count().__next__)
    words = np.fromiter(map(numbers.__getitem__, chain.from_iterable(texts)), np.int64, sizes.sum())
    # Between texts, and at both ends, stand values that occur once.
    codes = np.insert(words, np.concatenate([[0], np.cumsum(sizes)]), len(numbers) + np.arange(len(texts) + 1))
    offsets = np.cumsum(sizes) - sizes + np.arange(len(texts)) + 1
    found, ahead, back = [np.zeros((0, 4), np.int64)], None, None
    for text, at, period in _pairs(sizes, least_repeats):
        at = at + offsets[text]
        same = codes[at] == codes[at + period]
        text, at, period = text[same], at[same], period[same]
        if not len(at):
            continue
        ahead, back = ahead or CommonLengths(codes), back or CommonLengths(codes[::-1])
        start = at - back(len(codes) - at, len(codes) - at - period)
        length = at + period + ahead(at, at + period) - start
        long = length >= np.maximum(least_words, least_repeats * period)
        found.append(np.stack([text, start - offsets[text], length, period], axis=1)[long])
    every = np.unique(np.concatenate(found), axis=0)
    # Multiples of a run's period lead to the same stretch; the smallest comes first.
    first = np.ones(len(every), bool)
    first[1:] = np.any(every[1:, :3] != every[:-1, :3], axis=1)
    every = every[first]
    every = every[np.lexsort([every[:, 3], every[:, 1], every[:, 0]])]
    return np.split(every[:, 1:], np.searchsorted(every[:, 0], np.arange(1, len(texts))))


def collapsed(words: list[bytes], found: np.ndarray) -> str:
    """The words outside of runs and each run's first period, with one space between them."""
    if len(found):
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, found[:, 0] + found[:, 2], 1)
        np.add.at(change, found[:, 0] + found[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(change)[:-1] == 0).tolist()]
    return b" ".join(words).decode()


def _together(texts: list[str | None]) -> Iterator[list[list[bytes]]]:
    """The words of texts, as many texts at a time as are indexed together."""
    group, size = [], 0
    for text in texts:
        words = (text or "").encode().split()
        if group and size + len(words) > WORDS_TOGETHER:
            yield group
            group, size = [], 0
        group.append(words)
        size += len(words)
    if group:
        yield group


def with_runs(
    docs: DataFrame,
    name: str,
    text_col: str = "text",
    least_repeats: int = LEAST_REPEATS,
    least_words: int = LEAST_WORDS,
    keep: list[str] | None = None,
) -> DataFrame:
    """The columns ``keep`` of ``docs`` (None: all) and a struct ``name``: the text's runs, and the text without repeats.

    Words stand between ASCII white space and are numbered from 0.
    ``collapsed`` has all words but those after the first period of a run.
    NULL texts have no words.
    """

    def found(texts: list) -> list[dict]:
        rows = []
        for group in _together(texts):
            for words, own in zip(group, runs(group, least_repeats, least_words)):
                rows.append({"runs": [dict(zip(RUN.names, r)) for r in own.tolist()], "collapsed": collapsed(words, own)})
        return rows

    return with_computed(docs, text_col, name, FOUND, found, keep)


def run_digests(docs: DataFrame) -> DataFrame:
    """For each document of ``(doc_id, text)``: number of runs, the longest one, and checksums of all runs and of the rest.

    Of equally long runs the first counts, then that of smaller period;
    without a run its columns are NULL.
    """
    found = with_runs(docs, "found", keep=["doc_id"]).select("doc_id", "found.*")
    ordered = F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period")))
    lines = F.transform("runs", lambda r: F.concat_ws(",", *(r[c].cast("string") for c in RUN.names)))
    found = found.withColumns({"longest": F.array_max(ordered), "listed": F.array_join(F.transform(lines, lambda r: F.concat(r, F.lit("\n"))), "")})
    return found.select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2("listed", 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
