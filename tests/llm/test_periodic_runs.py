"""Runs of repeated words against a search that tries every period at every word."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from refinery.llm import periodic_runs
from refinery.llm.periodic_runs import CommonLengths, run_digests, runs, with_runs


def plain_runs(words, least_repeats=4, least_words=6):
    found = {}
    for period in range(1, len(words) // least_repeats + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > at and end + period - at >= max(least_words, least_repeats * period):
                found.setdefault((at, end + period - at), period)
            at = end + 1
    return sorted(((*stretch, period) for stretch, period in found.items()), key=lambda r: (r[0], r[2]))


def made_up_words(rng):
    """Words of a small vocabulary, half of them in repeated groups."""
    size, kinds, words = rng.choice([0, 3, 60, 300]), rng.choice([1, 2, 3, 50]), []
    while len(words) < size:
        group = [str(rng.randrange(kinds)) for _ in range(rng.randint(1, 12))]
        words += group * rng.choice([1, 1, 2, 4, 9])
    return words


@pytest.mark.parametrize("kinds", [1, 2, 5])
def test_common_lengths_equal_a_comparison(kinds):
    rng = random.Random(kinds)
    for size in (1, 12, 13, 14, 90):
        codes = [rng.randrange(kinds) for _ in range(size)]
        pairs = [(a, b) for a in range(size) for b in range(size) if a != b]
        if pairs:
            got = CommonLengths(np.array(codes))(*np.array(pairs).T).tolist()
            for (a, b), length in zip(pairs, got):
                most = size - max(a, b)
                assert length == next((i for i in range(most) if codes[a + i] != codes[b + i]), most)


@pytest.mark.parametrize("least_repeats", [2, 3, 4])
def test_runs_equal_a_plain_search(monkeypatch, least_repeats):
    monkeypatch.setattr(periodic_runs, "PAIRS_TOGETHER", 20)
    rng = random.Random(least_repeats)
    for _ in range(100):
        texts = [made_up_words(rng) for _ in range(rng.randint(1, 6))]
        found = runs([[w.encode() for w in t] for t in texts], least_repeats)
        assert [[tuple(r) for r in own.tolist()] for own in found] == [plain_runs(t, least_repeats) for t in texts]


def test_digests_of_whole_documents(spark, monkeypatch):
    monkeypatch.setattr(periodic_runs, "WORDS_TOGETHER", 500)
    rng = random.Random(7)
    texts = [None, "", " \t\n", "x " * 5, "x " * 6, "a b\n" * 4, "é\x0bü " * 9, *(" ".join(made_up_words(rng)) for _ in range(150))]
    texts += ["a b c " * 10_000 + "end", " ".join(str(i % 997) for i in range(40_000))]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)] + [(3, texts[3], "x", 1), (None, texts[4], "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, runs string, length int").repartition(4)
    found = run_digests(docs).collect()
    assert len(found) == len(rows)
    for r in found:
        words = (texts[4 if r.doc_id is None else r.doc_id] or "").split()
        own = plain_runs(words) if len(words) < 10_000 else {30_001: [(0, 30_000, 3)], 40_000: [(0, 40_000, 997)]}[len(words)]
        gone = {i for start, length, period in own for i in range(start + period, start + length)}
        longest = min(own, key=lambda run: (-run[1], run[0], run[2]), default=(None, None, None))
        milli = longest[1] and 1000 * longest[1] // longest[2]
        listed, left = "".join("%d,%d,%d\n" % run for run in own), " ".join(w for i, w in enumerate(words) if i not in gone)
        assert tuple(r)[1:] == (len(own), *longest, milli, *(hashlib.sha256(t.encode()).hexdigest() for t in (listed, left)))


def test_other_columns_stay_and_empty_tables_pass(spark):
    docs = spark.createDataFrame([("a a a a a a b", 5)], "text string, collapsed int")
    assert with_runs(docs, "found").first().asDict(recursive=True) == {
        "text": "a a a a a a b",
        "collapsed": 5,
        "found": {"runs": [{"start": 0, "length": 6, "period": 1}], "collapsed": "a b"},
    }
    assert with_runs(docs.limit(0), "found").count() == 0
