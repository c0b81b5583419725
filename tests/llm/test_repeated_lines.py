"""Repeated windows of lines against a plain search over all documents."""

from __future__ import annotations

import random
import re
from itertools import chain

from xxhash import xxh64_intdigest

from refinery.llm import repeated_lines
from refinery.llm.repeated_lines import LEAST_WORDS, LONG_LINE, deduplicated_lines, document_repeated_lines, windows, without_repeats

SCHEMA = "doc_id bigint, text string, seen string, pair int"


def plain_lines(text):
    """The lines and sentences of a text as lists of words, none long enough to be cut."""
    found = [part.split() for line in (text or "").split("\n") for part in re.split(r"(?<=[.!?])\s+", line)]
    assert max(map(len, found)) <= LONG_LINE
    return [words for words in found if words]


def plain_result(rows):
    """The words that remain of each document, by comparing every three lines with all before them."""
    seen, kept = set(), {}
    for i, text in sorted(rows):
        parts = plain_lines(text)
        gone = set()
        for a in range(len(parts)):
            fitting = [b for b in range(a + 3, len(parts) + 1) if sum(map(len, parts[a:b])) >= LEAST_WORDS]
            if not fitting and a == 0 and sum(map(len, parts)) >= LEAST_WORDS:
                fitting = [len(parts)]
            if fitting:
                window = tuple(chain.from_iterable(parts[a : fitting[0]]))
                gone |= set(range(a, fitting[0])) if window in seen else set()
                seen.add(window)
        kept[i] = [w for k, part in enumerate(parts) if k not in gone for w in part]
    return kept


def test_matches_a_plain_search(spark, monkeypatch):
    monkeypatch.setattr(repeated_lines, "CHARS_TOGETHER", 500)
    rng = random.Random(8)
    pool = [f"{w} is line number {w} here" + rng.choice(["\n", ". ", "!\n\n", "? "]) for w in "abcdefg"] + ["No. ", "\n \n", "- "]
    rows = [(i, "".join(rng.choices(pool, k=rng.randint(0, 14)))) for i in range(200)]
    rows = [(i, t) for i, t in rows if max(map(len, map(str.split, re.split(r"\n|(?<=[.!?])\s+", t)))) <= LONG_LINE]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA).repartition(6)
    found = {r.doc_id: r.found for r in deduplicated_lines(docs, "found").collect()}
    assert {i: f.text.split() for i, f in found.items()} == plain_result(rows)
    assert {i: f.n_lines for i, f in found.items()} == {i: len(plain_lines(t)) for i, t in rows}


def test_a_long_passage_goes_and_a_common_line_stays(spark):
    passage = "".join(f"Sentence {w} of a passage that many have. " for w in "one two three four five".split())
    common = "All rights reserved.\n"
    texts = {1: f"{common}First text.\n{passage}", 2: f"{common}Second text.\n{passage}And an end.", 3: f"Third. {common}", 4: passage, 5: None}
    rows = [(i, t, "x", 1) for i, t in texts.items()] + [(4, passage, "x", 1), (None, passage, "x", 1)]
    found = deduplicated_lines(spark.createDataFrame(rows, SCHEMA), "found", ["doc_id"])
    got = sorted(((r.doc_id or 0, r.found.text) for r in found.collect()), key=lambda r: r[0])
    assert got == [(0, passage), (1, texts[1]), (2, f"{common}Second text.\nAnd an end."), (3, texts[3]), (4, ""), (4, ""), (5, None)]
    assert deduplicated_lines(spark.createDataFrame([], SCHEMA), "found").count() == 0


def test_any_passage_of_fifty_words_is_found():
    rng = random.Random(5)

    def words(n, full_stops):
        return " ".join("".join(rng.choices("abcdefgh", k=5)) + "." * (rng.random() < full_stops) for _ in range(n))

    for full_stops in [0, 0.02, 0.07, 0.3] * 100:
        passage = words(50, full_stops)
        one, two = (f"{words(rng.randint(1, 60), full_stops)} {passage} {words(rng.randint(1, 60), full_stops)}" for _ in range(2))
        left = without_repeats([two], [windows([one]).hashes.tolist()])[0]["text"].split()
        before, after = two.split(passage)
        assert len(left) <= len(two.split()) - 20
        assert left[: len(before.split())] == before.split() and left[-len(after.split()) :] == after.split()


def test_words_are_hashed_together(monkeypatch):
    rng = random.Random(3)
    words = ["".join(rng.choices("abcé中😀.!", k=k % 40 + 1)) for k in range(2000)]
    spaces = ["\n", " ", "\t", "\x1f", "\x85", "\xa0", "\u2003", "\u2028", "\u3000", " \n "]
    one_by_one = []

    def single(word):
        one_by_one.append(word)
        return xxh64_intdigest(word)

    monkeypatch.setattr(repeated_lines.xxhash, "xxh64_intdigest", single)
    text = "".join(word + rng.choice(spaces) for word in words)
    hashes, places, first_words, _ = repeated_lines._words([None, text, "", "end"])
    assert hashes.tolist() == [xxh64_intdigest(w) & ~1 | w.endswith((".", "!", "?")) for w in [*words, "end"]]
    assert first_words.tolist() == [0, 0, 2000, 2000, 2001]
    assert all(text.encode()[at:].startswith(word.encode()) for word, at in zip(words, places.tolist()))
    assert len(one_by_one) == sum(len(w.encode()) >= 32 for w in words)


def test_copies_of_short_documents_go(spark):
    one_line = "a document of one line that has no full stop but some words"
    long_line = " ".join(f"word{i}" for i in range(300))
    rows = [(i, t, "x", 1) for i, t in enumerate([one_line, long_line, one_line, long_line, "too short. to count"] + ["too short. to count"])]
    found = deduplicated_lines(spark.createDataFrame(rows, SCHEMA), "found", ["doc_id"]).orderBy("doc_id").collect()
    assert [r.found.text for r in found] == [one_line, long_line, "", "", rows[4][1], rows[4][1]]


def test_job_over_very_long_and_empty_documents(spark, tmp_path):
    long = " ".join(f"w{i}" for i in range(50_000))
    texts = [None, "", " \n", long, f"before {long} after", "short"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = document_repeated_lines(spark, str(tmp_path))
    assert found.dtypes == [("doc_id", "bigint"), ("text", "string"), ("n_lines", "bigint"), ("n_removed", "bigint")]
    rows = {r.doc_id: r for r in found.collect()}
    assert [rows[i].text for i in (0, 1, 2, 3, 5)] == [None, "", " \n", long, "short"]
    assert len(rows[4].text.split()) < 40 and rows[4].text.startswith("before ") and rows[4].text.endswith(" after")
    assert (rows[4].n_lines, rows[4].n_removed) == (1, 1)
