"""Benchmark passages found by the automaton against a word-by-word search."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from refinery.llm import decontamination
from refinery.llm.decontamination import WORD, document_benchmark_passages, hit_words, with_passages, without_contaminated


def words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def plain_hits(text, items):
    doc, covered, found = words(text), set(), set()
    for item_id, item in items:
        w = words(item)
        for i in range(max(1, len(w) - 9) if w else 0):
            window = w[i : i + 10]
            for at in range(len(doc) - len(window) + 1):
                if doc[at : at + len(window)] == window:
                    covered.update(range(at, at + len(window)))
                    found.add(item_id)
    return len(doc), len(covered), found


def made_up_case():
    rng = random.Random(5)
    vocabulary = ["the", "a", "Straße", "b2", "ÉTÉ", "été", "x", "of"]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([0, 2, 9, 10, 11, 25])))) for i in range(12)]
    items += [(50, None), (51, "...!"), (52, items[5][1]), (None, "quite alone here")]
    texts = [None, "", "!?", "x", "Quite, ALONE here."]
    for _ in range(80):
        parts = [rng.choice(items)[1] or "" for _ in range(3)] + rng.choices(vocabulary, k=20)
        rng.shuffle(parts)
        texts.append(rng.choice([" ", ", ", "\n--"]).join(parts).replace(" ", rng.choice([" ", ". ", "  "])))
    return items, texts


@pytest.mark.parametrize("block_chars", [1_000_000, 300])
def test_hits_match_a_plain_search(spark, block_chars):
    items, texts = made_up_case()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, pair string")
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    found = with_passages(docs, benchmark, "found", block_chars=block_chars)
    for r in found.withColumn("hit", hit_words(F.col("found"))).collect():
        n_words, covered, ids = plain_hits(r.text, items)
        assert (r.found.n_words, r.hit, set(r.found["items"])) == (n_words, covered, ids), r.text
        for s in r.found.spans:  # offsets lead back to the same words
            assert words(r.text[s.start : s.end]) == words(r.text)[s.word : s.word + s.words]
            assert WORD.match(r.text, s.start)


def test_filter_keeps_clean_rows_and_columns(spark):
    docs = spark.createDataFrame([(1, "one two three", 5), (1, "one two three", 5), (2, "two", 6), (3, None, None)], "doc_id int, text string, passages int")
    items = spark.createDataFrame([(1, "TWO three")], "item_id int, text string")
    kept = without_contaminated(docs, items)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [2, 3]
    assert without_contaminated(docs, items.limit(0)).count() == 4
    assert without_contaminated(docs.limit(0), items).count() == 0


def test_job_digests_and_very_long_texts(spark, tmp_path):
    items, texts = made_up_case()
    texts.append(f"{'filler ' * 200_000}{items[5][1]} end")
    spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(items, "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = {r.doc_id: r for r in document_benchmark_passages(spark, str(tmp_path)).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts[:-1]):
        n_words, covered, ids = plain_hits(text, items)
        listed = ",".join(sorted(str(item) for item in ids if item is not None))
        expected = (n_words, covered, len(ids - {None}), hashlib.sha256(listed.encode()).hexdigest(), covered > 0)
        assert found[i][1:6] == expected, text
    assert found[len(texts) - 1].n_words == 200_001 + len(words(items[5][1])) and found[len(texts) - 1].contaminated


def test_a_large_benchmark_takes_one_scan(spark, monkeypatch):
    rng = random.Random(1)
    items = [(i, " ".join(str(rng.getrandbits(30)) for _ in range(3000))) for i in range(100)]
    assert sum(len(text) for _, text in items) > 2_900_000
    monkeypatch.setattr(decontamination, "stored", lambda *_: pytest.fail("texts were copied"))
    docs = spark.createDataFrame([(1, " ".join(items[70][1].split()[50:62])), (2, items[3][1][:50])], "doc_id int, text string")
    found = with_passages(docs, spark.createDataFrame(items, "item_id int, text string"), "found").orderBy("doc_id").collect()
    assert [(r.found["items"], r.found.n_words) for r in found] == [([70], 12), ([], len(words(items[3][1][:50])))]
