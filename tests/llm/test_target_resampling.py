"""Documents drawn towards a target, against the same rules written plainly."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest

from refinery.llm import target_resampling
from refinery.llm.target_resampling import document_target_ranks, ranked_by_target


def plain_words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def plain_ranks(docs, target, longest, buckets=10_000, percent=10, least_words=20):
    def features(text):
        words = plain_words(text)
        runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return [crc32(r.encode()) % buckets for r in runs]

    corpus, wanted = (Counter(b for t in texts for b in features(t)) for texts in ([t for _, t in docs], target))
    gain = [
        math.floor(1000 * math.log((wanted[b] + 1) * (corpus.total() + buckets) / ((corpus[b] + 1) * (wanted.total() + buckets))))
        for b in range(buckets)
    ]
    found = {}
    for i, text in docs:
        own = features(text)
        weight = sum(gain[b] for b in own) // len(own) if own else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        found[i] = [len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    eligible = sorted((i for i, t in docs if len(plain_words(t)) >= least_words), key=lambda i: (-found[i][2], i))
    for rank, i in enumerate(eligible[: percent * len(eligible) // 100], 1):
        found[i][3] = rank
    return {i: tuple(row) for i, row in found.items()}


def made_up_texts(seed, n):
    rng = random.Random(seed)
    words = ["The", "the", "a", "Straße", "été", "x-y", "b2", "_", "日本", *(f"w{i}" for i in range(300))]
    return [None, "", "!?", *(" ".join(rng.choices(words, [400 / (i + 1) for i in range(len(words))], k=rng.randint(1, 60))) for _ in range(n))]


@pytest.mark.parametrize("longest", [1, 2])
def test_equals_the_plain_rules(spark, monkeypatch, longest):
    monkeypatch.setattr(target_resampling, "COUNTED_TOGETHER", 50)
    docs = [(i * 7 - 20, t) for i, t in enumerate(made_up_texts(1, 600))]
    docs.append((5000, " ".join(f"long{i % 900}" for i in range(60_000))))
    target = made_up_texts(2, 40)
    table = spark.createDataFrame([(i, t, 1, "x") for i, t in docs], "doc_id bigint, text string, score int, rank string").repartition(5)
    found = ranked_by_target(table, spark.createDataFrame([(t,) for t in target], "text string"), longest=longest)
    assert {r.doc_id: tuple(r)[1:] for r in found.collect()} == plain_ranks(docs, target, longest)


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    text = " ".join(["again"] * 25)
    docs = spark.createDataFrame([(1, text)] * 12 + [(None, text)] * 8, "doc_id int, text string")
    target = spark.createDataFrame([("again",)], "text string")
    found = ranked_by_target(docs, target).collect()
    assert len(found) == 20 and sorted(r["rank"] for r in found if r["rank"]) == [1, 2]
    assert ranked_by_target(docs, target.limit(0)).count() == 20
    assert ranked_by_target(docs.limit(0), target).count() == 0


def test_job_over_whole_tables(spark, tmp_path):
    docs, target = [(i, t) for i, t in enumerate(made_up_texts(3, 100))], made_up_texts(4, 10)
    spark.createDataFrame(docs, "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(list(enumerate(target)), "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = document_target_ranks(spark, str(tmp_path))
    assert [t for _, t in found.dtypes] == ["bigint"] * 5
    assert {r.doc_id: tuple(r)[1:] for r in found.collect()} == plain_ranks(docs, target, 1)
