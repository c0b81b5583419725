"""The mix against targets computed step by step in Python."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from refinery.llm.mixing import document_mix, mixed_documents, mixing_plan

SCHEMA = "doc_id bigint, text string, source string, unit int, target string"


def plain_targets(sizes: dict) -> dict:
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    left, open_, target = 1.5 * sum(sizes.values()), set(names), {}
    while open_:
        part = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if part * weight[s] >= 2 * sizes[s]}
        for s in full or open_:
            target[s] = 2 * sizes[s] if full else part * weight[s]
        left -= sum(2 * sizes[s] for s in full)
        open_ -= full or set(open_)
    return target


def made_up_rows():
    rows = [(i, "w " * (i * 7919 % 83), f"s{i % 4 if i % 3 else 0}", 1, "x") for i in range(600)]
    rows += [(700 + i, "Été\x1cnoir a\tb\x0bc" * 3, None, 1, "x") for i in range(9)]
    return rows + [(800, "w " * 4000, "tiny", 1, "x"), (801, None, "tiny", 1, "x"), (802, None, "empty", 1, "x")] + [(5, "a b c", "s9", 1, "x")] * 3


def test_taken_words_meet_the_targets(spark, tmp_path):
    rows = made_up_rows()
    spark.createDataFrame(rows, SCHEMA).repartition(4).write.parquet(f"{tmp_path}/documents.parquet")
    found = document_mix(spark, str(tmp_path)).collect()
    assert len(found) == len(rows)
    size_of = {r[0]: len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or "")) for r in rows}
    source_of, sizes, taken = {r[0]: r[2] for r in rows if r[0] != 5 or r[2] == "s9"}, defaultdict(int), defaultdict(int)
    for i, _, s, *_ in rows:
        sizes[s] += size_of[i] if i != 5 or s == "s9" else 0
    for i, t, s, *_ in rows:
        if i == 5 and s != "s9":
            sizes[s] += len((t or "").split())
    targets = plain_targets(sizes)
    for r in found:
        assert 0 <= r.taken <= 2 * r.size
    by_target = defaultdict(int)
    for r in found:
        by_target[round(r.target, 6), r.source_size] += r.taken
    for s, target in targets.items():
        same = [x for x in targets if (round(targets[x], 6), sizes[x]) == (round(target, 6), sizes[s])]
        assert by_target[round(target, 6), sizes[s]] == pytest.approx(len(same) * target, abs=2 * len(same)), s


def test_reruns_agree_and_texts_stay_whole(spark):
    docs = spark.createDataFrame(made_up_rows(), SCHEMA)
    one, two = (Counter(mixed_documents(docs.repartition(n)).collect()) for n in (1, 7))
    assert one == two and set(one) <= set(docs.collect())
    assert max(one.values()) <= 6  # three equal rows, used twice


def test_empty_table(spark):
    assert mixed_documents(spark.createDataFrame([], SCHEMA)).count() == 0


def test_every_key_range_is_searched(spark):
    units = spark.range(5000).select(F.lit("a").alias("source"), F.xxhash64("id").alias("key"), F.lit(1).cast("bigint").alias("size"))
    plan = mixing_plan(units, weights=(1,), share=0.3).first()
    assert plan.target == 1500 and units.where(F.col("key") <= plan.cut_key).count() == 1500
