"""Held-out accuracy and gradients of the quality model, on junk made up for the test."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from refinery.llm import quality_model
from refinery.llm.quality_model import N_FEATURES, document_quality, fit, passages, scored, train


def made_up_texts(n, seed):
    rng = random.Random(seed)
    for i in range(n):
        words = ["".join(rng.choices("abcdefghilmnorstu", k=rng.randint(2, 9))) for _ in range(rng.randint(20, 400))]
        good = i % 4 != 0
        if not good:
            start = rng.randrange(len(words) // 2)
            junk = rng.choice([lambda w: w + "###", lambda w: "| " + w, lambda w: words[0], lambda w: w.upper() + "!!"])
            words[start:] = [junk(w) for w in words[start:]]
        yield " ".join(words), int(good)


def test_held_out_texts():
    texts, labels = zip(*made_up_texts(400, 1))
    model = train([passages(t) for t in texts], np.array(labels))
    assert np.mean([(model.score(t) >= 0.7) == y for t, y in made_up_texts(200, 2)]) > 0.95
    assert 0 <= model.score(None) == model.score("") <= 1


def test_every_passage_counts():
    assert passages("a b " * 1000).shape == (40, N_FEATURES) and passages(None).shape == (1, N_FEATURES)


def test_slopes_match_differences(monkeypatch):
    monkeypatch.setattr(quality_model, "SHRINKAGE", 0)
    texts, labels = zip(*made_up_texts(6, 5))
    bags, labels = [passages(t) for t in texts], np.array(labels)
    model = train(bags, labels)
    features, starts = np.concatenate(bags), np.cumsum([0, *map(len, bags[:-1])])

    def loss():
        chance = model.forward(features, starts)[-1]
        return -np.mean(np.log(np.where(labels == 1, chance, 1 - chance)))

    for value, slope in zip(model.values, model.slopes(features, starts, labels)):
        at = (0,) * value.ndim
        value[at] += 1e-5
        above = loss()
        value[at] -= 2e-5
        assert abs((above - loss()) / 2e-5 - slope[at]) < 1e-6
        value[at] += 1e-5


def test_nulls_repeats_and_missing_labels(spark, tmp_path):
    rows = [(i, t, "x") for i, (t, _) in enumerate(made_up_texts(40, 3))] + [(0, "again", "x"), (None, None, "x"), (90, None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, score string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(40)] + [(1, None), (None, 1)], "doc_id bigint, quality int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    found = document_quality(spark, str(tmp_path))
    assert found.count() == len(rows) and found.where(F.col("score").between(0, 1) & F.col("held_out").isNotNull()).count() == len(rows)
    assert scored(docs, fit(docs, labels.limit(0)), ["doc_id"]).where("score is null").count() == 0
