"""Held-out accuracy of the toxicity model. The insults are invented for the test."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from refinery.llm.toxicity import document_toxicity, fit, ngrams, scored, train

INSULTS = ["grumblefool", "snotwig", "dungbrain"]


def made_up_texts(n, seed):
    rng = random.Random(seed)
    for i in range(n):
        words = ["".join(rng.choices("abcdefghilmnorstu", k=rng.randint(2, 9))) for _ in range(rng.randint(5, 300))]
        toxic = i % 5 == 0
        for _ in range(1 + len(words) // 50 if toxic else 0):
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
        yield " ".join(words), int(toxic)


def test_held_out_texts_and_misspellings():
    texts, labels = zip(*made_up_texts(400, 1))
    model = train([ngrams(t) for t in texts], np.array(labels))
    held_out = list(made_up_texts(200, 2))
    assert np.mean([(model.score(t) >= 0.5) == y for t, y in held_out]) > 0.97
    assert model.score("what a GRUMBLEF00L and sn0twigs and dungbrains") > 0.5
    assert model.score("a calm and friendly word") < 0.5 and model.score(None) < 0.5 and model.score("") < 0.5


def test_ngrams_stay_within_words():
    assert set(ngrams("abcd xy")) == set(ngrams("xy... ABCD")) != set(ngrams("abcdxy"))
    assert len(ngrams("abc")) == 3 + 2 + 1


def test_nulls_repeats_and_missing_labels(spark, tmp_path):
    rows = [(i, t, "x") for i, (t, _) in enumerate(made_up_texts(60, 3))] + [(0, "again", "x"), (None, None, "x"), (90, None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, score string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    marks = [(i, int(i % 5 == 0)) for i in range(60)] + [(1, None), (None, 1), (0, 1)]
    labels = spark.createDataFrame(marks, "doc_id bigint, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    found = document_toxicity(spark, str(tmp_path))
    assert found.count() == len(rows) and found.where(F.col("score").between(0, 1) & F.col("held_out").isNotNull()).count() == len(rows)
    nothing = fit(docs, labels.limit(0))
    assert scored(docs, nothing, ["doc_id"]).where("score >= 0.5").count() == 0
