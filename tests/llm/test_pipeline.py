"""The pipeline on a small corpus made up for the test, one document for each decision."""

from __future__ import annotations

import random

import corpus_pipeline
from refinery.llm.storage import read_table


def test_every_decision_takes_effect(spark, tmp_path):
    rng = random.Random(6)
    prose = lambda n: " ".join("".join(rng.choices("etaoinshr", k=rng.randint(2, 9))) for _ in range(n))
    question = prose(15)
    texts = [prose(80) for _ in range(40)]
    texts += [texts[0], texts[1].upper(), f"{prose(60)} {question} {prose(60)}", "too short", prose(60).replace(" ", " ### "), None]
    rows = [(i, t, "en", f"s{i % 2}", 0) for i, t in enumerate(texts)] + [(0, texts[0], "en", "s0", 0)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, question)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs, left = read_table(spark, str(tmp_path), "documents"), {}
    for name, stage in corpus_pipeline.STAGES[:4]:
        out = stage(spark, docs, str(tmp_path))
        assert out.columns == docs.columns
        docs = out.cache()
        left[name] = sorted(r.doc_id for r in docs.collect())
    assert left["quality_rules"] == [0, *range(43)]
    assert left["near_duplicates"] == [*range(40), 42]
    assert left["decontamination"] == [*range(40)]
    assert set(left["mixing"]) <= set(range(40)) and len(left["mixing"]) > 50
    assert sorted(r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()) == left["mixing"]
