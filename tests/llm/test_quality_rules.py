"""Text measures against plain Python, and cutoffs that follow the data."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from refinery.llm.quality_rules import (
    BUCKET_GROWTH,
    MIN_WORDS,
    base_failed,
    document_quality_rules,
    good_documents,
    judged,
    measures,
    quartiles,
    sketches,
)

SCHEMA = "doc_id bigint, text string, lang string, source string, counts int, kept string"


def plain_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    covered = {i + k for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for k in range(8)}
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_repeat_words": len(covered),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
    }


def test_measures_match_plain_python(spark):
    rng = random.Random(2)
    texts = [None, "", " \n\t ", "one", "a " * 8, "a " * 9, "\x1c\x85 b", "𝒳y ñ\n𝒳y ñ\n\n"]
    for _ in range(150):
        vocabulary = rng.choice(["ab", "abcdefgh", "é#|<"])
        texts.append("".join(rng.choice(vocabulary) + rng.choice(["", " ", "\n", "\t "]) for _ in range(rng.randint(1, 120))))
    phrase = " ".join(map(str, range(12)))
    texts += [f"{phrase} x {phrase}\n{phrase}", "line\n" * 20000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").repartition(4)
    for r in docs.select("text", measures(F.col("text")).alias("m")).collect():
        assert r.m.asDict() == plain_measures(r.text), r.text and r.text[:200]


def prose(rng, n=60):
    return " ".join("".join(rng.choices("etaoin", k=rng.randint(2, 8))) for _ in range(n))


def test_cutoffs_follow_language_and_source(spark):
    # Made-up sources: code is full of symbols, where prose has none.
    rng = random.Random(4)
    rows = [(i, prose(rng), "en", "prose", 1, "x") for i in range(60)]
    rows += [(100 + i, prose(rng).replace(" ", " < ", 20 + i % 9), "en", "code", 1, "x") for i in range(60)]
    rows += [(200, prose(rng).replace(" ", " < ", 24), "en", "prose", 1, "x"), (201, prose(rng), None, None, 1, "x")]
    rows += [(202, "too short", "en", "prose", 1, "x"), (203, prose(rng, 12) * 5, "en", "prose", 1, "x"), (204, None, None, "y", 1, "x")]
    docs = spark.createDataFrame(rows + rows[:1], SCHEMA)
    kept = good_documents(docs)
    assert kept.columns == docs.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter([r[0] for r in rows if r[0] < 200 or r[0] == 201] + [0])
    assert good_documents(docs.limit(0)).count() == 0


def test_a_source_full_of_junk_does_not_keep_it(spark):
    # Made-up junk: two symbols after every word, in 40 % of a large source and as the only text of a small one.
    rng = random.Random(6)
    rows = [(i, prose(rng), "en", f"site{i % 4}", 1, "x") for i in range(200)]
    rows += [(1000 + i, prose(rng), "en", "hot", 1, "x") for i in range(90)]
    rows += [(2000 + i, prose(rng).replace(" ", "#| "), "en", "hot", 1, "x") for i in range(60)]
    rows += [(3000, prose(rng).replace(" ", "#| "), "en", "small", 1, "x"), (3001, prose(rng).replace(" ", "#| "), "xx", "y", 1, "x")]
    kept = good_documents(spark.createDataFrame(rows, SCHEMA))
    assert sorted(r.doc_id for r in kept.collect()) == [r[0] for r in rows if r[0] < 2000]


def test_a_group_that_fails_the_fixed_rules_keeps_nothing(spark):
    docs = spark.createDataFrame([(1, "short", "en", "a", 1, "x")], SCHEMA)
    found = judged(docs.withColumn("n", measures(F.col("text"))), "n", "verdict").withColumn("failed", base_failed(F.col("n"))).first()
    assert found.failed and found.verdict is False


def test_quartiles_lie_in_the_bucket_of_the_exact_ones(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["en", "de", None]), rng.choice(["a", None]), rng.choice([0, 0, rng.randint(1, 400)])) for _ in range(900)]
    counts = "named_struct('n_words', 100L, 'word_chars', 500L, 'n_symbols', n, 'n_repeat_words', 0L, 'n_lines', 1L, 'n_dup_lines', 0L)"
    docs = spark.createDataFrame(rows, "lang string, source string, n bigint").selectExpr("lang", "source", f"{counts} AS counts")
    found = {(r.level, r.lang, r.source): r for r in quartiles(sketches(docs, "counts")).collect()}
    assert len(found) == 6 + 3 + 1
    for (level, lang, source), r in found.items():
        values = sorted(n / 100 for of, at, n in rows if level == 3 or (of == lang and (level == 1 or at == source)))
        assert r.rows == len(values) and list(r.repeated_lines) == [0, 0]
        for quarter, value in zip((1, 3), r.symbols_per_word):
            exact = values[-(-quarter * len(values) // 4) - 1]
            assert exact / BUCKET_GROWTH <= value <= exact * BUCKET_GROWTH


def test_job_counts_and_verdicts(spark, tmp_path):
    rng = random.Random(9)
    texts = [prose(rng) for _ in range(30)] + [None, "", "too short", prose(rng, 12) * 5, prose(rng).replace(" ", "#| "), prose(rng, 100_000)]
    rows = [(i, t, "en", "web") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    found = document_quality_rules(spark, str(tmp_path)).orderBy("doc_id").collect()
    for r, text in zip(found, texts, strict=True):
        plain = plain_measures(text)
        names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
        assert r[1:6] == tuple(plain[n] for n in names)
        assert r.base_failed == (r.n_words < MIN_WORDS or 100 * r.n_repeat_words > 30 * r.n_words)
    assert [r.doc_id for r in found if r.kept] == [*range(30), 35]
