"""SimHash near duplicates against all-pairs comparison and hand-made fingerprints."""

from __future__ import annotations

from collections import Counter
from itertools import combinations, combinations_with_replacement

import numpy as np
import xxhash

from refinery.llm.components import components
from refinery.llm.simhash import (
    document_near_duplicates,
    fingerprint,
    linked_fingerprints,
    near_duplicates,
    search_keys,
    segment_choices,
    without_near_duplicates,
)

SCHEMA = "doc_id bigint, text string, component_id string, key int"


def plain_fingerprint(text):
    words = [w for w in (text or "").encode().lower().translate(bytes.maketrans(b"\t\n\v\f\r", b"     ")).split(b" ") if w]
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints: dict) -> dict:
    root = {i: i for i in prints}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in combinations(prints, 2):
        if (prints[a] ^ prints[b]).bit_count() <= 3:
            low, high = sorted((find(a), find(b)))
            root[high] = low
    return {i: find(i) for i in prints}


def test_some_choice_of_segments_survives_any_three_errors():
    for hit in combinations_with_replacement(range(5), 3):
        errors = Counter(hit)
        assert any(not errors[a] and not errors[b] and errors[c] <= 1 for a, b, c in segment_choices())


def test_every_pattern_of_up_to_three_errors_shares_a_key():
    rng = np.random.default_rng(7)
    value = rng.integers(0, 2**64, 1, dtype=np.uint64)[0]
    masks = [sum(1 << b for b in bits) for n in range(4) for bits in combinations(range(64), n)]
    others = value ^ np.array(masks, np.uint64)
    keys, rows = search_keys(others, nearby=True)
    met = np.unique(rows[np.isin(keys, search_keys(np.array([value]), nearby=False)[0])])
    assert len(met) == len(others)


def test_links_equal_all_pairs(spark):
    rng = np.random.default_rng(3)
    centres = rng.integers(-(2**63), 2**63 - 1, 20)
    flips = [int(np.bitwise_xor.reduce(1 << rng.integers(0, 62, 2))) for _ in range(300)]
    prints = sorted({int(centres[i % 20]) ^ f for i, f in enumerate(flips)} | {0, -1, 7})
    df = spark.createDataFrame([(p,) for p in prints], "fingerprint bigint").repartition(5)
    got = {tuple(r) for r in linked_fingerprints(df).collect()}
    assert got == {(a, b) for a, b in combinations(prints, 2) if ((a ^ b) & (2**64 - 1)).bit_count() <= 3}


def test_search_keys_are_not_sent_to_every_task(spark, capsys):
    # Each fingerprint has dozens of keys, which Spark doesn't know of when it plans the join.
    linked_fingerprints(spark.range(1000).withColumnRenamed("id", "fingerprint")).explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(100, 180)]
    star = [(5, i) for i in range(200, 400)] + [(5, 5), (None, 5)]
    found = components(spark.createDataFrame(chain + star, "a bigint, b bigint"))
    assert dict(found.collect()) == {**{i: 100 for i in range(101, 181)}, **{i: 5 for i in range(200, 400)}}


def test_documents_match_plain_python(spark):
    # Texts made up for the test: copies, near copies, odd white space, no words at all.
    body = " ".join(f"word{i * i % 97}" for i in range(400))
    texts = [None, "", " \n\t", "One", "one", "One  two", body, body.upper(), body + " tail", "x " + body, "é\x0bÉ\x1cz   a", "a b c"]
    texts += [f"{body[: 40 * i]} cut {body[40 * i :]}" for i in range(20)]
    rows = [(i, t, "clash", 1) for i, t in enumerate(texts)]
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    assert {r.doc_id: r.fingerprint % 2**64 for r in found} == prints
    assert {r.doc_id: r.component_id for r in found} == plain_components(prints)


def test_repeated_rows_null_ids_and_empty_tables(spark):
    rows = [(3, "same text here", "", 1)] * 3 + [(None, "same text here", "", 1), (None, "another one entirely", "", 1)]
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found) == [(0, 0), (0, 3), (3, 3), (3, 3), (3, 3)]
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_a_shingle_longer_than_the_text_is_the_whole_text():
    assert fingerprint("One two", 3) == xxhash.xxh64_intdigest(b"one two", seed=42)


def test_one_document_of_each_component_stays(spark):
    rows = [(3, "same text here", "", 1), (7, "Same text HERE", "", 1), (3, "same text here", "", 1), (9, "quite another one", "x", 2), (None, None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id or 0 for r in kept.collect()) == [0, 3, 9]


def test_job_gives_hex_fingerprints(spark, tmp_path):
    long = " ".join(f"w{i}" for i in range(100_000))
    texts = [None, "", "One two three four", "one TWO three  four", "other words altogether here", long, f"{long} end"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = document_near_duplicates(spark, str(tmp_path)).orderBy("doc_id").collect()
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    assert [r.fingerprint for r in found] == [f"{p:016x}" for p in prints.values()]
    assert {r.doc_id: r.component_id for r in found} == plain_components(prints)
