"""Wavelet matrices against plain lists, and whole documents against the tokenizer."""

from __future__ import annotations

import os
import random
import struct
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from refinery.llm import token_index
from refinery.llm.token_index import (
    Encoder,
    WaveletMatrix,
    count_token,
    document_token_index,
    find_token,
    indexed_documents,
    tokens_at,
    write_token_index,
)

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], token_index.TOKENIZER_FILE)


@pytest.fixture
def small_steps(monkeypatch):
    """Several stored counts in a short sequence."""
    monkeypatch.setattr(token_index, "STEP", 4)


@pytest.mark.usefixtures("small_steps")
@pytest.mark.parametrize(("length", "levels"), [(0, 1), (1, 1), (7, 3), (64, 2), (1000, 5), (4096, 3), (9001, 16)])
def test_wavelet_matrix_answers_like_a_list(length, levels):
    ids = np.random.default_rng(length).integers(0, 2**levels, length).astype(np.uint32)
    built = WaveletMatrix.of(ids, levels)
    matrix = WaveletMatrix.from_bytes(built.planes.tobytes(), levels, length, built.ones.tobytes())
    plain = ids.tolist()
    assert matrix.ids().tolist() == plain
    for at in range(0, length, 1 + length // 50):
        assert matrix.token(at) == plain[at]
        assert matrix.count(plain[at], at) == plain[:at].count(plain[at])
        assert matrix.find(plain[at], plain[:at].count(plain[at])) == at
    for token in (0, 2**levels - 1, 2**levels):
        assert matrix.count(token) == plain.count(token)
        assert matrix.find(token, plain.count(token)) == -1


def made_up_texts():
    rng = random.Random(9)
    bits = ["a", "it's", " ", "  ", "\n", "\t", " ", " ", "\x00", "\x1c", "\x1f", "\x85", "42", "été", "日本", "!?", "'", "<|endoftext|>", "🙂", " the", "Wort", ".", "\n\n", "ÿ", "×", "_", "s"]
    return [None, "", " ", "\n ", *("".join(rng.choices(bits, k=rng.randint(1, 30))) for _ in range(3000))]


def coded(texts):
    plain = Tokenizer.from_file(TOKENIZER)
    return [b"".join(struct.pack("<I", i) for i in plain.encode(t or "", add_special_tokens=False).ids) for t in texts]


def test_encoder_equals_the_tokenizer_on_whole_texts(monkeypatch):
    monkeypatch.setattr(token_index, "KNOWN_PIECES", 50)
    with open(TOKENIZER, encoding="utf-8") as f:
        encoder = Encoder(f.read())
    texts = made_up_texts()
    assert encoder.cuts and list(encoder.encode(texts)) == coded(texts)


def test_encoder_remembers_pieces_from_chunk_to_chunk(monkeypatch):
    monkeypatch.setattr(token_index, "CHUNK_CHARS", 300)
    monkeypatch.setattr(token_index, "KNOWN_PIECES", 200)
    monkeypatch.setattr(token_index, "KNOWN_WORDS", 20)
    with open(TOKENIZER, encoding="utf-8") as f:
        encoder = Encoder(f.read())
    texts = made_up_texts()
    assert list(encoder.encode(texts)) == coded(texts)
    assert len(encoder.pieces) == len(encoder.ids) == 200 and len(encoder) == 20


def test_encoder_remembers_a_piece_in_under_100_bytes(monkeypatch):
    monkeypatch.setattr(token_index, "KNOWN_WORDS", 1000, raising=False)
    with open(TOKENIZER, encoding="utf-8") as f:
        encoder = Encoder(f.read())
    rng = random.Random(4)
    # Made-up words.
    text = " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=8)) for _ in range(30_000))
    before = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        assert sum(map(len, encoder.encode([text]))) > 0
        held = tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes() - before
    finally:
        tracemalloc.stop()
    assert held < 100 * 30_000


def test_documents_in_ascending_order(spark):
    texts = made_up_texts()[:300]
    rows = [(i * 37 % 300 - 5, t, 1, "x") for i, t in enumerate(texts)] + [(3, "again", 1, "x"), (3, "again", 1, "x"), (None, "no id", 1, "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, shard int, planes string").repartition(5)
    found = sorted(indexed_documents(docs, TOKENIZER).collect(), key=lambda r: r.start)
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
    assert [r.doc_id for r in found] == [r[0] for r in ordered]
    start = 0
    for r, ids in zip(found, coded([r[1] for r in ordered])):
        ids += struct.pack("<I", 2)
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids) // 4, zlib.crc32(ids))
        start += len(ids) // 4


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert document_token_index(spark, str(tmp_path)).count() == 0


def test_lookups_over_all_blocks_and_one_shard(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_index, "BLOCK_TOKENS", 500)
    texts = made_up_texts()[:1500]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(3)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # so small a table would be one shard
    write_token_index(docs, f"{tmp_path}/index", TOKENIZER)
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    index = spark.read.parquet(f"{tmp_path}/index")
    plain = np.frombuffer(b"".join(ids + struct.pack("<I", 2) for ids in coded(texts)), "<u4").tolist()
    last = index.agg({"shard": "max"}).first()[0]
    assert index.count() > 10 and last > 0
    size = index.where(f"shard = {last}").agg({"n_tokens": "sum"}).first()[0]
    for part, ids in [(index, plain), (index.where(f"shard = {last}"), plain[-size:])]:
        places = [0, 499, 500, len(ids) // 2, len(ids) - 1, len(ids)]
        assert dict(tokens_at(part, places).collect()) == {p: ids[p] for p in places[:-1]}
        at = [i for i, token in enumerate(ids) if token == 2]
        assert count_token(part, 2).agg({"n_tokens": "sum"}).first()[0] == len(at)
        assert [r.place for n in (0, len(at) // 2, len(at)) for r in find_token(part, 2, n).collect()] == [at[0], at[len(at) // 2]]
