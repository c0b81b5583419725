"""Pieces with their source spans, against the library's own encoding and normalisation."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from refinery.llm import piece_encoding
from refinery.llm.piece_encoding import MODEL_FILE, PieceEncoder, document_pieces, with_pieces

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def made_up_texts(n=1500):
    rng = random.Random(3)
    bits = ["a", " ", "  ", "\t", "\n", "㎏", "ａ", "é", "é", "ﬁ", "x", "日本", "🧿", "̀", "　", "½", "▁", "\x01", "\x00"]
    bits += ["가", "가", "ｶﾞ", "...", "​", "The", " the", "42", "</s>", "<0x41>", "straße"]
    return ["", " ", "   ", "\x01", *("".join(rng.choices(bits, k=rng.randint(1, 25))) for _ in range(n))]


def model(character_map=False, squeeze=False, own_symbols=(), byte_fallback=True):
    with open(MODEL, "rb") as f:
        proto = ModelProto.FromString(f.read())
    if character_map:
        rules = SentencePieceNormalizer(rule_name="nmt_nfkc")
        proto.normalizer_spec.ParseFromString(rules.serialized_normalizer_spec())
    proto.normalizer_spec.remove_extra_whitespaces = squeeze
    for symbol in own_symbols:
        proto.pieces.add(piece=symbol, score=0, type=ModelProto.SentencePiece.USER_DEFINED)
    if not byte_fallback:
        proto.trainer_spec.byte_fallback = False
        for piece in proto.pieces:
            if piece.type == ModelProto.SentencePiece.BYTE:
                piece.type = ModelProto.SentencePiece.UNUSED
    return proto.SerializeToString()


CASES = {
    "as given": {},
    "squeezed": {"squeeze": True},
    "character map": {"character_map": True},
    "character map, squeezed": {"character_map": True, "squeeze": True},
    "own symbols": {"character_map": True, "own_symbols": ["㎏", "x..."]},
    "unknown characters": {"byte_fallback": False},
}


@pytest.mark.parametrize("case", CASES)
def test_ids_equal_the_library(monkeypatch, case):
    monkeypatch.setattr(piece_encoding, "KNOWN_WORDS", 100)
    proto = model(**CASES[case])
    library, encoder = SentencePieceProcessor(model_proto=proto), PieceEncoder(proto)
    for text in made_up_texts():
        ids, spans = encoder.encode(text)
        assert ids.tolist() == library.encode(text), text
        assert len(spans) == len(ids) and (spans[:, 0] <= spans[:, 1]).all() and (np.diff(spans, axis=0) >= 0).all()


def test_spans_lead_back_to_the_text():
    with open(MODEL, "rb") as f:
        encoder = PieceEncoder(f.read())
    for text in made_up_texts():
        source = text.encode()
        ids, spans = encoder.encode(text)
        assert b"".join(source[a:b] for a, b in spans.tolist()) == source
        for i, (a, b) in zip(ids.tolist(), spans.tolist()):
            piece = encoder.whole.id_to_piece(i).replace("▁", " ")
            said = bytes([int(piece[3:5], 16)]) if encoder.whole.is_byte(i) else piece.encode()
            assert source[a:b].replace("▁".encode(), b" ") in (said, said.removeprefix(b" "))


def test_spans_cover_replaced_characters():
    encoder = PieceEncoder(model(character_map=True, squeeze=True))
    text = "  5 ㎏  of ｶﾞ "
    ids, spans = encoder.encode(text)
    pieces = dict(zip([encoder.whole.id_to_piece(i) for i in ids.tolist()], spans.tolist()))
    of = lambda part: [len(text[: text.index(part)].encode()), len(text[: text.index(part) + len(part)].encode())]
    assert pieces["5"] == of("5") and pieces["▁kg"] == of(" ㎏") and pieces["▁of"] == of("  of")
    assert pieces["ガ"] == of("ｶﾞ")


def test_job_over_whole_documents(spark, tmp_path):
    texts = [None, *made_up_texts(300), "word " * 60_000]
    rows = [(i, t) for i, t in enumerate(texts)] + [(5, texts[5]), (None, "no id")]
    spark.createDataFrame(rows, "doc_id bigint, text string").repartition(4).write.parquet(f"{tmp_path}/documents.parquet")
    library = SentencePieceProcessor(model_file=MODEL)
    found = document_pieces(spark, str(tmp_path)).collect()
    assert len(found) == len(rows)
    for r in found:
        ids = library.encode("no id" if r.doc_id is None else texts[r.doc_id] or "", add_bos=True, add_eos=True)
        want = [np.array(ids, "<u4").tobytes(), library.decode(ids).encode()]
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (len(ids), *(hashlib.sha256(w).hexdigest() for w in want))


def test_other_columns_stay_and_empty_tables_pass(spark):
    docs = spark.createDataFrame([("a b", 5)], "text string, ids int")
    row = with_pieces(docs, "found", MODEL).first()
    assert (row.text, row.ids, row.found.decoded) == ("a b", 5, "a b")
    assert np.frombuffer(row.found.spans, "<u4").reshape(-1, 2).tolist() == [[0, 0], [0, 1], [1, 3], [3, 3]]
    assert with_pieces(docs.limit(0), "found", MODEL).count() == 0
