"""Anchor expansion against plain regular expressions. All addresses and numbers are made up."""

from __future__ import annotations

import hashlib
import random
import re

from refinery.llm.personal_data import BASE_KINDS, document_personal_data, passes_luhn, personal_data, personal_spans

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    def valid(kind, found):
        digits = re.sub("[^0-9]", "", found)
        return {
            "email": True,
            "ip": kind == "ip" and all(int(p) <= 255 for p in found.split(".")),
            "card": 16 <= len(digits) <= 19 and passes_luhn(digits),
            "phone": 8 <= len(digits) <= 15,
        }[kind]

    return [(k, *m.span()) for k in BASE_KINDS for m in re.finditer(PLAIN[k], text) if valid(k, m[0])]


def base(text):
    return [s for s in personal_spans(text) if s[0] in BASE_KINDS]


def test_luhn():
    assert passes_luhn("4111111111111111") and not passes_luhn("4111111111111112")


def test_random_texts_match_regular_expressions():
    rng = random.Random(11)
    bits = ["a", "é", "@", ".", "..", "1", "25", "256", "0007", "+", "+1", " ", "-", "(", ")", "b.c", "%", "\n", "x@y.z", "1.2.3.4", "+1 (555) 010-9999", "4111 1111-11111111", "日本"]
    for _ in range(6000):
        text = "".join(rng.choices(bits, k=rng.randint(1, 25)))
        assert base(text) == plain_spans(text), text


def test_schemes_and_cues():
    text = 'see ftp://user:pw@host.example/x and Token = "00aa11bb22cc" but account of the day'
    found = {k: text[a:b] for k, a, b in personal_spans(text) if k not in BASE_KINDS}
    assert found == {"login": "ftp://user:pw@host.example", "account": "00aa11bb22cc"}


def test_words_between_cue_and_value():
    for text, value in {
        "account number: 12345678": "12345678",
        "Account No. 12345678 was closed": "12345678",
        "ACCOUNT NUMBER IS 12345678": "12345678",
        "Konto Nr.12345678": "12345678",
        "my IBAN is DE89 3704 0044 0532 0130 00 and": "DE89 3704 0044 0532 0130 00",
        "the account holder 12345678": "12345678",
        "secret key: ABCD EFGH-1234 5678": "ABCD EFGH-1234 5678",
        "token abcdefab-1234-5678": "abcdefab-1234-5678",
        "account since 2019": None,
    }.items():
        assert [text[a:b] for k, a, b in personal_spans(text) if k == "account"] == ([value] if value else []), text


def test_very_long_runs_stay_linear():
    for text in ("1" * 300_000, "a" * 300_000 + "@", "a@" * 150_000, "1." * 150_000, "+1" * 150_000, "1 " * 150_000):
        personal_spans(text)


def test_rows_keep_their_ids(spark):
    rows = [(1, "a@b.cd", "x"), (1, "a@b.cd", "x"), (None, None, "x"), (2, "", None)]
    found = personal_data(spark.createDataFrame(rows, "doc_id bigint, text string, personal_spans string"))
    assert sorted((r.doc_id or 0, len(r.personal_spans)) for r in found.collect()) == [(0, 0), (1, 1), (1, 1), (2, 0)]
    assert personal_data(found.limit(0).selectExpr("doc_id", "'' text")).count() == 0


def test_document_digests(spark, tmp_path):
    text = "4111 1111 1111 1111 from b@c.de, a@b.cd at 10.0.0.1 or +1 (555) 010-9999"
    spark.createDataFrame([(1, text), (2, "clean")], "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    one, two = document_personal_data(spark, str(tmp_path)).orderBy("doc_id").collect()
    listed = ",".join(f"{k}:{a}:{b}" for k, a, b in plain_spans(text))
    assert (one.n_email, one.n_ip, one.n_card, one.n_phone, one.spans) == (2, 1, 1, 1, listed)
    assert one.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
    assert two.base_sha256 == hashlib.sha256(b"").hexdigest() and two.spans == ""
