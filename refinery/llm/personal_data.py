"""Personal data in text, found from anchors.

An Aho-Corasick automaton runs over each text once and stops at anchors:
at-signs, digits, plus signs, address schemes and words that announce an
identifier. From each anchor a small parser for that kind of data finds the
boundaries and checks the value. Text without anchors costs nothing more.
"""

from __future__ import annotations

import re
from functools import cache

import ahocorasick
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from refinery.llm.columns import with_computed
from refinery.llm.storage import read_table

#: Kinds of plain personal data, then those found by scheme or cue, in reporting order.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "login", "account")

#: Words before an account number, key or password, in the languages of the texts.
CUES = (
    "account", "iban", "passport", "password", "secret", "ssn", "token", "api_key", "api key",
    "konto", "kontonummer", "passwort", "compte", "mot de passe", "cuenta", "contraseña",
)

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DIGITS = frozenset("0123456789")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SCHEME = re.compile(r"[A-Za-z][A-Za-z0-9+.-]*\Z")
_LOGIN = re.compile(r"[^\s/?#@:]+:[^\s/?#@]+@[A-Za-z0-9.-]*[A-Za-z0-9]")

#: Words that may stand between a cue and its value, in the languages of the texts.
_BETWEEN = "number|numbers|num|no|nr|id|key|code|is|was|are|nummer|ist|lautet|war|numéro|numero|número|est|es|n°|nº|núm"
_ACCOUNT = re.compile(
    rf"[\s:=#\"']{{1,8}}(?:(?i:{_BETWEEN})(?:\.[\s:=#\"']{{0,8}}|[\s:=#\"']{{1,8}})){{0,4}}"
    r"([A-Za-z0-9](?:[ -]?[A-Za-z0-9]){5,63})(?![A-Za-z0-9])"
)
#: Words around a value: they have no digit, and small letters, unlike the groups of a key.
_WORDS_BEFORE = re.compile(r"(?:(?=[A-Z]*[a-z])[A-Za-z-]+ )+")
_WORDS_AFTER = re.compile(r"(?: (?=[A-Z]*[a-z])[A-Za-z-]+)+\Z")


def passes_luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[-1::-2]) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _email(text: str, at: int, after: int) -> tuple[int, int, bool] | None:
    # The part before the at-sign reaches back to the last other character, at-sign or match.
    low = max(after, text.rfind("@", after, at) + 1)
    start = low + len(text[low:at].rstrip(_LOCAL))
    domain = _DOMAIN.match(text, at + 1) if start < at else None
    return (start, domain.end(), True) if domain else None


def _ip(text: str, at: int, after: int) -> tuple[int, int, bool] | None:
    if at and text[at - 1] in _DIGITS:
        return None
    found = _IP.match(text, at)
    valid = found and all(len(p) <= 3 and int(p) <= 255 for p in (p.lstrip("0") or "0" for p in found[0].split(".")))
    return (at, found.end(), valid) if found else None


def _card(text: str, at: int, after: int) -> tuple[int, int, bool] | None:
    found = _CARD.match(text, at)
    if not found:
        return None
    digits = found[0].replace(" ", "").replace("-", "")
    return at, found.end(), 16 <= len(digits) <= 19 and passes_luhn(digits)


def _phone(text: str, at: int, after: int) -> tuple[int, int, bool] | None:
    found = _PHONE.match(text, at)
    return (at, found.end(), 8 <= sum(c in _DIGITS for c in found[0]) <= 15) if found else None


def _login(text: str, at: int, after: int) -> tuple[int, int, bool] | None:
    """A web address with a user name and password, from the ``://`` at ``at``."""
    scheme = _SCHEME.search(text, max(after, at - 16), at)
    found = _LOGIN.match(text, at + 3) if scheme else None
    return (scheme.start(), found.end(), True) if found else None


def _account(text: str, at: int, after: int) -> tuple[int, int, bool] | None:
    """The number or key after a cue that ends before ``at``; it has six characters or more, four of them digits."""
    found = _ACCOUNT.match(text, at)
    if not found:
        return None
    start, end = found.span(1)
    if before := _WORDS_BEFORE.match(text, start, end):
        start = before.end()
    if behind := _WORDS_AFTER.search(text, start, end):
        end = behind.start()
    value = text[start:end]
    return start, end, sum(c in _DIGITS for c in value) >= 4 and sum(c.isalnum() for c in value) >= 6


@cache
def _anchors() -> ahocorasick.Automaton:
    """Automaton whose matches name the parsers to try and the anchor's length."""
    found = ahocorasick.Automaton()
    found.add_word("@", (1, (("email", _email),)))
    found.add_word("+", (1, (("phone", _phone),)))
    found.add_word("://", (3, (("login", _login),)))
    for digit in sorted(_DIGITS):
        found.add_word(digit, (1, (("ip", _ip), ("card", _card))))
    for cue in CUES:
        for form in {cue, cue.capitalize(), cue.upper()}:
            found.add_word(form, (0, (("account", _account),)))
    found.make_automaton()
    return found


def personal_spans(text: str | None) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of every find in a text, by kind as in ``KINDS``, then by start.

    Finds of one kind never overlap. A candidate that fails its check still
    uses up its characters.
    """
    after = dict.fromkeys(KINDS, 0)
    found: dict[str, list] = {kind: [] for kind in KINDS}
    for last, (length, parsers) in _anchors().iter(text or ""):
        at = last + 1 - length
        for kind, parse in parsers:
            if at >= after[kind] and (span := parse(text, at, after[kind])):
                after[kind] = span[1]
                if span[2]:
                    found[kind].append((kind, span[0], span[1]))
    return [span for kind in KINDS for span in found[kind]]


SPANS = ArrayType(StructType([StructField("kind", StringType()), StructField("start", LongType()), StructField("end", LongType())]))


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, spans)`` for every row; offsets are code points, the end exclusive. NULL counts as empty."""

    def spans(texts: list) -> list:
        return [[dict(zip(("kind", "start", "end"), s)) for s in personal_spans(t)] for t in texts]

    return with_computed(docs, text_col, "personal_spans", SPANS, spans, keep=[id_col])


def _of_kinds(spans: Column, *kinds: str) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: counts and positions, with a digest of the plain kinds."""
    found = personal_data(read_table(spark, tables_dir, "documents"))
    spans = F.col("personal_spans")
    counts = [F.size(_of_kinds(spans, kind)).cast("bigint").alias(f"n_{kind}") for kind in BASE_KINDS]
    digest = F.sha2(_listed(_of_kinds(spans, *BASE_KINDS)), 256).alias("base_sha256")
    return found.select("doc_id", *counts, digest, _listed(spans).alias("spans"))
