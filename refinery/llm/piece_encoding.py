"""Texts as SentencePiece ids, each piece with the bytes of the original text it stands for.

A text is normalised first: at every place the longest prefix that the model's
character map knows is replaced, and each byte of the result remembers its
source. Pieces cut the normalised text, so the first and last byte of a piece
lead back to its span in the original.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from refinery.llm.columns import with_computed
from refinery.llm.storage import read_table

MODEL_FILE = "piece_bpe_32k.model"

#: Stands for a space in pieces.
_SPACE = "▁".encode()
_WORD = re.compile("▁*[^▁]+|▁+")

#: Words whose ids an encoder remembers, some 200 bytes each.
KNOWN_WORDS = 300_000

ENCODED = StructType([StructField("ids", BinaryType()), StructField("spans", BinaryType()), StructField("decoded", StringType())])


class Normaliser:
    """Text as a model's pieces spell it, with the source of every byte."""

    def __init__(self, model: ModelProto):
        if model.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError("models that mark the space after a word are not supported")
        spec = model.normalizer_spec
        self.squeeze = spec.remove_extra_whitespaces
        self.mark = _SPACE if spec.escape_whitespaces else b" "
        self.first = self.mark if spec.add_dummy_prefix else b""
        rules = SentencePieceNormalizer(normalizer_spec=spec).decompile() if spec.precompiled_charsmap else []
        # Symbols that a user defined stay as they are.
        own = [(p.piece, p.piece) for p in model.pieces if p.type == ModelProto.SentencePiece.USER_DEFINED]
        self.rules = ahocorasick.Automaton()
        for found, replacement in [*rules, *own]:
            # One character for each byte, so that positions are byte offsets.
            key = found.encode().decode("latin-1")
            self.rules.add_word(key, (len(key), replacement.encode()))
        if rules or own:
            self.rules.make_automaton()

    def __call__(self, text: str) -> tuple[bytes, np.ndarray, np.ndarray]:
        """The normalised text, where in the text's UTF-8 each of its bytes comes from, and where each source ends.

        The last array belongs to the bytes of the text: a replaced prefix is
        one source, which begins at its first byte.
        """
        result, at, ends = self._replaced(text.encode())
        if not text:
            return result, at, ends
        if self.squeeze:
            space = np.frombuffer(result, np.uint8) == ord(" ")
            keep = ~space
            keep[1:] |= ~space[:-1]  # the first space of a run, unless the text begins with it
            result, at = np.frombuffer(result, np.uint8)[keep].tobytes(), at[keep]
        if self.mark != b" ":
            at = np.repeat(at, np.where(np.frombuffer(result, np.uint8) == ord(" "), len(self.mark), 1))
            result = result.replace(b" ", self.mark)
        at = np.concatenate([np.full(len(self.first), at[0] if len(at) else 0), at])
        result = self.first + result
        while self.squeeze and result.endswith(self.mark):
            result = result[: -len(self.mark)]
        return result, at[: len(result)], ends

    def _replaced(self, source: bytes) -> tuple[bytes, np.ndarray, np.ndarray]:
        """The source after the character map, whose longest match counts at each place."""
        at = np.arange(len(source))
        ends = at + 1
        if not len(self.rules):
            return source, at, ends
        parts, done = [], 0
        copies = np.ones(len(source), np.int64)  # bytes of the result that come from each byte
        for last, (size, replacement) in self.rules.iter_long(source.decode("latin-1")):
            start, end = last + 1 - size, last + 1
            parts += [source[done:start], replacement]
            copies[start:end] = 0
            copies[start], ends[start] = len(replacement), end
            done = end
        return b"".join([*parts, source[done:]]), np.repeat(at, copies), ends


class KnownWords(dict):
    """The ids of words, as little-endian 32-bit integers; unknown words are encoded and most of them remembered."""

    def __init__(self, pieces: SentencePieceProcessor):
        self.pieces = pieces

    def __missing__(self, word: str) -> bytes:
        ids = self.pieces.encode(word, return_type="numpy").astype("<i4").tobytes()
        if len(self) < KNOWN_WORDS:
            self[word] = ids
        return ids


class PieceEncoder:
    """Encodes and decodes texts with a SentencePiece model."""

    def __init__(self, model: bytes):
        proto = ModelProto.FromString(model)
        self.normalise = Normaliser(proto)
        self.whole = SentencePieceProcessor(model_proto=model)
        self.sizes = np.array(
            [1 if p.type == ModelProto.SentencePiece.BYTE else len(p.piece.encode()) for p in proto.pieces], np.int64
        )
        self.covers_all = proto.trainer_spec.byte_fallback
        # If no piece goes on after a word's end, the words of a text can be encoded one by one.
        self.by_word = self.covers_all and not any("▁" in p.piece.lstrip("▁") for p in proto.pieces)
        # The same pieces for texts that are normalised already.
        spec = proto.normalizer_spec
        spec.precompiled_charsmap = b""
        spec.add_dummy_prefix = spec.remove_extra_whitespaces = spec.escape_whitespaces = False
        self.pieces = SentencePieceProcessor(model_proto=proto.SerializeToString())
        self.words = KnownWords(self.pieces)

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The ids of a text, and for each the start and end of its source in the text's UTF-8 bytes."""
        normal, at, ends = self.normalise(text)
        if self.by_word:
            ids = np.frombuffer(b"".join(map(self.words.__getitem__, _WORD.findall(normal.decode()))), "<i4")
        else:
            ids = self.pieces.encode(normal, return_type="numpy")
        sizes = self.sizes[ids]
        if not self.covers_all and (ids == self.pieces.unk_id()).any():  # as long as what they stand for
            sizes = np.array([len(p.encode()) for p in self.pieces.encode(normal.decode(), return_type=str)], np.int64)
        after = np.cumsum(sizes)
        spans = np.stack([at[after - sizes], ends[at[after - 1]]], axis=1)
        if len(ids) and after[0] == len(self.normalise.first):  # the added space alone has no source
            spans[0, 1] = spans[0, 0]
        return ids, spans

    def encoded(self, text: str | None) -> dict:
        """A row of ``ENCODED``: begin and end ids are added, with empty spans at both ends."""
        ids, spans = self.encode(text or "")
        size = len((text or "").encode())
        begin, end = self.whole.bos_id(), self.whole.eos_id()
        ids = np.concatenate([[begin], ids, [end]]).astype("<u4")
        spans = np.concatenate([[[0, 0]], spans, [[size, size]]]).astype("<u4")
        return {"ids": ids.tobytes(), "spans": spans.tobytes(), "decoded": self.whole.decode(ids.astype(np.int32))}


@lru_cache(1)
def _encoder(model: bytes) -> PieceEncoder:
    return PieceEncoder(model)


def with_pieces(docs: DataFrame, name: str, model_file: str, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` of ``docs`` (None: all) and a struct ``name`` with the text's pieces.

    ``ids`` has the ids and ``spans`` the start and end of each piece in the
    text's UTF-8 bytes, all as little-endian unsigned 32-bit integers;
    ``decoded`` is the text that the ids give back. A piece for one byte of a
    character has that byte as its span. NULL texts are empty: they have the
    begin and end ids only.
    """
    with open(model_file, "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())
    return with_computed(docs, text_col, name, ENCODED, lambda texts: list(map(_encoder(model.value).encoded, texts)), keep)


def document_pieces(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number and checksums of every document's SentencePiece ids, spans and decoded text."""
    model_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL_FILE)
    found = with_pieces(read_table(spark, tables_dir, "documents"), "found", model_file, keep=["doc_id"])
    return found.select(
        "doc_id",
        (F.octet_length("found.ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("found.ids", 256).alias("ids_sha256"),
        F.sha2(F.col("found.decoded").cast("binary"), 256).alias("decoded_sha256"),
        F.sha2("found.spans", 256).alias("spans_sha256"),
    )
