"""Token ids of a corpus, stored as searchable compressed files.

Documents are sorted by id, encoded, and written in blocks. Each block is a
wavelet matrix: one plane of bits for every bit of an id, sorted stably from
plane to plane. With counts of set bits stored beside them, the planes answer
three questions without unpacking the block: which token stands at a position,
how often a token occurs before one, and where its n-th occurrence is.

A block is a row of a Parquet file, one file per shard, so Spark commits,
recomputes and reads shards like any other table. ``tokens_at``,
``count_token`` and ``find_token`` answer for the rows of an index they are
given: all of it, or one shard.
"""

from __future__ import annotations

import json
import os
import re
import struct
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from refinery.llm.storage import new_path, read_table, stored

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2

#: Tokens after which a block ends; a longer document makes a longer block.
BLOCK_TOKENS = 1 << 18

#: Bytes of a plane between two stored counts of its set bits.
STEP = 512

#: Pieces of text whose ids an encoder remembers, some 40 bytes each.
KNOWN_PIECES = 1_000_000

#: Words kept apart for new pieces that contain them, some 200 bytes each.
KNOWN_WORDS = 100_000

#: Characters of text that are cut into pieces together; a longer text is cut alone.
CHUNK_CHARS = 8_000_000


def _narrowest(levels: int) -> type:
    """The smallest type for ids of so many bits."""
    return np.uint16 if levels <= 16 else np.uint32


class WaveletMatrix:
    """A sequence of ids below ``2 ** len(planes)``, as planes of packed bits.

    ``ones`` has the number of set bits before every ``STEP`` bytes of each
    plane and, last, in all of it. Only ``ids`` works without it.
    """

    def __init__(self, planes: np.ndarray, length: int, ones: np.ndarray | None = None):
        self.planes, self.length, self.ones = planes, length, ones

    @classmethod
    def of(cls, ids: np.ndarray, levels: int) -> WaveletMatrix:
        planes = np.zeros((levels, (len(ids) + 7) // 8), np.uint8)
        ids = ids.astype(_narrowest(levels))
        for level in range(levels):
            ones = ids & ids.dtype.type(1 << (levels - 1 - level)) != 0
            planes[level] = np.packbits(ones, bitorder="little")
            # Much faster here than indexing with a mask.
            ids = np.concatenate([np.compress(~ones, ids), np.compress(ones, ids)])
        ones = np.zeros((levels, 1 - (-planes.shape[1] // STEP)), np.uint32)
        if len(ids):
            steps = np.arange(0, planes.shape[1], STEP)
            np.cumsum(np.add.reduceat(np.bitwise_count(planes), steps, axis=1, dtype=np.uint32), axis=1, out=ones[:, 1:])
        return cls(planes, len(ids), ones)

    @classmethod
    def from_bytes(cls, planes: bytes, levels: int, length: int, ones: bytes | None = None) -> WaveletMatrix:
        counts = None if ones is None else np.frombuffer(ones, "<u4").reshape(levels, -1)
        return cls(np.frombuffer(planes, np.uint8).reshape(levels, (length + 7) // 8), length, counts)

    def ids(self) -> np.ndarray:
        """The whole sequence, put back in order plane by plane from the last."""
        levels = len(self.planes)
        found = np.zeros(self.length, _narrowest(levels))
        for level in reversed(range(levels)):
            ones = np.unpackbits(self.planes[level], count=self.length, bitorder="little").astype(bool)
            zeros, after = np.flatnonzero(~ones), found
            after[len(zeros) :] |= found.dtype.type(1 << (levels - 1 - level))
            found = np.empty_like(after)
            found[zeros] = after[: len(zeros)]
            found[np.flatnonzero(ones)] = after[len(zeros) :]
        return found

    def _ones_before(self, level: int, at: int) -> int:
        byte, bit = at >> 3, at & 7
        step = byte // STEP
        found = int(self.ones[level, step]) + int(np.bitwise_count(self.planes[level, step * STEP : byte]).sum(dtype=np.int64))
        return found + (int(self.planes[level, byte]) & ((1 << bit) - 1)).bit_count() if bit else found

    def _moved(self, level: int, at: int, one: int) -> int:
        """Where position ``at`` goes on the next plane if its bit is ``one``."""
        ones = self._ones_before(level, at)
        return self.length - int(self.ones[level, -1]) + ones if one else at - ones

    def token(self, at: int) -> int:
        """The id at a position."""
        if not 0 <= at < self.length:
            raise IndexError(at)
        found = 0
        for level in range(len(self.planes)):
            one = int(self.planes[level, at >> 3]) >> (at & 7) & 1
            found, at = found << 1 | one, self._moved(level, at, one)
        return found

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where the occurrences of an id before ``end`` lie behind the last plane."""
        start = 0
        for level in range(len(self.planes)):
            one = token >> (len(self.planes) - 1 - level) & 1
            start, end = self._moved(level, start, one), self._moved(level, end, one)
        return start, end

    def count(self, token: int, end: int | None = None) -> int:
        """Occurrences of an id before position ``end`` (None: in all)."""
        if token >> len(self.planes):
            return 0
        start, after = self._range(token, self.length if end is None else end)
        return after - start

    def find(self, token: int, n: int) -> int:
        """The position of occurrence ``n`` of an id, counted from 0; -1 if there are fewer."""
        if not 0 <= n < self.count(token):
            return -1
        at = self._range(token, 0)[0] + n
        for level in reversed(range(len(self.planes))):
            one = token >> (len(self.planes) - 1 - level) & 1
            before = self.ones[level].astype(np.int64)
            if one:
                at -= self.length - int(before[-1])
            else:
                before = np.minimum(np.arange(len(before)) * (8 * STEP), self.length) - before
            step = int(np.searchsorted(before, at, side="right")) - 1
            bits = np.unpackbits(self.planes[level, step * STEP : (step + 1) * STEP], bitorder="little")
            at = step * STEP * 8 + int(np.flatnonzero(bits == one)[at - int(before[step])])
        return at


def _spelling() -> dict[str, str]:
    """How byte-level vocabularies spell characters up to U+00FF.

    A byte that is a visible Latin-1 character stands for itself, the others
    are numbered from U+0100 on.
    """
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    letters = [chr(b if b in visible else next(hidden)) for b in range(256)]
    return {chr(c): "".join(letters[b] for b in chr(c).encode()) for c in range(256)}


class Encoder(dict):
    """Encodes whole texts; the ids of pieces met before are kept, those of the first words in this dictionary.

    Byte-level tokenizers never join characters over some borders: before a
    space that follows another character, after a word, and around a single
    line break. Texts are cut at spaces, many at a time, so that a piece is
    looked up once for all of them; pieces not met before are cut at the other
    borders too. With any other kind of tokenizer, texts stay whole.
    """

    _LETTER = "A-Za-zÀ-ÖØ-öø-ÿ"
    _MARK = r"!-/:-@\[-`{-~"
    _SPACE = re.compile(r"(?<=[^\s\x00])(?= )")
    _WORD = re.compile(rf"( ?[{_LETTER}]+)([{_MARK}]*)")
    _BORDER = re.compile(rf"(?<=[{_LETTER}])(?=[{_MARK}\n])|(?<=[{_MARK}])(?=\n)|(?<=\S\n)(?=[{_LETTER}])")

    def __init__(self, tokenizer_json: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model
        parts = json.loads(tokenizer_json)
        before = parts.get("pre_tokenizer") or {}
        self.cuts = before.get("type") == "ByteLevel" and before.get("use_regex", True) and not parts.get("normalizer")
        self.cuts = self.cuts and not before.get("add_prefix_space") and not parts.get("post_processor")
        # A text with one of these strings is encoded whole, so that they get their own ids.
        self.added = [token["content"] for token in parts.get("added_tokens") or ()]
        self.spelling = _spelling()
        self.marks: dict[str, bytes] = {}
        # Pieces after a space and their ids; Arrow needs a fifth of a dictionary's memory.
        self.pieces, self.ids = pa.array([], pa.string()), pa.array([], pa.binary())

    def _whole(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def __missing__(self, piece: str) -> bytes | None:
        """The ids of a new piece, from its words and marks; None if the next piece may continue its end."""
        if piece[-1:].isspace() or "\x00" in piece:
            return None
        if not (found := self._WORD.fullmatch(piece)):
            parts = self._BORDER.split(piece)
            coded = b"".join(map(self._part, parts)) if len(parts) > 1 else self._whole(piece)
        elif found[2]:
            coded = self[found[1]] + self._part(found[2])
        else:
            # A single word needs none of the splitting that precedes the vocabulary's merges.
            # ASCII letters stand for themselves in it.
            spelt = piece.replace(" ", self.spelling[" "]) if piece.isascii() else "".join(map(self.spelling.__getitem__, piece))
            ids = [token.id for token in self.model.tokenize(spelt)]
            coded = struct.pack(f"<{len(ids)}I", *ids)
        # Frequent words come early; when it is full, rare ones are encoded each time.
        if len(self) < KNOWN_WORDS:
            self[piece] = coded
        return coded

    def _part(self, part: str) -> bytes:
        if part[-1:].isalpha():
            return self[part]
        # Marks and line breaks: few, and kept apart as they are no pieces.
        if (coded := self.marks.get(part)) is None:
            coded = self._whole(part)
            if len(self.marks) < 10_000:
                self.marks[part] = coded
        return coded

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        chunk, chars = [], 0
        for text in texts:
            chunk.append(text or "")
            chars += len(chunk[-1])
            if chars >= CHUNK_CHARS:
                yield from self._encoded(chunk)
                chunk, chars = [], 0
        yield from self._encoded(chunk)

    def _encoded(self, texts: list[str]) -> Iterator[bytes]:
        if not self.cuts:
            yield from map(self._whole, texts)
            return
        pieces = pc.split_pattern(pa.array(texts, pa.string()), " ")
        distinct = pieces.values.dictionary_encode()
        known = pc.index_in(distinct.dictionary, value_set=self.pieces)
        new = distinct.dictionary.filter(known.is_null())
        coded = [self[" " + piece] for piece in new.to_numpy(zero_copy_only=False)]
        # Only the first piece of a text has no space before it.
        coded += [self[text.partition(" ")[0]] for text in texts]
        ids = pa.concat_arrays([self.ids, pa.array(coded, pa.binary())])
        at = known.fill_null(-1).to_numpy().copy()
        at[at < 0] = np.arange(len(self.ids), len(self.ids) + len(new))
        places = at[distinct.indices.to_numpy()]
        places[pieces.offsets.to_numpy()[:-1]] = np.arange(len(ids) - len(texts), len(ids))
        if (room := KNOWN_PIECES - len(self.pieces)) > 0:
            self.pieces = pa.concat_arrays([self.pieces, new[:room]])
            self.ids = ids[: len(self.pieces)]
        ids = ids.take(pa.array(places))
        # A text with a piece without ids gets none either.
        for text, joined in zip(texts, pc.binary_join(pa.ListArray.from_arrays(pieces.offsets, ids), b"")):
            if any(token in text for token in self.added):
                yield self._whole(text)
            elif joined.is_valid:
                yield joined.as_py()
            else:
                yield b"".join(map(self._whole, self._SPACE.split(text)))


@lru_cache(1)
def _encoder(tokenizer_json: str) -> Encoder:
    # Spark runs a task on every core already.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Encoder(tokenizer_json)


def write_token_index(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int = END_ID,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Encode every text and write the ids to ``path`` in ascending order of document id.

    ``end_id`` closes each document. NULL texts are empty, NULL ids come
    first, and repeated rows are kept, next to each other.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        vocabulary = f.read()
    levels = max(Tokenizer.from_str(vocabulary).get_vocab_size(with_added_tokens=True) - 1, end_id, 1).bit_length()
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)
    end = struct.pack("<I", end_id)
    id_type = docs.schema[id_col].dataType.simpleString()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, block = TaskContext.get().partitionId(), 0
        encoder = _encoder(sent.value)
        ids, coded, size = [], [], 0

        def row() -> pa.RecordBatch:
            tokens = np.frombuffer(b"".join(coded), "<u4")
            matrix = WaveletMatrix.of(tokens, levels)
            columns = [
                pa.array([shard], pa.int32()),
                pa.array([block], pa.int32()),
                pa.array([ids]),
                pa.array([[len(c) // 4 for c in coded]], pa.list_(pa.int64())),
                pa.array([len(tokens)], pa.int64()),
                pa.array([levels], pa.int32()),
                pa.array([matrix.planes.tobytes()], pa.binary()),
                pa.array([matrix.ones.astype("<u4").tobytes()], pa.binary()),
            ]
            return pa.RecordBatch.from_arrays(columns, names)

        for batch in batches:
            for doc_id, tokens in zip(batch.column(0), encoder.encode(text.as_py() for text in batch.column(1))):
                ids.append(doc_id)
                coded.append(tokens + end)
                size += len(coded[-1]) // 4
                if size >= BLOCK_TOKENS:
                    yield row()
                    ids, coded, size, block = [], [], 0, block + 1
        if ids:
            yield row()

    names = ["shard", "block", "doc_ids", "lengths", "n_tokens", "levels", "planes", "ones"]
    kinds = ["int", "int", f"array<{id_type}>", "array<bigint>", "bigint", "int", "binary", "binary"]
    ordered = docs.select(id_col, text_col).repartitionByRange(id_col).sortWithinPartitions(id_col, text_col)
    rows = ordered.mapInArrow(blocks, ", ".join(map(" ".join, zip(names, kinds))))
    rows.write.option("compression", "zstd").parquet(path)


def block_starts(index: DataFrame) -> DataFrame:
    """``(shard, block, start)``: how many ids come before each block.

    Sums per shard are added up first, then the blocks within each shard, so
    no task sees more than the shards or one shard's blocks.
    """
    shards = index.groupBy("shard").agg(F.sum("n_tokens").alias("shard_tokens"))
    before = lambda size, window: F.coalesce(F.sum(size).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shards = shards.select("shard", before("shard_tokens", Window.orderBy("shard")).alias("shard_start"))
    blocks = index.select("shard", "block", "n_tokens").join(shards, "shard")
    start = F.col("shard_start") + before("n_tokens", Window.partitionBy("shard").orderBy("block"))
    return blocks.select("shard", "block", start.alias("start"))


def read_documents(index: DataFrame) -> DataFrame:
    """Unpack an index: for every document its place in its block, length and the CRC-32 of its ids."""
    id_type = index.schema["doc_ids"].dataType.elementType.simpleString()

    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                shard, block, doc_ids, lengths, n_tokens, levels, planes = (c[i] for c in batch.columns)
                tokens = WaveletMatrix.from_bytes(planes.as_buffer(), levels.as_py(), n_tokens.as_py()).ids().astype("<u4")
                sizes = lengths.values.to_numpy()
                ends = np.cumsum(sizes)
                sums = [zlib.crc32(tokens[a:b]) for a, b in zip((ends - sizes).tolist(), ends.tolist())]
                place = [pa.repeat(shard, len(sizes)), pa.repeat(block, len(sizes)), doc_ids.values]
                columns = [*place, pa.array(ends - sizes), pa.array(sizes), pa.array(sums, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["shard", "block", "doc_id", "offset", "n_tokens", "ids_crc32"])

    ordered = index.select("shard", "block", "doc_ids", "lengths", "n_tokens", "levels", "planes")
    kinds = f"shard int, block int, doc_id {id_type}, offset bigint, n_tokens bigint, ids_crc32 bigint"
    return ordered.mapInArrow(unpacked, kinds)


def _of_blocks(blocks: DataFrame, ask: Callable[[WaveletMatrix, dict], list[dict]], kinds: str) -> DataFrame:
    """The rows that ``ask`` gives for each block, from its matrix and its columns other than the planes."""
    matrix = ["planes", "levels", "n_tokens", "ones"]
    others = [c for c in blocks.columns if c not in ("planes", "ones", "doc_ids", "lengths")]
    schema = to_arrow_schema(StructType.fromDDL(kinds))

    def answered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for i in range(batch.num_rows):
                row = {c: batch[c][i] for c in batch.schema.names}
                found += ask(WaveletMatrix.from_bytes(*(row[c].as_py() for c in matrix)), {c: row[c].as_py() for c in others})
            if found:
                yield pa.RecordBatch.from_pylist(found, schema)

    return blocks.select(*others, "planes", "ones").mapInArrow(answered, kinds)


def tokens_at(index: DataFrame, places: list[int]) -> DataFrame:
    """``(place, token)``: the ids at some places of an index, counted from 0; places beyond its end are left out."""

    def ask(matrix: WaveletMatrix, block: dict) -> list[dict]:
        inside = [p for p in places if 0 <= p - block["start"] < matrix.length]
        return [{"place": p, "token": matrix.token(p - block["start"])} for p in inside]

    held = block_starts(index).join(index.select("shard", "block", "n_tokens"), ["shard", "block"])
    inside = lambda place: (place >= F.col("start")) & (place < F.col("start") + F.col("n_tokens"))
    held = held.where(F.exists(F.array(*map(F.lit, places)), inside))
    return _of_blocks(index.join(held.select("shard", "block", "start"), ["shard", "block"]), ask, "place bigint, token bigint")


def count_token(index: DataFrame, token: int) -> DataFrame:
    """``(shard, block, n_tokens)``: how often an id occurs in each block."""
    ask = lambda matrix, block: [{"shard": block["shard"], "block": block["block"], "n_tokens": matrix.count(token)}]
    return _of_blocks(index, ask, "shard int, block int, n_tokens bigint")


def find_token(index: DataFrame, token: int, n: int) -> DataFrame:
    """``(place)``: where occurrence ``n`` of an id is, counted from 0; no row if there are fewer."""
    counted = stored(count_token(index, token), "token-counts")
    before = block_starts(counted).withColumnRenamed("start", "seen")
    holding = counted.join(before, ["shard", "block"]).where((F.col("seen") <= n) & (F.col("seen") + F.col("n_tokens") > n))
    blocks = index.join(holding.select("shard", "block", "seen"), ["shard", "block"]).join(block_starts(index), ["shard", "block"])
    ask = lambda matrix, block: [{"place": block["start"] + matrix.find(token, n - block["seen"])}]
    return _of_blocks(blocks, ask, "place bigint")


def indexed_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Write the token index of ``docs`` and list its documents as read back from the files."""
    path = new_path(docs.sparkSession, "token-index")
    write_token_index(docs, path, tokenizer_file)
    index = docs.sparkSession.read.parquet(path)
    found = read_documents(index).join(block_starts(index), ["shard", "block"])
    return found.select("doc_id", (F.col("start") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32", "shard", "block")


def document_token_index(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Position, length and checksum of every document's token ids; the tokenizer is in ``TOKENIZER_DIR``."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return indexed_documents(read_table(spark, tables_dir, "documents"), os.path.join(folder, TOKENIZER_FILE))
