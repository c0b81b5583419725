"""Near-duplicate documents by SimHash, looked up through Golay codewords.

A document's fingerprint has 64 bits, each the majority of that bit over the
hashes of its word shingles. Fingerprints that differ in few bits are found
without comparing all of them:

* A fingerprint is cut into five segments. Three differing bits leave at
  least two segments untouched and some third one with at most one difference.
* The third segment, padded to 23 bits, is decoded with the perfect binary
  Golay code: every word lies within three bits of exactly one codeword. One
  side of the join is filed under the segment's own codeword; the other side
  looks under the codewords of the segment and of all its one-bit neighbours,
  a handful of keys, and so meets it in spite of the difference.
* Fingerprints that meet under a key are compared bit by bit.

Equal fingerprints are merged before the search and linked fingerprints are
joined into components, so large groups of copies are never paired up.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.llm.components import components
from refinery.llm.storage import read_table, stored

BITS = 64
HASH_SEED = 42

#: Lowest bit and width of each segment.
SEGMENTS = [(0, 13), (13, 13), (26, 13), (39, 13), (52, 12)]

#: Generator polynomial of the binary Golay code of length 23.
GOLAY_POLYNOMIAL = 0b101011100011

MAX_DISTANCE = 3


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of a text's word shingles; 0 without words.

    A-Z count as lower case; words are runs between ASCII white space. A text
    of fewer words than a shingle is one shingle. A bit is set if more than
    half the shingles, repeats included, have it in their XXH64.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    after = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate([[0], after[:-1]])[: max(1, len(words) - shingle_words + 1)]
    ends = after[min(shingle_words, len(words)) - 1 :] - 1
    votes = np.zeros(BITS, np.int64)
    step = 1 << 16  # shingles unpacked at a time
    for at in range(0, len(starts), step):
        spans = zip(starts[at : at + step].tolist(), ends[at : at + step].tolist())
        hashes = b"".join([xxhash.xxh64_digest(joined[a:b], HASH_SEED) for a, b in spans])
        votes += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(starts)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, fingerprint)`` for every row; the fingerprint's 64 bits are kept as a BIGINT."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(hashed, f"doc_id {kind}, fingerprint bigint")


def codeword_indices(width: int) -> np.ndarray:
    """For every value of ``width`` bits, the index of the Golay codeword within three bits of it."""

    def remainder(words: np.ndarray) -> np.ndarray:
        words = words.copy()
        for bit in range(22, 10, -1):
            words ^= np.where(words >> bit & 1, GOLAY_POLYNOMIAL << (bit - 11), 0)
        return words

    errors = np.array([sum(1 << b for b in bits) for n in range(4) for bits in combinations(range(23), n)])
    error_of = np.zeros(2048, np.int64)
    error_of[remainder(errors)] = errors
    values = np.arange(1 << width) << (23 - width)
    return (values ^ error_of[remainder(values)]) >> 11


def nearby_codewords(width: int) -> tuple[np.ndarray, np.ndarray]:
    """Codeword indices of every value and of its one-bit neighbours, repeats masked out."""
    own = codeword_indices(width)
    values = np.arange(1 << width)
    found = np.sort(np.stack([own, *(own[values ^ 1 << bit] for bit in range(width))], axis=1), axis=1)
    return found, np.concatenate([np.ones((len(values), 1), bool), found[:, 1:] != found[:, :-1]], axis=1)


def segment_choices() -> list[tuple[int, int, int]]:
    """Two segments to match exactly and one to match by codeword, for every pair of segments.

    Over all pairs these cover every way to spread three differing bits.
    """
    return [(a, b, next(c for c in ((b + 1) % 5, (b + 2) % 5, (b + 3) % 5) if c not in (a, b))) for a, b in combinations(range(5), 2)]


def search_keys(prints: np.ndarray, nearby: bool) -> tuple[np.ndarray, np.ndarray]:
    """Join keys of fingerprints, and for each key the position of its fingerprint.

    Without ``nearby`` there is one key for each choice of segments; with it,
    one for each codeword near the third segment.
    """
    part = [(prints >> np.uint64(low) & np.uint64((1 << width) - 1)).astype(np.int64) for low, width in SEGMENTS]
    tables = {width: nearby_codewords(width) if nearby else codeword_indices(width) for _, width in SEGMENTS}
    keys, rows = [], []
    for k, (a, b, c) in enumerate(segment_choices()):
        exact = (k << 26 | part[a] << 13 | part[b]) << 12
        table = tables[SEGMENTS[c][1]]
        if nearby:
            words, first = table[0][part[c]], table[1][part[c]]
            at, column = np.nonzero(first)
            keys.append(exact[at] | words[at, column])
            rows.append(at)
        else:
            keys.append(exact | table[part[c]])
            rows.append(np.arange(len(prints)))
    return np.concatenate(keys), np.concatenate(rows)


def _keyed(prints: DataFrame, nearby: bool, name: str) -> DataFrame:
    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False)
            for at in range(0, len(values), 4096):
                block = values[at : at + 4096]
                keys, rows = search_keys(block.view(np.uint64), nearby)
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(block[rows])], ["key", name])

    return prints.select("fingerprint").mapInArrow(keyed, f"key bigint, {name} bigint")


def linked_fingerprints(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Pairs of different fingerprints that differ in at most ``max_distance`` bits (3 or fewer).

    ``prints`` has each fingerprint once. A pair can appear more than once.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"the segments find up to {MAX_DISTANCE} differing bits, not {max_distance}")
    filed, sought = _keyed(prints, False, "one"), _keyed(prints, True, "other")
    near = F.bit_count(F.col("one").bitwiseXOR(F.col("other"))) <= max_distance
    # Spark takes the keys for as small as the fingerprints that they come from, and would send millions to every task.
    return filed.hint("merge").join(sought, (filed["key"] == sought["key"]) & (F.col("one") < F.col("other")) & near).select("one", "other")


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs``.

    Documents whose fingerprints differ in at most ``max_distance`` bits are
    linked; the component id is the smallest document id reachable over links,
    the document's own included. NULL and empty texts have fingerprint zero
    and are linked like any other; repeated rows stay repeated. A NULL id
    never names a component, unless no member has an id.
    """
    rows = stored(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    prints = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    member = components(linked_fingerprints(prints, max_distance)).withColumnRenamed("node", "fingerprint")
    # The root of a component has no row of its own among its members.
    member = member.union(member.select(F.col("root").alias("fingerprint"), "root").distinct())
    rooted = prints.join(member, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = stored(rooted.join(smallest, "root").select("fingerprint", "component_id"), "components")
    return rows.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each component, that of the smallest id.

    Rows that share an id count as copies too, and one of them stays. Rows
    without an id can't be told apart and all stay.
    """
    found = near_duplicates(docs, id_col=id_col, text_col=text_col).where("doc_id IS NOT NULL")
    found = found.groupBy("doc_id").agg(F.count(F.lit(1)).alias("rows"), F.min("component_id").alias("component_id"))
    # Only these ids meet the texts again: most documents are neither copies nor repeated.
    touched = stored(found.where("rows > 1 OR component_id < doc_id"), "copies")
    repeated = touched.where("component_id = doc_id")
    untouched = docs.join(touched, docs[id_col] == touched["doc_id"], "left_anti")
    return untouched.unionByName(docs.join(repeated, docs[id_col] == repeated["doc_id"], "left_semi").dropDuplicates([id_col]))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document; fingerprints as 16 hex digits."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
