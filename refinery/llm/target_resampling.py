"""Drawing documents that resemble a target collection.

Words and pairs of neighbouring words are hashed into buckets. A bucket that is
more frequent in the target than in the corpus has a gain, and a document weighs
as much as its features gain on average. Documents are drawn without replacement
by weight plus a pseudo-random number of their own, so the draw follows the
target's distribution and is the same in every run.

Language repeats itself: a few thousand words make up most of any text. Their
CRC-32 and the buckets of frequent pairs are computed once and sent to every
task. Any other feature is hashed where it occurs, so all totals are exact
whichever features count as frequent.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from refinery.llm.columns import with_computed
from refinery.llm.storage import read_table, shared_folder, stored
from refinery.llm.words import lower_words
from refinery.operators.ranking import with_position

BUCKETS = 10_000
PERCENT = 10
LEAST_WORDS = 20
SEED = 2024

#: So many words, and as many pairs, count as frequent: some megabytes in all.
FREQUENT = 20_000

#: A task counts up to so many different features at a time.
COUNTED_TOGETHER = 500_000

WEIGHED = StructType([StructField(n, LongType()) for n in ("n_words", "n_features", "weight")])


class _Words(dict):
    """CRC-32 of frequent words; that of others is computed each time."""

    def __missing__(self, word: bytes) -> int:
        return crc32(word)


class _Pairs(dict):
    """Buckets of frequent pairs; others go on from the first word's CRC-32."""

    def __init__(self, words: _Words, buckets: int):
        self.words, self.buckets = words, buckets

    def __missing__(self, pair: tuple[bytes, bytes]) -> int:
        return crc32(pair[1], crc32(b" ", self.words[pair[0]])) % self.buckets


class Features:
    """The buckets of a text's features: its words and, if ``longest`` is 2, its pairs of neighbouring words."""

    def __init__(self, frequent: Iterable[bytes], buckets: int, longest: int):
        if longest not in (1, 2):
            raise ValueError("features have one word or two")
        self.buckets, self.longest = buckets, longest
        self.words = _Words()
        self.pairs = _Pairs(self.words, buckets)
        for feature in frequent:
            first, *second = feature.split(b" ")
            if second:
                self.pairs[first, second[0]] = crc32(feature) % buckets
            else:
                self.words[feature] = crc32(feature)

    def of(self, words: list[bytes]) -> np.ndarray:
        """The bucket of every feature of a text with these words, repeats included."""
        found = np.fromiter(map(self.words.__getitem__, words), np.int64, len(words)) % self.buckets
        if self.longest == 1 or len(words) < 2:
            return found
        return np.concatenate([found, np.fromiter(map(self.pairs.__getitem__, pairwise(words)), np.int64, len(words) - 1)])


def _per_task(texts: DataFrame, schema: str, rows: Callable[[Iterator[list]], Iterator[list[pa.Array]]]) -> DataFrame:
    """Rows that each task makes of its texts."""
    names = [c.split()[0] for c in schema.split(", ")]

    def made(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in rows(text.as_py() for batch in batches for text in batch.column(0)):
            yield pa.RecordBatch.from_arrays(columns, names)

    return texts.mapInArrow(made, schema)


def frequent_features(texts: DataFrame, longest: int, size: int = FREQUENT) -> list[bytes]:
    """The most frequent words and pairs of a column of texts, up to ``size`` of each length.

    A feature counts where it makes up one in ``size`` features of a task or
    more, as any feature of that share must somewhere. So tasks send few.
    """

    def counted(texts: Iterator[str | None]) -> Iterator[list[pa.Array]]:
        counts = [Counter() for _ in range(longest)]

        def common() -> Iterator[list[pa.Array]]:
            for length, found in enumerate(counts, 1):
                least = found.total() / size
                kept = [(b" ".join(f) if length > 1 else f, n) for f, n in found.items() if n >= least]
                if kept:
                    features, numbers = zip(*kept)
                    yield [pa.array([length] * len(kept), pa.int32()), pa.array(features, pa.binary()), pa.array(numbers, pa.int64())]
                found.clear()

        for text in texts:
            words = lower_words(text)
            counts[0].update(words)
            if longest > 1:
                counts[1].update(pairwise(words))
            if len(counts[-1]) > COUNTED_TOGETHER:
                yield from common()
        yield from common()

    totals = _per_task(texts, "length int, feature binary, times bigint", counted)
    totals = stored(totals.groupBy("length", "feature").agg(F.sum("times").alias("times")), "features")
    most = [totals.where(F.col("length") == n).orderBy(F.desc("times"), "feature").limit(size) for n in range(1, longest + 1)]
    return [bytes(r.feature) for found in most for r in found.select("feature").collect()]


def bucket_totals(texts: DataFrame, features: Broadcast[Features], buckets: int) -> np.ndarray:
    """How many features of all texts are in each bucket; added up per task, then over all tasks."""

    def added(texts: Iterator[str | None]) -> Iterator[list[pa.Array]]:
        total = np.zeros(buckets, np.int64)
        for text in texts:
            np.add.at(total, features.value.of(lower_words(text)), 1)
        filled = np.flatnonzero(total)
        yield [pa.array(filled, pa.int32()), pa.array(total[filled], pa.int64())]

    total = np.zeros(buckets, np.int64)
    # One row for each bucket.
    for r in _per_task(texts, "bucket int, features bigint", added).groupBy("bucket").agg(F.sum("features").alias("n")).collect():
        total[r.bucket] = r.n
    return total


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much more frequent each bucket is in the target; each has one feature more."""
    size = len(corpus)
    every, wanted = float(corpus.sum() + size), float(target.sum() + size)
    return np.array([math.floor(1000 * math.log((t + 1) * every / ((s + 1) * wanted))) for s, t in zip(corpus.tolist(), target.tolist())])


def draw_score(weight: Column, doc_id: Column, seed: int) -> Column:
    """The weight plus thousandths of a Gumbel-distributed number that only depends on id and seed."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return weight + F.floor(-1000 * F.log(-F.log(chance))).cast("bigint")


def ranked_by_target(
    docs: DataFrame,
    target: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    *,
    longest: int = 2,
    buckets: int = BUCKETS,
    percent: int = PERCENT,
    least_words: int = LEAST_WORDS,
    seed: int = SEED,
) -> DataFrame:
    """``(doc_id, n_features, weight, score, rank)`` for every row of ``docs``; drawn rows have a rank from 1.

    ``target`` has a column ``text``. Of the rows with ``least_words`` words or
    more, ``percent`` in a hundred are drawn, highest score first and ties to
    smaller ids. NULL texts have no words, and a row without any weighs 0.
    Without documents there is no row; without a target text, rare words gain.
    """
    context = docs.sparkSession.sparkContext
    rows = docs.select(docs[id_col].alias("doc_id"), docs[text_col].alias("text"))
    features = context.broadcast(Features(frequent_features(rows.select("text"), longest), buckets, longest))
    gain = gains(*(bucket_totals(texts.select("text"), features, buckets) for texts in (rows, target)))

    def weighed(texts: list) -> list[dict]:
        found = []
        for words in map(lower_words, texts):
            values = gain[features.value.of(words)]
            found.append(dict(zip(WEIGHED.names, (len(words), len(values), int(values.sum()) // max(len(values), 1)))))
        return found

    scored = with_computed(rows, "text", "found", WEIGHED, weighed, ["doc_id"]).select("doc_id", "found.*")
    scored = stored(scored.withColumn("score", draw_score(F.col("weight"), F.col("doc_id"), seed)), "scored")
    eligible = F.col("n_words") >= least_words
    drawn = percent * scored.where(eligible).count() // 100
    shared_folder(docs.sparkSession)  # positions need a checkpoint
    placed = with_position(scored, [eligible.desc(), F.desc("score"), F.asc("doc_id")], "place")
    rank = F.when(F.col("place") <= drawn, F.col("place"))
    return placed.select("doc_id", "n_features", "weight", "score", rank.alias("rank"))


def document_target_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents drawn by how much the words they use resemble the benchmark's."""
    docs, target = (read_table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    return ranked_by_target(docs, target, longest=1)
