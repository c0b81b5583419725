"""Document quality by attention over passages.

A document is a bag of passages, labelled only as a whole. Each passage is
encoded from its make-up: kinds of characters, word lengths, repetition. A
gated attention learns which passages speak for a document's label, and the
score is that of the attention-weighted mean passage.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from refinery.llm.columns import with_computed
from refinery.llm.labelled import Adam, in_fold, training_sample
from refinery.llm.storage import read_table

PASSAGE_WORDS = 50
HIDDEN, GATES = 12, 6

#: Labelled rows used for training, at most.
TRAINING_ROWS = 4000
EPOCHS = 30
BATCH_ROWS = 64
LEARNING_RATE = 0.01
SHRINKAGE = 1e-4

FOLDS, HELD_OUT = 4, 2
GOOD = 0.7

#: Kinds of characters told apart, each by its UTF-8 bytes; the last two are other ASCII and the rest.
CHARACTER_KINDS = (b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:", b"!?", b"#*$%&", b"|<>{}[]\\/=_~^", b"'\"()-")
_KIND = np.full(256, len(CHARACTER_KINDS), np.int64)
_KIND[128:] += 1
for _i, _characters in enumerate(CHARACTER_KINDS):
    _KIND[list(_characters)] = _i
N_KINDS = len(CHARACTER_KINDS) + 2
N_FEATURES = N_KINDS + 5


def passages(text: str | None) -> np.ndarray:
    """One row of features for each passage of ``PASSAGE_WORDS`` words; a text without words has one of zeros."""
    words = (text or "").encode("utf-8", "surrogatepass").split()
    if not words:
        return np.zeros((1, N_FEATURES), np.float32)
    n = -(-len(words) // PASSAGE_WORDS)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    of_word = np.arange(len(words)) // PASSAGE_WORDS
    count = np.bincount(of_word, minlength=n)
    chars = np.bincount(of_word, sizes, n)
    kinds = _KIND[np.frombuffer(b"".join(words), np.uint8)]
    kinds += np.repeat(of_word * N_KINDS, sizes)
    shares = np.bincount(kinds, minlength=n * N_KINDS).reshape(n, N_KINDS) / chars[:, None]
    # Equal words have equal numbers within one text, which is all that matters here.
    numbers = np.fromiter(map(hash, words), np.int64, len(words))
    twice = np.concatenate([[False], numbers[1:] == numbers[:-1]])
    triples = numbers.copy()
    triples[:-1] += 3 * numbers[1:]
    triples[:-2] += 7 * numbers[2:]
    _, at, seen = np.unique(triples, return_inverse=True, return_counts=True)
    order = np.lexsort((numbers, of_word))
    again = np.concatenate([[False], (numbers[order][1:] == numbers[order][:-1]) & (of_word[order][1:] == of_word[order][:-1])])
    others = [
        chars / count / 10,
        np.bincount(of_word, twice, n) / count,
        np.bincount(of_word, seen[at] > 1, n) / count,
        np.bincount(of_word[order], again, n) / count,
        np.minimum(count, PASSAGE_WORDS) / PASSAGE_WORDS,
    ]
    return np.column_stack([shares, *others]).astype(np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


class QualityModel:
    """Encoder, gated attention and classifier; ``values`` are their trained parameters."""

    def __init__(self, values: list[np.ndarray], centre: np.ndarray, spread: np.ndarray):
        self.values, self.centre, self.spread = values, centre, spread

    def forward(self, features: np.ndarray, starts: np.ndarray) -> tuple:
        """All layers for documents whose passages begin at ``starts``."""
        encoder, offset, value, gate, attention, classifier, bias = self.values
        scaled = np.clip((features - self.centre) / self.spread, -5, 5)
        coded = np.tanh(scaled @ encoder + offset)
        content, open_ = np.tanh(coded @ value), _sigmoid(coded @ gate)
        energy = (content * open_) @ attention
        sizes = np.diff(np.append(starts, len(features)))
        weight = np.exp(energy - np.repeat(np.maximum.reduceat(energy, starts), sizes))
        weight /= np.repeat(np.add.reduceat(weight, starts), sizes)
        pooled = np.add.reduceat(weight[:, None] * coded, starts)
        return scaled, coded, content, open_, weight, sizes, pooled, _sigmoid(pooled @ classifier + bias)

    def slopes(self, features: np.ndarray, starts: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Gradient of the mean cross-entropy for every parameter."""
        encoder, _, value, gate, attention, classifier, _ = self.values
        scaled, coded, content, open_, weight, sizes, pooled, chance = self.forward(features, starts)
        error = (chance - labels) / len(labels)
        on_pooled = np.repeat(error, sizes)[:, None] * classifier
        on_weight = (on_pooled * coded).sum(axis=1)
        on_energy = weight * (on_weight - np.repeat(np.add.reduceat(weight * on_weight, starts), sizes))
        on_gated = on_energy[:, None] * attention
        on_value = on_gated * open_ * (1 - content**2)
        on_gate = on_gated * content * open_ * (1 - open_)
        on_coded = (weight[:, None] * on_pooled + on_value @ value.T + on_gate @ gate.T) * (1 - coded**2)
        found = [
            scaled.T @ on_coded,
            on_coded.sum(axis=0),
            coded.T @ on_value,
            coded.T @ on_gate,
            (content * open_).T @ on_energy,
            pooled.T @ error,
            error.sum(keepdims=True),
        ]
        return [slope + SHRINKAGE * v for slope, v in zip(found, self.values)]

    def score(self, text: str | None) -> float:
        """Chance that a text is of good quality."""
        return float(self.forward(passages(text), np.zeros(1, np.int64))[-1][0])


def train(bags: list[np.ndarray], labels: np.ndarray, seed: int = 1) -> QualityModel:
    """Fit all layers together to the passages of labelled documents."""
    rng = np.random.default_rng(seed)
    shapes = [(N_FEATURES, HIDDEN), (HIDDEN,), (HIDDEN, GATES), (HIDDEN, GATES), (GATES,), (HIDDEN,), (1,)]
    values = [rng.normal(0, 0.3, s) for s in shapes]
    every = np.concatenate([*bags, np.zeros((1, N_FEATURES), np.float32)])
    model = QualityModel(values, every.mean(axis=0), every.std(axis=0) + 0.01)
    descent = Adam(values, LEARNING_RATE)
    for _ in range(EPOCHS if len(bags) else 0):
        for rows in np.array_split(rng.permutation(len(bags)), -(-len(bags) // BATCH_ROWS)):
            sizes = np.array([len(bags[r]) for r in rows])
            features = np.concatenate([bags[r] for r in rows])
            descent.step(model.slopes(features, np.cumsum(sizes) - sizes, labels[rows]))
    return model


def fit(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> QualityModel:
    """Train on up to ``rows`` documents that ``labels`` (``doc_id``, ``quality``) marks."""
    features, marks = training_sample(docs, labels, "quality", rows, passages)
    return train([np.frombuffer(f, np.float32).reshape(-1, N_FEATURES) for f in features], marks)


def scored(docs: DataFrame, model: QualityModel, keep: list[str], name: str = "score") -> DataFrame:
    """The columns ``keep`` of ``docs`` and the quality of ``text``, from 0 to 1; NULL counts as empty."""
    sent = docs.sparkSession.sparkContext.broadcast(model)
    return with_computed(docs, "text", name, DoubleType(), lambda texts: [sent.value.score(t) for t in texts], keep)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, by a model that never saw the labels of one fold in four."""
    docs, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    model = fit(docs, labels.where(~in_fold(F.col("doc_id"), FOLDS, HELD_OUT)))
    found = scored(docs, model, ["doc_id"])
    held_out = in_fold(F.col("doc_id"), FOLDS, HELD_OUT).alias("held_out")
    return found.select("doc_id", held_out, "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))
