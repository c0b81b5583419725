"""Toxicity scores from averaged subword embeddings.

A text is a bag of the character n-grams of its words. The vocabulary holds
the n-grams that come up clearly more often under one label than the other.
Each has an embedding, a text is the mean of those it contains, and a linear
softmax on top gives the score; embeddings and softmax are trained together.
A misspelt or unseen insult shares most of its n-grams with known ones, and so
their embeddings.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from refinery.llm.columns import with_computed
from refinery.llm.labelled import Adam, in_fold, training_sample
from refinery.llm.storage import read_table

NGRAM_SIZES = (3, 4, 5, 6)
DIMENSIONS = 8

#: Labelled rows used for training, at most.
TRAINING_ROWS = 5000
EPOCHS = 20
BATCH_ROWS = 64
LEARNING_RATE = 0.05
SHRINKAGE = 1e-4

#: Standard errors between its rates under the two labels, for an n-gram to be used.
LEAST_CONTRAST = 5.0
LEAST_TEXTS = 3

#: Neutral n-grams added to each mean, so that a single find proves little.
NEUTRAL = 3.0

FOLDS, HELD_OUT = 5, 0

_LETTERS = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in bytes(range(256)).lower())


def ngrams(text: str | None) -> np.ndarray:
    """Sorted 32-bit hashes of the different n-grams in a text.

    N-grams are taken within words, over UTF-8 bytes; the space around a word
    counts as a character of it.
    """
    words = (text or "").encode("utf-8", "surrogatepass").translate(_LETTERS).split()
    letters = np.frombuffer(b" ".join([b"", *words, b""]), np.uint8).astype(np.uint32)
    spaces = np.concatenate([[0], np.cumsum(letters == 32)])
    found, rolling = [np.empty(0, np.uint32)], np.zeros(len(letters), np.uint32)
    for n in range(1, min(max(NGRAM_SIZES), len(letters)) + 1):
        rolling = rolling[: len(letters) - n + 1] * np.uint32(0x01000193) + letters[n - 1 :]
        if n in NGRAM_SIZES:
            within_word = spaces[n - 1 : len(letters)] == spaces[1 : len(letters) - n + 2]
            found.append((rolling[within_word] ^ np.uint32(n)) * np.uint32(0x9E3779B1))
    return np.unique(np.concatenate(found))


@dataclass(frozen=True)
class ToxicityModel:
    """What embeddings and softmax come to for each n-gram of the vocabulary: one number."""

    vocabulary: np.ndarray
    weights: np.ndarray
    bias: float

    def known(self, found: np.ndarray) -> np.ndarray:
        """Positions in the vocabulary of those n-grams that it has."""
        if not len(self.vocabulary):
            return np.empty(0, np.int64)
        at = np.minimum(np.searchsorted(self.vocabulary, found), len(self.vocabulary) - 1)
        return at[self.vocabulary[at] == found]

    def score(self, text: str | None) -> float:
        """Chance that a text is toxic."""
        at = self.known(ngrams(text))
        return float(1 / (1 + np.exp(-(self.weights[at].sum() / (len(at) + NEUTRAL) + self.bias))))


def contrasting(bags: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """The n-grams whose share of texts differs between the labels by more than chance."""
    every, texts = np.unique(np.concatenate([*bags, np.empty(0, np.uint32)]), return_counts=True)
    marked, marked_texts = np.unique(
        np.concatenate([np.empty(0, np.uint32), *(b for b, y in zip(bags, labels) if y)]), return_counts=True
    )
    under_one = np.zeros(len(every))
    under_one[np.searchsorted(every, marked)] = marked_texts
    ones, zeros = max(1, labels.sum()), max(1, len(labels) - labels.sum())
    share = texts / max(1, len(bags))
    error = np.sqrt(share * (1 - share) * (1 / ones + 1 / zeros)) + 1e-9
    contrast = np.abs(under_one / ones - (texts - under_one) / zeros) / error
    return every[(contrast > LEAST_CONTRAST) & (texts >= LEAST_TEXTS)]


def train(bags: list[np.ndarray], labels: np.ndarray, seed: int = 1) -> ToxicityModel:
    """Fit embeddings and softmax to the n-grams of labelled texts, by Adam on the cross-entropy."""
    rng = np.random.default_rng(seed)
    vocabulary = contrasting(bags, labels)
    untrained = ToxicityModel(vocabulary, np.zeros(len(vocabulary)), 0.0)
    known = [untrained.known(b) for b in bags]
    rate = np.clip(labels.mean() if len(labels) else 0.0, 0.01, 0.99)
    values = [rng.normal(0, 0.1, (len(vocabulary), DIMENSIONS)), rng.normal(0, 0.3, (DIMENSIONS, 2)), np.log([1 - rate, rate])]
    descent = Adam(values, LEARNING_RATE)
    for _ in range(EPOCHS if len(bags) else 0):
        for rows in np.array_split(rng.permutation(len(bags)), -(-len(bags) // BATCH_ROWS)):
            embeddings, softmax, bias = values
            shares = np.zeros((len(rows), len(vocabulary)))
            for i, row in enumerate(rows):
                shares[i, known[row]] = 1 / (len(known[row]) + NEUTRAL)
            means = shares @ embeddings
            logits = means @ softmax + bias
            chances = np.exp(logits - logits.max(axis=1, keepdims=True))
            chances /= chances.sum(axis=1, keepdims=True)
            error = (chances - np.eye(2)[labels[rows]]) / len(rows)
            on_embeddings = shares.T @ (error @ softmax.T) + SHRINKAGE * embeddings
            descent.step([on_embeddings, means.T @ error + SHRINKAGE * softmax, error.sum(axis=0)])
    embeddings, softmax, bias = values
    return ToxicityModel(vocabulary, embeddings @ (softmax[:, 1] - softmax[:, 0]), float(bias[1] - bias[0]))


def fit(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Train on up to ``rows`` documents that ``labels`` (``doc_id``, ``toxic``) marks."""
    features, marks = training_sample(docs, labels, "toxic", rows, ngrams)
    return train([np.frombuffer(f, np.uint32) for f in features], marks)


def scored(docs: DataFrame, model: ToxicityModel, keep: list[str], name: str = "score") -> DataFrame:
    """The columns ``keep`` of ``docs`` and the toxicity of ``text``, from 0 to 1; NULL counts as empty."""
    sent = docs.sparkSession.sparkContext.broadcast(model)
    return with_computed(docs, "text", name, DoubleType(), lambda texts: [sent.value.score(t) for t in texts], keep)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw the labels of one fold in five."""
    docs, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    model = fit(docs, labels.where(~in_fold(F.col("doc_id"), FOLDS, HELD_OUT)))
    found = scored(docs, model, ["doc_id"])
    held_out = in_fold(F.col("doc_id"), FOLDS, HELD_OUT).alias("held_out")
    return found.select("doc_id", held_out, "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
