"""Training on labelled documents: bounded samples, features computed where the texts are, and Adam."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from refinery.llm.columns import with_computed


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to a fold, by the CRC-32 of its id as text."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string")), F.lit(folds)) == fold, F.lit(False))


def training_sample(
    docs: DataFrame, labels: DataFrame, label: str, rows: int, features: Callable[[str | None], np.ndarray]
) -> tuple[list[bytes], np.ndarray]:
    """Features and 0/1 labels of up to ``rows`` labelled documents with different texts.

    The sample is pseudo-random but the same in every run. ``labels`` has
    ``doc_id`` and the column ``label``; rows without either are left out.
    Only features reach the driver, not texts.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1)).groupBy("doc_id").agg(F.max(label).alias("label"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    # At most ``rows`` pairs of numbers.
    sampled = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    sampled = sampled.withColumn("same", F.xxhash64("text"))
    found = with_computed(
        sampled, "text", "features", BinaryType(), lambda texts: [features(t).tobytes() for t in texts], ["doc_id", "label", "same"]
    )
    unique = {}
    for r in sorted(found.collect(), key=lambda r: (r.doc_id, r.same)):
        unique.setdefault(r.same, r)
    return [bytes(r.features) for r in unique.values()], np.array([r.label for r in unique.values()], np.int64)


class Adam:
    """Gradient descent with momentum and a step size of its own for every value."""

    def __init__(self, values: list[np.ndarray], rate: float):
        self.values, self.rate, self.steps = values, rate, 0
        self.slopes, self.squares = ([np.zeros_like(v) for v in values] for _ in range(2))

    def step(self, slopes: list[np.ndarray]) -> None:
        """Move all values, in place, against their slopes."""
        self.steps += 1
        for value, new, slope, square in zip(self.values, slopes, self.slopes, self.squares):
            slope += 0.1 * (new - slope)
            square += 0.01 * (new * new - square)
            scale = np.sqrt(square / (1 - 0.99**self.steps)) + 1e-6
            value -= self.rate * slope / (1 - 0.9**self.steps) / scale
