"""Bounded samples of labelled documents that classifiers learn from."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(id_col: str, folds: int) -> Column:
    """A document's fold: the CRC-32 of its id as text, modulo ``folds``. Null ids are in fold -1."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds, F.lit(-1))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int, id_col: str = "doc_id") -> DataFrame:
    """``text, label`` of at most ``most`` labelled documents, picked by the hash of their id.

    The ids are picked before the texts are read. That list is no longer than
    ``most``, so it is sent to every task and no text is shuffled.
    """
    picked = (
        labels.filter(F.col(label).isNotNull() & F.col(id_col).isNotNull())
        .groupBy(F.col(id_col).alias("picked"))
        .agg(F.max(label).cast("double").alias("label"))
        .orderBy(F.xxhash64("picked"), "picked")
        .limit(most)
    )
    texts = docs.select(F.col(id_col).alias("id"), "text")
    return texts.join(F.broadcast(picked), F.col("id") == F.col("picked")).select("id", "text", "label")


def sigmoid(x: np.ndarray) -> np.ndarray:
    out = 0.5 * x
    np.tanh(out, out=out)
    out *= 0.5
    out += 0.5
    return out


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the logits under which held-back labels are most likely."""
    if not len(logits):
        return 1.0
    options = np.geomspace(0.25, 8, 41)
    sign = np.where(labels > 0.5, 1.0, -1.0)
    losses = [np.logaddexp(0, -sign * logits / t).mean() for t in options]
    return float(options[int(np.argmin(losses))])


class Adam:
    """Gradient steps with adaptive moments over a dict of arrays, changed in place."""

    def __init__(self, weights: dict[str, np.ndarray], rate: float):
        self.weights, self.rate, self.step = weights, rate, 0
        self.mean = {k: np.zeros_like(w) for k, w in weights.items()}
        self.square = {k: np.zeros_like(w) for k, w in weights.items()}

    def update(self, gradients: dict[str, np.ndarray]) -> None:
        self.step += 1
        scale = self.rate * np.sqrt(1 - 0.999**self.step) / (1 - 0.9**self.step)
        for k, g in gradients.items():
            self.mean[k] += 0.1 * (g - self.mean[k])
            self.square[k] += 0.001 * (g * g - self.square[k])
            self.weights[k] -= scale * self.mean[k] / (np.sqrt(self.square[k]) + 1e-8)
