"""Training rows and calibration shared by the document classifiers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLE_DOCUMENTS = 8000


def fold(doc_id, parts: int):
    """Which of ``parts`` folds a document belongs to: crc32 of its id as text."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts


def training_sample(documents: DataFrame, labels: DataFrame, label: str, used, size: int) -> list[tuple[bytes, int]]:
    """Up to ``size`` labelled texts whose id meets ``used``, in an order that ignores the labels.

    The documents are those with the smallest id hashes, so the same tables always give
    the same sample and none of it depends on storage order.
    """
    chosen = (labels.where(F.col(label).isNotNull() & used).groupBy("doc_id").agg(F.max(label).alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(size))
    rows = (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "label").toArrow())
    rows = rows.sort_by("doc_id")
    return list(zip((t.encode() for t in rows["text"].to_pylist()), rows["label"].to_pylist()))


class Calibration:
    """Logistic regression from a few scores to the probability of label 1."""

    def __init__(self, scores: np.ndarray, labels: np.ndarray, ridge: float = 1e-2, steps: int = 50):
        scores = np.asarray(scores, dtype=float)
        self.mean, self.scale = scores.mean(0), scores.std(0) + 1e-9
        x = np.column_stack([(scores - self.mean) / self.scale, np.ones(len(scores))])
        self.weights = np.zeros(x.shape[1])
        for _ in range(steps):
            p = self._squash(x @ self.weights)
            slope = x.T @ (p - labels) + ridge * self.weights
            bend = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(x.shape[1])
            self.weights -= np.clip(np.linalg.solve(bend, slope), -2, 2)

    @staticmethod
    def _squash(z: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(z, -35, 35)))

    def __call__(self, scores) -> np.ndarray:
        x = (np.asarray(scores, dtype=float) - self.mean) / self.scale
        return self._squash(x @ self.weights[:-1] + self.weights[-1])
