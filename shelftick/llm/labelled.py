"""Shared classifier utilities: fold assignment, bounded training samples and calibration."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelftick.llm.batches import select_id_and_text, bottom_k_rows


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the `doc_id` string's CRC-32 modulo `num_folds` is `fold`; false if null."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_column: str, max_rows: int
) -> DataFrame:
    """Sample up to `max_rows` labelled ids by hash and return their `doc_id`, `text` and `label`.

    Labels other than 0 and 1 are ignored, and conflicting labels resolve to 1. The sampled ids are
    broadcast to avoid shuffling the texts.
    """
    valid_labels = (
        labels.select(
            F.col("doc_id").cast("long"), F.col(label_column).cast("int").alias("label")
        )
        .where("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    sampled_labels = bottom_k_rows(valid_labels, F.xxhash64("doc_id"), max_rows)
    return select_id_and_text(docs).join(F.broadcast(sampled_labels), "doc_id")


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


@dataclass(frozen=True)
class Calibration:
    """Platt scaling: a logistic mapping from raw scores to probabilities (Platt 1999)."""

    slope: float
    intercept: float

    @classmethod
    def fit(
        cls, scores: np.ndarray, labels: np.ndarray, num_iterations: int = 50
    ) -> Calibration:
        """Fit the slope and intercept by maximum likelihood; `scores` must be out-of-sample."""
        num_positives = labels.sum()
        targets = np.where(
            labels == 1,
            (num_positives + 1) / (num_positives + 2),
            1 / (len(labels) - num_positives + 2),
        )
        inputs = np.column_stack([scores, np.ones(len(scores))])

        def loss(params: np.ndarray) -> float:
            logits = inputs @ params
            return np.sum(np.logaddexp(0, logits) - targets * logits)

        params = np.zeros(2)
        for _ in range(num_iterations):
            probs = sigmoid(inputs @ params)
            hessian = (inputs.T * (probs * (1 - probs))) @ inputs + 1e-6 * np.eye(2)
            step = np.linalg.solve(hessian, inputs.T @ (probs - targets))
            params = min(
                (params - step_size * step for step_size in (0, 1, 0.3, 0.1, 0.01)),
                key=loss,
            )
        return cls(*params.tolist())

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * scores + self.intercept)
