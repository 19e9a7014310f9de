"""Text quality scoring with heuristic rules and a logistic regression over hashed n-grams."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelftick.llm.batches import (
    Batches,
    Columns,
    map_batches,
    iter_text_slices,
    with_text_columns,
)
from shelftick.llm.labelled import Calibration, sample_labelled_documents, sigmoid
from shelftick.llm.texts import (
    GOLDEN_RATIO_64,
    RaggedArray,
    Spans,
    TextBatch,
    is_any_of,
    hash_ngrams,
    is_run_start,
    arrow_to_bytes,
)

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8

WORD_NGRAM_ORDERS = (1, 2)
CHAR_NGRAM_ORDERS = (2, 3)

# An n-gram's feature value is its percentage of the text's n-grams of the same order. Adding this
# constant to the denominator avoids overweighting the few n-grams of a very short text.
SMOOTHING = 20

CALIBRATION_FOLDS = 3

RESULT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, quality_score double"
)


@dataclass(frozen=True)
class Thresholds:
    """Thresholds a document must meet to pass the quality filter."""

    min_words: int = 20
    max_repeat_percent: int = 30
    min_score: float = 0.5


@dataclass(frozen=True)
class QualityModel:
    """Calibrated logistic regression over 2**`bits` hash buckets. The last weight is the bias."""

    bits: int
    weights: np.ndarray
    calibration: Calibration

    def probabilities(self, texts: TextBatch) -> np.ndarray:
        """Return the predicted probability that each text would be labelled good."""
        margins = np.full(len(texts), self.weights[-1], np.float64)
        for indices, scale in _hashed_ngrams(texts, self.bits):
            weights = RaggedArray(self.weights.take(indices.values), indices.bounds)
            margins += scale * weights.reduce(dtype=np.float64)
        return self.calibration(margins)


class Example(NamedTuple):
    """A training example: a sparse feature vector and its label."""

    slots: np.ndarray
    values: np.ndarray
    label: int


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 4_000,
    max_entries: int = 4_000_000,
    bits: int = 18,
) -> QualityModel:
    """Train the quality model on `labels` (`doc_id`, `quality`: 1 good, 0 bad).

    Samples up to `max_examples` distinct texts by hash and vectorises them in Spark, collecting at
    most `max_entries` sparse entries in total. Calibration uses out-of-fold margins. If either
    class has too few examples, returns an untrained model that scores every text 0.5.
    """
    sample = sample_labelled_documents(docs, labels, "quality", max_examples)
    deduplicated = sample.groupBy("text").agg(F.max("label").alias("label"))
    vectors = map_batches(
        deduplicated.withColumn("lot", F.xxhash64("text")),
        partial(_vectorise, bits=bits),
        "lot long, label int, slots array<int>, values array<float>",
    )
    collected = (
        vectors.orderBy("lot")
        .limit(max_examples)
        .withColumn("entries", F.sum(F.size("slots")).over(Window.orderBy("lot")))
        .where(F.col("entries") <= max_entries)
        .toArrow()
    )
    examples = [
        Example(indices.values.to_numpy(), values.values.to_numpy(), label.as_py())
        for indices, values, label in zip(
            collected["slots"], collected["values"], collected["label"]
        )
    ]
    targets = np.array([example.label for example in examples], int)
    if np.bincount(targets, minlength=2).min() < CALIBRATION_FOLDS:
        return QualityModel(
            bits, np.zeros((1 << bits) + 1, np.float32), Calibration(0, 0)
        )

    fold_ids = np.argsort(np.argsort(targets, kind="stable")) % CALIBRATION_FOLDS
    fold_weights = [
        _fit_logistic_regression(
            [example for example, fold in zip(examples, fold_ids) if fold != held_out],
            bits,
        )
        for held_out in range(CALIBRATION_FOLDS)
    ]
    margins = [
        fold_weights[fold][example.slots] @ example.values
        for example, fold in zip(examples, fold_ids)
    ]
    return QualityModel(
        bits, np.mean(fold_weights, axis=0), Calibration.fit(np.array(margins), targets)
    )


def score_quality(
    docs: DataFrame, model: QualityModel, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Add text metrics, a `quality_score` and a `kept` flag to `docs`.

    Words are split on ASCII whitespace. The metrics are `n_words`, `word_chars` (characters in
    words), `n_symbols`, `n_dup_lines` (non-blank lines that duplicate an earlier line) and
    `n_repeat_words` (words covered by repeated eight-word windows). Too few words or too much
    repetition sets `base_failed`, which rejects the text regardless of its score. Null or empty
    texts get 0 for every metric and are rejected. Requires no shuffle.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: TextBatch) -> Columns:
        metrics = _compute_text_metrics(texts)
        base_failed = (metrics["n_words"] < thresholds.min_words) | (
            100 * metrics["n_repeat_words"]
            > thresholds.max_repeat_percent * metrics["n_words"]
        )
        scores = broadcast_model.value.probabilities(texts)
        keep_mask = ~base_failed & (scores >= thresholds.min_score)
        return metrics | {
            "base_failed": base_failed,
            "kept": keep_mask,
            "quality_score": scores,
        }

    return with_text_columns(docs, score_batch, RESULT_SCHEMA)


def filter_by_quality(
    docs: DataFrame, model: QualityModel, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Return the rows that `score_quality` flags as `kept`, with the input columns unchanged."""
    scored = score_quality(
        docs.select(F.struct("*").alias("row"), "text"), model, thresholds
    )
    return scored.where("kept").select("row.*")


def _compute_text_metrics(texts: TextBatch) -> dict[str, np.ndarray]:
    data, words = texts.utf8.values, texts.words
    whitespace_counts = (
        arrow_to_bytes(texts.strings).sizes
        - RaggedArray(words.ends - words.starts, words.bounds).reduce()
    )
    symbol_positions = np.flatnonzero(is_any_of(data, SYMBOLS))
    return {
        "n_words": np.diff(words.bounds),
        "word_chars": pc.utf8_length(texts.strings).to_numpy() - whitespace_counts,
        "n_symbols": np.diff(np.searchsorted(symbol_positions, texts.utf8.bounds)),
        "n_dup_lines": _count_duplicate_lines(texts),
        "n_repeat_words": _count_repeated_words(texts),
    }


def _count_duplicate_lines(texts: TextBatch) -> np.ndarray:
    ends = np.flatnonzero(texts.utf8.values == ord("\n"))
    starts = np.concatenate([[0], ends[:-1] + 1])
    has_words = np.diff(np.searchsorted(texts.words.starts, ends), prepend=0) > 0
    starts, ends = starts[has_words], ends[has_words]
    line_hashes = texts.hashes(
        Spans(starts, ends, np.searchsorted(starts, texts.utf8.bounds))
    )
    _, first_indices = np.unique(_salt_hashes_by_text(line_hashes), return_index=True)
    return line_hashes.sizes - np.bincount(
        line_hashes.owners[first_indices], minlength=len(texts)
    )


def _count_repeated_words(texts: TextBatch) -> np.ndarray:
    windows = hash_ngrams(texts.word_hashes, REPEAT_WINDOW)
    keys = _salt_hashes_by_text(windows)
    sorted_keys = np.sort(keys)
    is_repeated = np.asarray(
        pc.is_in(keys, value_set=pc.unique(sorted_keys[~is_run_start(sorted_keys)]))
    )
    positions = np.flatnonzero(is_repeated)
    text_indices = windows.owners[is_repeated]
    non_overlapping = np.minimum(np.diff(positions, prepend=0), REPEAT_WINDOW)
    covered_words = np.where(is_run_start(text_indices), REPEAT_WINDOW, non_overlapping)
    return np.bincount(text_indices, covered_words, len(texts)).astype(np.int64)


def _salt_hashes_by_text(hashes: RaggedArray) -> np.ndarray:
    """Salt each hash with its text's index so equal hashes from different texts do not match."""
    return hashes.values + hashes.owners.view(np.uint64) * GOLDEN_RATIO_64


def _hashed_ngrams(
    texts: TextBatch, bits: int
) -> Iterator[tuple[RaggedArray, np.ndarray]]:
    """For each n-gram order, yield each text's feature indices and feature value per occurrence."""
    for tokens, orders in (texts.word_hashes, WORD_NGRAM_ORDERS), (
        texts.code_points(),
        CHAR_NGRAM_ORDERS,
    ):
        for order in orders:
            ngrams = hash_ngrams(tokens, order)
            indices = (ngrams.values >> (8 * ngrams.values.itemsize - bits)).astype(
                np.intp
            )
            yield RaggedArray(indices, ngrams.bounds), 100 / (ngrams.sizes + SMOOTHING)


def _vectorise(batches: Batches, bits: int) -> Iterator[Columns]:
    n_features = (1 << bits) + 1
    for rows, texts in iter_text_slices(batches):
        row_offsets = np.arange(len(texts) + 1) * n_features
        flat_indices = [row_offsets[1:] - 1]
        values = [np.ones(len(texts))]
        for indices, scale in _hashed_ngrams(texts, bits):
            flat_indices.append(row_offsets[indices.owners] + indices.values)
            values.append(np.repeat(scale, indices.sizes))
        unique_indices, inverse = np.unique(
            np.concatenate(flat_indices), return_inverse=True
        )
        sums = np.bincount(inverse, np.concatenate(values)).astype(np.float32)
        bounds = np.searchsorted(unique_indices, row_offsets)
        yield {
            "lot": rows["lot"],
            "label": rows["label"],
            "slots": RaggedArray(unique_indices % n_features, bounds).to_arrow(),
            "values": RaggedArray(sums, bounds).to_arrow(),
        }


def _fit_logistic_regression(
    examples: Sequence[Example],
    bits: int,
    epochs: int = 4,
    learning_rate: float = 0.1,
    l2_penalty: float = 1e-4,
) -> np.ndarray:
    """Fit a logistic regression with AdaGrad, L2-penalising only each example's active features."""
    weights = np.zeros((1 << bits) + 1, np.float32)
    squared_grad_sums = np.full_like(weights, 0.01)
    for indices, values, label in list(examples) * epochs:
        indices = indices.astype(np.intp)
        active_weights = weights[indices]
        gradient = (
            sigmoid(active_weights @ values) - label
        ) * values + l2_penalty * active_weights
        squared_grad_sums[indices] = active_sums = (
            squared_grad_sums[indices] + gradient**2
        )
        weights[indices] = active_weights - learning_rate * gradient / np.sqrt(
            active_sums
        )
    return weights
