"""PII detection and masking with regex patterns and a character-level BiLSTM-CRF.

Each text is split into overlapping windows, which the network processes in batches. A character is
scored by the window whose core contains it. Decoding is reconciled across the whole text, so a
span may cross any number of windows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftick.llm.batches import (
    Batches,
    Columns,
    body,
    map_batches,
    iter_text_slices,
    with_text_columns,
)
from shelftick.llm.pii_patterns import (
    HIGH_PRECISION_PATTERNS,
    SPAN_VALIDATORS,
    SECRET,
    TRAINING_PATTERNS,
    Span,
    pattern_spans,
)
from shelftick.llm.tagger import OUTSIDE, SYMBOLS, Tagger, viterbi_decode, fit_tagger
from shelftick.llm.texts import (
    TextBatch,
    mix64,
    sizes_to_offsets,
    expand_ranges,
    is_run_start,
)
from shelftick.storage.scratch import staged

PII_KINDS = tuple(pattern.kind for pattern in TRAINING_PATTERNS)
SPANS_SCHEMA = "spans array<struct<kind: string, start: long, end: long>>"
FINDINGS_SCHEMA = f"pattern_{SPANS_SCHEMA}, {SPANS_SCHEMA}"

# A window scores CORE characters, with MARGIN characters of context on either side.
CORE, MARGIN = 320, 32
WINDOWS_PER_BATCH = 768
PADDING = ord("\n")

# Examples are wider than the training input so that they can be cropped at random offsets.
EXAMPLE_WIDTH, READ_WIDTH = 112, 72
EXAMPLE_SCHEMA = "kind int, lot long, symbols binary, tags binary"

# Negative examples are centred on a digit outside all spans (hard negatives) or on any character.
NEAR_MISS, BACKGROUND = -1, 0


@dataclass(frozen=True)
class TrainingConfig:
    """PII kinds to learn, example limit per kind, and network and training hyperparameters."""

    kinds: tuple[str, ...] = PII_KINDS
    examples_per_kind: int = 2_000
    hidden: int = 8
    embedding: int = 6
    steps: int = 300
    batch: int = 64


@dataclass(frozen=True)
class PiiModel:
    """A sequence tagger whose tag i + 1 corresponds to `kinds[i]`."""

    kinds: Sequence[str]
    tagger: Tagger

    def spans(self, texts: TextBatch) -> list[list[Span]]:
        """Return the predicted spans for each text, ordered by start offset."""
        buffer = _SymbolBuffer(texts, MARGIN)
        window_counts = -(-buffer.lengths // CORE)
        core_starts = np.repeat(buffer.starts, window_counts) + CORE * expand_ranges(
            np.zeros_like(window_counts), window_counts
        )
        windows = sliding_window_view(buffer.symbols, CORE + 2 * MARGIN)

        # Switching tags never earns a transition bonus, so windows where OUTSIDE scores highest
        # at every position are entirely OUTSIDE and need no decoding.
        candidate_starts, scores = [], []
        for batch_starts in np.array_split(
            core_starts, len(core_starts) // WINDOWS_PER_BATCH + 1
        ):
            batch_scores = self.tagger.scores(windows[batch_starts - MARGIN].T.copy())[
                MARGIN:-MARGIN
            ]
            needs_decoding = (batch_scores.max(axis=1) > batch_scores[:, OUTSIDE]).any(
                axis=0
            )
            candidate_starts.append(batch_starts[needs_decoding])
            scores.append(batch_scores[:, :, needs_decoding])

        tags = np.zeros(len(buffer.symbols), np.int8)
        core_starts = np.concatenate(candidate_starts)
        if len(core_starts):
            is_continuation = np.diff(core_starts, prepend=core_starts[0]) == CORE
            decoded = viterbi_decode(
                np.concatenate(scores, axis=2), self.tagger.transitions, is_continuation
            )
            tags[core_starts + np.arange(CORE)[:, None]] = decoded
        return buffer.spans_of(tags, self.kinds)


class _SymbolBuffer:
    """A flat array of all texts' symbols, each text padded to whole windows plus `gap` symbols."""

    def __init__(self, texts: TextBatch, gap: int) -> None:
        code_points = texts.code_points()
        self.lengths = code_points.sizes - 1
        bounds = sizes_to_offsets(-(-self.lengths // CORE) * CORE + gap) + gap
        self.starts = bounds[:-1]
        self.symbols = np.full(bounds[-1] + CORE, PADDING, np.uint8)
        for start, chars in zip(self.starts.tolist(), code_points.lists()):
            self.symbols[start : start + len(chars)] = np.minimum(chars, SYMBOLS - 1)

    def spans_of(self, tags: np.ndarray, kinds: Sequence[str]) -> list[list[Span]]:
        """Convert runs of identical tags, other than `OUTSIDE`, into spans for each text."""
        spans: list[list[Span]] = [[] for _ in self.starts]
        run_starts = np.flatnonzero(is_run_start(tags))
        for start, end in np.column_stack([run_starts[:-1], run_starts[1:]])[
            tags[run_starts[:-1]] != OUTSIDE
        ]:
            text_idx = np.searchsorted(self.starts, start, "right") - 1
            span_start, span_end = np.minimum(
                [start, end] - self.starts[text_idx], self.lengths[text_idx]
            )
            if span_start < span_end:
                spans[text_idx].append(
                    Span(kinds[tags[start] - 1], int(span_start), int(span_end))
                )
        return spans


def train_pii_model(
    docs: DataFrame,
    spans_col: str | None = None,
    training: TrainingConfig = TrainingConfig(),
) -> PiiModel:
    """Train a PII tagger on `docs`, with all spans (`kind`, `start`, `end`) listed in `spans_col`.

    For unlabelled data, omit `spans_col` to use pattern matches as weak labels. Spark extracts
    examples around the spans and elsewhere, then samples about `examples_per_kind` of each kind by
    hash. Spans of other kinds or with out-of-bounds offsets are ignored. If there are no spans,
    training is skipped and the model detects nothing.
    """
    label_cols = [F.col(spans_col).alias("spans")] if spans_col else []
    rows = docs.select(body(), *label_cols).withColumn("lot", F.xxhash64("text"))
    generate_examples = partial(_generate_examples, kinds=training.kinds)
    with staged(
        map_batches(rows, generate_examples, EXAMPLE_SCHEMA).distinct()
    ) as examples:
        sample = (
            examples.join(F.broadcast(examples.groupBy("kind").count()), "kind")
            .where(F.pmod("lot", "count") < training.examples_per_kind)
            .orderBy("lot", "kind", "tags")
            .limit(
                training.examples_per_kind
                * len([NEAR_MISS, BACKGROUND, *training.kinds])
            )
            .toArrow()
        )
    rng = np.random.default_rng(0)
    tagger = Tagger.untrained(
        len(training.kinds) + 1, training.hidden, training.embedding, rng
    )
    if sample["kind"].to_numpy().max(initial=BACKGROUND) > BACKGROUND:
        tagger = fit_tagger(
            tagger,
            _sample_balanced_batches(sample, training.batch, rng),
            training.steps,
        )
    return PiiModel(training.kinds, tagger)


def find_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Add `pattern_spans` (high-precision matches) and `spans` (all detected PII) to `docs`.

    `spans` contains the pattern spans, every match of the secret pattern, and any predicted span
    that passes validation for its kind and overlaps no match. Spans are ordered by kind (email,
    ip, card, phone, secret, then the model's other kinds) and start offset. Null or empty texts
    have no spans. Requires no shuffle.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return with_text_columns(
        docs, lambda texts: _detect_spans(texts, broadcast_model.value), FINDINGS_SCHEMA
    )


def mask_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Replace each span `find_pii` detects in `text` with a placeholder for its kind, e.g. [EMAIL].

    Overlapping spans merge into one placeholder. Texts without spans, including nulls, are
    unchanged.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def mask_batch(texts: TextBatch) -> Columns:
        detections = zip(
            texts.strings, _detect_spans(texts, broadcast_model.value)["spans"]
        )
        return {
            "masked": [
                _mask_spans(text.as_py(), spans) if spans else None
                for text, spans in detections
            ]
        }

    rows = with_text_columns(
        docs.select(F.struct("*").alias("row"), "text"), mask_batch, "masked string"
    )
    text = F.coalesce("masked", "text")
    return rows.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _detect_spans(texts: TextBatch, model: PiiModel) -> dict[str, list[list[Span]]]:
    kinds = [*PII_KINDS, *model.kinds]
    high_precision_spans = pattern_spans(texts, HIGH_PRECISION_PATTERNS)
    spans = []
    all_matches = [
        matches + secrets
        for matches, secrets in zip(
            high_precision_spans, pattern_spans(texts, [SECRET])
        )
    ]
    for text, matches, predictions in zip(
        texts.strings, all_matches, model.spans(texts)
    ):
        valid_predictions = (
            _filter_tagged_spans(text.as_py(), matches, predictions)
            if predictions
            else []
        )
        spans.append(
            sorted(
                matches + valid_predictions,
                key=lambda span: (kinds.index(span.kind), span.start),
            )
        )
    return {"pattern_spans": high_precision_spans, "spans": spans}


def _filter_tagged_spans(
    text: str, matches: list[Span], predictions: list[Span]
) -> list[Span]:
    is_matched = np.zeros(len(text), bool)
    for _, start, end in matches:
        is_matched[start:end] = True
    return [
        Span(kind, start, end)
        for kind, start, end in predictions
        if not is_matched[start:end].any()
        and SPAN_VALIDATORS.get(kind, bool)(text[start:end])
    ]


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _get_label_spans(rows: pa.RecordBatch, texts: TextBatch) -> list[list[Span]]:
    if "spans" not in rows.column_names:
        return pattern_spans(texts, TRAINING_PATTERNS)
    labels = rows["spans"].to_pylist()
    return [
        [Span(*map(span.get, Span._fields)) for span in spans or [] if span]
        for spans in labels
    ]


def _generate_examples(batches: Batches, kinds: Sequence[str]) -> Iterator[Columns]:
    for rows, texts in iter_text_slices(batches):
        buffer = _SymbolBuffer(texts, EXAMPLE_WIDTH)
        tags = np.zeros_like(buffer.symbols)
        span_centres = []
        for offset, length, spans in zip(
            buffer.starts, buffer.lengths, _get_label_spans(rows, texts)
        ):
            for kind, start, end in spans:
                if (
                    kind in kinds
                    and None not in (start, end)
                    and 0 <= start < end <= length
                ):
                    tags[offset + start : offset + end] = kinds.index(kind) + 1
                    span_centres.append(offset + (start + end) // 2)

        text_hashes = mix64(rows["lot"].to_numpy().view(np.uint64)).view(np.int64)
        digit_positions = np.flatnonzero(
            (buffer.symbols - np.uint8(ord("0")) < 10) & (tags == OUTSIDE)
        )
        lo, hi = np.searchsorted(
            digit_positions, [buffer.starts, buffer.starts + buffer.lengths]
        )
        hard_negatives = digit_positions[
            (lo + text_hashes % np.maximum(hi - lo, 1))[hi > lo]
        ]
        for kind, centres in (
            (tags[span_centres], np.array(span_centres, np.int64)),
            (NEAR_MISS, hard_negatives),
            (BACKGROUND, buffer.starts + text_hashes % (buffer.lengths + 1)),
        ):
            positions = centres[:, None] + np.arange(EXAMPLE_WIDTH) - EXAMPLE_WIDTH // 2
            symbols = buffer.symbols[positions]
            yield {
                "kind": np.full(len(centres), kind, np.int32),
                "lot": mix64(symbols.view(np.uint64)).sum(axis=1).view(np.int64),
                "symbols": list(map(bytes, symbols)),
                "tags": list(map(bytes, tags[positions])),
            }


def _sample_balanced_batches(
    examples: pa.Table, batch_size: int, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches indefinitely, sampling each kind of example with equal probability."""
    symbols, tags = (
        np.frombuffer(b"".join(examples[name].to_pylist()), np.uint8).reshape(
            -1, EXAMPLE_WIDTH
        )
        for name in ("symbols", "tags")
    )
    _, kind_idx, counts = np.unique(
        examples["kind"], return_inverse=True, return_counts=True
    )
    probabilities = 1 / (counts[kind_idx] * len(counts))
    while True:
        sample_idx = rng.choice(len(probabilities), batch_size, p=probabilities)
        offsets = rng.integers(EXAMPLE_WIDTH - READ_WIDTH + 1, size=batch_size)
        positions = offsets + np.arange(READ_WIDTH)[:, None]
        yield symbols[sample_idx, positions], tags[sample_idx, positions]
