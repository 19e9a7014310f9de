"""Toxicity scoring with k-nearest neighbours (k-NN) on TF-IDF cosine similarity.

A few words can make a long text toxic, so plain TF-IDF would only match examples by topic. The
vectors cover every term in the labelled examples, but each term is weighted by its association
with the toxic label. The search is exact, and the neighbours are returned as evidence.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, fields, replace
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftick.llm.batches import (
    Batches,
    Columns,
    body,
    map_batches,
    aggregate_array,
    iter_text_slices,
    with_text_columns,
)
from shelftick.llm.block_max import BlockMaxIndex
from shelftick.llm.labelled import Calibration, sample_labelled_documents
from shelftick.llm.texts import (
    RaggedArray,
    Spans,
    TextBatch,
    mix64,
    hash_ngrams,
    slice_by_size,
)
from shelftick.storage.scratch import materialize

RESULT_SCHEMA = (
    "score double, predicted int, terms array<string>, "
    "neighbours array<struct<doc_id: long, similarity: double, toxic: int>>"
)

# Votes are weighted by cosine / (cosine distance + SMOOTHING), so barely similar examples cannot
# outvote a close match. A non-toxic prior vote of weight 1 is added so that the score is also
# defined for texts without close neighbours.
SMOOTHING = 0.1

# Lift is smoothed with PRIOR_EXAMPLES pseudo-examples that are toxic at the base rate. Raising it
# to LIFT_POWER stops many small, noisy lifts from outweighing a large one.
PRIOR_EXAMPLES, LIFT_POWER = 4, 4

# Baseline weight of a term with no lift. Decays with the term's example count but stays above 0.
DOUBT = 0.03

# Minimum lift for a term to be reported as evidence. Does not affect scores or neighbours.
MIN_EVIDENCE_LIFT = 0.5

# Maps UTF-8 lead byte to sequence length for U+0080 to U+00BF and U+2000 to U+2FFF, which are
# treated as punctuation and symbols rather than letters.
SYMBOL_LEAD_BYTES = {0xC2: 2, 0xE2: 3}

DEFAULT_CALIBRATION = Calibration(slope=0.0, intercept=-4.0)


@dataclass(frozen=True)
class TrainingConfig:
    """The number of voting neighbours and the maximum number of labelled ids to sample.

    The model stores every term of every example at 2 to 3 bytes per term. This grows to 8 to 16
    bytes when a worker decompresses them for search.
    """

    neighbours: int = 9
    max_examples: int = 100_000


class TermCounts(NamedTuple):
    """Toxic and total example counts per term, with the base rate of toxicity."""

    toxic: np.ndarray
    examples: np.ndarray
    base: float

    def take(self, term_ids: np.ndarray) -> TermCounts:
        """Select the counts for the given term ids."""
        return TermCounts(self.toxic[term_ids], self.examples[term_ids], self.base)

    def without(self, label: int) -> TermCounts:
        """Return the counts excluding one example that has `label` and contains every term."""
        return TermCounts(self.toxic - label, self.examples - 1, self.base)

    def lifts(self) -> np.ndarray:
        """Return each term's smoothed toxic rate above the base rate, normalised to [0, 1]."""
        excess = np.maximum(self.toxic - self.base * self.examples, 0)
        return excess / ((self.examples + PRIOR_EXAMPLES) * (1 - self.base))

    def evidence(self) -> np.ndarray:
        """Return each term's label-derived weight, which is always positive."""
        return self.lifts() ** LIFT_POWER + DOUBT / np.sqrt(self.examples + 1)


@dataclass(frozen=True)
class ToxicityModel:
    """A k-NN model: sorted term hashes, their counts and weights (IDF * evidence), and examples.

    `packed` stores each example's compressed term ids and counts; `sizes` is its number of terms.
    """

    vocabulary: np.ndarray
    tally: TermCounts
    term_weights: np.ndarray
    packed: list[bytes]
    sizes: np.ndarray
    doc_ids: np.ndarray
    labels: np.ndarray
    neighbours: int
    calibration: Calibration = DEFAULT_CALIBRATION

    def __reduce__(self) -> tuple:
        """Pickle without the cached index, since broadcasts are stored on every node's disk."""
        return type(self), tuple(getattr(self, field.name) for field in fields(self))

    @cached_property
    def index(self) -> BlockMaxIndex:
        """The index of example vectors, built lazily in the processes that query it."""
        terms = RaggedArray.of_sizes(np.empty(self.sizes.sum(), np.int32), self.sizes)
        weights = np.empty(len(terms.values), np.float32)
        for batch_slice in slice_by_size(self.sizes, 1 << 16):
            batch_terms, counts = _unpack(self.packed[batch_slice])
            value_slice = slice(
                terms.bounds[batch_slice.start], terms.bounds[batch_slice.stop]
            )
            terms.values[value_slice] = batch_terms.values
            weights[value_slice] = _tf_idf(
                batch_terms, counts, self.term_weights
            ).values
        return BlockMaxIndex.of(terms, weights, len(self.vocabulary))

    def vote(self, indices: np.ndarray, cosines: np.ndarray) -> float:
        """Return the distance-weighted fraction of toxic votes from the examples at `indices`."""
        weights = cosines / (1 - cosines + SMOOTHING)
        return weights @ self.labels[indices] / (weights.sum() + 1)


class TermMatches(NamedTuple):
    """Each text's sorted term ids, with their counts and first-occurrence offsets in `utf8`."""

    terms: RaggedArray
    counts: np.ndarray
    utf8: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def spellings(self, mask: np.ndarray) -> pa.ListArray:
        """Return the terms selected by `mask` as strings, grouped by text."""
        spans = zip(self.starts[mask].tolist(), self.ends[mask].tolist())
        strings = pa.array(
            [self.utf8[start:end].tobytes() for start, end in spans], pa.string()
        )
        return RaggedArray(strings, self.terms.where(mask).bounds).to_arrow()


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Index the documents listed in `labels` (`doc_id`, `toxic`: 0 or 1) and calibrate the votes.

    Exact and near duplicates count as one example. Document frequencies use all of `docs`.
    Calibration is leave-one-out: each example is excluded from its own vote and term weights.
    Unless both classes are present, calibration is skipped and every text gets the same low score.
    """
    spark = docs.sparkSession
    deduped_labels = _deduplicate_examples(
        sample_labelled_documents(docs, labels, "toxic", config.max_examples)
    )
    sample = sample_labelled_documents(
        docs, deduped_labels, "label", config.max_examples
    )
    vocabulary, term_counts = _count_terms(sample)
    vocabulary_bc = spark.sparkContext.broadcast(vocabulary)
    term_weights = _compute_idf(docs, vocabulary_bc) * term_counts.evidence()

    term_weights_bc = spark.sparkContext.broadcast(term_weights)
    examples = _collect_examples(sample, vocabulary_bc, term_weights_bc)
    model = ToxicityModel(
        vocabulary, term_counts, term_weights, *examples, config.neighbours
    )
    y_true = model.labels
    if len(np.unique(y_true)) < 2:
        return model

    model_bc = spark.sparkContext.broadcast(model)
    compute_votes = partial(_leave_one_out_votes, shared=model_bc)
    votes = map_batches(
        spark.range(len(y_true)), compute_votes, "id long, vote double"
    ).toArrow()
    model_bc.destroy()
    calibration = Calibration.fit(votes.sort_by("id")["vote"].to_numpy(), y_true)
    return replace(model, calibration=calibration)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add the toxicity probability `score`, `predicted` (1 if score >= 0.5) and evidence to `docs`.

    The evidence columns are `neighbours`, the nearest examples over all terms with ties in index
    order, and `terms`, the text's terms that are strongly associated with toxicity.
    Texts that share no term with any example, including null or empty ones, get no neighbours and
    the lowest score. Scoring uses only the text column and requires no shuffle.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    return with_text_columns(
        docs, lambda texts: _score_texts(texts, model_bc.value), RESULT_SCHEMA
    )


def _score_texts(texts: TextBatch, model: ToxicityModel) -> Columns:
    matches = _match_vocabulary(texts, model.vocabulary)
    weights = _tf_idf(matches.terms, matches.counts, model.term_weights)
    votes, evidence = np.zeros(len(texts)), []
    for text_idx, vector in enumerate(zip(matches.terms.lists(), weights.lists())):
        indices, dot_products = model.index.nearest(*vector, model.neighbours)
        # Example vectors are float32, so rounding can push a duplicate's similarity just above 1.
        cosines = np.minimum(dot_products, 1)
        votes[text_idx] = model.vote(indices, cosines)
        evidence.append((indices, cosines))
    indices, cosines = map(np.concatenate, zip(*evidence))
    neighbours = pa.StructArray.from_arrays(
        [model.doc_ids[indices], cosines, model.labels[indices]],
        ["doc_id", "similarity", "toxic"],
    )
    scores = model.calibration(votes)
    return {
        "score": scores,
        "predicted": (scores >= 0.5).astype(np.int32),
        "terms": matches.spellings(
            model.tally.take(matches.terms.values).lifts() >= MIN_EVIDENCE_LIFT
        ),
        "neighbours": RaggedArray.of_sizes(
            neighbours, [len(hits) for hits, _ in evidence]
        ).to_arrow(),
    }


def _leave_one_out_votes(
    batches: Batches, shared: Broadcast[ToxicityModel]
) -> Iterator[Columns]:
    model = shared.value
    for batch in batches:
        votes = []
        for example_idx in batch["id"].to_pylist():
            terms, weights = model.index.vector(example_idx)
            counts = model.tally.take(terms)
            loo_counts = counts.without(model.labels[example_idx])
            weights = (
                weights
                * (loo_counts.examples > 0)
                * loo_counts.evidence()
                / counts.evidence()
            )
            weights /= np.linalg.norm(weights) or 1
            indices, cosines = model.index.nearest(terms, weights, model.neighbours + 1)
            top_k = np.flatnonzero(indices != example_idx)[: model.neighbours]
            votes.append(model.vote(indices[top_k], cosines[top_k]))
        yield {"id": batch["id"], "vote": votes}


def _extract_terms(texts: TextBatch) -> tuple[TextBatch, Spans]:
    """Return the lowercased texts and the spans of their alphanumeric terms."""
    lowercased = TextBatch(pc.utf8_lower(texts.strings))
    data = lowercased.utf8.values
    is_alnum = (
        (data - np.uint8(ord("a")) < 26)
        | (data - np.uint8(ord("0")) < 10)
        | (data >= 128)
    )
    for lead_byte, length in SYMBOL_LEAD_BYTES.items():
        is_alnum[np.flatnonzero(data == lead_byte)[:, None] + np.arange(length)] = False
    return lowercased, lowercased.runs(is_alnum)


def _match_vocabulary(texts: TextBatch, vocabulary: np.ndarray) -> TermMatches:
    lowercased, spans = _extract_terms(texts)
    hashes, inverse = np.unique(lowercased.hashes(spans).values, return_inverse=True)
    vocab_idx = np.searchsorted(vocabulary, hashes)
    in_vocab = vocab_idx < len(vocabulary)
    in_vocab[in_vocab] = vocabulary[vocab_idx[in_vocab]] == hashes[in_vocab]
    span_idx = np.flatnonzero(in_vocab[inverse])
    text_idx = np.searchsorted(spans.bounds, span_idx, "right") - 1
    term_ids = vocab_idx[inverse[span_idx]]
    _, first, counts = np.unique(
        text_idx << 32 | term_ids, return_index=True, return_counts=True
    )
    terms = RaggedArray.of_sizes(
        term_ids[first], np.bincount(text_idx[first], minlength=len(texts))
    )
    return TermMatches(
        terms,
        counts,
        lowercased.utf8.values,
        spans.starts[span_idx[first]],
        spans.ends[span_idx[first]],
    )


def _tf_idf(
    terms: RaggedArray, counts: np.ndarray, term_weights: np.ndarray
) -> RaggedArray:
    """Compute L2-normalised sublinear TF-IDF vectors: (1 + log count) * term weight."""
    weights = (1 + np.log(counts)) * term_weights[terms.values]
    norms = np.sqrt(RaggedArray(weights**2, terms.bounds).reduce())
    return RaggedArray(weights / np.repeat(norms, terms.sizes), terms.bounds)


def _pack(terms: RaggedArray, counts: np.ndarray) -> list[bytes]:
    """Compress each text's counts and delta-encoded term ids with byte shuffling and Zstandard."""
    compressor = zstandard.ZstdCompressor(level=1)
    packed = []
    for term_ids, term_counts in zip(
        terms.lists(), RaggedArray(counts, terms.bounds).lists()
    ):
        pairs = np.column_stack([np.diff(term_ids, prepend=0), term_counts]).astype(
            "<i4"
        )
        packed.append(compressor.compress(pairs.view(np.uint8).T.tobytes()))
    return packed


def _unpack(packed: list[bytes]) -> tuple[RaggedArray, np.ndarray]:
    """Decode the output of `_pack` back into term ids and counts."""
    decompress = zstandard.ZstdDecompressor().decompress
    byte_planes = [
        np.frombuffer(decompress(blob), np.uint8).reshape(8, -1) for blob in packed
    ]
    deltas, counts = np.hstack(byte_planes).T.copy().view("<i4").T
    terms = RaggedArray.of_sizes(
        np.cumsum(deltas), [planes.shape[1] for planes in byte_planes]
    )
    base_offsets = np.append(0, terms.values)[terms.bounds[:-1]]
    return (
        RaggedArray(terms.values - np.repeat(base_offsets, terms.sizes), terms.bounds),
        counts,
    )


def _collect_examples(
    sample: DataFrame, vocabulary_bc: Broadcast, term_weights_bc: Broadcast
) -> tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray]:
    """Collect the examples' packed terms, sizes, ids and labels to the driver, in index order."""

    def vectorise(batches: Batches) -> Iterator[Columns]:
        for rows, texts in iter_text_slices(batches):
            terms, counts, *_ = _match_vocabulary(texts, vocabulary_bc.value)
            weights = _tf_idf(terms, counts, term_weights_bc.value).values.astype(
                np.float32
            )
            max_weights = RaggedArray(weights, terms.bounds).reduce(np.maximum)
            top_terms = terms.where(weights == np.repeat(max_weights, terms.sizes))
            yield {name: rows[name] for name in ("lot", "doc_id", "label")} | {
                "term": top_terms.reduce(np.maximum, len(vocabulary_bc.value)),
                "weight": max_weights,
                "size": terms.sizes,
                "packed": _pack(terms, counts),
            }

    schema = "lot long, doc_id long, label int, term long, weight float, size long, packed binary"
    # Sort after collecting, not in Spark, so the vectors reach the JVM as many small task results.
    examples = map_batches(
        sample.withColumn("lot", F.xxhash64("text")), vectorise, schema
    ).toArrow()
    # Cluster examples by their highest-weighted term to tighten the block-max bounds.
    examples = examples.sort_by(
        [(key, "ascending") for key in ("term", "weight", "lot", "doc_id")]
    )
    numeric_columns = (
        examples[name].to_numpy() for name in ("size", "doc_id", "label")
    )
    return examples["packed"].to_pylist(), *numeric_columns


def _deduplicate_examples(sample: DataFrame) -> DataFrame:
    """Deduplicate examples per label on each of two MinHashes, returning `doc_id` and `label`.

    Otherwise every word in a heavily duplicated toxic text would appear to predict toxicity.
    """

    def compute_minhashes(batches: Batches) -> Iterator[Columns]:
        for rows, texts in iter_text_slices(batches):
            trigrams = hash_ngrams(TextBatch.hashes(*_extract_terms(texts)), 3)
            for name, values in ("one", trigrams.values), (
                "other",
                mix64(trigrams.values),
            ):
                minhashes = RaggedArray(values.view(np.int64), trigrams.bounds).reduce(
                    np.minimum
                )
                rows = rows.append_column(
                    name, np.where(trigrams.sizes > 0, minhashes, rows["lot"])
                )
            yield rows

    schema = "lot long, doc_id long, label int, one long, other long"
    df = map_batches(
        sample.withColumn("lot", F.xxhash64("text")), compute_minhashes, schema
    )
    for name in "one", "other":
        df = (
            df.groupBy("label", name)
            .agg(F.min(F.struct("*")).alias("row"))
            .select("row.*")
        )
    return materialize(df.select("doc_id", "label"))


def _count_terms(sample: DataFrame) -> tuple[np.ndarray, TermCounts]:
    """Return the sorted hashes of all terms in the examples, and their counts."""

    def count_partition(batches: Batches) -> Iterator[Columns]:
        for rows, texts in iter_text_slices(batches, budget=1 << 22):
            terms = TextBatch.hashes(*_extract_terms(texts)).as_sets()
            columns = {
                "term": terms.values.view(np.int64),
                "label": rows["label"].take(terms.owners),
            }
            by_term = pa.table(columns).group_by("term", use_threads=False)
            yield from by_term.aggregate(
                [("label", "sum"), ("label", "count")]
            ).to_batches()

    counts = (
        map_batches(
            sample, count_partition, "term long, label_sum long, label_count long"
        )
        .groupBy("term")
        .agg(F.sum("label_sum").alias("toxic"), F.sum("label_count").alias("n"))
        .toArrow()
    )
    hashes = counts["term"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    toxic, total = (
        counts[name].to_numpy()[order].astype(np.int32) for name in ("toxic", "n")
    )
    # Long documents contain more terms, so they contribute more to the base rate.
    return hashes[order], TermCounts(
        toxic, total, (toxic.sum() + 1) / (total.sum() + 2)
    )


def _compute_idf(docs: DataFrame, vocabulary_bc: Broadcast) -> np.ndarray:
    def update_doc_counts(doc_counts: np.ndarray, batches: Batches) -> None:
        for _, texts in iter_text_slices(batches):
            np.add.at(
                doc_counts,
                _match_vocabulary(texts, vocabulary_bc.value).terms.values,
                1,
            )
            doc_counts[-1] += len(texts)

    doc_counts = aggregate_array(
        docs.select(body()), update_doc_counts, len(vocabulary_bc.value) + 1, np.int64
    )
    return 1 + np.log((1 + doc_counts[-1]) / (1 + doc_counts[:-1]))
