"""Exact nearest-neighbour search over sparse vectors with a block-max index (Ding and Suel 2011).

Most entries belong to low-weight terms that occur in many vectors. Block maxima bound their
contribution to a dot product, and the posting lists of the other terms supply the remainder. The
full dot product is computed only for vectors whose upper bound could still place them in the top k.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from shelftick.llm.texts import RaggedArray, expand_ranges, is_run_start

BLOCK_SIZE = 128
SIEVE = 1 << 14

# A common term is low-weight if its mean weight is below this. Affects performance, not results.
LOW_WEIGHT_THRESHOLD = 0.05

# Dot products are rounded to this many places so that summation order cannot break a tie.
DECIMAL_PLACES = 9
ROUNDING_TOLERANCE = 10.0**-DECIMAL_PLACES

# Postings are only used for bounds, which are widened to allow for float32 rounding error.
POSTING_DTYPE = np.dtype([("vector", np.int32), ("weight", np.float32)])
EPSILON = float(np.finfo(np.float32).eps)


@dataclass(frozen=True)
class BlockMaxIndex:
    """Sparse vectors with block maxima for low-weight terms and posting lists for the rest.

    `rows` maps each term to its row in `block_max`, or -1. A low-weight term has more entries than
    there are blocks, so the maxima use less memory than the vectors for any vocabulary size.
    `faint_lengths` holds each vector's L2 norm over its low-weight terms.
    """

    terms: RaggedArray
    weights: np.ndarray
    postings: RaggedArray
    rows: np.ndarray
    block_max: np.ndarray
    faint_lengths: np.ndarray

    @classmethod
    def of(
        cls, terms: RaggedArray, weights: np.ndarray, vocab_size: int
    ) -> BlockMaxIndex:
        """Build an index from each vector's term ids and the corresponding positive weights."""
        terms = RaggedArray(np.ascontiguousarray(terms.values), terms.bounds)
        weights = np.ascontiguousarray(weights)
        num_blocks = -(-len(terms.sizes) // BLOCK_SIZE)
        sizes = np.zeros(vocab_size, np.int64)
        weight_sums = np.zeros(vocab_size, weights.dtype)
        for _, term, weight in _iter_blocks(terms, weights):
            np.add.at(sizes, term, 1)
            np.add.at(weight_sums, term, weight)
        is_low_weight = (sizes > max(num_blocks, BLOCK_SIZE)) & (
            weight_sums < LOW_WEIGHT_THRESHOLD * sizes
        )
        rows = np.where(is_low_weight, np.cumsum(is_low_weight) - 1, -1).astype(
            np.int32
        )
        sizes[is_low_weight] = 0

        postings = RaggedArray.of_sizes(np.zeros(sizes.sum(), POSTING_DTYPE), sizes)
        write_offsets = postings.bounds[:-1].copy()
        block_max = np.zeros((is_low_weight.sum(), num_blocks), weights.dtype)
        squared_norms = np.zeros(num_blocks * BLOCK_SIZE)
        for vector_id, term, weight in _iter_blocks(terms, weights):
            idx = np.flatnonzero(is_low_weight[term])
            flat_idx = (
                rows[term[idx]].astype(np.intp) * num_blocks
                + vector_id[idx] // BLOCK_SIZE
            )
            np.maximum.at(block_max.reshape(-1), flat_idx, weight[idx])
            np.add.at(
                squared_norms, vector_id[idx], np.square(weight[idx], dtype=float)
            )

            idx = np.flatnonzero(~is_low_weight[term])
            by_term = np.sort(term[idx].astype(np.int64) << 32 | idx)
            idx = by_term & 0xFFFFFFFF
            run_starts = np.flatnonzero(is_run_start(by_term >> 32))
            unique_terms = by_term[run_starts] >> 32
            counts = np.diff(run_starts, append=len(idx))
            entries = np.empty(len(idx), POSTING_DTYPE)
            offsets = write_offsets[unique_terms]
            entries["vector"], entries["weight"] = vector_id[idx], weight[idx]
            postings.values.view(np.int64)[expand_ranges(offsets, counts)] = (
                entries.view(np.int64)
            )
            write_offsets[unique_terms] = offsets + counts
        return cls(
            terms,
            weights,
            postings,
            rows,
            block_max,
            np.sqrt(squared_norms).astype(np.float32),
        )

    def vector(self, vector_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the terms and weights of an indexed vector."""
        span = slice(*self.terms.bounds[vector_id : vector_id + 2])
        return self.terms.values[span], self.weights[span]

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the `k` vectors with the largest positive dot product.

        `terms` must be sorted ascending. Vectors with the highest partial scores from the postings
        are scored first. The rest follow by descending upper bound, in batches that double in size,
        until no remaining candidate can change the result. Ties go to the lower id.
        """
        terms = terms.astype(np.intp, copy=False)
        weights = weights.astype(float, copy=False)
        rows = self.rows.take(terms)
        is_low_weight = rows >= 0
        rows = rows[is_low_weight]
        low_weights = weights[is_low_weight]
        partial_scores = self._known(terms[~is_low_weight], weights[~is_low_weight])
        error_factor = 1 + EPSILON * (len(terms) + 8)
        column_max = partial_scores.reshape(-1, BLOCK_SIZE).max(axis=0, initial=0)
        threshold = (
            float(np.partition(column_max, -k)[-k]) / error_factor
            if k <= BLOCK_SIZE
            else 0
        )

        # Both the product of norms (Cauchy-Schwarz) and the block maxima bound the low-weight part.
        upper_bounds = (
            np.float32(np.sqrt(low_weights @ low_weights)) * self.faint_lengths
        )
        upper_bounds += partial_scores
        candidates = np.flatnonzero(
            upper_bounds > max(threshold - 2 * ROUNDING_TOLERANCE, 0) / error_factor
        )
        partial_scores, upper_bounds = (
            bound[candidates].astype(float) * error_factor
            for bound in (partial_scores, upper_bounds)
        )

        top_ids = np.zeros(0, np.int64)
        scores = np.zeros(0)
        priority = partial_scores
        batch_size = k + 3
        block_bounds = None
        while len(candidates):
            order = np.argpartition(-priority, min(batch_size, len(candidates)) - 1)
            batch_ids = candidates[order[:batch_size]]
            remaining = order[batch_size:]
            top_ids = np.concatenate([top_ids, batch_ids])
            scores = np.concatenate([scores, self._products(terms, weights, batch_ids)])
            top_k = np.lexsort((top_ids, -scores))[: min(k, np.count_nonzero(scores))]
            top_ids, scores = top_ids[top_k], scores[top_k]
            threshold = (
                max(scores[-1] - 2 * ROUNDING_TOLERANCE, 0) if len(top_ids) == k else 0
            )
            remaining = remaining[upper_bounds[remaining] > threshold]
            if block_bounds is None and len(remaining) > batch_size:
                block_bounds = self._maxima(
                    rows, low_weights, candidates[remaining] // BLOCK_SIZE
                )
                upper_bounds[remaining] = np.minimum(
                    upper_bounds[remaining], partial_scores[remaining] + block_bounds
                )
                remaining = remaining[upper_bounds[remaining] > threshold]
            candidates, partial_scores, upper_bounds = (
                candidates[remaining],
                partial_scores[remaining],
                upper_bounds[remaining],
            )
            priority = upper_bounds
            batch_size = min(2 * batch_size, 8 * BLOCK_SIZE)
        return top_ids, scores

    def _known(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Compute each vector's partial dot product over the terms that have posting lists."""
        starts = self.postings.bounds.take(terms)
        ends = self.postings.bounds.take(terms + 1)
        entries = _concat_ranges(
            self.postings.values.view(np.int64), starts, ends
        ).view(POSTING_DTYPE)
        contributions = np.repeat(weights.astype(np.float32), ends - starts)
        contributions *= entries["weight"]
        partial_scores = np.zeros_like(self.faint_lengths)
        np.add.at(partial_scores, entries["vector"].astype(np.intp), contributions)
        return partial_scores

    def _maxima(
        self, rows: np.ndarray, weights: np.ndarray, blocks: np.ndarray
    ) -> np.ndarray:
        """Return an upper bound on the low-weight terms' score contribution in each of `blocks`."""
        num_blocks = self.block_max.shape[1]
        unique_blocks = np.flatnonzero(np.bincount(blocks))
        if 4 * len(unique_blocks) > num_blocks:
            return (weights @ self.block_max.take(rows, axis=0))[blocks]
        upper_bounds = weights @ self.block_max.take(
            rows.astype(np.intp)[:, None] * num_blocks + unique_blocks
        )
        return upper_bounds[np.searchsorted(unique_blocks, blocks)]

    def _products(
        self, terms: np.ndarray, weights: np.ndarray, vector_ids: np.ndarray
    ) -> np.ndarray:
        starts = self.terms.bounds[vector_ids]
        ends = self.terms.bounds[vector_ids + 1]
        entry_terms = _concat_ranges(self.terms.values, starts, ends)
        entry_weights = _concat_ranges(self.weights, starts, ends)
        # Prefiltering on the term id's low bits rejects most entries faster than a binary search.
        prefilter = np.zeros(SIEVE, bool)
        prefilter[terms & SIEVE - 1] = True
        idx = np.flatnonzero(prefilter.take(entry_terms & SIEVE - 1))
        entry_terms = entry_terms.take(idx)
        query_idx = np.searchsorted(terms[:-1], entry_terms)
        contributions = (
            entry_weights.take(idx)
            * weights.take(query_idx)
            * (terms.take(query_idx) == entry_terms)
        )
        parent_idx = np.repeat(np.arange(len(vector_ids)), ends - starts).take(idx)
        return np.bincount(parent_idx, contributions, len(vector_ids)).round(
            DECIMAL_PLACES
        )


def _concat_ranges(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Concatenate ranges of `values`, copying each in bulk rather than element by element."""
    buffer = values.data
    chunks = [buffer[start:end] for start, end in zip(starts.tolist(), ends.tolist())]
    return np.frombuffer(b"".join(chunks), values.dtype)


def _iter_blocks(
    terms: RaggedArray, weights: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the vector id, term and weight of every entry, one block at a time to limit memory."""
    for start in range(0, len(terms.bounds) - 1, BLOCK_SIZE):
        bounds = terms.bounds[start : start + BLOCK_SIZE + 1]
        span = slice(bounds[0], bounds[-1])
        yield start + RaggedArray(terms.values, bounds).owners, terms.values[
            span
        ], weights[span]
