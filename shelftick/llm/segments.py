"""Pigeonhole signatures for an exact set similarity join (Deng, Li, Wen and Feng 2015).

Sets are grouped into bands by size, and each band hash-partitions the shingle universe into its own
number of segments. A set is indexed by its subset in each segment, and by the deletion variants of
those subsets (the subset with one shingle removed).

If two sets differ in at most H shingles, and H + 1 units are allocated to the segments, at most two
each, then some segment has fewer differences than units. A set therefore finds all its matches by
probing for an equal subset where it allocates one unit, and for a subset one deletion away where it
allocates two. Any allocation is exact; the lowest-cost one avoids passages common to many texts.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np

from shelftick.llm.shingles import SimilarityConfig
from shelftick.llm.sketches import BloomFilter, FrequencySketch
from shelftick.llm.texts import (
    RaggedArray,
    mix64,
    sizes_to_offsets,
    expand_ranges,
    is_run_start,
)

SPARE_SEGMENTS = 3

# Empty subsets are expensive to probe because a fixed fraction of the band's sets share them.
EMPTY_SEGMENT_COST = 1 << 28
COST_BITS = 30


class SignatureEntries(NamedTuple):
    """Signatures, each with its set index and an upper bound on the number of sets sharing it."""

    signatures: np.ndarray
    sets: np.ndarray
    costs: np.ndarray

    def where(self, mask: np.ndarray) -> SignatureEntries:
        """Return the entries where `mask` is true."""
        indices = np.flatnonzero(mask)
        return SignatureEntries(*(column[indices] for column in self))


@dataclass(frozen=True)
class SegmentedSets:
    """Sets segmented once for each band that could contain a match of equal or smaller size.

    Band b covers sizes up to 2**b. A view is one set in one band, and a slot is one segment of
    one view.
    """

    sets: RaggedArray
    similarity: SimilarityConfig
    frequencies: FrequencySketch

    def wanted(self) -> np.ndarray:
        """Return the probe signatures that may need to match a deletion variant or empty subset."""
        subsets, units = self._subsets, self._units
        deletions = self._deletions(np.flatnonzero(units[self._slots] == 2))
        return np.concatenate(
            [
                subsets.signatures[
                    (units == 2) | (units == 1) & (subsets.costs == EMPTY_SEGMENT_COST)
                ],
                deletions.signatures[deletions.costs == EMPTY_SEGMENT_COST],
            ]
        )

    def probes(self) -> list[SignatureEntries]:
        """Return the probe entries. In a set's own band, these also serve as index entries."""
        two_unit_indices = np.flatnonzero(self._units[self._slots] == 2)
        return [self._subsets.where(self._units > 0), self._deletions(two_unit_indices)]

    def index(self, probe_filter: BloomFilter) -> list[SignatureEntries]:
        """Return non-probe index entries, pruning empty subsets and deletions by `probe_filter`."""
        view_sets, bands = self._views
        in_own_band = np.repeat(
            bands == _band(self.sets.sizes[view_sets]), self._segments
        )
        subsets = self._subsets.where(in_own_band & (self._units == 0))
        subsets = subsets.where(
            (subsets.costs < EMPTY_SEGMENT_COST)
            | probe_filter.may_hold(subsets.signatures)
        )
        deletion_signatures = (
            self._subsets.signatures[self._slots] - self._shingles.values
        )
        candidates = np.flatnonzero(probe_filter.may_hold(deletion_signatures))
        return [
            subsets,
            self._deletions(
                candidates[(in_own_band & (self._units < 2))[self._slots[candidates]]]
            ),
        ]

    @cached_property
    def _views(self) -> tuple[np.ndarray, np.ndarray]:
        """The set index and band of each view."""
        non_empty = np.flatnonzero(self.sets.sizes)
        sizes = self.sets.sizes[non_empty]
        min_bands = _band(self.similarity.smallest_partner(sizes))
        band_counts = _band(sizes) - min_bands + 1
        return np.repeat(non_empty, band_counts), expand_ranges(min_bands, band_counts)

    @cached_property
    def _segments(self) -> np.ndarray:
        """The segment count per view, sized so the largest sets need about one unit per segment."""
        percent = self.similarity.percent
        return (100 - percent << self._views[1]) // percent + SPARE_SEGMENTS

    @cached_property
    def _shingles(self) -> RaggedArray:
        return self.sets.take(self._views[0])

    @cached_property
    def _slots(self) -> np.ndarray:
        """The slot of each shingle in each view. Sorted shingles map to ascending slots."""
        sizes = self._shingles.sizes
        high_bits = (self._shingles.values >> np.uint64(33)).view(np.int64)
        segment = high_bits * np.repeat(self._segments, sizes) >> 31
        return np.repeat(sizes_to_offsets(self._segments)[:-1], sizes) + segment

    @cached_property
    def _counts(self) -> RaggedArray:
        """Estimated shingle frequencies, grouped by slot."""
        counts = np.minimum(
            self.frequencies.at_most(self._shingles.values), EMPTY_SEGMENT_COST - 1
        )
        return RaggedArray.of_sizes(
            counts, np.bincount(self._slots, minlength=self._segments.sum())
        )

    @cached_property
    def _subsets(self) -> SignatureEntries:
        """One entry per slot. A subset's frequency is bounded by that of its rarest shingle."""
        view_sets, bands = self._views
        segment_salts = mix64(
            expand_ranges(bands + 1 << 40, self._segments).view(np.uint64)
        )
        return SignatureEntries(
            segment_salts
            + RaggedArray(self._shingles.values, self._counts.bounds).reduce(),
            np.repeat(view_sets, self._segments),
            self._counts.reduce(np.minimum, EMPTY_SEGMENT_COST),
        )

    @cached_property
    def _deletion_costs(self) -> np.ndarray:
        """For each shingle, the minimum frequency among the other shingles in its slot."""
        counts = self._counts
        min_counts = self._subsets.costs[self._slots]
        rarest = np.flatnonzero(counts.values == min_counts)
        rarest = rarest[is_run_start(self._slots[rarest])]
        masked_counts = counts.values.copy()
        masked_counts[rarest] = EMPTY_SEGMENT_COST
        min_counts[rarest] = RaggedArray(masked_counts, counts.bounds).reduce(
            np.minimum
        )[self._slots[rarest]]
        return min_counts

    def _deletions(self, shingle_indices: np.ndarray) -> SignatureEntries:
        slots = self._slots[shingle_indices]
        return SignatureEntries(
            self._subsets.signatures[slots] - self._shingles.values[shingle_indices],
            self._subsets.sets[slots],
            self._deletion_costs[shingle_indices],
        )

    @cached_property
    def _units(self) -> np.ndarray:
        """Units per slot (0 to 2). Each view allocates its required units, lowest cost first."""
        view_sets, bands = self._views
        sizes = self.sets.sizes[view_sets]
        required_units = (
            self.similarity.most_differences(sizes, np.minimum(sizes, 1 << bands)) + 1
        )
        first_unit_costs = self._subsets.costs
        second_unit_costs = (
            first_unit_costs
            + RaggedArray(self._deletion_costs, self._counts.bounds).reduce()
        )
        costs = np.minimum(
            np.column_stack([first_unit_costs, second_unit_costs]).ravel(),
            (1 << COST_BITS) - 1,
        )
        costs += np.repeat(np.arange(len(sizes)) << COST_BITS, 2 * self._segments)
        cheapest = expand_ranges(
            2 * sizes_to_offsets(self._segments)[:-1], required_units
        )
        return np.bincount(
            np.argsort(costs, kind="stable")[cheapest] // 2,
            minlength=len(first_unit_costs),
        )


def _band(sizes: np.ndarray) -> np.ndarray:
    return np.frexp(sizes - 1)[1].astype(np.int64)
