"""Fixed-size sketches of 64-bit hashes, safe to broadcast regardless of input size.

Both have one-sided error: an undersized sketch causes extra work but never loses a result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame

from shelftick.llm.batches import Batches, aggregate_array

HashExtractor = Callable[[Batches], Iterable[np.ndarray]]


@dataclass(frozen=True)
class FrequencySketch:
    """A single-row count-min sketch: hashes with the same low bits share a counter."""

    counters: np.ndarray

    @classmethod
    def of(
        cls, df: DataFrame, extract_hashes: HashExtractor, bits: int
    ) -> FrequencySketch:
        """Build a sketch with 2**`bits` counters from the hashes extracted from `df`."""

        def count_hashes(counters: np.ndarray, batches: Batches) -> None:
            for hashes in extract_hashes(batches):
                np.add.at(counters, _low_bits(hashes, len(counters)), 1)

        return cls(aggregate_array(df, count_hashes, 1 << bits, np.int64))

    def at_most(self, hashes: np.ndarray) -> np.ndarray:
        """Return an upper bound on the frequency of each hash."""
        return self.counters.take(_low_bits(hashes, len(self.counters)))

    @cached_property
    def mean(self) -> float:
        """The mean counter value, which is the expected estimate for an unseen hash."""
        return float(self.counters.mean())


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter in which each hash sets two bits of one 64-bit word."""

    words: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, extract_hashes: HashExtractor, bits: int) -> BloomFilter:
        """Build a filter with 2**`bits` words from the hashes extracted from `df`."""

        def insert_hashes(words: np.ndarray, batches: Batches) -> None:
            for hashes in extract_hashes(batches):
                np.bitwise_or.at(
                    words, _low_bits(hashes, len(words)), _bloom_masks(hashes)
                )

        return cls(
            aggregate_array(df, insert_hashes, 1 << bits, np.uint64, np.bitwise_or)
        )

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Test each hash for membership. False positives are possible; false negatives are not."""
        masks = _bloom_masks(hashes)
        return self.words.take(_low_bits(hashes, len(self.words))) & masks == masks


def _low_bits(hashes: np.ndarray, size: int) -> np.ndarray:
    return hashes.view(np.int64) & size - 1


def _bloom_masks(hashes: np.ndarray) -> np.ndarray:
    one = np.uint64(1)
    return one << (hashes >> 58) | one << (hashes >> 52 & 63)
