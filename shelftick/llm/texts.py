"""Flat-array representation of text batches for vectorised word and n-gram processing."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Small enough that the arrays derived from one slice of text fit in the CPU cache.
SLICE_BYTES = 1 << 19

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
GOLDEN_RATIO_32 = np.uint32(0x9E3779B1)

LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class RaggedArray(NamedTuple):
    """Variable-length lists in one flat array: list `i` is `values[bounds[i]:bounds[i + 1]]`."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> RaggedArray:
        """Split `values` into lists of the given sizes."""
        return cls(values, sizes_to_offsets(sizes))

    @classmethod
    def from_arrow(cls, lists: pa.ListArray) -> RaggedArray:
        """Convert an Arrow list array, treating nulls as empty lists."""
        sizes = lists.value_lengths().fill_null(0).to_numpy()
        return cls.of_sizes(lists.flatten().to_numpy(), sizes)

    @classmethod
    def concatenate(cls, arrays: Sequence[RaggedArray]) -> RaggedArray:
        """Concatenate ragged arrays row-wise, preserving order."""
        values, sizes = zip(*((array.values, array.sizes) for array in arrays))
        return cls.of_sizes(np.concatenate(values), np.concatenate(sizes))

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow list array."""
        return pa.ListArray.from_arrays(pa.array(self.bounds, pa.int32()), self.values)

    @property
    def sizes(self) -> np.ndarray:
        """The length of each list."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The parent list index of each value."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.sizes)

    def lists(self) -> list[np.ndarray]:
        """Return a view of each list."""
        return [self.values[start:end] for start, end in pairwise(self.bounds.tolist())]

    def take(self, indices: np.ndarray) -> RaggedArray:
        """Select the lists at the given indices."""
        starts = self.bounds[indices]
        sizes = self.bounds[indices + 1] - starts
        return RaggedArray.of_sizes(self.values[expand_ranges(starts, sizes)], sizes)

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter values by a boolean mask, preserving the number of lists."""
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.bounds))

    def as_sets(self) -> RaggedArray:
        """Return a copy with each list sorted and deduplicated."""
        sorted_array = RaggedArray(self.values.copy(), self.bounds)
        for row in sorted_array.lists():
            row.sort()
        return sorted_array.where(is_run_start(sorted_array.values, self.owners))

    def reduce(
        self, how: np.ufunc = np.add, fill_value: float = 0, dtype: type | None = None
    ):
        """Reduce each list with the ufunc `how`, returning `fill_value` for empty lists."""
        non_empty = self.sizes > 0
        result = np.full(len(non_empty), fill_value, dtype or self.values.dtype)
        result[non_empty] = how.reduceat(
            self.values, self.bounds[:-1][non_empty], dtype=dtype
        )
        return result


class Spans(NamedTuple):
    """Byte ranges in a batch. The spans of text `i` are at indices `bounds[i]:bounds[i + 1]`."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


class TextBatch:
    """A batch of non-null texts, newline-terminated when flattened so no word spans two texts."""

    def __init__(self, strings: pa.Array) -> None:
        self.strings = strings.cast(pa.string())

    def __len__(self) -> int:
        return len(self.strings)

    @cached_property
    def utf8(self) -> RaggedArray:
        """The UTF-8 bytes of each text."""
        return arrow_to_bytes(pc.binary_join_element_wise(self.strings, "", "\n"))

    def code_points(self) -> RaggedArray:
        """Return the Unicode code points of each text."""
        points = np.frombuffer(
            str(self.utf8.values.data, "utf-8").encode("utf-32-le"), "<u4"
        )
        return RaggedArray.of_sizes(points, pc.utf8_length(self.strings).to_numpy() + 1)

    def runs(self, mask: np.ndarray) -> Spans:
        """Return the maximal runs of bytes selected by `mask`, which must exclude newlines."""
        edges = np.flatnonzero(np.diff(mask, prepend=False))
        starts, ends = edges.reshape(-1, 2).T.copy()
        return Spans(starts, ends, np.searchsorted(starts, self.utf8.bounds))

    @cached_property
    def words(self) -> Spans:
        """The spans of words delimited by ASCII whitespace."""
        return self.runs(~is_space(self.utf8.values))

    @cached_property
    def word_hashes(self) -> RaggedArray:
        """A 64-bit hash of each word, grouped by text."""
        return self.hashes(self.words)

    def hashes(self, spans: Spans) -> RaggedArray:
        """Compute a 64-bit hash of each span, reading it in 8-byte blocks."""
        padded = np.concatenate([self.utf8.values, np.zeros(8, np.uint8)])
        windows = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
        sizes = spans.ends - spans.starts
        hashed = mix64(windows[spans.starts] & LOW_BYTE_MASKS[np.minimum(sizes, 8)])
        hashed += sizes.view(np.uint64) * GOLDEN_RATIO_64

        long_idx = np.flatnonzero(sizes > 8)
        extra_blocks = (sizes[long_idx] - 1) // 8
        span_idx = np.repeat(long_idx, extra_blocks)
        offsets = 8 * expand_ranges(np.ones_like(long_idx), extra_blocks)
        blocks = windows[spans.starts[span_idx] + offsets]
        blocks &= LOW_BYTE_MASKS[np.minimum(sizes[span_idx] - offsets, 8)]
        blocks = mix64(mix64(blocks) + offsets.view(np.uint64) * GOLDEN_RATIO_64)
        hashed[long_idx] += RaggedArray.of_sizes(blocks, extra_blocks).reduce()
        return RaggedArray(hashed, spans.bounds)


def slice_by_size(
    sizes: np.ndarray | pa.Array, budget: int = SLICE_BYTES
) -> Iterator[slice]:
    """Split rows into contiguous slices that exceed `budget` by at most their last row's size."""
    slice_ids = sizes_to_offsets(np.asarray(sizes))[:-1] // budget
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(slice_ids)]))


def arrow_to_bytes(strings: pa.StringArray) -> RaggedArray:
    """Return a zero-copy byte view of an Arrow string or binary array without nulls."""
    _, offsets, data = strings.buffers()
    bounds = np.frombuffer(
        offsets, np.int32, len(strings) + 1, 4 * strings.offset
    ).astype(np.int64)
    return RaggedArray(
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
    )


def bytes_to_arrow(
    utf8: RaggedArray, arrow_type: pa.DataType = pa.string()
) -> pa.Array:
    """Wrap byte lists as an Arrow string or binary array without copying the data."""
    offsets = pa.array(utf8.bounds, pa.int32()).buffers()[1]
    buffers = [None, offsets, pa.py_buffer(utf8.values)]
    return pa.Array.from_buffers(arrow_type, len(utf8.bounds) - 1, buffers)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 32) | (data - np.uint8(9) <= 4)


def is_any_of(data: np.ndarray, characters: bytes) -> np.ndarray:
    """Return a mask of the bytes that match a small set of ASCII characters."""
    mask = np.zeros(len(data), bool)
    for character in characters:
        mask |= data == character
    return mask


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective 64-bit mixer with full avalanche."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= MIX_MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= MIX_MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_ngrams(items: RaggedArray, n: int) -> RaggedArray:
    """Hash the n-grams of each list. Hashes are 64-bit for 64-bit items, otherwise 32-bit.

    Only the high bits are well mixed.
    """
    multiplier = GOLDEN_RATIO_64 if items.values.itemsize == 8 else GOLDEN_RATIO_32
    count = max(len(items.values) - n + 1, 0)
    hashed = np.full(count, n, multiplier.dtype)
    for offset in range(n):
        hashed ^= hashed >> multiplier.dtype.type(15)
        hashed += items.values[offset : offset + count]
        hashed *= multiplier
    is_valid = np.ones(count, bool)
    cross_boundary_idx = (items.bounds[1:, None] - np.arange(1, n)).ravel()
    is_valid[
        cross_boundary_idx[(cross_boundary_idx >= 0) & (cross_boundary_idx < count)]
    ] = False
    return RaggedArray.of_sizes(hashed[is_valid], np.maximum(items.sizes - n + 1, 0))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of `sizes` with a leading zero."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(starts[i], starts[i] + sizes[i])` for every `i`."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and every row that differs from the previous one in any column."""
    mask = np.ones(len(columns[0]), bool)
    mask[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return mask
