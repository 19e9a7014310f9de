"""Small NumPy helpers for code that runs inside a task."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Target length of intermediate arrays, regardless of input size.
CHUNK_SIZE = 1 << 18


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def chunk_by_weight(weights: np.ndarray) -> list[np.ndarray]:
    """Split the indices of non-zero weights into chunks with a total weight near `CHUNK_SIZE`."""
    indices = np.flatnonzero(weights)
    split_points = (
        np.flatnonzero(np.diff(np.cumsum(weights[indices]) // CHUNK_SIZE)) + 1
    )
    return np.split(indices, split_points) if len(indices) else []


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. All values must be non-negative."""
    values = np.sort(values)
    return values[np.diff(values, prepend=-1) != 0]


def union_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Run union-find over the edges (`src`, `dst`), updating `roots` in place.

    Returns a mask of the edges used. They form a spanning forest; all other edges are redundant.
    """
    is_forest_edge = np.zeros(len(src), bool)
    while len(pending_edges := np.flatnonzero(roots[src] != roots[dst])):
        min_roots, max_roots = np.sort(
            [roots[src[pending_edges]], roots[dst[pending_edges]]], axis=0
        )
        np.minimum.at(roots, max_roots, min_roots)
        is_merged = roots[max_roots] == min_roots
        is_forest_edge[
            pending_edges[is_merged][
                np.unique(max_roots[is_merged], return_index=True)[1]
            ]
        ] = True
        while np.any(roots != roots[roots]):
            roots[:] = roots[roots]
    return is_forest_edge


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert value lengths to Arrow offsets: each value's start, then the end of the last."""
    return np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and the byte length of each value."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], np.diff(offsets)
