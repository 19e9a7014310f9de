"""Sets of word shingles, and the exact comparison of two lists of them inside a task."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow.compute as pc

from shelftick.llm.texts import RaggedArray, TextBatch, mix64, hash_ngrams, is_run_start

SHINGLES_PER_BATCH = 2048


@dataclass(frozen=True)
class SimilarityConfig:
    """Sets of `width`-word shingles link when `percent` of their union is common to both."""

    width: int = 5
    percent: int = 75

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles need a word at least, and a percentage from 1 to 100"
            )

    def most_differences(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """How many shingles can be in just one of two linked sets of these sizes."""
        return (100 - self.percent) * (one + other) // (100 + self.percent)

    def smallest_partner(self, size: np.ndarray) -> np.ndarray:
        """The least size of a set that links to one of this size."""
        return -(-self.percent * size // 100)


def build_shingle_sets(texts: TextBatch, width: int) -> RaggedArray:
    """Each text's distinct shingles as sorted 64-bit hashes.

    Words lie between ASCII white space and have A-Z in lower case. A text of fewer words than
    `width` is one shingle, and a text without words has none.
    """
    words = TextBatch(pc.ascii_lower(texts.strings)).word_hashes
    missing = np.where(words.sizes > 0, np.maximum(width - words.sizes, 0), 0)
    filled = np.insert(words.values, np.repeat(words.bounds[1:], missing), 0)
    grams = hash_ngrams(RaggedArray.of_sizes(filled, words.sizes + missing), width)
    return RaggedArray(mix64(grams.values), grams.bounds).as_sets()


def jaccard_match_matrix(
    sets: RaggedArray, left: np.ndarray, right: np.ndarray, percent: int
) -> np.ndarray:
    """A matrix that says which of the sets numbered `left` link to which of those in `right`.

    Intersections are counted by multiplying 0/1 matrices over the shingles of several sets.
    """
    order = np.argsort(sets.values)
    first = is_run_start(sets.values[order])
    shared = ~(first & np.append(first[1:], True))
    column = np.cumsum(first[shared]) - 1
    row = sets.owners[order[shared]]

    common = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, column.max(initial=-1) + 1, SHINGLES_PER_BATCH):
        part = slice(*np.searchsorted(column, [start, start + SHINGLES_PER_BATCH]))
        holds = np.zeros((len(sets.sizes), column[part][-1] - start + 1), np.float32)
        holds[row[part], column[part] - start] = 1
        common += (holds[left] @ holds[right].T).astype(np.int64)
    union = sets.sizes[left, None] + sets.sizes[right] - common
    return 100 * common >= percent * union
