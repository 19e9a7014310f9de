"""Test array-based text operations against pure Python equivalents."""

from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from shelftick.llm.labelled import Calibration, sigmoid
from shelftick.llm.texts import hash_ngrams, slice_by_size
from tests.llm.made_up import make_texts, words_of

texts_strategy = st.lists(
    st.text("aaaaaab\x00é \n\x1c", max_size=60), min_size=1, max_size=6
)


@settings(max_examples=200, deadline=None, database=None)
@given(texts_strategy, st.integers(1, 4))
def test_hashes_are_equal_iff_ngrams_are_equal(texts, n):
    ngram_hashes, pairs = hash_ngrams(make_texts(texts).word_hashes, n), set()
    for words, hashes in zip(map(words_of, texts), ngram_hashes.lists(), strict=True):
        ngrams = [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]
        pairs |= set(zip(ngrams, hashes.tolist(), strict=True))
    assert (
        len(pairs)
        == len({ngram for ngram, _ in pairs})
        == len({value for _, value in pairs})
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 30)))
def test_slices_cover_all_rows_within_size_budget(sizes):
    batches = [
        sizes[batch_slice] for batch_slice in slice_by_size(np.array(sizes), budget=10)
    ]
    assert sum(batches, []) == sizes
    assert all(batch and sum(batch[:-1]) < 10 for batch in batches)


def test_calibration_recovers_slope_and_intercept():
    rng = np.random.default_rng(0)
    scores = rng.normal(size=20_000)
    fitted = Calibration.fit(scores, rng.random(len(scores)) < sigmoid(3 * scores - 1))
    assert np.allclose([fitted.slope, fitted.intercept], [3, -1], atol=0.1)
