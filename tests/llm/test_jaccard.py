"""Test the pigeonhole set-similarity join against brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelftick.llm import jaccard
from shelftick.llm.segments import SegmentedSets
from shelftick.llm.shingles import (
    SimilarityConfig,
    jaccard_match_matrix,
    build_shingle_sets,
)
from shelftick.llm.sketches import FrequencySketch
from tests.compare import assert_same_rows
from tests.llm.made_up import (
    ASCII_LOWER,
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    make_texts,
    vocabulary,
    with_conflicting_columns,
    words_of,
)


class ExactFilter:
    """Exact-membership Bloom filter stub, since false positives could mask a missing entry."""

    def __init__(self, values: np.ndarray) -> None:
        self.values = values

    def may_hold(self, values: np.ndarray) -> np.ndarray:
        return np.isin(values, self.values)


def shingles(text: str | None, width: int = 5) -> set[tuple]:
    words = words_of((text or "").translate(ASCII_LOWER))
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def expected_edges(
    sets: list[set], threshold_percent: int = 75
) -> set[tuple[int, int]]:
    return {
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if a
        and 100 * (overlap := len(a & b))
        >= threshold_percent * (len(a) + len(b) - overlap)
    }


def expected_clusters(rows: list[tuple]) -> list[tuple]:
    shingle_sets = [shingles(text) for _, text in rows]
    component_ids = {doc_id: doc_id for doc_id, _ in rows}
    edges = [(rows[i][0], rows[j][0]) for i, j in expected_edges(shingle_sets)]
    edges = [edge for edge in edges if None not in edge]
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return [
        (doc_id, len(doc_shingles), component_ids[doc_id])
        for (doc_id, _), doc_shingles in zip(rows, shingle_sets)
    ]


def signatures_by_set(batches, num_sets: int) -> list[set]:
    return [
        {s for batch in batches for s in batch.signatures[batch.sets == n]}
        for n in range(num_sets)
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(
    size=st.integers(1, 70),
    edits=st.lists(st.sets(st.integers(0, 80), max_size=14), min_size=2, max_size=8),
    percent=st.sampled_from([30, 75, 90, 100]),
    seed=st.integers(0, 99),
)
def test_similar_sets_share_signature_for_any_frequency_sketch(
    size, edits, percent, seed
):
    input_sets = [set(range(size)) ^ edit for edit in edits]
    shingle_sets = build_shingle_sets(
        make_texts(
            " ".join(f"{seed}-{n}" for n in elements) for elements in input_sets
        ),
        1,
    )
    sketch = FrequencySketch(
        np.random.default_rng(seed).choice([1, 2, 10**4, 10**12], 64)
    )
    segmented = SegmentedSets(shingle_sets, SimilarityConfig(1, percent), sketch)
    probes = signatures_by_set(segmented.probes(), len(input_sets))
    index = signatures_by_set(
        segmented.index(ExactFilter(segmented.wanted())), len(input_sets)
    )
    expected = expected_edges(input_sets, percent)
    nonempty_indices = np.flatnonzero(shingle_sets.sizes)
    for pair in expected:
        smaller, larger = sorted(pair, key=lambda n: len(input_sets[n]))
        assert probes[larger] & (probes[smaller] | index[smaller])
    actual = nonempty_indices[
        np.argwhere(
            np.triu(
                jaccard_match_matrix(
                    shingle_sets, nonempty_indices, nonempty_indices, percent
                ),
                1,
            )
        )
    ]
    assert set(map(tuple, actual.tolist())) == expected


def test_allocation_avoids_candidate_pairs_from_shared_passage():
    rng = random.Random(0)
    words = vocabulary(rng, 5000)
    passage = random_text(rng, words, 100)
    shingle_sets = build_shingle_sets(
        make_texts(f"{random_text(rng, words, 100)} {passage}" for _ in range(60)), 5
    )
    counters = np.bincount(
        shingle_sets.values.view(np.int64) & (1 << 20) - 1, minlength=1 << 20
    )

    def count_candidate_pairs(sketch: np.ndarray) -> int:
        batches = SegmentedSets(
            shingle_sets, SimilarityConfig(), FrequencySketch(sketch)
        ).probes()
        return sum(
            bool(a & b) for a, b in combinations(signatures_by_set(batches, 60), 2)
        )

    assert (
        count_candidate_pairs(counters)
        == 0
        < count_candidate_pairs(np.ones_like(counters))
    )


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Build duplicates, borderline clusters, a transitive chain, shared text and edge cases."""
    rng = random.Random(1)
    words = vocabulary(rng, 3000)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "ONE\tTwo", "É x", "é x"]
    for length, num_copies, max_edits in (
        (12, 8, 1),
        (60, 150, 3),
        (300, 60, 9),
        (9000, 3, 200),
    ):
        base = rng.choices(words, k=length)
        for _ in range(num_copies):
            edited = list(base)
            for _ in range(rng.randint(0, max_edits)):
                position = rng.randrange(length)
                edited[position : position + 1] = rng.choices(
                    words, k=rng.randint(0, 2)
                )
            texts.append(" ".join(edited))
    chain = rng.choices(words, k=700)
    passage = random_text(rng, words, 60)
    texts += [" ".join(chain[start : start + 74]) for start in range(0, 500, 10)]
    texts += [" ".join(chain[600:end]) for end in (607, 608, 633, 644)]
    texts += [
        f"{passage} {random_text(rng, words, rng.randint(1, 60))}" for _ in range(80)
    ]
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        (3, texts[3]),
        (-4, texts[9]),
        (-4, texts[20]),
        (None, passage),
    ]


def test_clusters_match_brute_force(spark, rows):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows), "cell digest n_shingles component_id first key"
    )
    with patch.multiple(jaccard, TILE_SHINGLES=20_000, CROWD=20, PIVOTS=2):
        actual = jaccard.near_duplicate_classes(docs_df, sketch_bits=14).collect()
    expected = expected_clusters(rows)
    assert 50 < len({component for *_, component in expected}) < len(rows) - 100
    assert_same_rows(actual, expected)


def test_keeps_one_row_per_cluster(spark):
    text = " ".join(f"w{n}" for n in range(40))
    rows = [
        (2, text),
        (2, text),
        (5, f"{text} more"),
        (6, None),
        (7, None),
        (None, text),
        (8, "x"),
    ]
    deduplicated_df = jaccard.drop_near_duplicates(
        with_conflicting_columns(make_documents_df(spark, rows), "count row")
    )
    expected = [(2, text), (6, None), (7, None), (None, text), (8, "x")]
    assert_same_rows(
        deduplicated_df, [(*row, "theirs", "theirs", "theirs") for row in expected]
    )


def test_empty_input_returns_no_clusters(spark):
    assert jaccard.near_duplicate_classes(make_documents_df(spark, [])).collect() == []
