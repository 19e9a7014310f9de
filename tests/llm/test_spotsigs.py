"""Test spot signatures against a Python reference and matching against all-pairs comparison."""

from __future__ import annotations

import random
from itertools import combinations

import pytest
import regex
from pyspark.sql import functions as F

from shelftick.llm.spotsigs import SpotSigsConfig, match_documents, with_signatures
from tests.compare import assert_same_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    vocabulary,
    with_conflicting_columns,
)


def compute_spot_signatures(text: str | None, how: SpotSigsConfig) -> frozenset[tuple]:
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    content_words = [word for word in words if word not in how.anchors]
    signatures = set()
    content_idx = 0
    words_since_anchor = 0
    for i, word in enumerate(words):
        if word in how.anchors:
            words_since_anchor = 0
            continue
        if not 0 < words_since_anchor < how.longest_gap:
            chain = content_words[
                content_idx : content_idx + how.chain * how.distance : how.distance
            ]
            signatures.add((*words[max(i - 1, 0) : i], *chain))
        content_idx = content_idx + 1
        words_since_anchor = words_since_anchor + 1
    return frozenset(signatures or ([tuple(words)] if words else []))


@pytest.mark.parametrize(
    "how", [SpotSigsConfig(), SpotSigsConfig(chain=3, distance=2, threshold=0.7)]
)
def test_matching_agrees_with_brute_force(spark, how):
    rng = random.Random(0)
    words = [*vocabulary(rng, 60), *["The", "is", "a,", "für"] * 6]
    texts = [
        *EDGE_CASE_TEXTS,
        "the a is",
        " | ".join(words[:60]),
        " ".join(words[5:60]),
    ]
    for _ in range(25):
        base = rng.choices(words, k=rng.randint(3, 300))
        texts += [
            " ".join(base[: rng.randint(len(base) // 3, len(base))]) for _ in range(6)
        ]
    rows = [*enumerate(texts), (20, texts[20]), (None, texts[21])]
    members_df, pairs_df = match_documents(
        with_conflicting_columns(make_documents_df(spark, rows), "signatures key size"),
        how,
    )

    doc_signatures = [
        (doc_id, sigs)
        for doc_id, text in rows
        if doc_id is not None and (sigs := compute_spot_signatures(text, how))
    ]
    class_ids = {
        sigs: doc_id for doc_id, sigs in sorted(doc_signatures, key=lambda row: -row[0])
    }
    assert_same_rows(
        members_df, [(doc_id, class_ids[sigs]) for doc_id, sigs in doc_signatures]
    )
    expected = [
        (*sorted([class_ids[a], class_ids[b]]), len(a & b) / len(a | b))
        for a, b in combinations(class_ids, 2)
        if len(a & b) / len(a | b) >= how.threshold
    ]
    assert len(expected) > 50
    assert_same_rows(pairs_df, expected)


def test_jaccard_similarity_applies_length_filter(spark):
    cases = [
        ([], [], 1.0),
        ([], [1], 0.0),
        ([1, 2, 3], [2, 3, 4], 0.5),
        ([1, 2, 3], [3, 4, 5], 0.2),
        ([1, 2], [1, 2, 3, 4, 5], 0.0),
    ]
    cases_df = spark.createDataFrame(
        cases, "one array<long>, other array<long>, expected double"
    )
    actual_df = cases_df.select(
        "one", "other", SpotSigsConfig().likeness(F.col("one"), F.col("other"))
    )
    assert_same_rows(actual_df, cases)


def test_signatures_cover_entire_long_text_without_python_udfs(spark):
    long_text = "the same thing " * 100_000
    signatures_df = with_signatures(
        make_documents_df(
            spark, [(1, long_text), (2, f"{long_text} is over"), (3, None)]
        )
    )
    assert [len(row.signatures) for row in signatures_df.collect()] == [1, 2, 0]
    assert not regex.search(
        "Python|Arrow|Pandas", signatures_df._jdf.queryExecution().simpleString()
    )


def test_empty_table_has_no_matches(spark):
    assert [df.count() for df in match_documents(make_documents_df(spark, []))] == [
        0,
        0,
    ]
