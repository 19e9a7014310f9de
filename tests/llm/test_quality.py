"""Test quality metrics against a Python reference and predictions against held-out labels."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from shelftick.llm.quality import score_quality, filter_by_quality, train_quality_model
from tests.compare import assert_same_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    vocabulary,
    with_conflicting_columns,
    words_of,
)

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def compute_expected_metrics(text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(8)}
    )
    return (
        len(words),
        sum(map(len, words)),
        sum(map((text or "").count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        n_repeat_words,
        len(words) < 20 or 100 * n_repeat_words > 30 * len(words),
    )


@pytest.fixture(scope="module")
def untaught(spark):
    empty_df = make_documents_df(spark, [], ("quality", pa.int32()))
    return train_quality_model(empty_df, empty_df)


def test_metrics_match_reference_and_determine_filtering_without_labels(
    spark, untaught
):
    rng = random.Random(0)
    fragments = ["a ", "a ", "a ", "é ", "\n", "a\r\n", "<#>", " "]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 120))) for _ in range(300)]
    phrase = " ".join("abcdefghi")
    filler = " ".join(map(str, range(42)))
    texts += [
        *EDGE_CASE_TEXTS,
        f"{phrase} {filler} {phrase}",
        f"{phrase} {filler[2:]} {phrase}",
    ]
    rows = [
        *enumerate(texts),
        (None, random_text(rng, vocabulary(rng, 9), 200_000)),
        (0, texts[0]),
    ]
    scored_df = score_quality(
        with_conflicting_columns(make_documents_df(spark, rows), "kept n_words"),
        untaught,
    )
    assert_same_rows(
        scored_df.select("doc_id", *METRIC_COLUMNS, "kept", "quality_score"),
        [
            (doc_id, *(metrics := compute_expected_metrics(text)), not metrics[-1], 0.5)
            for doc_id, text in rows
        ],
    )
    assert score_quality(make_documents_df(spark, []), untaught).collect() == []


def test_model_learns_to_filter_low_quality_text(spark):
    rng = random.Random(0)
    words, rows = vocabulary(rng, 500), []
    # The low-quality texts are synthetic test data.
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", " | "),
        lambda text: text.replace(" ", "$$ "),
    ]
    for doc_id in range(600):
        text = random_text(rng, words, rng.randint(25, 400))
        is_clean = int(doc_id % 4 > 0)
        rows.append(
            (doc_id, text if is_clean else rng.choice(corruptions)(text), is_clean)
        )
    edge_case_rows = [(None, None, 0), (1, None, None), rows[2]]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [*rows, *edge_case_rows], ("quality", pa.int32())),
        "label row kept",
    )
    model = train_quality_model(
        docs_df, docs_df.where("doc_id IS NULL OR doc_id < 300")
    )

    held_out_df = docs_df.where("doc_id >= 300")
    scored = score_quality(held_out_df, model).collect()
    assert np.mean([(row.quality_score - row.quality) ** 2 for row in scored]) < 0.01
    assert_same_rows(
        filter_by_quality(held_out_df, model), held_out_df.where("quality = 1")
    )
