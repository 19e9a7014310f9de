"""Test the block-max index against brute force and toxicity scores against held-out labels."""

from __future__ import annotations

import pickle
import random
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from shelftick.llm.block_max import DECIMAL_PLACES, BlockMaxIndex
from shelftick.llm.texts import RaggedArray
from shelftick.llm.toxicity import score_toxicity, train_toxicity_model
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    vocabulary,
    with_conflicting_columns,
)

# These insults are synthetic test data.
TOXIC_WORDS = ["grubnik", "snarfle", "wörbler", "plonkard"]


@pytest.mark.parametrize("levels", [1, 3, 1000])
def test_index_returns_exact_nearest_neighbours_with_ties(levels):
    rng = np.random.default_rng(levels)
    dense = (rng.random((3000, 40)) < 0.06) * rng.integers(1, levels + 1, (3000, 40))
    dense = dense / np.maximum(np.linalg.norm(dense, axis=1, keepdims=True), 1)
    rows, terms = np.nonzero(dense)
    vectors = RaggedArray.of_sizes(terms, (dense > 0).sum(axis=1))
    index = BlockMaxIndex.of(vectors, dense[rows, terms], 40)
    for query in dense[:200]:
        dot_products = (dense @ query).round(DECIMAL_PLACES)
        expected = np.argsort(-dot_products, kind="stable")[
            : min(9, np.count_nonzero(dot_products))
        ]
        neighbours, similarities = index.nearest(
            np.flatnonzero(query), query[query > 0], 9
        )
        assert neighbours.tolist() == expected.tolist()
        assert np.allclose(similarities, dot_products[expected])


@pytest.mark.parametrize("dtype", [np.float32, np.float64])
def test_index_is_exact_with_downweighted_frequent_terms(dtype):
    rng = np.random.default_rng(0)
    doc_freqs = np.minimum(0.9, 6 / np.arange(1, 1501))
    dense = (
        (rng.random((2000, 1500)) < doc_freqs)
        * rng.integers(1, 4, (2000, 1500))
        / doc_freqs**0.5
    )
    dense[::50, 30:] = 0
    dense = (
        (dense / np.linalg.norm(dense, axis=1, keepdims=True))
        .astype(dtype)
        .astype(float)
    )
    rows, terms = np.nonzero(dense)
    vectors = RaggedArray.of_sizes(terms, (dense > 0).sum(axis=1))
    index = BlockMaxIndex.of(vectors, dense[rows, terms].astype(dtype), 10**6)
    assert 0 < index.block_max.size <= len(terms)
    for query in [*dense[:100], *(dense[:100] * (doc_freqs > 0.5))]:
        dot_products = (dense @ query).round(DECIMAL_PLACES)
        neighbours, similarities = index.nearest(
            np.flatnonzero(query), query[query > 0], 9
        )
        assert (
            neighbours.tolist() == np.argsort(-dot_products, kind="stable")[:9].tolist()
        )
        assert np.allclose(similarities, dot_products[neighbours])


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Build rows where every seventh text is toxic, plus many near-duplicates of one toxic text."""
    rng = random.Random(0)
    words, examples = vocabulary(rng, 3000), []
    for doc_id in range(900):
        tokens = rng.choices(words, k=rng.randint(5, 200))
        for _ in range(rng.randint(1, 3) * (doc_id % 7 == 0)):
            tokens.insert(rng.randrange(len(tokens)), rng.choice(TOXIC_WORDS))
        examples.append((doc_id, " ".join(tokens), int(doc_id % 7 == 0)))
    return [
        *examples,
        *((-i, f"{examples[0][1]} {words[i]}", 1) for i in range(1, 100)),
    ]


@pytest.fixture(scope="module")
def model(spark, rows):
    docs_df = make_documents_df(
        spark, [*rows, (None, None, 1), (1, None, None)], ("toxic", pa.int32())
    )
    labels_df = docs_df.where("doc_id IS NULL OR doc_id < 600")
    return train_toxicity_model(
        with_conflicting_columns(docs_df, "label lot"), labels_df
    )


def test_classifies_held_out_texts_and_reports_terms_and_neighbours(spark, rows, model):
    scored = score_toxicity(
        make_documents_df(spark, rows[600:900], ("toxic", pa.int32())), model
    ).collect()
    assert [row.predicted for row in scored] == [row.toxic for row in scored]
    assert np.mean([(row.score - row.toxic) ** 2 for row in scored]) < 0.01
    examples = [text for doc_id, text, _ in rows if doc_id in model.doc_ids]
    assert len(model.vocabulary) == len(set(" ".join(examples).split()))
    for row in scored:
        assert set(row.terms) == set(TOXIC_WORDS) & set(row.text.split())
        assert len(row.neighbours) == 9
        similar_doc_labels = [
            neighbour.toxic
            for neighbour in row.neighbours
            if neighbour.similarity > 0.5
        ]
        assert (
            similar_doc_labels == [1] * 9 if row.toxic else not any(similar_doc_labels)
        )
        assert all(
            neighbour.doc_id < 600 and 0 < neighbour.similarity <= 1
            for neighbour in row.neighbours
        )


def test_learns_toxic_terms_from_few_examples(spark, rows):
    # A synthetic low-resource language with one made-up insult.
    rng = random.Random(1)
    words = vocabulary(rng, 150, "αβγδεζηθικλμ")
    low_resource_rows = [
        (1000 + i, random_text(rng, words, 30) + " ψωξ" * (i < 3), int(i < 3))
        for i in range(40)
    ]
    singleton_text = random_text(rng, vocabulary(rng, 20, "бвгджзклмн"), 20)
    train_df = make_documents_df(
        spark,
        [*rows[:600], *low_resource_rows, (2000, singleton_text, 1)],
        ("toxic", pa.int32()),
    )
    unseen_text = random_text(rng, words, 30)
    test_df = make_documents_df(
        spark, enumerate([singleton_text, f"{unseen_text} ψωξ", unseen_text])
    )
    duplicate_row, toxic_row, clean_row = score_toxicity(
        test_df, train_toxicity_model(train_df, train_df)
    ).collect()
    assert [duplicate_row.predicted, toxic_row.predicted, clean_row.predicted] == [
        1,
        1,
        0,
    ]
    assert list(map(tuple, duplicate_row.neighbours)) == [(2000, pytest.approx(1), 1)]
    assert {neighbour.doc_id for neighbour in toxic_row.neighbours[:3]} == {
        1000,
        1001,
        1002,
    }


def test_indexes_all_long_examples_without_truncation(spark):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(20_000)]
    long_examples = [
        (i, " ".join(rng.sample(words, 10_000)), i % 2) for i in range(210)
    ]
    docs_df = make_documents_df(spark, long_examples, ("toxic", pa.int32()))
    assert (
        train_toxicity_model(docs_df, docs_df).index.terms.sizes.tolist()
        == [10_000] * 210
    )


def test_driver_serializes_compact_model_without_building_index(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(3000)]
    long_examples = [(i, " ".join(rng.sample(words, 1000)), i % 2) for i in range(300)]
    docs_df = make_documents_df(spark, long_examples, ("toxic", pa.int32()))
    with patch.object(
        BlockMaxIndex, "of", side_effect=AssertionError("indexed on the driver")
    ):
        model = train_toxicity_model(docs_df, docs_df)
        scored = score_toxicity(docs_df, model).collect()
    assert [row.neighbours[0].doc_id for row in scored] == [
        row.doc_id for row in scored
    ]
    assert len(model.index.weights) == 300_000
    assert len(pickle.dumps(model)) < 2 * 300_000


def test_flags_insult_at_end_of_long_text_but_not_edge_cases(spark, model):
    long_text = "fine " * 300_000 + "«WÖRBLER»!"
    docs_df = make_documents_df(
        spark, [*enumerate(EDGE_CASE_TEXTS), (None, long_text), (None, long_text)]
    )
    scored = (
        score_toxicity(with_conflicting_columns(docs_df, "score terms"), model)
        .drop("text")
        .collect()
    )
    assert [row.predicted for row in scored] == [0] * len(EDGE_CASE_TEXTS) + [1, 1]
    assert all(0 < row.score < 1 for row in scored)


@pytest.mark.parametrize("rows", [[], [(1, "all clean", 0)]])
def test_predicts_non_toxic_without_examples_of_both_classes(spark, rows):
    docs_df = make_documents_df(spark, rows, ("toxic", pa.int32()))
    scored_df = score_toxicity(docs_df, train_toxicity_model(docs_df, docs_df))
    assert [row.predicted for row in scored_df.collect()] == [0] * len(rows)
