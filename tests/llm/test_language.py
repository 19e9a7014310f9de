"""Test language identification on held-out texts in synthetic languages."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from shelftick.llm.language import identify_language, train_language_filters
from tests.compare import assert_same_rows
from tests.llm.made_up import (
    make_documents_df,
    random_text,
    vocabulary,
    with_conflicting_columns,
)

LANG_FIELD = ("lang", pa.string())


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Build texts in eleven languages, too many for a one-byte bitmask; nine share an alphabet."""
    rng = random.Random(0)
    alphabets = ["abcdefghijklmnopé"] * 9 + ["абвгдежзик", "日本語の文字列"]
    vocabularies = [vocabulary(rng, 80, alphabet) for alphabet in alphabets]
    return [
        (n, random_text(rng, vocabularies[n % 11], rng.randint(8, 80)), f"l{n % 11}")
        for n in range(660)
    ]


def test_classifies_held_out_and_edge_case_texts(spark, rows):
    training_df = make_documents_df(
        spark, [*rows[:440], (None, None, "l0"), (1, "unlabelled", None)], LANG_FIELD
    )
    filters = train_language_filters(with_conflicting_columns(training_df, "gram n"))
    edge_case_rows = [
        (None, text, "und") for text in (None, "", " \n", "12 + 3 = 15 🙂")
    ]
    edge_case_rows += [
        (1, rows[9][1].upper(), "l9"),
        (1, f"{rows[0][1]} " + f"{rows[1][1]} " * 3000, "l1"),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [*rows[440:], *edge_case_rows], LANG_FIELD),
        "score lang_pred",
    )
    predictions = identify_language(docs_df, filters).drop("text").collect()
    assert [row.lang_pred for row in predictions] == [row.lang for row in predictions]
    assert all(
        0 <= row.score <= 1 and (row.score == 0) == (row.lang == "und")
        for row in predictions
    )


def test_score_corrects_for_false_positives_in_saturated_filter(spark):
    rng = random.Random(0)
    large_vocab = vocabulary(rng, 400)
    small_vocab = vocabulary(rng, 9, "äöüß")
    unseen_vocab = vocabulary(rng, 900, "абвгдежзик")
    rows = [
        (1, random_text(rng, large_vocab, 3000), "rich"),
        (2, random_text(rng, small_vocab, 3000), "poor"),
    ]
    filters = train_language_filters(
        make_documents_df(spark, rows, LANG_FIELD), bits=12
    )
    assert filters.false_positive_rates.max() > 0.5
    mixed_text = f"{random_text(rng, small_vocab, 300)} {' '.join(unseen_vocab)}"
    (prediction,) = identify_language(
        make_documents_df(spark, [(1, mixed_text)]), filters
    ).collect()
    assert prediction.lang_pred == "poor" and np.isclose(
        prediction.score, 0.25, atol=0.07
    )


def test_tie_break_prefers_language_with_more_training_data(spark):
    filters = train_language_filters(
        make_documents_df(spark, [(1, "aa", "few"), (2, "bb bb", "many")], LANG_FIELD)
    )
    result_df = identify_language(make_documents_df(spark, [(1, "zz")]), filters)
    assert_same_rows(result_df, [(1, "zz", "many", 0.0)])


def test_predicts_undetermined_without_training_data(spark):
    filters = train_language_filters(make_documents_df(spark, [], LANG_FIELD))
    assert identify_language(make_documents_df(spark, []), filters).collect() == []
    result_df = identify_language(make_documents_df(spark, [(1, "abc")]), filters)
    assert_same_rows(result_df, [(1, "abc", "und", 0.0)])
