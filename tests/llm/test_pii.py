"""Test PII patterns, tagger and decoder against reference implementations. All PII is synthetic."""

from __future__ import annotations

import random
import re
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelftick.llm import pii
from shelftick.llm.pii_patterns import (
    HIGH_PRECISION_PATTERNS,
    SPAN_VALIDATORS,
    pattern_spans,
)
from shelftick.llm.tagger import Tagger, viterbi_decode
from tests.compare import assert_same_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    make_texts,
    vocabulary,
    with_conflicting_columns,
)

CARD_NUMBER = "4111 1111 1111 1111"
SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})


def plain_spans(text: str) -> list[tuple]:
    def extract_digits(candidate: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", candidate)]

    def passes_luhn(candidate: str) -> bool:
        doubled = [
            digit * (1 + i % 2)
            for i, digit in enumerate(reversed(extract_digits(candidate)))
        ]
        return sum(value - 9 * (value > 9) for value in doubled) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda ip: max(map(int, ip.split("."))) <= 255),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda card: 16 <= len(extract_digits(card)) <= 19 and passes_luhn(card),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda phone: 8 <= len(extract_digits(phone)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


PII_FRAGMENTS = [
    *"a_.@+- (é٣",
    "1",
    "0025",
    "256",
    "1.2.3",
    "b@c.d",
    "+1 555",
    CARD_NUMBER,
]


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(PII_FRAGMENTS), max_size=14).map("".join), min_size=1
    )
)
def test_pattern_spans_match_reference_regexes(texts):
    assert pattern_spans(make_texts(texts), HIGH_PRECISION_PATTERNS) == list(
        map(plain_spans, texts)
    )


def test_patterns_avoid_catastrophic_backtracking():
    texts = ["a" * 10**6 + " x@y.z", "7" * 10**6 + " 1.2.3.4 " + "0" * 5000 + ".1.2.3"]
    assert [
        len(spans)
        for spans in pattern_spans(make_texts(texts), HIGH_PRECISION_PATTERNS)
    ] == [1, 2]


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    tagger = Tagger(
        *(rng.normal(0, 0.5, param.shape) for param in Tagger.untrained(3, 4, 2, rng))
    )
    symbols = rng.integers(40, 70, (6, 5))
    tags = rng.integers(3, size=(6, 5))
    for name, gradient in tagger.gradient(symbols, tags)[1]._asdict().items():
        delta = 1e-6 * rng.normal(size=gradient.shape)
        plus, minus = (
            tagger._replace(**{name: getattr(tagger, name) + d})
            for d in (delta, -delta)
        )
        loss_change = (
            plus.gradient(symbols, tags)[0] - minus.gradient(symbols, tags)[0]
        ) / 2
        assert np.isclose(
            loss_change, (gradient * delta).sum(), rtol=1e-4, atol=0
        ), name


@pytest.mark.parametrize("seed", range(10))
def test_viterbi_finds_best_path_per_sequence_across_windows(seed):
    rng = np.random.default_rng(seed)
    scores = rng.normal(size=(2, 3, 5))
    transitions = -2 * rng.random((3, 3)) * (1 - np.eye(3))
    decoded = viterbi_decode(
        scores, transitions, np.array([False, True, True, False, True])
    )
    for sequence in slice(0, 3), slice(3, 5):
        emissions = scores[:, :, sequence].transpose(2, 0, 1).reshape(-1, 3)
        path_scores = {
            path: emissions[range(len(path)), path].sum()
            + sum(transitions[tag_pair] for tag_pair in pairwise([0, *path, 0]))
            for path in product(range(3), repeat=len(emissions))
        }
        assert tuple(decoded[:, sequence].T.ravel()) == max(
            path_scores, key=path_scores.get
        )


@pytest.fixture(scope="module")
def labelled() -> list[tuple]:
    """Build texts with non-PII numbers and an email or a staff number (which has no pattern)."""
    rng = random.Random(0)
    words = [*vocabulary(rng, 300), "2024", "No.", "17,", "été"]
    rows = []
    for doc_id in range(500):
        kind, value = rng.choice(
            [
                (
                    "email",
                    f"{rng.choice(words[:300])}@{rng.choice(words[:300])}.example",
                ),
                ("staff", f"#{rng.randrange(10**5, 10**6)}/{rng.randrange(10, 99)}"),
            ]
        )
        prefix = random_text(rng, words, rng.randint(0, 120)) + " "
        span = {"kind": kind, "start": len(prefix), "end": len(prefix + value)}
        rows.append(
            (
                doc_id,
                f"{prefix}{value} {random_text(rng, words, rng.randint(0, 30))}",
                [span],
            )
        )
    return rows


@pytest.fixture(scope="module")
def model(spark, labelled) -> pii.PiiModel:
    malformed_rows = [
        (None, None, None),
        (1, "x", [None, {"kind": "staff", "start": 0, "end": 9}, {}]),
    ]
    train_df = with_conflicting_columns(
        make_documents_df(
            spark, [*labelled[:300], *malformed_rows], ("spans", pa.list_(SPAN_TYPE))
        ),
        "lot",
    )
    return pii.train_pii_model(
        train_df, "spans", pii.TrainingConfig(kinds=("email", "staff"), steps=200)
    )


def test_tagger_finds_held_out_spans_without_patterns(labelled, model):
    actual = model.spans(make_texts(text for _, text, _ in labelled[300:]))
    expected = [
        [tuple(span.values()) for span in spans] for *_, spans in labelled[300:]
    ]
    assert (
        np.mean(
            [
                predicted == truth
                for predicted, truth in zip(actual, expected, strict=True)
            ]
        )
        > 0.95
    )


def test_spans_are_not_split_at_window_boundaries(model):
    starts = range(pii.CORE - 15, pii.CORE + 5)
    texts = [("some words " * 40)[: start - 1] + " #123456/78 end" for start in starts]
    assert model.spans(make_texts(texts)) == [
        [("staff", start, start + 10)] for start in starts
    ]


def test_preserves_pattern_spans_and_adds_tagger_spans(spark, model):
    text = f"é #654321/12 and kim@mail.example or {CARD_NUMBER} at 10.0.0.1"
    long_text = "some words " * 60_000 + "call +1 (555) 010-0199"
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, text),
        (20, text),
        (20, text),
        (21, long_text),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows), "spans masked row"
    )
    regex_spans = [("email", 17, 33), ("ip", 60, 68), ("card", 37, 56)]
    expected_by_text = {
        text: (
            regex_spans,
            [*regex_spans, ("staff", 2, 12)],
            "é [STAFF] and [EMAIL] or [CARD] at [IP]",
        ),
        long_text: ([("phone", 660_005, len(long_text))],) * 2
        + (long_text[:660_005] + "[PHONE]",),
    }
    expected = [
        (doc_id, *expected_by_text.get(doc_text, ([], [], doc_text)))
        for doc_id, doc_text in rows
    ]
    spans_df = pii.find_pii(docs_df, model).select("doc_id", "pattern_spans", "spans")
    assert_same_rows(spans_df, [row[:3] for row in expected])
    masked_df = pii.mask_pii(docs_df, model).select("doc_id", "text", "masked")
    assert_same_rows(
        masked_df, [(doc_id, text, "theirs") for doc_id, *_, text in expected]
    )


def test_falls_back_to_patterns_without_training_data(spark):
    model = pii.train_pii_model(make_documents_df(spark, []))
    assert pii.find_pii(make_documents_df(spark, []), model).collect() == []
    overlapping_df = make_documents_df(spark, [(1, "to +12345678@1.2.3.4, #654321/12")])
    assert_same_rows(
        pii.mask_pii(overlapping_df, model), [(1, "to [EMAIL], #654321/12")]
    )


def test_detects_and_masks_all_secret_pattern_matches(spark):
    # These credentials are synthetic test data.
    secrets = [
        "hunter2abc",
        "onlyLettersInThisLongKey",
        "12345678",
        "ab-4111111111111111-cd",
    ]
    rows = [
        (doc_id, f'é password = "{secret}" end')
        for doc_id, secret in enumerate(secrets)
    ]
    docs_df = make_documents_df(spark, rows)
    untrained_model = pii.train_pii_model(make_documents_df(spark, []))
    nested_spans = [[], [], [], [("card", 17, 33)]]
    assert_same_rows(
        pii.find_pii(docs_df, untrained_model).select("pattern_spans", "spans"),
        [
            (spans, [*spans, ("secret", 14, 14 + len(secret))])
            for spans, secret in zip(nested_spans, secrets)
        ],
    )
    expected = [(doc_id, 'é password = "[SECRET]" end') for doc_id, _ in rows]
    assert_same_rows(pii.mask_pii(docs_df, untrained_model), expected)


def test_tagger_adds_short_secrets_without_duplicate_spans(spark):
    # These credentials are synthetic test data.
    rng = random.Random(0)
    words, rows = vocabulary(rng, 300), []
    for doc_id in range(300):
        secret = "".join(rng.choices("ABCDEFGH0123456789", k=rng.randint(8, 14)))
        text = f'{random_text(rng, words, 20)} token = "{secret}" {random_text(rng, words, 9)}'
        rows.append((doc_id, text))
    model = pii.train_pii_model(
        make_documents_df(spark, rows), training=pii.TrainingConfig(kinds=("secret",))
    )
    docs_df = make_documents_df(
        spark, enumerate(['my token = "A1B2C3D4E5" is', 'my tokens = "A1B2C3D4E5" is'])
    )
    spans_df = pii.find_pii(docs_df, model).select("doc_id", "spans")
    assert_same_rows(spans_df, [(0, [("secret", 12, 22)]), (1, [("secret", 13, 23)])])


def test_secret_validator_rejects_short_or_numeric_values():
    # These values are synthetic test data.
    values = ["hunter2abc", "onlyletters", "short1", "1234567890123456"]
    assert list(map(SPAN_VALIDATORS["secret"], values)) == [True, True, False, False]
