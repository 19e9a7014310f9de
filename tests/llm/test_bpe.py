"""Test per-word BPE encoding against full-text encoding by the tokenizers library."""

from __future__ import annotations

import random
import struct
import tracemalloc
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelftick.llm.bpe import _index_documents, decode_documents, encode_documents
from shelftick.llm.tokenizer import (
    BYTE_TOKENIZER,
    WORD_TOKENIZER,
    TextEncoder,
    WordTable,
    load_tokenizer,
)
from shelftick.storage.scratch import materialize
from tests.compare import assert_same_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    make_texts,
    vocabulary,
    with_conflicting_columns,
)

TEXT_FRAGMENTS = [
    *"aAsStéÉßİΣ17.,'|<>!\"́ \u0085　\x1c語🙂",
    *[" ", " ", "  ", "\n", "\t", "'ll", "the", "<|endoftext|>"],
]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(0)
    mixed_texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 40))) for _ in range(600)
    ]
    long_text = random_text(rng, vocabulary(rng, 300), 280_000)
    return [
        *enumerate([*EDGE_CASE_TEXTS, long_text, *mixed_texts]),
        (5, "one two"),
        (5, "other"),
        (None, "no id"),
    ]


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_encode_and_decode_match_tokenizers_library(spark, tokenizer_path, rows, name):
    path = tokenizer_path(name)
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows), "word ids head number position owner text_hash"
    )
    encoded_df = materialize(encode_documents(docs_df, path, broadcast_words=200))

    tokenizer = Tokenizer.from_file(path)
    expected = [
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in rows
    ]
    expected_bytes = [
        (doc_id, struct.pack(f"<{len(ids)}I", *ids)) for doc_id, ids in expected
    ]
    assert_same_rows(encoded_df.select("doc_id", "id_bytes"), expected_bytes)
    decoded_df = decode_documents(
        with_conflicting_columns(encoded_df, "row piece utf8 text"), path
    )
    assert_same_rows(
        decoded_df.select("doc_id", "text", "piece"),
        [
            (doc_id, tokenizer.decode(ids, skip_special_tokens=False), "theirs")
            for doc_id, ids in expected
        ],
    )


def test_decode_skips_null_and_unknown_ids(spark, tokenizer_path):
    rows = [(1, None), (2, []), (3, [None, 320, -1, 10**6, 49407])]
    encoded_df = spark.createDataFrame(rows, "doc_id long, ids array<int>")
    decoded_df = decode_documents(encoded_df, tokenizer_path(WORD_TOKENIZER))
    assert_same_rows(decoded_df, [(1, ""), (2, ""), (3, "a</w> <|endoftext|>")])


def test_empty_input_returns_no_rows(spark, tokenizer_path):
    path = tokenizer_path(WORD_TOKENIZER)
    assert (
        decode_documents(
            encode_documents(make_documents_df(spark, []), path), path
        ).collect()
        == []
    )


def test_encode_reuses_shuffle_exchange(spark, tokenizer_path, generated_dir, capsys):
    docs_df = spark.read.parquet(str(generated_dir / "documents.parquet"))
    encoded_df = encode_documents(docs_df, tokenizer_path(WORD_TOKENIZER)).select(
        "doc_id"
    )
    assert len(encoded_df.collect()) == docs_df.count()
    encoded_df.explain()
    assert "ReusedExchange" in capsys.readouterr().out


def test_indexing_peak_memory_is_below_input_batch_size(tokenizer_path):
    tokenizer_json = Path(tokenizer_path(WORD_TOKENIZER)).read_text("utf-8")
    word_table, _ = WordTable.empty().extended(
        load_tokenizer(tokenizer_json), pa.array(["one", "two"])
    )
    key_columns = dict.fromkeys(["doc_id", "owner", "text_hash"], range(2000))
    batch = pa.record_batch(
        key_columns | {"text": ["one two " * 1000 + "three"] * 2000}
    )
    tracemalloc.start()
    try:
        indexed_batches = _index_documents(
            [batch],
            SimpleNamespace(value=tokenizer_json),
            SimpleNamespace(value=word_table),
        )
        rare_words = [
            words
            for indexed_batch in indexed_batches
            for words in indexed_batch["rare"].to_pylist()
        ]
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert rare_words == [["three"]] * 2000
    assert peak_bytes < batch.nbytes


def test_rejects_tokenizer_that_merges_across_words(tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path(BYTE_TOKENIZER))
    tokenizer.pre_tokenizer.add_prefix_space = True
    with pytest.raises(ValueError, match="merges across"):
        load_tokenizer(tokenizer.to_str())


@pytest.fixture(scope="module", params=[WORD_TOKENIZER, BYTE_TOKENIZER])
def encoders(request, tokenizer_path) -> tuple[TextEncoder, Tokenizer]:
    tokenizer_json = Path(tokenizer_path(request.param)).read_text("utf-8")
    return TextEncoder(tokenizer_json, memory_bytes=500), Tokenizer.from_str(
        tokenizer_json
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(), min_size=1
    )
)
def test_word_cache_does_not_change_token_ids(encoders, texts):
    encoder, tokenizer = encoders
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        ids.tolist() for ids in encoder.encode(make_texts(texts)).lists()
    ] == expected
