"""Test that sequence packing preserves all tokens, fills windows and balances load across ranks."""

from __future__ import annotations

import random
import struct
import zlib
from collections import Counter, defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelftick.llm.packing import (
    PackingConfig,
    assemble_sequences,
    balance_steps,
    fill_windows,
    pack_documents,
    with_checksums,
)
from shelftick.llm.tokenizer import BYTE_TOKENIZER
from shelftick.storage.scratch import materialize
from tests.compare import assert_same_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    vocabulary,
    with_conflicting_columns,
)


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.integers(1, 100)))
def test_packs_each_token_once_and_only_last_window_can_be_partial(lengths):
    windows = fill_windows(lengths, (8, 16, 32))
    packed_tokens = [
        (p.document, p.start + offset)
        for w in windows
        for p in w.pieces
        for offset in range(p.length)
    ]
    assert sorted(packed_tokens) == [
        (n, offset) for n, length in enumerate(lengths) for offset in range(length)
    ]
    unused_capacity = [
        window.tier - sum(piece.length for piece in window.pieces) for window in windows
    ]
    assert not any(unused_capacity[:-1]) and min(unused_capacity, default=0) >= 0


def test_long_windows_are_filled_from_shorter_tiers():
    windows = fill_windows([20, 9, 3, 8, 5, 5], (8, 16, 32))
    actual = [
        (window.tier, [piece.length for piece in window.pieces]) for window in windows
    ]
    assert actual == [(32, [20, 9, 3]), (8, [8]), (8, [5, 3]), (8, [2])]


def test_steps_balance_load_across_ranks():
    rng, config = random.Random(0), PackingConfig()
    windows = fill_windows(
        [1 + int(rng.lognormvariate(6, 1)) for _ in range(3000)], config.tiers
    )
    steps = list(balance_steps(windows, config))
    idle_cost = 0
    for step in steps:
        assert len({window.tier for _, window in step}) == 1
        cost_by_rank = Counter()
        for rank, window in step:
            cost_by_rank[rank] += window.cost
        idle_cost += config.ranks * max(cost_by_rank.values()) - cost_by_rank.total()
    assert sum(map(len, steps)) == len(windows)
    assert idle_cost < 0.03 * sum(window.cost for window in windows)


def test_packed_pieces_reconstruct_documents_and_sequences(
    spark, tokenizer_path, tiny_batches
):
    rng = random.Random(0)
    path = tokenizer_path(BYTE_TOKENIZER)
    words = vocabulary(rng, 100)
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(rng, words, rng.randint(1, 700)) for _ in range(100)),
    ]
    rows = [*enumerate(texts), (None, "no id")]
    config = PackingConfig(shard_bytes=100_000)
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows), "lot shard start length"
    )
    packed_df = materialize(with_checksums(pack_documents(docs_df, path, config)))
    pieces = packed_df.collect()

    documents = defaultdict(bytes)
    sequences = defaultdict(bytes)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert 4 * piece.start == len(documents[piece.doc_id])
        documents[piece.doc_id] += piece.id_bytes
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert 4 * piece.offset == len(sequences[piece.sequence_id])
        assert 4 * piece.doc_tokens == len(documents[piece.doc_id])
        assert 4 * piece.length == len(piece.id_bytes)
        assert piece.ids_crc32 == zlib.crc32(piece.id_bytes)
        sequences[piece.sequence_id] += piece.id_bytes
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert documents[doc_id] == struct.pack(f"<{len(ids)}I", *ids)

    assembled = assemble_sequences(packed_df).collect()
    assert {row.sequence_id: row.id_bytes for row in assembled} == sequences
    assert {row.tier for row in assembled} == set(config.tiers)
    shards = {row.sequence_id >> 32 for row in assembled}
    assert (
        sum(sum(row.piece_lengths) != row.tier for row in assembled) <= len(shards) == 3
    )
    reordered_df = pack_documents(make_documents_df(spark, rows[::-1]), path, config)
    assert_same_rows(with_checksums(reordered_df), pieces)


def test_packing_preserves_duplicate_rows_and_handles_empty_input(
    spark, tokenizer_path
):
    path = tokenizer_path(BYTE_TOKENIZER)
    config = PackingConfig(tiers=(16,), shard_bytes=2_000)
    pieces = pack_documents(
        make_documents_df(spark, [(7, "one two")] * 500), path, config
    ).collect()
    assert sum(piece.length for piece in pieces) == 500 * 3
    assert len({(piece.sequence_id, piece.offset) for piece in pieces}) == len(pieces)
    assert pack_documents(make_documents_df(spark, []), path).collect() == []
