"""Hierarchical multi-length packing of documents into training sequences (Yao et al. 2025).

Documents are hash-partitioned into evenly sized shards, which mixes the sources and is the only
shuffle. Each shard is tokenized and packed independently, leaving at most one partial sequence.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched, count, groupby
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftick.llm.batches import (
    Batches,
    Columns,
    select_id_and_text,
    map_batches,
    iter_text_slices,
)
from shelftick.llm.texts import (
    RaggedArray,
    sizes_to_offsets,
    slice_by_size,
    expand_ranges,
    is_run_start,
)
from shelftick.llm.tokenizer import id_bytes, text_encoder

PLACEMENT_COLUMNS = (
    "start",
    "length",
    "sequence_id",
    "offset",
    "tier",
    "step_id",
    "rank",
)
PIECE_SCHEMA = f"doc_id long, doc_tokens long, {' long, '.join(PLACEMENT_COLUMNS)} long, id_bytes binary"

TOKENIZE_BATCH_BYTES = 1 << 22

# Estimated per-row overhead in a task, excluding the text.
ROW_BYTES = 64


@dataclass(frozen=True)
class PackingConfig:
    """Context lengths, end-of-document token id, devices per step and target shard size."""

    tiers: tuple[int, ...] = (512, 1024, 2048)
    end_id: int = 1
    ranks: int = 8
    shard_bytes: int = 1 << 22

    def __post_init__(self) -> None:
        if (
            not self.tiers
            or min(self.tiers) < 1
            or list(self.tiers) != sorted(set(self.tiers))
        ):
            raise ValueError("The tiers must be positive and ascending")


class Piece(NamedTuple):
    """A slice of `length` tokens at offset `start`; `document` is the row index in the block."""

    length: int
    document: int
    start: int


class ContextWindow(NamedTuple):
    """The pieces packed into one sequence of at most `tier` tokens."""

    tier: int
    pieces: list[Piece]

    @property
    def cost(self) -> int:
        """The attention cost when each piece attends only to itself."""
        return sum(piece.length**2 for piece in self.pieces)


def pack_documents(
    docs: DataFrame, tokenizer_path: str, packing: PackingConfig = PackingConfig()
) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece with its token ids and placement.

    A piece covers `length` of a document's `doc_tokens` tokens, beginning at `start` and encoded
    in `id_bytes`. It is placed at `offset` in sequence `sequence_id`, which has context length
    `tier` and is assigned to device `rank` in training step `step_id`. Sequence and step ids are
    unique but not consecutive.

    Every row is treated as a document, including duplicates and rows with a null id. A null or
    empty text yields only the end-of-document token. The result is independent of input order and
    partitioning.
    """
    texts = select_id_and_text(docs)
    total_bytes = texts.agg(F.sum(F.octet_length("text") + ROW_BYTES)).first()[0] or 1
    row_hash = F.xxhash64("doc_id", "text")
    sharded = (
        texts.withColumn("lot", row_hash)
        .withColumn(
            "shard", F.pmod("lot", F.lit(math.ceil(total_bytes / packing.shard_bytes)))
        )
        .repartition("shard")
        .sortWithinPartitions("shard", "lot", "doc_id")
    )
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )
    return map_batches(
        sharded,
        partial(_pack_shards, definition=definition, packing=packing),
        PIECE_SCHEMA,
    )


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add an `ids_crc32` checksum so that data loaders can verify `id_bytes`."""
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("id_bytes").alias("ids_crc32"),
        "doc_tokens",
        *PLACEMENT_COLUMNS[2:],
        "id_bytes",
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its `id_bytes` and `piece_lengths` for attention masking."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "id_bytes"))
    )
    sequence_bytes = F.aggregate(
        sorted_pieces["id_bytes"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return pieces.groupBy("step_id", "rank", "sequence_id", "tier").agg(
        sorted_pieces["length"].alias("piece_lengths"), sequence_bytes.alias("id_bytes")
    )


def fill_windows(lengths: Sequence[int], tiers: Sequence[int]) -> list[ContextWindow]:
    """Pack documents of the given lengths so that all windows but the last are exactly full.

    Each piece belongs to the smallest tier it fits in. Tiers are packed from longest to shortest
    using first-fit decreasing. Space left by a window's own tier is filled with whole pieces from
    shorter tiers, and any final gap with a prefix of the shortest remaining piece.
    """
    max_length = tiers[-1]
    pending = sorted(
        Piece(min(max_length, length - start), doc_idx, start)
        for doc_idx, length in enumerate(lengths)
        for start in range(0, length, max_length)
    )
    windows = []
    while pending:
        free_space = tier = tiers[bisect_left(tiers, pending[-1].length)]
        pieces = []
        while free_space and pending:
            num_fitting = bisect_right(pending, (free_space, math.inf))
            piece = pending.pop(max(num_fitting - 1, 0))
            if piece.length > free_space:
                insort(
                    pending,
                    Piece(
                        piece.length - free_space,
                        piece.document,
                        piece.start + free_space,
                    ),
                )
                piece = piece._replace(length=free_space)
            pieces.append(piece)
            free_space -= piece.length
        windows.append(ContextWindow(tier, pieces))
    return windows


def balance_steps(
    windows: list[ContextWindow], packing: PackingConfig
) -> Iterator[list[tuple[int, ContextWindow]]]:
    """Yield training steps as lists of (rank, window) pairs, load-balanced to avoid stragglers.

    Each step uses windows of the same tier and similar cost, with a per-rank token budget equal to
    the longest tier. Windows are assigned to ranks in snake order by descending cost.
    """
    sorted_windows = sorted(windows, key=lambda window: (-window.tier, -window.cost))
    snake_order = [*range(packing.ranks), *reversed(range(packing.ranks))]
    for tier, tier_windows in groupby(sorted_windows, key=lambda window: window.tier):
        windows_per_rank = packing.tiers[-1] // tier
        for step in batched(tier_windows, windows_per_rank * packing.ranks):
            yield list(zip(snake_order * windows_per_rank, step))


def _pack_shards(
    batches: Batches, definition: Broadcast, packing: PackingConfig
) -> Iterator[Columns]:
    chunks = _split_into_blocks(batches, 2 * packing.shard_bytes)
    for shard, shard_chunks in groupby(chunks, key=lambda chunk: chunk[0]):
        sequence_ids = count(shard << 32)
        step_ids = count(shard << 32)
        for _, block_chunks in groupby(shard_chunks, key=lambda chunk: chunk[1]):
            block = pa.concat_batches([rows for _, _, rows in block_chunks])
            token_ids = _tokenize(block, definition.value, packing.end_id)
            windows = fill_windows(token_ids.sizes.tolist(), packing.tiers)
            placements = _assign_placements(
                balance_steps(windows, packing), sequence_ids, step_ids
            )
            yield from _with_token_ids(
                np.array(list(placements)), block["doc_id"], token_ids
            )


def _split_into_blocks(
    batches: Batches, block_bytes: int
) -> Iterator[tuple[int, int, pa.RecordBatch]]:
    """Yield (shard, block, rows). A shard has one block unless it is skewed by duplicate rows."""
    current_shard, bytes_read = None, 0
    for batch in batches:
        shards = batch["shard"].to_numpy()
        for shard in np.unique(shards).tolist():
            rows = batch[slice(*np.searchsorted(shards, [shard, shard + 1]))]
            offsets = sizes_to_offsets(
                pc.binary_length(rows["text"]).to_numpy() + ROW_BYTES
            )
            offsets += bytes_read if shard == current_shard else 0
            current_shard = shard
            bytes_read = offsets[-1]
            blocks = offsets[:-1] // block_bytes
            for block in blocks[is_run_start(blocks)].tolist():
                yield shard, block, rows[
                    slice(*np.searchsorted(blocks, [block, block + 1]))
                ]


def _tokenize(block: pa.RecordBatch, definition: str, end_id: int) -> RaggedArray:
    encoder = text_encoder(definition)
    chunks = [
        encoder.encode(texts)
        for _, texts in iter_text_slices([block], TOKENIZE_BATCH_BYTES)
    ]
    return RaggedArray.of_sizes(
        np.concatenate(
            [np.insert(chunk.values, chunk.bounds[1:], end_id) for chunk in chunks]
        ),
        np.concatenate([chunk.sizes + 1 for chunk in chunks]),
    )


def _assign_placements(
    steps: Iterator[list[tuple[int, ContextWindow]]],
    sequence_ids: Iterator[int],
    step_ids: Iterator[int],
) -> Iterator[tuple[int, ...]]:
    """Yield each piece's document index followed by its `PLACEMENT_COLUMNS` values."""
    for step, step_id in zip(steps, step_ids):
        for (rank, window), sequence_id in zip(step, sequence_ids):
            offset = 0
            for length, doc_idx, start in window.pieces:
                yield doc_idx, start, length, sequence_id, offset, window.tier, step_id, rank
                offset += length


def _with_token_ids(
    placements: np.ndarray, doc_ids: pa.Array, token_ids: RaggedArray
) -> Iterator[Columns]:
    for batch_slice in slice_by_size(
        placements[:, 1 + PLACEMENT_COLUMNS.index("length")]
    ):
        doc_idx, *placement_values = placements[batch_slice].T
        columns = dict(zip(PLACEMENT_COLUMNS, placement_values))
        piece_tokens = token_ids.values[
            expand_ranges(
                token_ids.bounds[doc_idx] + columns["start"], columns["length"]
            )
        ]
        yield columns | {
            "doc_id": doc_ids.take(doc_idx),
            "doc_tokens": token_ids.sizes[doc_idx],
            "id_bytes": id_bytes(RaggedArray.of_sizes(piece_tokens, columns["length"])),
        }
