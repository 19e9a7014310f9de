"""BPE encoding via a lookup table of distinct words, and decoding via a lookup table of pieces.

Tasks split the texts into words, and each distinct word in the corpus is encoded once. Frequent
words, which would skew a join, are broadcast. Every other word is shuffled to the task that encodes
it, and its token ids are joined back by document and position. In between, each document is
represented by the compressed indices of its words in the broadcast table.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer, decoders

from shelftick.llm.batches import (
    Batches,
    Columns,
    body,
    select_id_and_text,
    bottom_k_rows,
    map_batches,
    iter_text_slices,
)
from shelftick.llm.texts import RaggedArray, slice_by_size, expand_ranges
from shelftick.llm.tokenizer import WordTable, id_bytes, load_tokenizer, split_words
from shelftick.storage.scratch import staged

MAX_BROADCAST_WORD_LENGTH = 40

# Text takes over 10x the memory once split into words, so only word counts are retained for longer.
SPLIT_BATCH_BYTES = 1 << 20
COUNT_BATCH_BYTES = 1 << 24

# Sentinel index for any word that is not in the broadcast table.
RARE_WORD_INDEX = 0

# The text hash distinguishes rows with the same id.
ROW_KEY = ["owner", "text_hash"]
ROW_KEY_SCHEMA = "owner long, text_hash int"

# A byte-level vocabulary maps printable bytes to themselves and these to code points from U+0100.
UNPRINTABLE_BYTES = [*range(33), *range(127, 161), 173]


def encode_documents(
    docs: DataFrame, tokenizer_path: str, broadcast_words: int = 500_000
) -> DataFrame:
    """Return each row's `doc_id`, token `ids` and `id_bytes` (the ids as little-endian int32).

    The ids match the tokenizer's output for the whole text with no special tokens added. Every row
    is encoded, including duplicates and rows with a null id. Null or empty text produces no tokens.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast
    definition = broadcast(Path(tokenizer_path).read_text("utf-8"))
    frequent = broadcast(_build_frequent_word_table(docs, definition, broadcast_words))
    texts = select_id_and_text(docs).withColumns(
        {"owner": F.coalesce("doc_id", F.xxhash64("text")), "text_hash": F.hash("text")}
    )
    # Both sides of the join read all columns of this exchange, so Spark computes it only once.
    indexed_docs = map_batches(
        texts,
        partial(_index_documents, definition=definition, frequent=frequent),
        f"{ROW_KEY_SCHEMA}, doc_id long, numbers binary, rare array<string>",
    ).repartition(*ROW_KEY)

    rare_words = map_batches(
        indexed_docs,
        _explode_rare_words,
        f"{ROW_KEY_SCHEMA}, position int, word string",
    )
    # Salt words that are too long to broadcast, since they may still be frequent and cause skew.
    salt = F.when(F.octet_length("word") > MAX_BROADCAST_WORD_LENGTH, F.col("owner"))
    rare_ids = (
        _with_token_ids(rare_words.repartition("word", salt), definition)
        .repartition(*ROW_KEY)
        .groupBy(*ROW_KEY)
        .agg(
            F.sort_array(F.collect_set(F.struct("position", "ids")))["ids"].alias(
                "rare_ids"
            )
        )
    )
    return map_batches(
        indexed_docs.join(rare_ids, ROW_KEY, "left"),
        partial(_merge_token_ids, frequent=frequent),
        "doc_id long, ids array<int>, id_bytes binary",
    )


def decode_documents(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Replace `ids` with the `text` that the tokenizer decodes them to, keeping special tokens.

    Null and unknown ids are skipped, and a null or empty list decodes to an empty string. The piece
    table is only vocabulary-sized, so it is broadcast and joined to whole batches of ids.
    """
    tokenizer = load_tokenizer(Path(tokenizer_path).read_text("utf-8"))
    piece_table = encoded.sparkSession.sparkContext.broadcast(
        build_piece_table(tokenizer)
    )
    separator = b" " if tokenizer.decoder is None else b""

    def decode(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            sizes = batch["ids"].value_lengths().fill_null(0).to_numpy()
            for row_slice in slice_by_size(sizes):
                piece_idx = pc.index_in(
                    batch["ids"][row_slice].flatten(), piece_table.value["id"]
                )
                in_vocab = RaggedArray.of_sizes(
                    np.asarray(piece_idx.is_valid()), sizes[row_slice]
                )
                pieces = piece_table.value["piece"].take(piece_idx.drop_null())
                piece_lists = RaggedArray.of_sizes(
                    pieces, in_vocab.reduce(dtype=np.int64)
                ).to_arrow()
                yield {
                    "row": batch["row"][row_slice],
                    "utf8": pc.binary_join(piece_lists, separator),
                }

    row_struct = F.struct("*").withField("text", F.lit("")).dropFields("ids")
    rows = encoded.select(row_struct.alias("row"), F.col("ids").cast("array<int>"))
    decoded = map_batches(
        rows, decode, StructType([rows.schema["row"]]).add("utf8", "binary")
    )
    text = F.make_valid_utf8(F.col("utf8").cast("string"))
    return decoded.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def build_piece_table(tokenizer: Tokenizer) -> pa.RecordBatch:
    """Build a lookup table from each vocabulary `id` to the bytes of its `piece`."""
    if not isinstance(tokenizer.decoder, decoders.ByteLevel | None):
        raise ValueError(
            "Only tokenizers without a decoder, or a byte-level one, can be decoded"
        )
    to_latin_1 = dict(enumerate(UNPRINTABLE_BYTES, 256))

    def token_to_bytes(token: str) -> bytes:
        translated = token.translate(to_latin_1)
        is_byte_level = tokenizer.decoder is not None and max(translated) <= "\xff"
        return translated.encode("latin-1") if is_byte_level else token.encode()

    tokens, ids = zip(*tokenizer.get_vocab().items())
    return pa.record_batch(
        {"id": pa.array(ids, pa.int32()), "piece": list(map(token_to_bytes, tokens))}
    )


def _build_frequent_word_table(
    docs: DataFrame, definition: Broadcast, max_words: int
) -> WordTable:
    """Encode the most frequent words among those repeated within a `COUNT_BATCH_BYTES` slice."""

    def count_repeated_words(batches: Batches) -> Iterator[Columns]:
        tokenizer = load_tokenizer(definition.value)
        for rows, _ in iter_text_slices(batches, COUNT_BATCH_BYTES):
            text_slices = (
                texts for _, texts in iter_text_slices([rows], SPLIT_BATCH_BYTES)
            )
            counts = [
                split_words(tokenizer, texts).values.value_counts()
                for texts in text_slices
            ]
            words, partial_counts = pa.concat_arrays(counts).flatten()
            dict_encoded = words.dictionary_encode()
            totals = np.bincount(dict_encoded.indices, partial_counts).astype(np.int64)
            yield pa.record_batch(
                {"word": dict_encoded.dictionary, "times": totals}
            ).filter(totals > 1)

    word_rarity = (
        map_batches(
            docs.select(body()), count_repeated_words, "word string, times long"
        )
        .where(F.octet_length("word") <= MAX_BROADCAST_WORD_LENGTH)
        .groupBy("word")
        .agg((F.hash("word") / 2**32 - F.sum("times")).alias("rarity"))
    )
    with staged(word_rarity) as words:
        top_words = bottom_k_rows(words, F.col("rarity"), max_words).repartition("word")
        table = _with_token_ids(top_words, definition).toArrow().sort_by("rarity")
    word, ids = (table[name].combine_chunks() for name in ("word", "ids"))
    return WordTable(word, RaggedArray.from_arrow(ids))


def _with_token_ids(partitioned_words: DataFrame, definition: Broadcast) -> DataFrame:
    """Add the token `ids` of each row's `word`, encoding each distinct word once per partition."""

    def encode(batches: Batches) -> Iterator[Columns]:
        table = WordTable.empty()
        for batch in batches:
            table, word_indices = table.extended(
                load_tokenizer(definition.value), batch["word"]
            )
            yield batch.append_column("ids", table.ids.take(word_indices).to_arrow())
            table = WordTable(batch["word"][-1:], table.ids.take(word_indices[-1:]))

    schema = f"{partitioned_words.schema.toDDL()}, ids array<int>"
    return map_batches(partitioned_words.sortWithinPartitions("word"), encode, schema)


def _index_documents(
    batches: Batches, definition: Broadcast, frequent: Broadcast
) -> Iterator[Columns]:
    """Yield each document's word indices, as compressed byte planes, and its rare words."""
    compressor = zstandard.ZstdCompressor(level=1)
    for rows, texts in iter_text_slices(batches, SPLIT_BATCH_BYTES):
        words, bounds = split_words(load_tokenizer(definition.value), texts)
        word_indices = _lookup_word_indices(words, frequent.value.words)
        rare_idx = np.flatnonzero(word_indices == RARE_WORD_INDEX)
        byte_planes = (
            indices.view(np.uint8).reshape(-1, 4).T
            for indices in RaggedArray(word_indices, bounds).lists()
        )
        yield {name: rows[name] for name in ("doc_id", *ROW_KEY)} | {
            "numbers": [
                compressor.compress(planes.tobytes()) for planes in byte_planes
            ],
            "rare": RaggedArray(
                words.take(rare_idx), np.searchsorted(rare_idx, bounds)
            ).to_arrow(),
        }


def _lookup_word_indices(words: pa.Array, frequent: pa.Array) -> np.ndarray:
    """Return each word's 1-based index in `frequent`, or `RARE_WORD_INDEX` if it is absent.

    Hash tables are built only from `words`, never from `frequent`.
    """
    dict_encoded = words.dictionary_encode()
    matches = pc.index_in(frequent, dict_encoded.dictionary)
    word_indices = np.full(len(dict_encoded.dictionary), RARE_WORD_INDEX, np.int32)
    word_indices[matches.drop_null().to_numpy()] = (
        np.flatnonzero(matches.is_valid()) + 1
    )
    return word_indices[dict_encoded.indices.to_numpy()]


def _explode_rare_words(batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        sizes, parent_idx = (
            batch["rare"].value_lengths().to_numpy(),
            batch["rare"].value_parent_indices(),
        )
        yield {name: batch[name].take(parent_idx) for name in ROW_KEY} | {
            "position": expand_ranges(np.zeros_like(sizes), sizes),
            "word": batch["rare"].flatten(),
        }


def _merge_token_ids(batches: Batches, frequent: Broadcast) -> Iterator[Columns]:
    """Merge the token ids of frequent and rare words in their original text order."""
    decompressor = zstandard.ZstdDecompressor()
    for batch in batches:
        compressed = batch["numbers"].to_pylist()
        for row_slice in slice_by_size(
            list(map(zstandard.frame_content_size, compressed))
        ):
            byte_planes = [
                np.frombuffer(decompressor.decompress(frame), np.uint8).reshape(4, -1)
                for frame in compressed[row_slice]
            ]
            word_indices = np.hstack(byte_planes).T.copy().view(np.int32).ravel()
            is_rare = word_indices == RARE_WORD_INDEX
            rare_ids = RaggedArray.from_arrow(batch["rare_ids"][row_slice].flatten())
            frequent_ids = frequent.value.ids.take(word_indices[~is_rare] - 1)
            sizes = _interleave(is_rare, rare_ids.sizes, frequent_ids.sizes)
            values = _interleave(
                np.repeat(is_rare, sizes), rare_ids.values, frequent_ids.values
            )
            tokens_per_doc = RaggedArray.of_sizes(
                sizes, [planes.shape[1] for planes in byte_planes]
            ).reduce()
            ids = RaggedArray.of_sizes(values, tokens_per_doc)
            doc_ids = batch["doc_id"][row_slice]
            yield {"doc_id": doc_ids, "ids": ids.to_arrow(), "id_bytes": id_bytes(ids)}


def _interleave(
    mask: np.ndarray, true_values: np.ndarray, false_values: np.ndarray
) -> np.ndarray:
    merged = np.empty(len(mask), false_values.dtype)
    merged[mask], merged[~mask] = true_values, false_values
    return merged
