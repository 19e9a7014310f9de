"""Tokenizer loading and word-level encoding.

A BPE tokenizer never merges across pre-tokenizer boundaries. Text can therefore be split at any
guaranteed boundary and the resulting segments, called words here, encoded independently.
"""

from __future__ import annotations

import os
import string
from functools import lru_cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from shelftick.llm.texts import (
    RaggedArray,
    TextBatch,
    is_any_of,
    is_space,
    slice_by_size,
    bytes_to_arrow,
    arrow_to_bytes,
)

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"

# Punctuation that ends a word when it follows a letter. The apostrophe and pipe are excluded
# because they occur inside contractions and special tokens.
PUNCTUATION = '!"#$%&()*,.:;?'

PROBE_TEXT = "One  two, it's (three).\n\nFour:\t5;\r\n six \n"

# Bytes per encode call. `tokenizers` objects use about 100x the memory of their input text.
ENCODE_BATCH_SIZE = 1 << 14


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to $TOKENIZER_DIR."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"]) / name)


@lru_cache(maxsize=1)
def load_tokenizer(definition: str) -> Tokenizer:
    """Load a tokenizer from its JSON definition, with truncation and padding disabled.

    Raises ValueError if encoding a probe text word by word differs from encoding it whole.
    """
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    probe = " ".join([*added_tokens, PROBE_TEXT])
    per_word_ids = encode_words(
        tokenizer, split_words(tokenizer, TextBatch(pa.array([probe]))).values
    )
    if (
        per_word_ids.values.tolist()
        != tokenizer.encode(probe, add_special_tokens=False).ids
    ):
        raise ValueError("This tokenizer merges across white space or punctuation")
    return tokenizer


def split_words(tokenizer: Tokenizer, texts: TextBatch) -> RaggedArray:
    """Split texts into words (Arrow strings), trimming whitespace if the tokenizer ignores it."""
    utf8 = arrow_to_bytes(texts.strings)
    split_points = _find_safe_split_points(utf8)
    words = bytes_to_arrow(RaggedArray(utf8.values, split_points))
    if not tokenizer.encode(string.whitespace, add_special_tokens=False).ids:
        words = pc.ascii_trim_whitespace(words)
    return RaggedArray(words, np.searchsorted(split_points, utf8.bounds))


def encode_words(tokenizer: Tokenizer, words: pa.Array) -> RaggedArray:
    """Encode each word independently and return its token ids."""
    ids = [np.zeros(0, np.int32)]
    sizes = [np.zeros(0, np.int64)]
    for batch_slice in slice_by_size(pc.binary_length(words), ENCODE_BATCH_SIZE):
        batch = np.asarray(words[batch_slice]).tolist()
        encoding = tokenizer.encode(
            batch, is_pretokenized=True, add_special_tokens=False
        )
        ids.append(np.array(encoding.ids, np.int32))
        sizes.append(
            np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(batch))
        )
    return RaggedArray.of_sizes(np.concatenate(ids), np.concatenate(sizes))


def id_bytes(ids: RaggedArray) -> pa.BinaryArray:
    """Serialise each token id list as little-endian uint32, the format data loaders memory-map."""
    packed = ids.values.astype("<u4").view(np.uint8)
    return bytes_to_arrow(RaggedArray(packed, 4 * ids.bounds), pa.binary())


class WordTable(NamedTuple):
    """Lookup table of distinct words and their token ids, aligned by row."""

    words: pa.StringArray
    ids: RaggedArray

    @classmethod
    def empty(cls) -> WordTable:
        """Create an empty table."""
        return cls(
            pa.array([], pa.string()), RaggedArray.of_sizes(np.zeros(0, np.int32), [])
        )

    def extended(
        self, tokenizer: Tokenizer, words: pa.Array
    ) -> tuple[WordTable, np.ndarray]:
        """Encode unseen `words` and return the extended table with each input word's row index."""
        num_known = len(self.words)
        encoded = pa.concat_arrays([self.words, words]).dictionary_encode()
        ids = RaggedArray.concatenate(
            [self.ids, encode_words(tokenizer, encoded.dictionary[num_known:])]
        )
        return (
            WordTable(encoded.dictionary, ids),
            encoded.indices.to_numpy()[num_known:],
        )


class TextEncoder:
    """Encodes whole texts within a task, using a word cache that resets above `memory_bytes`."""

    def __init__(self, definition: str, memory_bytes: int = 1 << 23) -> None:
        self._tokenizer = load_tokenizer(definition)
        self._memory_bytes = memory_bytes
        self._memory = WordTable.empty()

    def encode(self, texts: TextBatch) -> RaggedArray:
        """Return the token ids of each text, without adding special tokens."""
        if self._memory.words.nbytes > self._memory_bytes:
            self._memory = WordTable.empty()
        words, bounds = split_words(self._tokenizer, texts)
        self._memory, indices = self._memory.extended(self._tokenizer, words)
        ids = self._memory.ids.take(indices)
        return RaggedArray(ids.values, ids.bounds[bounds])


@lru_cache(maxsize=1)
def text_encoder(definition: str) -> TextEncoder:
    """Return the per-process encoder, whose word cache is reused across tasks."""
    return TextEncoder(definition)


def _find_safe_split_points(utf8: RaggedArray) -> np.ndarray:
    """Find text boundaries, whitespace after visible characters and punctuation after letters."""
    prev_bytes = utf8.values[:-1]
    next_bytes = utf8.values[1:]
    is_visible = prev_bytes - np.uint8(33) < 94
    # No character from U+00C0 to U+07FF is whitespace.
    is_visible[1:] |= prev_bytes[:-1] - np.uint8(0xC3) < 0xE0 - 0xC3
    is_letter = (prev_bytes | np.uint8(32)) - np.uint8(97) < 26
    # Latin-1 letters: U+00C0 to U+00FF, excluding the multiplication and division signs.
    is_letter[1:] |= (prev_bytes[:-1] == 0xC3) & (prev_bytes[1:] | np.uint8(32) != 0xB7)
    is_split = np.zeros(len(utf8.values) + 1, bool)
    is_split[1:-1] = (is_visible & is_space(next_bytes)) | (
        is_letter & is_any_of(next_bytes, PUNCTUATION.encode())
    )
    is_split[utf8.bounds] = True
    return np.flatnonzero(is_split)
