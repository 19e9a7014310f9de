"""Language identification with one bit-sliced Bloom filter of character n-grams.

Each language has a Bloom filter of its frequent n-grams. The filters share their hash functions
and are stored with one bit per language in every cell, so ANDing the cells an n-gram hashes to
gives a bitmask of all languages that contain it.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelftick.llm.batches import (
    Batches,
    Columns,
    body,
    map_batches,
    aggregate_array,
    iter_text_slices,
    with_text_columns,
)
from shelftick.llm.texts import RaggedArray, TextBatch, hash_ngrams, is_run_start
from shelftick.storage.scratch import staged

UNDETERMINED = "und"
NGRAM_ORDERS = (2, 4)
MAX_LANGUAGES = 1024

# Odd multipliers, one for each hash function of the filter.
HASH_FACTORS = np.array([0x85EBCA6B, 0xC2B2AE35, 0x27D4EB2F], np.uint32)

# Lookup table: row m holds the eight bits of byte m, least significant first.
BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters, with languages ordered by descending training data size.

    `cells[p]` holds the filters of languages 8p to 8p + 7.
    """

    languages: Sequence[str]
    cells: np.ndarray
    false_positive_rates: np.ndarray

    def coverage(self, letters: RaggedArray) -> np.ndarray:
        """Estimate the fraction of each text's n-grams present in each language's filter."""
        num_texts = len(letters.sizes)
        hits = np.zeros((num_texts, len(self.cells), 8))
        total = np.zeros((num_texts, 1))
        for order in NGRAM_ORDERS:
            ngrams = hash_ngrams(letters, order)
            slots = _slots(ngrams.values, self.cells.shape[1])
            bin_offsets = np.repeat(np.arange(num_texts) * 256, ngrams.sizes)
            for plane, cells in enumerate(self.cells):
                masks = np.bitwise_and.reduce([cells.take(slot) for slot in slots])
                mask_counts = np.bincount(
                    bin_offsets + masks, minlength=256 * num_texts
                )
                hits[:, plane] += mask_counts.reshape(num_texts, 256) @ BITS_OF_BYTE
            total[:, 0] += ngrams.sizes
        hit_rates = hits.reshape(num_texts, -1)[:, : len(self.languages)] / np.maximum(
            total, 1
        )
        fp_rates = self.false_positive_rates
        return np.clip((hit_rates - fp_rates) / np.maximum(1 - fp_rates, 1e-9), 0, 1)


def train_language_filters(
    docs: DataFrame, min_rate: float = 2e-6, min_share: float = 0.25, bits: int = 19
) -> LanguageFilters:
    """Build Bloom filters of 2**`bits` cells from the `text` of rows with a non-null `lang`.

    An n-gram is added to a language's filter if its relative frequency is at least `min_rate` and
    at least `min_share` times its highest relative frequency in any language. The first threshold
    bounds the filter's fill ratio at any corpus size; the second excludes foreign quotations and
    shared boilerplate.
    """
    labelled = docs.select(F.col("lang").cast("string"), body()).where(
        "lang IS NOT NULL"
    )
    partial_counts = map_batches(
        labelled, _count_ngrams, "lang string, gram long, n long"
    )
    with staged(
        partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    ) as counts:
        totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
        top_languages = totals.orderBy(F.desc("total"), "lang").limit(MAX_LANGUAGES + 1)
        languages = [row.lang for row in top_languages.collect()]
        if len(languages) > MAX_LANGUAGES:
            raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values")
        frequent_ngrams = (
            counts.join(F.broadcast(totals), "lang")
            .withColumn("rate", F.col("n") / F.col("total"))
            .where(F.col("rate") >= min_rate)
            .withColumn("best", F.max("rate").over(Window.partitionBy("gram")))
            .where(F.col("rate") >= min_share * F.col("best"))
        )
        cells = _build_bit_sliced_filters(
            frequent_ngrams.select("lang", "gram"), languages, 1 << bits
        )
    fill_ratios = [(cells[i // 8] >> i % 8 & 1).mean() for i in range(len(languages))]
    return LanguageFilters(languages, cells, np.array(fill_ratios) ** len(HASH_FACTORS))


def identify_language(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add `lang_pred`, the language with the highest n-gram coverage, and its `score` to `docs`.

    The score is the coverage corrected for false positives. Ties go to the language with more
    training text. Null texts and texts without letters get `und` with score 0, as do all texts if
    `filters` has no languages. Requires no shuffle.
    """
    broadcast_filters = docs.sparkSession.sparkContext.broadcast(filters)
    labels = np.array([*filters.languages, UNDETERMINED], object)

    def predict_batch(texts: TextBatch) -> Columns:
        if len(labels) == 1:
            return {
                "lang_pred": labels.repeat(len(texts)),
                "score": np.zeros(len(texts)),
            }
        letters = _normalise_letters(texts)
        coverage = broadcast_filters.value.coverage(letters)
        has_letters = letters.sizes > 1
        return {
            "lang_pred": labels[np.where(has_letters, coverage.argmax(axis=1), -1)],
            "score": coverage.max(axis=1) * has_letters,
        }

    return with_text_columns(
        docs, predict_batch, "lang_pred string, score double", budget=1 << 17
    )


@cache
def _letter_table() -> np.ndarray:
    """Build a code point lookup table that lowercases letters and maps the rest to a space."""
    table = np.full(sys.maxunicode + 1, ord(" "), np.uint32)
    for letter in filter(str.isalpha, map(chr, range(len(table)))):
        table[ord(letter)] = ord(letter.lower()[0])
    return table


def _normalise_letters(texts: TextBatch) -> RaggedArray:
    """Return each text's lowercased words, with one space before, between and after them."""
    code_points = TextBatch(
        pc.binary_join_element_wise("", texts.strings, " ")
    ).code_points()
    normalised = _letter_table().take(code_points.values)
    keep_mask = normalised != ord(" ")
    keep_mask[1:] |= keep_mask[:-1].copy()
    keep_mask[code_points.bounds[:-1]] = True
    return RaggedArray(normalised, code_points.bounds).where(keep_mask)


def _count_ngrams(batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        for lang in batch["lang"].unique():
            partial_counts = []
            for _, texts in iter_text_slices(
                [batch.filter(pc.equal(batch["lang"], lang))]
            ):
                letters = _normalise_letters(texts)
                ngrams = np.sort(
                    np.concatenate(
                        [hash_ngrams(letters, n).values for n in NGRAM_ORDERS]
                    )
                )
                run_starts = np.flatnonzero(is_run_start(ngrams))
                counts = np.diff(run_starts, append=len(ngrams))
                partial_counts.append(
                    pa.table({"gram": ngrams[run_starts], "n": counts})
                )
            totals = (
                pa.concat_tables(partial_counts)
                .group_by("gram", False)
                .aggregate([("n", "sum")])
            )
            for rows in totals.to_batches():
                yield {
                    "lang": pa.repeat(lang, len(rows)),
                    "gram": rows["gram"],
                    "n": rows["n_sum"],
                }


def _build_bit_sliced_filters(
    ngrams: DataFrame, languages: list[str], width: int
) -> np.ndarray:
    def insert_ngrams(cells: np.ndarray, batches: Batches) -> None:
        for batch in batches:
            lang_idx = (
                pc.index_in(batch["lang"], pa.array(languages))
                .to_numpy()
                .astype(np.int64)
            )
            for slot in _slots(batch["gram"].to_numpy().astype(np.uint32), width):
                np.bitwise_or.at(
                    cells, lang_idx // 8 * width + slot, np.uint8(1 << lang_idx % 8)
                )

    num_planes = (len(languages) + 7) // 8
    return aggregate_array(
        ngrams, insert_ngrams, num_planes * width, np.uint8, np.bitwise_or
    ).reshape(-1, width)


def _slots(ngram_hashes: np.ndarray, width: int) -> list[np.ndarray]:
    unused_bits = np.uint32(33 - width.bit_length())
    return [
        (ngram_hashes * factor >> unused_bits).astype(np.intp)
        for factor in HASH_FACTORS
    ]
