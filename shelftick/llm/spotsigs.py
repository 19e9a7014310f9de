"""SpotSigs fingerprints (Theobald, Siddharth and Paepcke 2008) using only DataFrame functions.

Stopwords are frequent in body text and rare in boilerplate such as menus and banners. The chain of
content words after each one is a spot signature, and a text's signature set is its fingerprint.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelftick.llm.batches import body
from shelftick.operators.salting import with_group_aggregates
from shelftick.operators.tiling import crowded_keys, suffixed, tiled_join
from shelftick.storage.scratch import materialize

# Articles, auxiliaries, prepositions and conjunctions of English, German, French and Spanish.
COMMON_WORDS = tuple("""
    a an the is are was were be been has have had do does did can will
    of to in on at by for from with as and or that this it
    der die das den dem des ein eine einen ist sind war hat wird
    von zu mit auf für im und oder nicht sich
    le la les un une du est sont à de dans pour par sur avec et ou que qui ne pas
    el los las una es son del en con por para y o no se
    """.split())

NON_WORD_PATTERN = r"[^\p{L}\p{M}\p{N}]+"
SIGNATURE_BITS = 48


@dataclass(frozen=True)
class SpotSigsConfig:
    """Signature extraction settings and the Jaccard similarity threshold for a match.

    A chain consists of `chain` content words spaced `distance` content words apart. Chains also
    start at the first word and at any word with no anchor in the preceding `longest_gap` words, so
    that lists and texts in other languages still get a fingerprint.
    """

    anchors: tuple[str, ...] = COMMON_WORDS
    chain: int = 2
    distance: int = 1
    longest_gap: int = 16
    threshold: float = 0.44

    def __post_init__(self) -> None:
        if (
            min(self.chain, self.distance, self.longest_gap) < 1
            or not 0 < self.threshold < 1
        ):
            raise ValueError(
                "Lengths must be positive, and the threshold between 0 and 1"
            )

    def signatures(self, text: Column) -> Column:
        """Return the sorted, distinct signatures of a text.

        Null texts and texts without words have none; a text containing only anchors has one.
        """
        words = F.array_remove(
            F.split(F.lower(F.coalesce(text, F.lit(""))), NON_WORD_PATTERN), ""
        )
        hashes = _let(words, self._chain_hashes)
        truncated = F.transform(
            hashes, lambda value: F.shiftrightunsigned(value, 64 - SIGNATURE_BITS)
        )
        return F.sort_array(F.array_distinct(truncated))

    def partition(self, size: Column) -> Column:
        """Return a set's length partition. Matching sets are in the same or adjacent partitions."""
        return F.floor(
            F.log(F.greatest(size, F.lit(1))) / (1e-9 - math.log(self.threshold))
        )

    def likeness(self, left: Column, right: Column) -> Column:
        """Return the Jaccard similarity of two signature sets, with length filtering.

        Returns 0 without comparing signatures when the set sizes rule out a match. Two empty
        sets have similarity 1.
        """
        min_size, max_size = (
            func(F.size(left), F.size(right)) for func in (F.least, F.greatest)
        )
        jaccard = _let(
            F.size(F.array_intersect(left, right)),
            lambda overlap: overlap / (min_size + max_size - overlap),
        )
        return (
            F.when(max_size == 0, 1.0)
            .when(self.partition(max_size) - self.partition(min_size) > 1, 0.0)
            .when(min_size / max_size < self.threshold, 0.0)
            .otherwise(jaccard)
        )

    def _chain_hashes(self, words: Column) -> Column:
        content_positions = F.transform(
            words, lambda word, pos: F.when(~word.isin(*self.anchors), pos)
        )

        def hash_chains(positions: Column) -> Column:
            def hash_chain_at(pos: Column, rank: Column) -> Column:
                is_anchored = (rank == 0) | (pos - F.get(positions, rank - 1) > 1)
                no_recent_anchor = (
                    pos - F.get(positions, rank - self.longest_gap) == self.longest_gap
                )
                chain_positions = [
                    F.get(positions, rank + i * self.distance)
                    for i in range(self.chain)
                ]
                signature_words = [
                    F.get(words, word_pos) for word_pos in (pos - 1, *chain_positions)
                ]
                return F.when(
                    is_anchored | no_recent_anchor, F.xxhash64(*signature_words)
                )

            fallback = F.array(F.when(F.size(words) > 0, F.xxhash64(words)))
            hashes = F.when(
                F.size(positions) > 0, F.transform(positions, hash_chain_at)
            ).otherwise(fallback)
            return F.array_compact(hashes)

        return _let(F.array_compact(content_positions), hash_chains)


def signatures_to_hex(signatures: Column) -> Column:
    """Format signatures as a space-separated hexadecimal string."""
    return F.array_join(
        F.transform(signatures, lambda signature: F.hex(signature)), " "
    )


def with_signatures(
    docs: DataFrame, how: SpotSigsConfig = SpotSigsConfig()
) -> DataFrame:
    """Add a `signatures` column to `docs`. Identical texts get identical signatures."""
    return docs.withColumn("signatures", how.signatures(body()))


def match_documents(
    docs: DataFrame, how: SpotSigsConfig = SpotSigsConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all matches as (`doc_id`, `class_id`) and (`class_id1`, `class_id2`, `likeness`).

    Documents with identical signatures form a class, identified by its smallest `doc_id`. The
    second DataFrame lists each pair of matching classes once. Rows with no signatures or a null id
    are dropped.

    Uses prefix filtering: each length partition has an inverted index of its sets' rarest
    signatures, enough that no match is missed. A set probes its own partition and the one below.
    Long posting lists are split into tiles to handle skew.
    """
    fingerprints = materialize(
        with_signatures(docs.select("doc_id", "text"), how).drop("text")
    )
    fingerprints = fingerprints.where("doc_id IS NOT NULL AND size(signatures) > 0")
    classes = materialize(
        fingerprints.groupBy("signatures")
        .agg(F.min("doc_id").alias("class_id"))
        .withColumn(
            "key", F.struct(F.size("signatures"), "class_id", F.xxhash64("signatures"))
        )
    )
    index = materialize(_rarest_signatures(classes, how))
    probes = index.withColumn(
        "partition", F.expr("explode(array(partition, partition - 1))")
    )

    def prepare_join_side(entries: DataFrame, suffix: str) -> DataFrame:
        postings = entries.select(
            F.xxhash64("partition", "signature").alias("list"), "key", "size"
        )
        return suffixed(postings, suffix, "list")

    skewed_keys = materialize(crowded_keys(prepare_join_side(probes, "2"), "list"))
    pairs = (
        tiled_join(
            prepare_join_side(index, "1"),
            prepare_join_side(probes, "2"),
            "list",
            skewed_keys,
        )
        .where(
            (F.col("key1") < F.col("key2"))
            & (F.col("size1") / F.col("size2") >= how.threshold)
        )
        .select("key1", "key2")
        .distinct()
        .join(suffixed(classes, "1"), "key1")
        .join(suffixed(classes, "2"), "key2")
        .select(
            F.least("class_id1", "class_id2").alias("class_id1"),
            F.greatest("class_id1", "class_id2").alias("class_id2"),
            how.likeness(F.col("signatures1"), F.col("signatures2")).alias("likeness"),
        )
        .where(F.col("likeness") >= how.threshold)
    )
    members = with_group_aggregates(
        fingerprints, "signatures", "doc_id", F.min("doc_id").alias("class_id")
    )
    return members.select("doc_id", "class_id"), pairs


def _rarest_signatures(classes: DataFrame, how: SpotSigsConfig) -> DataFrame:
    postings = classes.select("key", F.explode("signatures").alias("signature"))
    size = F.size("ranked")
    prefix_length = size - F.ceil(size * how.threshold - 1e-9).cast("int") + 1
    return (
        with_group_aggregates(postings, "signature", "key", F.count("*").alias("count"))
        .groupBy("key")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "signature"))).alias("ranked")
        )
        .select(
            "key",
            size.alias("size"),
            F.slice("ranked", 1, prefix_length).alias("rarest"),
        )
        .select(
            "key",
            "size",
            how.partition(F.col("size")).alias("partition"),
            F.inline("rarest"),
        )
        .where("count > 1")
    )


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if a lambda reads it for each element."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]
