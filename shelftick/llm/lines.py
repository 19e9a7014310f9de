"""Line-level deduplication across documents using sorted line hashes.

Only hashes are sorted, not the text. They are range-partitioned by hash, document and position to
avoid skew: even a line found in a third of all documents is spread across tasks. The result is a
run-length encoded bitmap per document, which can be stored and applied later.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from shelftick.llm.batches import (
    Batches,
    Columns,
    body,
    select_id_and_text,
    map_batches,
    iter_text_slices,
)
from shelftick.llm.texts import expand_ranges, is_run_start
from shelftick.storage.scratch import materialize, staged

WHITE_SPACE = " \t\n\v\f\r"

# The key includes the text hash to distinguish rows that share an id.
BITMAP_KEY = ["doc_id", "text_hash"]
OCCURRENCE_SCHEMA = (
    "line_hash binary, doc_id long, text_hash long, n_lines long, position int"
)


def build_keep_bitmaps(
    docs: DataFrame, min_chars: int = 20, min_documents: int = 3
) -> DataFrame:
    """Return `doc_id`, `text_hash`, `n_dropped` and `keep_runs` for documents with lines to drop.

    A line's deduplication key is the line with ASCII whitespace trimmed and A-Z lowercased. A key
    of at least `min_chars` characters found in at least `min_documents` documents is kept only in
    the document with the largest id, which retains all of its occurrences. `keep_runs` lists the
    runs of retained lines as zero-based (`start`, `length`) pairs.

    Rows that share an id count as one document, and a null id sorts lowest. A null or empty text
    counts as one empty line. Keys are compared by their 128-bit hashes.
    """
    texts = select_id_and_text(docs).withColumn("text_hash", F.xxhash64("text"))
    line_hashes = map_batches(
        texts, partial(_hash_lines, min_chars=min_chars), OCCURRENCE_SCHEMA
    )
    sort_keys = ["line_hash", F.desc("doc_id"), "text_hash", "position"]
    # Range partitioning samples its input, so stage the hashes to avoid scanning the text twice.
    with staged(line_hashes.distinct()) as occurrences:
        sorted_hashes = occurrences.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        scan_partition = partial(_scan_sorted_partition, min_documents=min_documents)
        candidates = materialize(
            map_batches(
                sorted_hashes, scan_partition, f"{OCCURRENCE_SCHEMA}, settled boolean"
            )
        )

    duplicates = candidates.where("settled").unionByName(
        _resolve_partition_boundaries(candidates.where("NOT settled"), min_documents)
    )
    return (
        duplicates.groupBy(*BITMAP_KEY, "n_lines")
        .agg(F.sort_array(F.collect_list("position")).alias("gone"))
        .select(
            *BITMAP_KEY,
            F.size("gone").cast("long").alias("n_dropped"),
            _compute_keep_runs(F.col("gone"), F.col("n_lines").cast("int")).alias(
                "keep_runs"
            ),
        )
    )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Filter each document's lines with its bitmap.

    Returns the original line count `n_lines`, `n_dropped`, and `kept`, a struct of the input row
    with the filtered text. Texts without a bitmap, including nulls, are unchanged.
    """
    join_condition = F.col("doc.doc_id").eqNullSafe(F.col("bitmap.doc_id")) & (
        F.xxhash64(body()) == F.col("bitmap.text_hash")
    )

    def join_kept_lines(lines: Column) -> Column:
        runs = F.transform(
            "bitmap.keep_runs", lambda r: F.slice(lines, r.start + 1, r["length"])
        )
        return F.array_join(F.flatten(runs), "\n")

    filtered_text = F.transform(F.array(F.split(body(), "\n")), join_kept_lines)[0]
    text = F.when(F.col("bitmap.keep_runs").isNull(), F.col("text")).otherwise(
        filtered_text
    )
    joined = docs.alias("doc").join(bitmaps.alias("bitmap"), join_condition, "left")
    return joined.select(
        F.size(F.split(body(), "\n")).cast("long").alias("n_lines"),
        F.coalesce("bitmap.n_dropped", F.lit(0)).alias("n_dropped"),
        F.struct("doc.*").withField("text", text).alias("kept"),
    )


def drop_repeated_lines(
    docs: DataFrame, min_chars: int = 20, min_documents: int = 3
) -> DataFrame:
    """Remove duplicate lines found by `build_keep_bitmaps`, preserving rows and other columns."""
    return apply_bitmaps(
        docs, build_keep_bitmaps(docs, min_chars, min_documents)
    ).select("kept.*")


def _hash_lines(batches: Batches, min_chars: int) -> Iterator[Columns]:
    for rows, texts in iter_text_slices(batches):
        lines = pc.split_pattern(pc.ascii_lower(texts.strings), "\n")
        n_lines = lines.value_lengths().to_numpy()
        keys = pc.ascii_trim(lines.flatten(), WHITE_SPACE)
        eligible_idx = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_chars)
        row_idx = lines.value_parent_indices().to_numpy()[eligible_idx]
        yield {
            "line_hash": list(
                map(
                    xxh3_128_digest,
                    np.asarray(keys.take(eligible_idx).cast(pa.binary())),
                )
            ),
            "doc_id": rows["doc_id"].take(row_idx),
            "text_hash": rows["text_hash"].take(row_idx),
            "n_lines": n_lines[row_idx],
            "position": expand_ranges(np.zeros_like(n_lines), n_lines)[eligible_idx],
        }


def _scan_sorted_partition(batches: Batches, min_documents: int) -> Iterator[Columns]:
    """Stream one sorted partition and yield the occurrences to drop with `settled` set to true.

    The partition's first and last hashes may continue in adjacent partitions. Their first
    `min_documents` documents, enough to resolve them later, are yielded with `settled` set to false.
    """
    first_hash, carryover = None, None
    for batch in batches:
        rows = batch if carryover is None else pa.concat_batches([carryover, batch])
        if first_hash is None:
            first_hash = rows["line_hash"][0]
        hash_idx = rows["line_hash"].dictionary_encode().indices.to_numpy()
        doc_idx = rows["doc_id"].dictionary_encode("encode").indices.to_numpy()
        cumulative_docs = np.cumsum(is_run_start(hash_idx, doc_idx))
        run_starts = np.flatnonzero(is_run_start(hash_idx))
        rank = cumulative_docs - cumulative_docs[run_starts][hash_idx]
        is_frequent = (
            np.maximum.reduceat(rank, run_starts)[hash_idx] + 1 >= min_documents
        )

        is_top_ranked = rank < min_documents
        carryover_mask = is_top_ranked & (hash_idx == hash_idx[-1])
        is_unresolved = is_top_ranked & np.asarray(
            pc.equal(rows["line_hash"], first_hash)
        )
        emit_mask = ~carryover_mask & (is_unresolved | (is_frequent & (rank > 0)))
        yield rows.append_column("settled", pa.array(~is_unresolved)).filter(emit_mask)
        carryover = rows.filter(carryover_mask)
    if carryover is not None:
        yield carryover.append_column("settled", pa.repeat(False, len(carryover)))


def _resolve_partition_boundaries(
    boundary_rows: DataFrame, min_documents: int
) -> DataFrame:
    """Return the boundary occurrences to drop. The input has only a few documents per partition."""
    hash_window = Window.partitionBy("line_hash")
    return (
        boundary_rows.withColumn(
            "rank", F.dense_rank().over(hash_window.orderBy(F.desc("doc_id")))
        )
        .withColumn("documents", F.max("rank").over(hash_window))
        .where((F.col("rank") > 1) & (F.col("documents") >= min_documents))
        .select(*boundary_rows.columns)
    )


def _compute_keep_runs(dropped_positions: Column, n_lines: Column) -> Column:
    runs = F.zip_with(
        F.array_prepend(dropped_positions, -1),
        F.array_append(dropped_positions, n_lines),
        lambda prev, end: F.struct(
            (prev + 1).alias("start"), (end - prev - 1).alias("length")
        ),
    )
    return F.filter(runs, lambda run: run["length"] > 0)
