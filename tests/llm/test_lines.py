"""Test line deduplication against an in-memory reference implementation."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from shelftick.llm.lines import apply_bitmaps, drop_repeated_lines, build_keep_bitmaps
from tests.compare import assert_same_rows
from tests.llm.made_up import (
    ASCII_LOWER,
    EDGE_CASE_TEXTS,
    make_documents_df,
    with_conflicting_columns,
)

FOOTER = "All rights are reserved"


def remove_repeated_lines(rows: list[tuple], min_documents: int = 3) -> list[tuple]:
    def normalize(line: str) -> str:
        return line.strip(" \t\n\v\f\r").translate(ASCII_LOWER)

    def should_keep(line: str, doc_id: int | None) -> bool:
        doc_ids = doc_ids_by_line[normalize(line)]
        return (
            len(normalize(line)) < 20
            or len(doc_ids) < min_documents
            or max(doc_ids) == to_sort_key(doc_id)
        )

    def to_sort_key(doc_id: int | None) -> float:
        return float("-inf") if doc_id is None else doc_id

    doc_ids_by_line, result = defaultdict(set), []
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(to_sort_key(doc_id))
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [line for line in lines if should_keep(line, doc_id)]
        result.append(
            (
                doc_id,
                len(lines),
                len(lines) - len(kept_lines),
                text and "\n".join(kept_lines),
            )
        )
    return result


@pytest.mark.parametrize("min_documents", [1, 3, 5])
def test_deduplication_matches_reference_across_partition_boundaries(
    spark, tiny_batches, min_documents
):
    rng = random.Random(min_documents)
    line_pool = [f"this is the line number {n}" for n in range(150)]
    line_pool += [
        FOOTER,
        f"\t{FOOTER.upper()} \r",
        f" {FOOTER}",
        "",
        "é" * 19,
        "é" * 20,
        "É" * 20,
    ] * 9
    texts = [
        "\n".join(rng.choices(line_pool, k=rng.randint(1, 10))) for _ in range(120)
    ]
    rows = [*enumerate([*EDGE_CASE_TEXTS, *texts, f"{FOOTER}\n" * 200, FOOTER])]
    rows += [
        rows[20],
        (20, texts[0]),
        (None, texts[1]),
        (None, texts[2]),
        (-1, texts[1]),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows), "n_lines n_dropped keep_runs text_hash kept doc"
    )
    result_df = apply_bitmaps(
        docs_df, build_keep_bitmaps(docs_df, min_documents=min_documents)
    )
    assert_same_rows(
        result_df.select("kept.doc_id", "n_lines", "n_dropped", "kept.text"),
        remove_repeated_lines(rows, min_documents),
    )


def test_keep_bitmaps_are_run_length_encoded(spark):
    rows = [
        (1, "a\n" * 50_000 + f"{FOOTER}\n{FOOTER}\nb"),
        (2, FOOTER),
        (3, f"{FOOTER}\n{FOOTER}"),
    ]
    assert_same_rows(
        build_keep_bitmaps(make_documents_df(spark, rows)).drop("text_hash"),
        [(1, 2, [(0, 50_000), (50_002, 1)]), (2, 1, [])],
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "short")]])
def test_tables_without_long_lines_are_unchanged(spark, rows):
    assert_same_rows(drop_repeated_lines(make_documents_df(spark, rows)), rows)
