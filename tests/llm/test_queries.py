"""Test the corpus queries and pipeline against reference implementations on a generated corpus."""

from __future__ import annotations

import struct
import zlib
from base64 import b32encode
from hashlib import sha1, sha256

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from shelftick.llm import corpus, queries
from shelftick.llm.tokenizer import BYTE_TOKENIZER, WORD_TOKENIZER
from shelftick.storage.scratch import materialize
from tests.compare import assert_same_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    with_conflicting_columns,
)
from tests.llm.test_jaccard import expected_clusters
from tests.llm.test_lines import remove_repeated_lines
from tests.llm.test_pii import plain_spans
from tests.llm.test_quality import METRIC_COLUMNS, compute_expected_metrics


def digest(text: str | None) -> str:
    return sha256((text or "").encode()).hexdigest()


@pytest.fixture(scope="module")
def folder(generated_dir) -> str:
    return str(generated_dir)


def read_column_by_id(folder: str, table_name: str, column: str) -> dict:
    """Read one column of a Parquet table into a dict keyed by ID (the first column)."""
    table = pq.read_table(f"{folder}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column].to_pylist(), strict=True))


@pytest.fixture(scope="module")
def texts(folder) -> dict[int, str]:
    return read_column_by_id(folder, "documents", "text")


def test_bpe_round_trip(spark, folder, texts, tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path(WORD_TOKENIZER))
    expected = []
    for doc_id, text in texts.items():
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        ids_digest = sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest()
        expected.append(
            (doc_id, len(ids), ids_digest, digest(tokenizer.decode(ids, False)))
        )
    assert_same_rows(queries.bpe_round_trip(spark, folder), expected)


def test_archive_round_trip(spark, folder):
    payloads = {
        page_id: (html or "").encode()
        for page_id, html in read_column_by_id(folder, "pages", "html").items()
    }
    max_ids = {payload: page_id for page_id, payload in sorted(payloads.items())}
    expected = [
        (page_id, len(payload), b32encode(sha1(payload).digest()).decode())
        + (
            ("response", None)
            if max_ids[payload] == page_id
            else ("revisit", max_ids[payload])
        )
        for page_id, payload in payloads.items()
    ]
    assert_same_rows(queries.archive_round_trip(spark, folder), expected)


def test_sequence_packing_limits_padding(spark, folder, texts, tokenizer_path):
    chunks = queries.packed_pieces(spark, folder).collect()
    capacities = {chunk.sequence_id: chunk.tier for chunk in chunks}
    assert {chunk.doc_id for chunk in chunks} == set(texts)
    assert 0 <= sum(capacities.values()) - sum(chunk.length for chunk in chunks) < 2048


def test_toxicity_scores_on_held_out_documents(spark, folder):
    labels = read_column_by_id(folder, "labels", "toxic")
    scored = queries.toxicity_scores(spark, folder).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in scored
    )
    correct = [
        r.predicted == labels[r.doc_id]
        for r in scored
        if r.held_out and r.doc_id in labels
    ]
    assert sum(correct) > 0.93 * len(correct)


def test_held_out_toxicity_recall_per_language(spark, data_root):
    folder = str(data_root / "sf0.1")
    labels = read_column_by_id(folder, "labels", "toxic")
    languages = read_column_by_id(folder, "documents", "lang")
    scored = queries.toxicity_scores(spark, folder).where("held_out").collect()
    toxic_rows = [row for row in scored if labels.get(row.doc_id)]
    assert all(row.neighbours for row in toxic_rows)
    for language in set(languages.values()):
        predictions = [
            row.predicted for row in toxic_rows if languages[row.doc_id] == language
        ]
        assert sum(predictions) > 0.75 * len(predictions), language


def test_quality_verdicts(spark, folder, texts):
    scored_df = materialize(queries.quality_verdicts(spark, folder))
    expected = [
        (doc_id, *compute_expected_metrics(text)) for doc_id, text in texts.items()
    ]
    assert_same_rows(scored_df.select("doc_id", *METRIC_COLUMNS), expected)
    labelled_df = scored_df.join(corpus.labels(spark, folder), "doc_id").where(
        "NOT base_failed"
    )
    assert (
        labelled_df.where("int(kept) != quality").count() < 0.01 * labelled_df.count()
    )


def test_deduplicated_lines(spark, folder, texts):
    expected = [
        (*counts, digest(text))
        for *counts, text in remove_repeated_lines(list(texts.items()))
    ]
    assert_same_rows(queries.deduplicated_lines(spark, folder), expected)


def test_predicted_languages_on_held_out_documents(spark, folder):
    labels = read_column_by_id(folder, "documents", "lang")
    predictions_df = queries.predicted_languages(spark, folder)
    correct = [
        row.lang_pred == labels[row.doc_id]
        for row in predictions_df.where("held_out").collect()
    ]
    assert len(correct) == sum(zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in labels)
    assert sum(correct) > 0.98 * len(correct)


def test_personal_data(spark, folder, texts):
    for row in queries.personal_data(spark, folder).collect():
        spans = plain_spans(texts[row.doc_id])
        span_strings = [":".join(map(str, span)) for span in spans]
        kinds = [span[0] for span in spans]
        assert row[1:5] == tuple(map(kinds.count, ["email", "ip", "card", "phone"]))
        assert row.base_sha256 == digest(",".join(span_strings))
        assert set(span_strings) <= set(row.spans.split(","))
        assert not row.spans or spans or "token" in texts[row.doc_id].lower()


def test_each_pipeline_stage_produces_expected_output(spark, folder, tokenizer_path):
    edge_cases_df = make_documents_df(
        spark, [(-1 - i, text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    )
    docs_df = corpus.documents(spark, folder).unionByName(
        edge_cases_df, allowMissingColumns=True
    )
    docs_df = with_conflicting_columns(docs_df, "kept row spans component_id")
    stage_inputs = []
    for _, stage in corpus_pipeline.STAGES:
        assert not stage_inputs or docs_df.columns == stage_inputs[0][0].__fields__
        stage_inputs.append(docs_df.collect())
        docs_df = materialize(stage(spark, docs_df, folder))
    raw, filtered, line_deduped, doc_deduped, masked = (
        [(r.doc_id, r.text) for r in rows] for rows in stage_inputs
    )

    assert set(filtered) < set(raw) and not any(
        compute_expected_metrics(text)[-1] for _, text in filtered
    )
    assert_same_rows(
        line_deduped,
        [(doc_id, text) for doc_id, *_, text in remove_repeated_lines(filtered)],
    )
    assert set(doc_deduped) < set(line_deduped)
    assert set(dict(doc_deduped)) == {
        component for *_, component in expected_clusters(line_deduped)
    }
    assert dict(masked).keys() == dict(doc_deduped).keys() and dict(masked) != dict(
        doc_deduped
    )
    assert not any(plain_spans(text) for _, text in masked)
    assert all(
        row.n_chars == len(row.text) and row.kept == "theirs"
        for row in stage_inputs[-1]
    )
    tokenizer = Tokenizer.from_file(tokenizer_path(BYTE_TOKENIZER))
    token_counts = [
        (doc_id, len(tokenizer.encode(text).ids) + 1) for doc_id, text in masked
    ]
    assert_same_rows(docs_df.groupBy("doc_id").sum("length"), token_counts)


def test_pipeline_handles_empty_corpus(spark, tmp_path, tokenizer_path):
    make_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    make_documents_df(spark, []).toDF("doc_id", "quality").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
