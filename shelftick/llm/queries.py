"""Queries that run each operator on a corpus directory, replacing large outputs with digests."""

from __future__ import annotations

from string import ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftick.llm import (
    bpe,
    corpus,
    jaccard,
    language,
    lines,
    packing,
    pii,
    quality,
    toxicity,
    warc,
)
from shelftick.llm.batches import body
from shelftick.llm.labelled import in_fold
from shelftick.llm.pii_patterns import HIGH_PRECISION_PATTERNS
from shelftick.llm.tokenizer import BYTE_TOKENIZER, WORD_TOKENIZER, tokenizer_file
from shelftick.storage.scratch import new_scratch_path


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of both forms."""
    docs = corpus.documents(spark, sf_dir)
    tokenizer = tokenizer_file(WORD_TOKENIZER)
    encoded = bpe.encode_documents(docs, tokenizer).select(
        "doc_id",
        "ids",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2("id_bytes", 256).alias("ids_sha256"),
    )
    decoded = bpe.decode_documents(encoded, tokenizer)
    return decoded.withColumn("decoded_sha256", F.sha2("text", 256)).drop("text")


def archive_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC files, read them back, and return each payload's size and digest."""
    files = warc.write_archives(
        corpus.pages(spark, sf_dir), new_scratch_path(spark, "archives")
    )
    payload_stats = warc.read_archives(files).select(
        "page_id",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        _base32(F.sha1("payload")).alias("payload_digest"),
        "record_type",
        "record_id",
        "refers_to_record",
    )
    resolved = warc.resolve_revisits(payload_stats, "payload_bytes", "payload_digest")
    return resolved.drop("record_id", "refers_to_record")


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document chunk's position in packed sequences of 512, 1,024 and 2,048 tokens."""
    chunks = packing.pack_documents(
        corpus.documents(spark, sf_dir), tokenizer_file(BYTE_TOKENIZER)
    )
    return packing.with_checksums(chunks).drop("id_bytes")


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's shingle count and the smallest id in its near-duplicate cluster."""
    return jaccard.near_duplicate_classes(corpus.documents(spark, sf_dir))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity score and evidence, holding out 20% from training."""
    docs = corpus.documents(spark, sf_dir)
    held_out = in_fold(0, 5)
    model = toxicity.train_toxicity_model(
        docs, corpus.labels(spark, sf_dir).where(~held_out)
    )
    texts = docs.select("doc_id", held_out.alias("held_out"), "text")
    return toxicity.score_toxicity(texts, model).drop("text")


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text metrics, quality score and `kept` flag."""
    docs = corpus.documents(spark, sf_dir)
    model = quality.train_quality_model(docs, corpus.labels(spark, sf_dir))
    return quality.score_quality(docs.select("doc_id", "text"), model).drop("text")


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's total and dropped line counts and its deduplicated text's digest."""
    docs = corpus.documents(spark, sf_dir).select("doc_id", body())
    return lines.apply_bitmaps(docs, lines.build_keep_bitmaps(docs)).select(
        "kept.doc_id",
        "n_lines",
        "n_dropped",
        F.sha2("kept.text", 256).alias("kept_sha256"),
    )


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% from training."""
    docs = corpus.documents(spark, sf_dir)
    held_out = in_fold(2, 4)
    filters = language.train_language_filters(docs.where(~held_out))
    return language.identify_language(docs, filters).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return counts and a digest of each document's pattern matches, plus all its PII spans."""
    docs = corpus.documents(spark, sf_dir)
    detections = pii.find_pii(docs, pii.train_pii_model(docs))

    def count_matches(kind: str) -> Column:
        matches = F.filter("pattern_spans", lambda span: span.kind == kind)
        return F.size(matches).cast("long").alias(f"n_{kind}")

    def format_spans(spans_col: str) -> Column:
        formatted = F.transform(
            spans_col, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    return detections.select(
        "doc_id",
        *(count_matches(pattern.kind) for pattern in HIGH_PRECISION_PATTERNS),
        F.sha2(format_spans("pattern_spans"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def _base32(sha1: Column) -> Column:
    """Convert a 40-digit hex digest to RFC 4648 Base32, five bytes at a time."""
    groups = F.transform(
        F.regexp_extract_all(sha1, F.lit(".{10}"), 0),
        lambda group: F.lpad(F.conv(group, 16, 32), 8, "0"),
    )
    conv_alphabet = (digits + ascii_uppercase)[:32]
    rfc_alphabet = ascii_uppercase + "234567"
    return F.translate(F.array_join(groups, ""), conv_alphabet, rfc_alphabet)
