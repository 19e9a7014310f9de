"""Test WARC archives by round trip and by parsing raw bytes without the library's reader."""

from __future__ import annotations

import random
import struct
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pytest
import zstandard
from pyspark.errors import PythonException

from shelftick.llm.warc import (
    ArchiveOptions,
    read_archives,
    resolve_revisits,
    write_archives,
)
from tests.compare import assert_same_rows
from tests.llm.made_up import (
    make_documents_df,
    random_text,
    vocabulary,
    with_conflicting_columns,
)


def create_pages_df(spark, rows):
    pages_df = make_documents_df(spark, rows, ("url", pa.string())).toDF(
        "page_id", "html", "url"
    )
    return with_conflicting_columns(pages_df, "payload content original capture")


def test_duplicates_refer_to_max_page_id_and_payloads_round_trip(spark, tmp_path):
    large_payload = random.Random(0).randbytes(300_000).hex()
    delimiter_payload = "é\r\n\r\nWARC/1.1\r\n\r\n\x00"
    # The last URL simulates a header injection attempt.
    rows = [
        (1, "same", "http://a.example/"),
        (9, "same", "http://b.example/"),
        (9, "same", "http://b.example/"),
        (None, "same", "http://c.example/"),
        (2, None, None),
        (3, "", "http://a.example/"),
        (4, large_payload, "http://a.example/ü x"),
        (5, delimiter_payload, "http://a.example/\r\nWARC-Type: revisit"),
    ]
    files_df = write_archives(
        create_pages_df(spark, rows), str(tmp_path / "an archive")
    )
    records_df = resolve_revisits(read_archives(files_df), "payload")
    assert_same_rows(
        records_df.selectExpr("page_id", "string(payload)", "record_type", "refers_to"),
        [
            (1, "same", "revisit", 9),
            (9, "same", "response", None),
            (9, "same", "response", None),
            (None, "same", "revisit", 9),
            (2, "", "revisit", 3),
            (3, "", "response", None),
            (4, large_payload, "response", None),
            (5, delimiter_payload, "response", None),
        ],
    )
    assert {"about:blank", "http://a.example/%C3%BC%20x"} < {
        row.url for row in records_df.collect()
    }


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages_df = create_pages_df(
        spark, [(i, "abc" if i < 2 else "abcd", "u") for i in range(4)]
    )
    files_df = write_archives(
        pages_df, str(tmp_path), options=ArchiveOptions(min_revisit_bytes=4)
    )
    revisits_df = read_archives(files_df).where("record_type = 'revisit'")
    assert_same_rows(revisits_df.select("page_id"), [(2,)])


def test_each_record_is_a_zstd_frame_using_embedded_dictionary(spark, tmp_path):
    rng = random.Random(0)
    words = vocabulary(rng, 200)
    boilerplate = random_text(rng, words, 300)
    rows = [
        (i, boilerplate + random_text(rng, words, 20), f"http://site.example/{i}")
        for i in range(400)
    ]
    options = ArchiveOptions(file_bytes=30_000, dictionary_bytes=16_000)
    captured_at = datetime(2025, 1, 2, tzinfo=UTC)
    files_df = write_archives(
        create_pages_df(spark, rows), str(tmp_path), captured_at, options
    )
    records = read_archives(files_df).collect()
    assert len({record.path for record in records}) == files_df.count() > 3
    assert sorted((r.page_id, r.payload.decode(), r.url) for r in records) == rows

    path = Path(records[7].path.removeprefix("file:"))
    archive_bytes = path.read_bytes()
    magic, dictionary_size = struct.unpack_from("<II", archive_bytes)
    assert magic == 0x184D2A5D
    dictionary = zstandard.ZstdCompressionDict(archive_bytes[8 : 8 + dictionary_size])
    remaining_bytes = archive_bytes[records[7].offset :]
    assert (
        zstandard.get_frame_parameters(remaining_bytes).dict_id
        == dictionary.dict_id()
        != 0
    )
    decompressor = zstandard.ZstdDecompressor(dictionary).decompressobj()
    record = decompressor.decompress(remaining_bytes)
    assert record.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
    assert b"\r\nWARC-Date: 2025-01-02T00:00:00Z\r\n" in record
    assert record.endswith(records[7].payload + b"\r\n\r\n")
    assert (
        len(remaining_bytes) - len(decompressor.unused_data)
        < len(zstandard.compress(record)) / 3
    )

    # Simulate a truncated archive.
    path.write_bytes(archive_bytes[:-5])
    with pytest.raises(PythonException, match="cut off"):
        read_archives(files_df).collect()


def test_empty_input_writes_no_archives_and_existing_output_raises(spark, tmp_path):
    files_df = write_archives(create_pages_df(spark, []), str(tmp_path))
    assert resolve_revisits(read_archives(files_df), "payload").collect() == []
    with pytest.raises(FileExistsError):
        write_archives(create_pages_df(spark, []), str(tmp_path))
