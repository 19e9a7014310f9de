"""Read and write WARC files with per-record Zstandard compression and a shared dictionary.

The layout follows the IIPC's "Zstandard Compression for WARC Files": a skippable frame holds the
dictionary, followed by one frame per record. This allows random access by offset, while the
dictionary recovers the compression ratio lost by compressing short records individually.
"""

from __future__ import annotations

import hashlib
import struct
from base64 import b32encode
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from string import punctuation
from typing import Any, BinaryIO
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftick.llm.batches import Batches, Columns, body, map_batches
from shelftick.operators.salting import explode_salts, salt_column
from shelftick.storage.folders import HadoopPath
from shelftick.storage.scratch import materialize, staged

# The magic number and header layout of the dictionary's skippable frame.
DICTIONARY_FRAME_MAGIC = 0x184D2A5D
FRAME_HEADER = struct.Struct("<II")

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADER_TEMPLATE = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}"
)
BLANK_LINE = b"\r\n\r\n"
DEFAULT_URL = "about:blank"

MANIFEST_SCHEMA = "path string, records long, bytes long"
RECORD_SCHEMA = (
    "page_id long, url string, record_type string, record_id string, refers_to_record string, "
    "stated_digest string, payload binary, path string, offset long"
)

READ_BYTES = 1 << 14
BATCH_BYTES = 1 << 22
ROWS_PER_BATCH = 256

Page = dict[str, Any]


@dataclass(frozen=True)
class ArchiveOptions:
    """Archive write options. The dictionary is trained on the leading bytes of sampled records."""

    min_revisit_bytes: int = 0
    file_bytes: int = 1 << 28
    level: int = 3
    dictionary_bytes: int = 112_640
    sample_records: int = 1_000
    sample_bytes: int = 1 << 14


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    options: ArchiveOptions = ArchiveOptions(),
) -> DataFrame:
    """Write `pages` (`page_id`, `url`, `html`) as WARC files in a new folder; return the manifest.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest (id, URL)
    is stored as a response and the others as revisits of it. Every row produces a record, and
    duplicate rows produce identical records. A null `html` becomes an empty payload, a null `url`
    becomes about:blank, and a null id omits the Page-ID header. `captured_at` defaults to now.

    File names are unique, and only files in the Spark-committed manifest belong to the archive, so
    task retries and speculative execution cannot add duplicate records.
    """
    spark = pages.sparkSession
    target = HadoopPath(spark, folder)
    if target.has_content():
        raise FileExistsError(folder)
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    capture = F.struct(
        F.col("page_id").cast("long").alias("page_id"),
        F.coalesce(F.make_valid_utf8("url"), F.lit(DEFAULT_URL)).alias("url"),
    )
    captures = pages.select(
        capture.alias("capture"), body("html").cast("binary").alias("payload")
    )
    dictionary = _train_dictionary(captures, date, options)

    salted = captures.select(
        "*", F.unhex(F.sha2("payload", 256)).alias("content"), salt_column("capture")
    )
    duplicate_groups = (
        salted.where(F.octet_length("payload") >= options.min_revisit_bytes)
        .groupBy("content")
        .agg(
            F.max("capture").alias("original"),
            F.count("*").alias("copies"),
            explode_salts(),
        )
        .where("copies > 1")
    )
    with staged(duplicate_groups) as originals:
        records = salted.join(originals, ["content", "_salt"], "left").drop(
            "content", "_salt"
        )
        write = partial(
            _write_partition,
            folder=str(target),
            date=date,
            dictionary=dictionary,
            how=options,
        )
        map_batches(records, write, MANIFEST_SCHEMA).write.parquet(
            str(target / "manifest")
        )
    return list_archive_files(spark, folder)


def list_archive_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the file manifest (`path`, `records`, `bytes`) written by `write_archives`."""
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/manifest")


def read_archives(files: DataFrame) -> DataFrame:
    """Read the files listed in `path` into one row per record, streaming each file in one task.

    `payload` is the HTTP body, or null for a revisit. `offset` is the byte offset of the record's
    frame. Corrupt or truncated files raise an error.
    """
    paths = files.select("path")
    return map_batches(
        paths.repartition(max(paths.count(), 1)), _read_partition, RECORD_SCHEMA
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Fill each revisit's `columns` from its response, whose page id is added as `refers_to`."""
    materialized = materialize(records.drop("refers_to"))
    is_revisit = F.col("record_type") == "revisit"
    responses = (
        materialized.where(~is_revisit)
        .selectExpr("record_id AS refers_to_record", "page_id AS refers_to", *columns)
        .dropDuplicates(["refers_to_record"])
    )
    revisits = (
        materialized.where(is_revisit)
        .drop(*columns)
        .join(responses, "refers_to_record", "left")
    )
    return materialized.where(~is_revisit).unionByName(
        revisits, allowMissingColumns=True
    )


def _train_dictionary(captures: DataFrame, date: str, options: ArchiveOptions) -> bytes:
    """Train a dictionary on a hash-based sample; return empty bytes if the sample is too small."""
    fraction = min(1.0, 2 * options.sample_records / max(captures.count(), 1))
    sample_key = F.pmod(F.xxhash64("capture"), F.lit(1 << 40))
    sample = (
        captures.where(sample_key < fraction * (1 << 40))
        .select(
            "capture", F.substring("payload", 1, options.sample_bytes).alias("payload")
        )
        .orderBy(sample_key, "payload")
        .limit(options.sample_records)
    )
    records = [
        _serialise_record(row.asDict(recursive=True), date) for row in sample.collect()
    ]
    try:
        dictionary = zstandard.train_dictionary(
            options.dictionary_bytes, records, k=1024, d=8, level=options.level
        )
    except zstandard.ZstdError:
        return b""
    return dictionary.as_bytes()


def _serialise_record(page: Page, date: str) -> bytes:
    capture = page["capture"]
    original = page.get("original")
    payload = page["payload"]
    digest = b32encode(hashlib.sha1(payload).digest()).decode()
    block = HTTP_HEADER_TEMPLATE.format(len(payload)).encode() + BLANK_LINE
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(capture, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": quote(capture["url"], punctuation),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": capture["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original in (None, capture):
        block += payload
    else:
        fields |= {
            "WARC-Type": "revisit",
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, digest, date),
            "WARC-Refers-To-Target-URI": quote(original["url"], punctuation),
            "WARC-Refers-To-Date": date,
        }
    fields["Content-Length"] = len(block)
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return BLANK_LINE.join(["\r\n".join(["WARC/1.1", *lines]).encode(), block, b""])


def _record_id(capture: Page, digest: str, date: str) -> str:
    """Build a deterministic id so that a revisit can reference a record written by another task."""
    name = f"{capture['url']} {capture['page_id']} {digest} {date}"
    return f"<{uuid5(NAMESPACE_URL, name).urn}>"


def _write_partition(
    batches: Batches, folder: str, date: str, dictionary: bytes, how: ArchiveOptions
) -> Iterator[Columns]:
    compressor = zstandard.ZstdCompressor(
        how.level, zstandard.ZstdCompressionDict(dictionary), write_checksum=True
    )
    frames = (
        compressor.compress(_serialise_record(page, date))
        for batch in batches
        for start in range(0, len(batch), ROWS_PER_BATCH)
        for page in batch.slice(start, ROWS_PER_BATCH).to_pylist()
    )
    for first_frame in frames:
        path = f"{folder}/{uuid4().hex}.warc.zst"
        record_count = 0
        fs, fs_path = _resolve_filesystem(path)
        with fs.open_output_stream(
            fs_path, compression=None, buffer_size=BATCH_BYTES
        ) as file:
            if dictionary:
                file.write(
                    FRAME_HEADER.pack(DICTIONARY_FRAME_MAGIC, len(dictionary))
                    + dictionary
                )
            for frame in chain([first_frame], frames):
                file.write(frame)
                record_count += 1
                if (size := file.tell()) >= how.file_bytes:
                    break
        yield {"path": [path], "records": [record_count], "bytes": [size]}


def _read_partition(batches: Batches) -> Iterator[Columns]:
    for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
        fs, fs_path = _resolve_filesystem(path)
        records, buffered_bytes = [], 0
        with fs.open_input_stream(
            fs_path, compression=None, buffer_size=BATCH_BYTES
        ) as file:
            for offset, record in _iter_frames(file):
                records.append(_parse_record(record) | {"path": path, "offset": offset})
                buffered_bytes += len(record)
                if buffered_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(records)
                    records, buffered_bytes = [], 0
        if records:
            yield pa.RecordBatch.from_pylist(records)


def _iter_frames(file: BinaryIO) -> Iterator[tuple[int, bytes]]:
    """Yield the offset and decompressed content of each frame after the optional dictionary."""
    pending = file.read(FRAME_HEADER.size)
    dictionary = b""
    offset = 0
    if len(pending) == FRAME_HEADER.size:
        magic, size = FRAME_HEADER.unpack(pending)
        if magic == DICTIONARY_FRAME_MAGIC:
            pending = b""
            dictionary = file.read(size)
            offset = FRAME_HEADER.size + size
    if dictionary.startswith(zstandard.FRAME_HEADER):
        dictionary = zstandard.decompress(dictionary)
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    while pending := pending or file.read(READ_BYTES):
        decoder = decompressor.decompressobj()
        start = offset
        parts = []
        while not decoder.eof:
            if not (chunk := pending or file.read(READ_BYTES)):
                raise EOFError(f"The record at byte {start} is cut off")
            parts.append(decoder.decompress(chunk))
            pending = decoder.unused_data
            offset += len(chunk) - len(pending)
        if record := b"".join(parts):
            yield start, record


def _parse_record(record: bytes) -> dict[str, Any]:
    header, _, content = record.partition(BLANK_LINE)
    field_parts = (line.partition(":") for line in header.decode().split("\r\n")[1:])
    fields = {name.lower(): value.strip() for name, _, value in field_parts}
    block = content[: int(fields["content-length"])]
    if fields.get("content-type", "").startswith("application/http"):
        block = block.partition(BLANK_LINE)[2]
    return {
        "page_id": int(fields["page-id"]) if "page-id" in fields else None,
        "url": fields.get("warc-target-uri"),
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "refers_to_record": fields.get("warc-refers-to"),
        "stated_digest": fields.get("warc-payload-digest"),
        "payload": None if fields["warc-type"] == "revisit" else block,
    }


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Return the Arrow filesystem and path for a Spark path, which is not percent-encoded."""
    return FileSystem.from_uri(quote(path, ":/@"))
