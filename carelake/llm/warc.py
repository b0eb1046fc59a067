"""Read and write web pages as WARC 1.1 archives (ISO 28500).

Each record is a separate gzip member, so an index can address it by offset. Payloads are
deduplicated: later captures are written as revisit records that reference the first.
"""

import base64
import gzip
import hashlib
import string
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime
from itertools import islice
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    expr,
    lit,
    make_dt_interval,
    nullif,
    octet_length,
    sha1,
    struct,
    translate,
    unhex,
    unix_seconds,
)
from pyspark.sql.pandas.types import from_arrow_schema

from carelake.llm.batches import Batches, rebatch_by_bytes
from carelake.llm.frames import broadcast_or_salted_join, sanitize_text
from carelake.storage import files
from carelake.storage.scratch import materialize, scratch_scope

SUFFIX = ".warc.gz"
RECORDS_PER_FILE = 10_000
RECORDS_PER_BATCH = 1024
COMPRESSION_LEVEL = 4

IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
PLACEHOLDER_URL = "about:blank"
END_OF_HEADERS = b"\r\n\r\n"

RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_type": pa.string(),
        "url": pa.string(),
        "warc_date": pa.string(),
        "page_id": pa.int64(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: Column | datetime,
    min_revisit_bytes: int = 0,
) -> None:
    """Write one record per (`page_id`, `url`, `html`) row to a new `folder` on shared storage.

    Among rows with identical payloads of at least `min_revisit_bytes`, the one with the smallest
    page_id becomes the response and the rest become revisit records. Null ids sort last, ties
    are broken by timestamp and URL, and exact duplicates of a response row are also responses.

    A null html defaults to an empty payload, a null url to about:blank and a null timestamp to
    the Unix epoch. Other columns are ignored, and empty input produces an empty archive. Files
    go through Spark's commit protocol, so a failed task leaves no partial output.
    """
    spark = pages.sparkSession
    captures = _prepare_captures(pages, lit(captured_at))
    with scratch_scope():
        originals = (
            captures.where(octet_length("payload") >= min_revisit_bytes)
            .groupBy("digest")
            .agg(F.min("capture").alias("original"), count("*").alias("copies"))
            .where("copies > 1")
        )
        originals = materialize(originals.drop("copies"), "originals")
        row_bytes = octet_length("original.url") + 96
        records = broadcast_or_salted_join(
            captures, originals, ["digest"], "left", row_bytes
        )
        # The text writer appends a line separator to each row, which restores the member's last byte.
        members = records.mapInArrow(_encode_gzip_members, "member binary").selectExpr(
            "string(member)"
        )
        members.write.option("maxRecordsPerFile", RECORDS_PER_FILE).text(
            folder, "none", "\0"
        )
    files.change_suffix(spark, folder, ".txt", SUFFIX)


def read_archives(
    spark: SparkSession, folder: str, with_payloads: bool = True
) -> DataFrame:
    """Read the response and revisit records of all archives in `folder`, using RECORD_SCHEMA.

    `offset` and `length` locate a record's gzip member. The size and digest describe the full
    payload, even for revisit records, which do not store it. The job fails on a response digest
    mismatch or a truncated archive. Each task holds one archive in memory at a time.
    """

    def parse_archives(batches: Batches) -> Batches:
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                records = _read_records(
                    path, memoryview(content.as_buffer()), with_payloads
                )
                while chunk := list(islice(records, RECORDS_PER_BATCH)):
                    yield pa.RecordBatch.from_pylist(chunk, RECORD_SCHEMA)

    archives = spark.read.format("binaryFile").load(folder, pathGlobFilter=f"*{SUFFIX}")
    return archives.select("path", "content").mapInArrow(
        parse_archives, from_arrow_schema(RECORD_SCHEMA)
    )


def _prepare_captures(pages: DataFrame, captured_at: Column) -> DataFrame:
    epoch_seconds = coalesce(unix_seconds(captured_at.cast("timestamp")), lit(0))
    utc_timestamp = expr("TIMESTAMP_NTZ '1970-01-01'") + make_dt_interval(
        secs=epoch_seconds
    )
    page_id = col("page_id").cast("long")
    capture = struct(
        page_id.isNull().alias("no_id"),
        page_id.alias("page_id"),
        concat(translate(utc_timestamp.cast("string"), " ", "T"), lit("Z")).alias(
            "date"
        ),
        coalesce(nullif(sanitize_text("url"), lit("")), lit(PLACEHOLDER_URL)).alias(
            "url"
        ),
    )
    payload = coalesce(col("html").cast("string"), lit("")).cast("binary")
    captures = pages.select(capture.alias("capture"), payload.alias("payload"))
    return captures.withColumn("digest", unhex(sha1("payload")))


def _encode_gzip_members(batches: Batches) -> Batches:
    """Encode each row's WARC record as a gzip member, omitting the trailing zero byte."""
    for batch in rebatch_by_bytes(batches, column="payload"):
        members = []
        for row in batch.to_pylist():
            member = gzip.compress(_record(**row), COMPRESSION_LEVEL, mtime=0)
            # A gzip member ends with its uncompressed size, whose last byte is nonzero from
            # 16 MiB up. In that case, append an empty member to get a trailing zero byte.
            members.append(
                (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]
            )
        yield pa.record_batch({"member": members})


def _record(
    digest: bytes, capture: dict, payload: bytes, original: dict | None
) -> bytes:
    is_revisit = original not in (None, capture)
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if is_revisit else payload
    )
    warc_headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _make_record_id(capture, digest),
        "WARC-Date": capture["date"],
        "WARC-Target-URI": _percent_encode_url(capture["url"]),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(digest).decode()}",
        "Page-ID": capture["page_id"],
    }
    if is_revisit:
        warc_headers |= {
            "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _make_record_id(original, digest),
            "WARC-Refers-To-Target-URI": _percent_encode_url(original["url"]),
            "WARC-Refers-To-Date": original["date"],
            "Refers-To-Page-ID": original["page_id"],
        }
    warc_headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _format_headers("WARC/1.1", warc_headers) + block + END_OF_HEADERS


def _format_headers(start_line: str, headers: dict) -> bytes:
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    return "\r\n".join([start_line, *lines]).encode() + END_OF_HEADERS


def _percent_encode_url(url: str) -> str:
    """Percent-encode spaces, control characters and non-ASCII characters in a URL."""
    return quote(url, safe=string.punctuation)


def _make_record_id(capture: dict, digest: bytes) -> str:
    name = f"{capture['page_id']} {capture['date']} {digest.hex()} {capture['url']}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _read_records(
    path: str, archive: memoryview, with_payloads: bool
) -> Iterator[dict]:
    end = 0
    while end < len(archive):
        start, (content, end) = end, _decompress_member(archive, end)
        for headers, block in _split_records(content):
            if headers["warc-type"] in ("response", "revisit"):
                record = _parse_record(headers, block)
                record |= {"archive": path, "offset": start, "length": end - start}
                yield record if with_payloads else record | {"payload": None}


def _decompress_member(archive: memoryview, offset: int) -> tuple[bytes, int]:
    """Decompress the gzip member at `offset` and return its content and end offset."""
    decompressor = zlib.decompressobj(wbits=31)
    parts = []
    while not decompressor.eof:
        chunk = archive[offset : offset + 16_384]
        if not chunk:
            raise ValueError("An archive ends in the middle of a record.")
        parts.append(decompressor.decompress(chunk))
        offset += len(chunk)
    return b"".join(parts), offset - len(decompressor.unused_data)


def _split_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    start = 0
    while start < len(content):
        block_start = content.index(END_OF_HEADERS, start) + len(END_OF_HEADERS)
        headers = _parse_headers(content[start:block_start])
        block_end = block_start + int(headers["content-length"])
        yield headers, content[block_start:block_end]
        start = block_end + len(END_OF_HEADERS)


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    lines = (
        line.partition(":")
        for line in raw_headers.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in lines}


def _parse_record(headers: dict[str, str], block: bytes) -> dict:
    def parse_int(text: str | None) -> int | None:
        return int(text) if text and text.removeprefix("-").isdecimal() else None

    http_headers, _, payload = block.partition(END_OF_HEADERS)
    algorithm, _, declared_digest = headers.get("warc-payload-digest", "").partition(
        ":"
    )
    if headers["warc-type"] == "revisit":
        size = parse_int(_parse_headers(http_headers).get("content-length"))
        digest = declared_digest
        payload = None
    else:
        size = len(payload)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if algorithm == "sha1" and digest != declared_digest:
            raise ValueError(
                f"The payload of record {headers['warc-record-id']} is damaged."
            )
    return {
        "record_type": headers["warc-type"],
        "url": headers["warc-target-uri"],
        "warc_date": headers["warc-date"],
        "page_id": parse_int(headers.get("page-id")),
        "refers_to": parse_int(headers.get("refers-to-page-id")),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
    }
