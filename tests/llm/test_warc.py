"""Tests for WARC archives and the capture index. All pages and URLs are synthetic."""

import base64
import gzip
import hashlib
from collections import Counter
from datetime import datetime, timezone
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, spark_partition_id, timestamp_seconds

from carelake.llm import queries, warc
from carelake.llm.capture_index import (
    build_capture_histories,
    loser_tree_merge,
    url_key,
    write_index,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import table

NOON = datetime(2024, 5, 6, 12, tzinfo=timezone.utc)
PAGE_SCHEMA = {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
SUMMARY_COLUMNS = [
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
]


def summary(page_id, html, refers_to=None):
    payload = (html or "").encode()
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return (
        page_id,
        len(payload),
        digest,
        "response" if refers_to is None else "revisit",
        refers_to,
    )


def round_trip(spark, folder, rows, **options):
    warc.write_archives(
        table(spark, rows, PAGE_SCHEMA), str(folder / "crawl"), NOON, **options
    )
    return warc.read_archives(spark, str(folder / "crawl"))


@settings(database=None, deadline=None)
@given(st.lists(st.lists(st.integers(0, 30)).map(sorted), max_size=13))
def test_loser_tree_merges_sorted_runs(runs):
    cursors = [iter(run) for run in runs]
    assert [next(cursors[run_index]) for run_index in loser_tree_merge(runs)] == sorted(
        sum(runs, [])
    )


def test_edge_case_pages_round_trip_with_duplicates_as_revisits(spark, tmp_path):
    warc_like_html = "é\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\0"
    large_html = "ab" * 9_000_000
    pages = [
        (5, "same", 2),
        (2, "same", None),
        (None, "same", 2),
        (7, None, None),
        (8, "", 7),
    ]
    pages += [
        (9, warc_like_html, None),
        (9, warc_like_html, None),
        (-3, large_html, None),
    ]
    urls = [
        "http://example.com/a b\r\nWARC-Type: x",
        None,
        "",
        *["http://example.com/é"] * 5,
    ]
    rows = [(page_id, url, html) for (page_id, html, _), url in zip(pages, urls)]
    records = round_trip(spark, tmp_path, rows)
    assert_same_rows(
        build_capture_histories(records).select(*SUMMARY_COLUMNS),
        [summary(*p) for p in pages],
    )

    record = records.filter("page_id = 9").first()
    gzip_member = Path(urlparse(record.archive).path).read_bytes()[record.offset :][
        : record.length
    ]
    assert record.payload == warc_like_html.encode() and record.archive.endswith(
        ".warc.gz"
    )
    assert (record.url, record.warc_date) == (
        "http://example.com/%C3%A9",
        "2024-05-06T12:00:00Z",
    )
    assert gzip.decompress(gzip_member).startswith(
        b"WARC/1.1\r\nWARC-Type: response\r\n"
    )
    assert gzip.decompress(gzip_member).endswith(warc_like_html.encode() + b"\r\n\r\n")


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    rows = [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")]
    records = round_trip(spark, tmp_path, rows, min_revisit_bytes=3)
    assert_same_rows(records.select("refers_to"), zip([None, None, None, 3]))


def test_corrupt_payload_fails_job(spark, tmp_path):
    round_trip(spark, tmp_path, [(1, "u", "intact")])
    content = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("*/*.warc.gz")
    )
    (tmp_path / "bad").mkdir()
    (tmp_path / "bad/a.warc.gz").write_bytes(
        gzip.compress(content.replace(b"intact", b"broken"))
    )
    with pytest.raises(Exception, match="is damaged"):
        warc.read_archives(spark, str(tmp_path / "bad")).collect()


def test_equivalent_urls_share_canonical_key(spark):
    expected_keys = {
        "HTTPS://user@www.Example.com:443/A/b/?z=1&a=2#top": "com,example)/a/b?a=2&z=1",
        "http://example.com/a/b?a=2&z=1": "com,example)/a/b?a=2&z=1",
        "blog.example.org:8080": "org,example,blog:8080)/",
        None: ")/",
    }
    urls = table(spark, zip(expected_keys), {"url": pa.string()})
    assert_same_rows(urls.select("url", url_key(col("url"))), expected_keys.items())


def test_index_is_globally_sorted_despite_url_skew(spark, draw, tmp_path):
    paths = draw.choices(["hot", "hot/1", *map(str, range(60))], [60] + [1] * 61, k=900)
    pages = table(
        spark,
        [(n, f"http://example.com/{p}", "x") for n, p in enumerate(paths)],
        PAGE_SCHEMA,
    )
    capture_time = timestamp_seconds(col("page_id") * 7919 % 50 * 86_400)
    warc.write_archives(pages.repartition(5), str(tmp_path / "crawl"), capture_time)
    records = warc.read_archives(spark, str(tmp_path / "crawl")).withColumn(
        "line", lit("extra")
    )
    index = build_capture_histories(records, range_rows=60).withColumn(
        "task", spark_partition_id()
    )
    write_index(index, str(tmp_path / "index"))
    lines = "".join(
        map(Path.read_text, sorted(tmp_path.glob("index/part-*")))
    ).splitlines()
    assert (
        lines[0].startswith("com,example)/0 1970")
        and '"url":"http://example.com/0"' in lines[0]
    )

    index, capture_counts = index.collect(), Counter()
    assert [line.split()[0] for line in lines] == [row.url_key for row in index]
    assert index == sorted(
        index, key=lambda row: (row.url_key, row.warc_date, row.page_id)
    )
    assert [row.line for row in index] == list(range(900))
    assert max(Counter(row.task for row in index).values()) < 150
    for row in index:
        capture_counts[row.url_key] += 1
        assert row.capture_number == capture_counts[row.url_key]


def test_archives_all_sample_pages(spark, sample_dir):
    pages = pq.read_table(f"{sample_dir}/pages.parquet").sort_by("page_id").to_pylist()
    first_id_by_html = {page["html"]: page["page_id"] for page in reversed(pages)}
    expected = [
        summary(
            page_id,
            html,
            None if first_id_by_html[html] == page_id else first_id_by_html[html],
        )
        for page_id, html in ((page["page_id"], page["html"]) for page in pages)
    ]
    assert_same_rows(
        queries.archived_captures(spark, sample_dir).select(*SUMMARY_COLUMNS), expected
    )


def test_empty_input_returns_empty_index(spark, tmp_path):
    assert build_capture_histories(round_trip(spark, tmp_path, [])).collect() == []
