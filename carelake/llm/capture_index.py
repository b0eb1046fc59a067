"""A globally sorted index of web captures, built with an external merge sort.

Each task sorts its input captures into a run. Sampled boundaries partition all runs into the same
key ranges of bounded size. Only these slices are shuffled, and a loser tree merges the slices of
each range. The sort key ends with a hash of the record's archive and offset, so even a hot URL
with a third of all captures is spread over many ranges.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    lower,
    lpad,
    regexp_extract,
    regexp_replace,
    reverse,
    sort_array,
    split,
    struct,
    substring_index,
    to_json,
    when,
    xxhash64,
)

from carelake.llm.arrays import sizes_to_offsets, run_offsets, concat_ranges
from carelake.llm.batches import Batches, rebatch_by_bytes, groups
from carelake.llm.frames import get_default_parallelism, compute_num_partitions
from carelake.storage.scratch import materialize, scratch_scope

RANGE_ROWS = 200_000
RUN_KEY_BYTES = 16 << 20

# Sampled keys per range and the maximum number of ranges. Together they bound the sample size.
SAMPLES_PER_RANGE, MAX_RANGES = 32, 1 << 16

SEPARATOR = "\0"
SLICE_SCHEMA = "range int, rows long, open_rows long, slice binary"


def url_key(url: Column) -> Column:
    """Canonicalize a URL into a SURT-style sort key, such as `com,example)/a?x=1&y=2`.

    Lowercases the URL, reverses the host and sorts the query parameters. Strips the scheme,
    userinfo, `www.`, default port, trailing slash and fragment.
    """
    pattern = r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\d*\.)?([^/?#:]*)(?::(?:80|443)\b)?"
    pattern += r"([^/?#]*)([^?#]*)\??([^#]*)"
    normalized = lower(regexp_replace(coalesce(url, lit("")), r"[\x00-\x20]", ""))
    host, port, path, query = (
        regexp_extract(normalized, pattern, group) for group in range(1, 5)
    )
    return concat(
        array_join(reverse(split(host, r"\.")), ","),
        port,
        lit(")/"),
        btrim(path, lit("/")),
        when(query == "", "").otherwise("?"),
        array_join(sort_array(split(query, "&")), "&"),
    )


def build_capture_histories(
    records: DataFrame, range_rows: int = RANGE_ROWS
) -> DataFrame:
    """Globally sort the records from `read_archives` by URL key and timestamp.

    Adds or replaces `url_key`, `line` (the global row number, contiguous from 0) and
    `capture_number` (the row number within a URL, from 1). Ties within a second are broken by
    page_id, and duplicate rows each get a line. A null url or date sorts as an empty string.
    Payloads are dropped, other columns are preserved, and empty input returns an empty index.
    """
    records = records.drop("payload", "line", "capture_number")
    records = records.withColumn("url_key", url_key(col("url")))
    entries = records.select(_sort_key().alias("key"), struct("*").alias("record"))
    with scratch_scope() as scope:
        captures = materialize(entries, "captures")
        boundaries = _compute_range_boundaries(captures, range_rows)
        slices = captures.mapInArrow(
            lambda batches: _partition_sorted_runs(batches, boundaries), SLICE_SCHEMA
        )
        slices = scope.keep(slices, "runs")
    line_offsets, capture_offsets = _compute_range_offsets(slices, boundaries)

    def merge_ranges(batches: Batches) -> Batches:
        for (range_id,), range_batches in groups(batches, "range"):
            blobs = (
                blob.as_buffer() for batch in range_batches for blob in batch["slice"]
            )
            merged = _merge_sorted_slices(
                [pa.ipc.open_stream(blob).read_next_batch() for blob in blobs]
            )
            urls = merged["record"].field("url_key")
            captures_per_url = np.diff(run_offsets(urls.to_numpy(zero_copy_only=False)))
            starts = np.ones_like(captures_per_url)
            starts[0] += capture_offsets[range_id]
            columns = {
                "record": merged["record"],
                "line": line_offsets[range_id] + np.arange(len(merged)),
                "capture_number": concat_ranges(starts, captures_per_url),
            }
            yield pa.record_batch(columns)

    schema = (
        captures.select("record")
        .schema.add("line", "long")
        .add("capture_number", "long")
    )
    index = slices.repartitionById(len(line_offsets), "range").mapInArrow(
        merge_ranges, schema
    )
    return index.select("record.*", "line", "capture_number")


def write_index(histories: DataFrame, output_dir: str) -> None:
    """Write `build_capture_histories` output to a new directory as CDXJ, in file name order."""
    metadata = struct(
        "url",
        when(col("record_type") == "revisit", "warc/revisit").alias("mime"),
        col("payload_digest").alias("digest"),
        *(col(name).cast("string").alias(name) for name in ("length", "offset")),
        substring_index("archive", "/", -1).alias("filename"),
    )
    line = concat_ws(" ", "url_key", _timestamp(), to_json(metadata))
    histories.select(line).write.text(output_dir)


def loser_tree_merge(runs: Sequence[Iterable]) -> Iterator[int]:
    """K-way merge sorted runs, yielding the run index of each key in ascending key order.

    Each internal node stores the loser of its comparison, so replacing the winner takes a single
    comparison per level (Knuth, The Art of Computer Programming, section 5.4.1).
    """
    num_runs = len(runs)
    iterators = [iter(run) for run in runs]
    heads = [next(iterator, None) for iterator in iterators]

    def sorts_before(a: int, b: int) -> bool:
        return heads[b] is None or heads[a] is not None and heads[a] < heads[b]

    losers = [0] * num_runs
    winners = [0] * num_runs + list(range(num_runs))
    for node in range(num_runs - 1, 0, -1):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        winners[node], losers[node] = (
            (right, left) if sorts_before(right, left) else (left, right)
        )
    winner = winners[1] if num_runs else None
    while num_runs and heads[winner] is not None:
        yield winner
        heads[winner] = next(iterators[winner], None)
        node = num_runs + winner
        while node := node // 2:
            if sorts_before(losers[node], winner):
                winner, losers[node] = losers[node], winner


def _timestamp() -> Column:
    return coalesce(regexp_replace("warc_date", r"\D", ""), lit(""))


def _sort_key() -> Column:
    sortable_page_id = col("page_id").cast("long").bitwiseXOR(-(1 << 63))
    parts = (
        "url_key",
        _timestamp(),
        coalesce(lpad(F.hex(sortable_page_id), 16, "0"), lit("~")),
        F.hex(xxhash64("archive", "offset")),
    )
    return concat_ws(SEPARATOR, *parts).cast("binary")


def _get_url_prefix(key: bytes) -> bytes:
    return key[: key.index(SEPARATOR.encode()) + 1]


def _compute_range_boundaries(captures: DataFrame, range_rows: int) -> list[bytes]:
    """Sample the keys and return the lower bound of every range except the first."""
    num_rows = captures.count()
    num_ranges = min(
        max(
            compute_num_partitions(num_rows, range_rows),
            get_default_parallelism(captures),
        ),
        MAX_RANGES,
    )
    stride = compute_num_partitions(num_rows, SAMPLES_PER_RANGE * num_ranges)
    sample = captures.select("key").filter(xxhash64("key") % stride == 0).distinct()
    keys = sorted(bytes(row.key) for row in sample.collect())
    return sorted(
        {keys[len(keys) * i // num_ranges] for i in range(1, num_ranges) if keys}
    )


def _partition_sorted_runs(batches: Batches, boundaries: list[bytes]) -> Batches:
    """Sort a task's captures into runs and split each run into one slice per non-empty range.

    `open_rows` counts the rows in a slice that belong to the next range's first URL.
    """
    for batch in rebatch_by_bytes(batches, RUN_KEY_BYTES, "key"):
        run, slices, start = batch.sort_by("key"), [], 0
        keys = run["key"].to_pylist()
        while start < len(keys):
            range_id = bisect_right(boundaries, keys[start])
            end = boundary_url_start = len(keys)
            if range_id < len(boundaries):
                end = bisect_left(keys, boundaries[range_id], start)
                boundary_url_start = bisect_left(
                    keys, _get_url_prefix(boundaries[range_id]), start, end
                )
            stream = pa.BufferOutputStream()
            with pa.ipc.new_stream(stream, run.schema) as writer:
                writer.write(run[start:end])
            slices.append(
                (
                    range_id,
                    end - start,
                    end - boundary_url_start,
                    stream.getvalue().to_pybytes(),
                )
            )
            start = end
        range_ids, *other_columns = zip(*slices)
        columns = [pa.array(range_ids, pa.int32()), *map(pa.array, other_columns)]
        yield pa.record_batch(columns, ["range", "rows", "open_rows", "slice"])


def _compute_range_offsets(
    slices: DataFrame, boundaries: list[bytes]
) -> tuple[list[int], list[int]]:
    """Count the captures preceding each range, both overall and for the range's first URL."""
    totals = slices.groupBy("range").sum("rows", "open_rows").collect()
    totals = {range_id: counts for range_id, *counts in totals}
    line_offsets, capture_offsets = [0], [0]
    for range_id, boundary in enumerate(boundaries):
        num_rows, boundary_url_rows = totals.get(range_id, (0, 0))
        is_single_url = range_id > 0 and _get_url_prefix(
            boundaries[range_id - 1]
        ) == _get_url_prefix(boundary)
        line_offsets.append(line_offsets[-1] + num_rows)
        capture_offsets.append(boundary_url_rows + capture_offsets[-1] * is_single_url)
    return line_offsets, capture_offsets


def _merge_sorted_slices(slices: list[pa.RecordBatch]) -> pa.RecordBatch:
    cursors = [
        count(start)
        for start in sizes_to_offsets([len(batch) for batch in slices]).tolist()
    ]
    merge_order = loser_tree_merge([batch["key"].to_pylist() for batch in slices])
    return pa.concat_batches(slices).take(
        [next(cursors[run_index]) for run_index in merge_order]
    )
