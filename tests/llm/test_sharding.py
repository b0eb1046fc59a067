"""Sharding tests: balance, contiguous positions and minimal data movement on rebalancing."""

import zlib
from collections import Counter, defaultdict

from carelake.llm import queries
from carelake.llm.sharding import SlotMapStore, assign_shards, write_shards
from tests.compare import assert_same_rows, explain_plan
from tests.llm.corpus import documents, edge_case_rows


def compute_shard_sizes(assignments, position_col="position"):
    """Return the bytes per shard, asserting that each shard's positions are contiguous from 0."""
    sizes = Counter()
    positions_by_shard = defaultdict(list)
    for row in assignments:
        sizes[row.shard] += row.size
        positions_by_shard[row.shard].append(row[position_col])
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )
    return sizes


def generate_corpus(rng, num_docs):
    return [(n, f"{n} " + "x" * rng.randrange(400)) for n in range(num_docs)]


def test_colocates_duplicates_unless_shard_would_overflow(spark, draw, tmp_path):
    rows = (
        generate_corpus(draw, 2000)
        + [(5000 + n, "hot " * 50) for n in range(1000)]
        + edge_case_rows(9000)
    )
    rows += [(7000 + n, "few copies") for n in range(9)] + [(8000, "é" * 20_000)]
    result = assign_shards(documents(spark, rows), 8, str(tmp_path))
    assert "Python" not in explain_plan(result) and "ExistingRDD" not in explain_plan(
        result
    )
    assignments = result.collect()
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    assert_same_rows(
        [(row.doc_id, row.size, row.text_crc32) for row in assignments],
        [(doc_id, len(data) + 16, zlib.crc32(data)) for doc_id, data in encoded],
    )
    sizes = compute_shard_sizes(assignments)
    assert sorted(sizes) == list(range(8)) and max(sizes.values()) < 1.01 * min(
        sizes.values()
    )
    assert (
        len(
            {
                row.shard
                for row in assignments
                if row.text_crc32 == zlib.crc32(b"few copies")
            }
        )
        == 1
    )


def test_rebalancing_versions_slot_map_and_minimizes_data_movement(
    spark, draw, tmp_path
):
    docs = documents(spark, generate_corpus(draw, 3000))
    store = SlotMapStore(spark, str(tmp_path / "maps"))

    def assign(num_shards):
        assignments = assign_shards(
            docs, num_shards, str(tmp_path / "maps"), slots=2048
        ).collect()
        sizes = compute_shard_sizes(assignments)
        assert len(sizes) == num_shards and max(sizes.values()) < 1.02 * min(
            sizes.values()
        )
        return {row.doc_id: row.shard for row in assignments}

    initial = assign(10)
    assert assign(10) == initial and store.versions() == [1]
    scaled_out, scaled_in = assign(11), assign(9)
    assert store.versions() == [1, 2, 3]
    assert {
        shard for doc_id, shard in scaled_out.items() if shard != initial[doc_id]
    } == {10}
    assert {
        shard for doc_id, shard in scaled_out.items() if shard != scaled_in[doc_id]
    } == {9, 10}

    write_shards(docs, store.read(1), str(tmp_path / "shards"))
    written = spark.read.parquet(str(tmp_path / "shards"))
    assert_same_rows(written.select("doc_id", "shard"), initial.items())


def test_assigns_sample_to_forty_balanced_shards(spark, sample_dir, sample_documents):
    assignments = queries.shard_assignment(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in assignments) == sorted(
        d["doc_id"] for d in sample_documents
    )
    sizes = compute_shard_sizes(assignments, "slot")
    assert len(sizes) == 40 and max(sizes.values()) < 1.02 * min(sizes.values())


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert assign_shards(documents(spark, []), 3, str(tmp_path)).collect() == []
