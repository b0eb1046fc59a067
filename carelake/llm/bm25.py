"""Exact top-k BM25 search over a sharded inverted index.

Shards are built and searched independently. Document frequencies and mean document length are
corpus-wide, so scores do not depend on sharding and merging the per-shard top-k lists gives the
exact global top k. Shards are searched in waves of increasing size. Each wave uses the k-th best
score so far as a per-query pruning threshold, so most shards return very few hits. Terms are
identified across shards and queries by their 64-bit hash.
"""

import itertools
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    get,
    inline,
    lit,
    log1p,
    posexplode,
    sort_array,
    struct,
    transform,
)

from carelake.llm.arrays import Ragged, deserialize_arrays, narrowed, serialize_arrays
from carelake.llm.batches import (
    Batches,
    rebatch_by_bytes,
    release_unused_memory,
    hash_strings,
)
from carelake.llm.frames import (
    get_default_parallelism,
    hash_partition,
    select_id_and_text,
    compute_num_partitions,
    text_bytes,
    total,
)
from carelake.llm.hits import TopKHits, reduce_to_top_k, search_shards, rank_hits
from carelake.llm.postings import (
    ShardReader,
    TfSaturation,
    Segment,
    count_terms,
    build_segments,
    cluster_documents,
)
from carelake.storage.scratch import materialize, scratch_scope

# Target bytes of text per shard and per query block. A task holds one of each in memory.
SHARD_BYTES = 32 << 20
BLOCK_BYTES = 12 << 20

# A task reuses an open shard for up to this many query blocks, which Spark buffers in memory.
BLOCKS_PER_TASK = 8

# Factor by which each wave grows the cumulative number of searched shards.
WAVE_GROWTH = 8

# A heavily skewed shard is stored as multiple pieces, one per row.
SHARD_SCHEMA = """shard int, piece long, documents long, length long, terms array<long>,
    holders array<long>, vocabulary binary, segments array<binary>"""
QUERY_BLOCK_SCHEMA = (
    "block long, part int, query_id array<long>, term array<long>, queries binary"
)


class Bm25Index(NamedTuple):
    """Materialized index shards and their corpus statistics.

    `size` is the shard count. `frequencies` has the document frequency (`holders`) of each
    hashed `term`.
    """

    shards: DataFrame
    size: int
    frequencies: DataFrame
    documents: int
    mean_length: float


def build_index(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> Bm25Index:
    """Build an inverted index over the full `text` of each row, identified by `doc_id`.

    Terms are lowercase runs of letters, combining marks and digits. Null or empty text counts
    as a document with no terms, and duplicate rows are each counted. Rows with a null ID are
    dropped and other columns are ignored. Identical texts share postings within a shard.
    """

    def build_shards(batches: Batches) -> Batches:
        piece_ids = itertools.count()
        for batch in rebatch_by_bytes(batches, 2 * shard_bytes):
            _, first_indices, inverse, text_counts = np.unique_all(
                _hash_in_slices(batch["text"])
            )
            doc_ids = Ragged.gathered(
                batch["doc_id"].to_numpy(), inverse, len(first_indices)
            )
            shard_id = batch["part"][:1]
            batch = batch.take(first_indices)
            release_unused_memory()
            terms, term_counts = count_terms(batch)
            terms = _hash_in_slices(terms)
            del batch
            release_unused_memory()
            doc_freqs = np.bincount(
                term_counts.values["term"],
                np.repeat(text_counts, term_counts.sizes),
                len(terms),
            )
            segments = [
                serialize_arrays(segment)
                for segment in build_segments(doc_ids, term_counts)
            ]
            shard = {
                "shard": shard_id,
                "piece": [next(piece_ids)],
                "documents": [int(text_counts.sum())],
                "length": [
                    int(term_counts.sums(term_counts.values["count"]) @ text_counts)
                ],
                "terms": _to_single_list_array(pa.array(terms)),
                "holders": _to_single_list_array(pa.array(doc_freqs, pa.int64())),
                "vocabulary": [serialize_arrays([terms])],
                "segments": _to_single_list_array(pa.array(segments, pa.binary())),
            }
            yield pa.record_batch(shard)

    texts = select_id_and_text(docs).dropna(subset="doc_id")
    num_shards = max(
        compute_num_partitions(total(texts, text_bytes()), shard_bytes),
        get_default_parallelism(docs),
    )
    shards = materialize(
        hash_partition(texts, num_shards).mapInArrow(build_shards, SHARD_SCHEMA),
        "postings",
    )
    num_docs, total_length = shards.agg(F.sum("documents"), F.sum("length")).first()
    frequencies = (
        shards.select(inline(arrays_zip("terms", "holders")))
        .groupBy(col("terms").alias("term"))
        .agg(F.sum("holders").alias("holders"))
    )
    mean_length = total_length / num_docs if total_length else 1.0
    return Bm25Index(shards, num_shards, frequencies, num_docs or 0, mean_length)


def search(
    index: Bm25Index,
    queries: DataFrame,
    k: int = 10,
    k1: float = 1.2,
    b: float = 0.75,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the top k documents per (`query_id`, `text`) query as query_id, rank, doc_id, score.

    Each occurrence of a query term contributes idf * tf * (k1 + 1) / (tf + k1 * (1 - b + b *
    length / mean length)), with idf = ln(1 + (N - df + 0.5) / (df + 0.5)). Scores are rounded to
    six decimals, and ties are broken by ascending doc_id. A document must share a term with the
    query to match, so null or empty text and empty tables produce no hits. Queries with a null
    ID are dropped. Duplicate query or document IDs are deduplicated, keeping the highest score.
    """
    if k1 < 0 or not 0 <= b <= 1:
        raise ValueError("BM25 needs k1 of at least 0 and b from 0 to 1.")
    saturation = TfSaturation(k1, b, index.mean_length)

    def search_wave(start: int, end: int, thresholds: DataFrame) -> DataFrame:
        shards = index.shards.filter(col("shard").between(start, end - 1))
        weighted_blocks = blocks.join(idf.hint("merge"), "block").join(
            thresholds.hint("merge"), "block"
        )
        weighted_blocks = weighted_blocks.repartitionById(num_blocks or 1, "part")
        weighted_blocks = materialize(
            weighted_blocks.select("queries", "idf", "floor"), "weighted-queries"
        )
        partition_counts = compute_num_partitions(
            num_blocks, BLOCKS_PER_TASK
        ), compute_num_partitions(2 * get_default_parallelism(shards), end - start)
        shards = shards.select("shard", "piece", "vocabulary", "segments")
        return search_shards(
            shards,
            weighted_blocks.coalesce(max(partition_counts)),
            ShardSearcher(saturation, k),
        )

    doc_freq = col("holders")
    waves = _plan_shard_waves(index.size)
    idf_expr = log1p((index.documents - doc_freq + 0.5) / (doc_freq + 0.5)).alias("idf")
    with scratch_scope() as scope:
        blocks = _build_query_blocks(queries, block_bytes)
        num_blocks = blocks.count()
        idf = materialize(
            _lookup_block_values(blocks, index.frequencies.select("term", idf_expr)),
            "idf",
        )
        zero_thresholds = blocks.select(
            "block", transform("query_id", lambda _: lit(0.0))
        )
        hits = search_wave(*waves[0], zero_thresholds.toDF("block", "floor"))
        for start, end in waves[1:]:
            hits = materialize(reduce_to_top_k(hits, k), "leading-hits")
            thresholds = hits.select(
                "query_id", (-get("hits", k - 1)["loss"]).alias("floor")
            )
            hits = hits.union(
                search_wave(start, end, _lookup_block_values(blocks, thresholds))
            )
        return scope.keep(rank_hits(hits, k, "doc_id"), "hits")


class ShardSearcher:
    """Searches (shard, query block) pairs, caching the reader for the most recent shard."""

    def __init__(self, saturation: TfSaturation, k: int):
        self._saturation, self._k = saturation, k
        self._open: dict[tuple[int, int], ShardReader] = {}

    def __call__(self, pair: pa.StructScalar) -> TopKHits:
        reader = self._opened(pair)
        query_ids, term_ids, counts, offsets, terms = deserialize_arrays(
            pair["queries"].as_py()
        )
        block = Ragged(reader.numbers(terms).take(term_ids), offsets)
        weights = pair["idf"].values.to_numpy().take(term_ids)
        weights *= counts
        top_hits = TopKHits(query_ids, self._k, pair["floor"].values.to_numpy())
        reader.search(block, weights, top_hits)
        return top_hits

    def _opened(self, pair: pa.StructScalar) -> ShardReader:
        key = pair["shard"].as_py(), pair["piece"].as_py()
        if key not in self._open:
            self._open.clear()
            (terms,) = deserialize_arrays(pair["vocabulary"].as_py())
            segments = (
                Segment(*deserialize_arrays(blob.as_py()))
                for blob in pair["segments"].values
            )
            self._open[key] = ShardReader(terms, segments, self._saturation)
            release_unused_memory()
        return self._open[key]


def _plan_shard_waves(shards: int) -> list[tuple[int, int]]:
    """Return the half-open shard range [start, end) of each wave."""
    boundaries = {0, shards, boundary := compute_num_partitions(shards, WAVE_GROWTH)}
    while boundary > WAVE_GROWTH:
        boundaries.add(boundary := compute_num_partitions(boundary, WAVE_GROWTH))
    return list(itertools.pairwise(sorted(boundaries)))


def _build_query_blocks(queries: DataFrame, block_bytes: int) -> DataFrame:
    def build_blocks(batches: Batches) -> Batches:
        for batch_index, batch in enumerate(rebatch_by_bytes(batches, 2 * block_bytes)):
            terms, term_counts = count_terms(batch)
            terms, inverse = np.unique(_hash_in_slices(terms), return_inverse=True)
            order = cluster_documents(
                term_counts, np.flatnonzero(term_counts.sizes)
            ).values
            query_ids, (entries, offsets) = batch["query_id"].to_numpy()[
                order
            ], term_counts.take(order)
            term_ids = narrowed(inverse[entries["term"]])
            counts = narrowed(entries["count"])
            block = {
                "block": [batch_index << 32 | batch["part"][0].as_py()],
                "part": batch["part"][:1],
                "query_id": _to_single_list_array(pa.array(query_ids)),
                "term": _to_single_list_array(pa.array(terms)),
                "queries": [
                    serialize_arrays([query_ids, term_ids, counts, offsets, terms])
                ],
            }
            yield pa.record_batch(block)

    texts = select_id_and_text(queries, "query_id").dropna(subset="query_id")
    num_partitions = compute_num_partitions(total(texts, text_bytes()), block_bytes)
    return materialize(
        hash_partition(texts, num_partitions).mapInArrow(
            build_blocks, QUERY_BLOCK_SCHEMA
        ),
        "queries",
    )


def _lookup_block_values(blocks: DataFrame, table: DataFrame) -> DataFrame:
    """Look up each block's keys in a (key, value) table, preserving order. Missing keys get 0."""
    key_col, value_col = table.columns
    sorted_entries = sort_array(collect_list(struct("place", value_col)))
    return (
        blocks.select("block", posexplode(key_col).alias("place", key_col))
        .join(table, key_col, "left")
        .fillna(0.0, [value_col])
        .groupBy("block")
        .agg(sorted_entries[value_col].alias(value_col))
    )


def _hash_in_slices(strings: pa.Array) -> np.ndarray:
    slices = rebatch_by_bytes([pa.record_batch({"text": strings})])
    hashes = [hash_strings(batch["text"]).view(np.int64) for batch in slices]
    return np.concatenate([np.empty(0, np.int64), *hashes])


def _to_single_list_array(values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays([0, len(values)], values)
