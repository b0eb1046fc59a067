"""Shared search helpers for running query blocks against index shards and merging top-k hits."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    col,
    collect_list,
    flatten,
    lit,
    posexplode,
    sort_array,
    transform,
)

from carelake.llm.arrays import Ragged, unique_counts, sizes_to_offsets, run_offsets
from carelake.llm.batches import Batches, release_unused_memory, ragged_to_list_array
from carelake.operators.frames import NUM_MERGE_BUCKETS

# Hit lists use the natural struct ordering: by `loss` (the negated score), then by id.
HIT_LIST_SCHEMA = "query_id long, lane int, hits array<struct<loss double, id long>>"


class TopKHits:
    """Tracks the top k distinct ids for each query in a block; ties go to the smaller id.

    `needed` holds each query's minimum score for a new hit, initialized from `min_scores`.
    """

    def __init__(
        self, query_ids: np.ndarray, k: int, min_scores: np.ndarray | float = -np.inf
    ):
        self.query_ids, self.k = query_ids, k
        self.needed = np.full(len(query_ids), min_scores)
        self.ids = np.zeros((len(query_ids), k), np.int64)
        self.scores = np.full((len(query_ids), k), -np.inf)

    def offer(
        self, query_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        """Merge scored candidates into the top k; `query_indices` are positions in the block."""
        meets_threshold = scores >= self.needed[query_indices]
        affected, _ = unique_counts(query_indices[meets_threshold])
        query_indices = np.concatenate(
            [query_indices[meets_threshold], np.repeat(affected, self.k)]
        )
        ids = np.concatenate([ids[meets_threshold], self.ids[affected].ravel()])
        scores = np.concatenate(
            [scores[meets_threshold], self.scores[affected].ravel()]
        )

        by_id = np.lexsort((ids, query_indices))
        group_starts = run_offsets(query_indices[by_id], ids[by_id])[:-1]
        scores = np.maximum.reduceat(scores[by_id], group_starts)
        query_indices = query_indices[by_id[group_starts]]
        ids = ids[by_id[group_starts]]
        by_score = np.lexsort((-scores, query_indices))
        ranks = np.arange(len(query_indices)) - np.searchsorted(
            query_indices, query_indices
        )
        in_top_k = ranks < self.k
        self.scores[affected] = -np.inf
        self.scores[query_indices[in_top_k], ranks[in_top_k]] = scores[
            by_score[in_top_k]
        ]
        self.ids[query_indices[in_top_k], ranks[in_top_k]] = ids[by_score[in_top_k]]
        self.needed[affected] = np.maximum(
            self.needed[affected], self.scores[affected, -1]
        )

    def as_lists(self, merge_bucket: int) -> pa.RecordBatch:
        has_hit = self.scores > -np.inf
        hits = pa.record_batch({"loss": -self.scores[has_hit], "id": self.ids[has_hit]})
        columns = {
            "query_id": self.query_ids,
            "lane": np.full(len(has_hit), merge_bucket, np.int32),
            "hits": ragged_to_list_array(
                Ragged(hits.to_struct_array(), sizes_to_offsets(has_hit.sum(axis=1)))
            ),
        }
        return pa.record_batch(columns).filter(has_hit[:, 0])


SearchFn = Callable[[pa.StructScalar], TopKHits]


def search_shards(
    shards: DataFrame, query_blocks: DataFrame, search_fn: SearchFn
) -> DataFrame:
    """Run every query block against every shard, returning rows with HIT_LIST_SCHEMA.

    Both inputs are materialized tables with one bounded-size row per shard or block.
    `search_fn` receives the Arrow values of one (shard, block) pair. Each task reads its pair
    directly from the two tables, so neither is shuffled or broadcast.
    """

    def search_pairs(batches: Batches) -> Batches:
        for batch in batches:
            for pair in batch.to_struct_array():
                release_unused_memory()
                yield search_fn(pair).as_lists(
                    pair["shard"].as_py() % NUM_MERGE_BUCKETS
                )

    return shards.join(query_blocks.hint("shuffle_replicate_nl")).mapInArrow(
        search_pairs, HIT_LIST_SCHEMA
    )


def reduce_to_top_k(hit_lists: DataFrame, k: int) -> DataFrame:
    """Merge hit lists into a single top-k list per query.

    Pre-aggregates by merge bucket (`lane`) so that no task receives a list from every shard.
    """
    if k < 1:
        raise ValueError("A search returns at least one hit per query.")
    per_bucket = _merge_hit_lists(hit_lists, ["query_id", "lane"], k)
    return _merge_hit_lists(per_bucket, ["query_id"], k).select(
        "query_id", lit(0).alias("lane"), "hits"
    )


def rank_hits(hit_lists: DataFrame, k: int, id_column: str) -> DataFrame:
    """Return the top k hits per query as rows of query_id, rank, `id_column` and score."""
    hits = reduce_to_top_k(hit_lists, k).select(
        "query_id", posexplode("hits").alias("place", "hit")
    )
    return hits.selectExpr(
        "query_id", "place + 1 AS rank", f"hit.id {id_column}", "0 - hit.loss score"
    )


def _merge_hit_lists(hit_lists: DataFrame, group_keys: list[str], k: int) -> DataFrame:
    """Merge each group's lists into its top k distinct ids, keeping each id's highest score."""
    hits, ids = col("hits"), col("ids")
    top_ids = F.slice(array_distinct(ids), 1, k)
    top_hits = transform(top_ids, lambda hit_id: hits[array_position(ids, hit_id) - 1])
    return (
        hit_lists.groupBy(*group_keys)
        .agg(sort_array(flatten(collect_list(hits))).alias("hits"))
        .withColumn("ids", hits["id"])
        .select(*group_keys, top_hits.alias("hits"))
    )
