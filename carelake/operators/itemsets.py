"""Exact frequent itemset mining using level-wise search (Apriori) and bitmap support counting.

Baskets are split into blocks, in which each frequent item has one bit per basket. An itemset's
support is the popcount of the AND of its items' bitmaps, so the cost per basket depends only on
the number of candidates, not on its number of subsets. Candidates and results stay in tables.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    count,
    element_at,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
)

from carelake.operators.frames import union_all
from carelake.operators.joins import lookup_join
from carelake.storage.scratch import materialize, scratch_scope

# Number of 64-bit words per block; each word covers 64 baskets.
BLOCK_WORDS = 512

# Candidates joined to a block in one row, and candidates whose bitmaps are in memory at once.
CHUNK_CANDIDATES, STEP_CANDIDATES = 8192, 128


def frequent_itemsets(baskets: DataFrame, min_count: int) -> DataFrame:
    """Return all itemsets of two or more items that occur in at least `min_count` baskets.

    `baskets` has an `items` column of distinct strings. The result has the sorted `items` and
    their support count, `freq`.
    """
    if min_count < 1:
        raise ValueError("A frequent set lies in at least one basket.")
    is_frequent = col("freq") >= min_count
    with scratch_scope() as scope:
        # Materialize the basket IDs so that a retried task sets the same bits.
        indexed = baskets.select(monotonically_increasing_id().alias("basket"), "items")
        basket_items = materialize(indexed, "baskets").select(
            "basket", explode("items").alias("item")
        )
        items = (
            basket_items.groupBy("item")
            .agg(count("*").alias("freq"))
            .filter(is_frequent)
        )
        items = materialize(items, "frequent-items")
        blocks = materialize(
            _build_bitmaps(lookup_join(basket_items, items, ["item"], "left_semi")),
            "bitmaps",
        )
        levels = [items.select(array("item").alias("items"), "freq")]
        while True:
            candidates = materialize(_generate_candidates(levels[-1]), "candidate-sets")
            if not (num_chunks := math.ceil(candidates.count() / CHUNK_CANDIDATES)):
                return scope.keep(
                    union_all(levels).filter("size(items) > 1"), "frequent-sets"
                )
            frequent = _count_support(candidates, num_chunks, blocks).filter(
                is_frequent
            )
            levels.append(materialize(frequent, "frequent-sets"))


def _build_bitmaps(basket_items: DataFrame) -> DataFrame:
    """Build one row per basket block with its `items` and BLOCK_WORDS words of `bits` per item."""

    def pack_bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (block for batch in batches for block in batch["words"]):
            items, word_indices, words = block.values.flatten()
            items = items.dictionary_encode()
            bitmaps = np.zeros((len(items.dictionary), BLOCK_WORDS), np.int64)
            bitmaps[items.indices.to_numpy(), word_indices.to_numpy() % BLOCK_WORDS] = (
                words.to_numpy()
            )
            item_list = pa.ListArray.from_arrays([0, len(bitmaps)], items.dictionary)
            yield pa.record_batch({"items": item_list, "bits": [bitmaps.tobytes()]})

    return (
        basket_items.groupBy(expr("basket div 64 AS place"), "item")
        .agg(expr("bit_or(shiftleft(1L, int(basket % 64))) AS word"))
        .groupBy(expr(f"place div {BLOCK_WORDS} AS block"))
        .agg(collect_list(struct("item", "place", "word")).alias("words"))
        .mapInArrow(pack_bitmaps, "items array<string>, bits binary")
    )


def _generate_candidates(frequent: DataFrame) -> DataFrame:
    """Self-join itemsets on all but the last item and prune candidates with infrequent suffixes."""
    itemsets = frequent.select(
        "items", expr("slice(items, 1, size(items) - 1) AS stem")
    )
    extensions = itemsets.select("stem", element_at("items", -1).alias("added"))
    return (
        itemsets.join(extensions, "stem")
        .filter(element_at("items", -1) < col("added"))
        .select(concat("items", array("added")).alias("items"))
        .withColumn("rest", expr("slice(items, 2, size(items))"))
        .join(frequent.select(col("items").alias("rest")), "rest", "left_semi")
        .select("items")
    )


def _count_support(
    candidates: DataFrame, num_chunks: int, blocks: DataFrame
) -> DataFrame:
    """Count the support (`freq`) of equal-sized candidates, omitting those with zero support."""
    chunked = (
        candidates.withColumn("chunk", pmod(F.hash("items"), lit(num_chunks)))
        .repartitionById(num_chunks, "chunk")
        .groupBy("chunk")
        .agg(collect_list("items").alias("candidates"))
    )
    pairs = blocks.join(chunked.hint("shuffle_replicate_nl"))
    counts = pairs.mapInArrow(_count_in_blocks, "items array<string>, freq bigint")
    return counts.groupBy("items").agg(F.sum("freq").alias("freq"))


def _count_in_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for pair in (pair for batch in batches for pair in batch.to_struct_array()):
        items = pair["items"].values
        candidates = pair["candidates"].values
        bitmaps = np.frombuffer(pair["bits"].as_py(), np.uint64).reshape(
            len(items), BLOCK_WORDS
        )
        item_indices = pc.index_in(candidates.flatten(), items).fill_null(-1).to_numpy()
        item_indices = item_indices.reshape(len(candidates), -1)
        eligible_indices = np.flatnonzero(item_indices.min(axis=1) >= 0)
        counts = np.zeros(len(item_indices), np.int64)
        for start in range(0, len(eligible_indices), STEP_CANDIDATES):
            step_indices = eligible_indices[start : start + STEP_CANDIDATES]
            intersection = np.bitwise_and.reduce(
                bitmaps.take(item_indices[step_indices].T, axis=0)
            )
            counts[step_indices] = np.bitwise_count(intersection).sum(axis=1)
        yield pa.record_batch({"items": candidates, "freq": counts}).filter(counts > 0)
