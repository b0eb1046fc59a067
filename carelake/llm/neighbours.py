"""Approximate maximum inner product search (MIPS) using random projection forests.

Vectors are partitioned into shards of bounded size, with one forest per shard. Each node splits its
vectors at the median of their projections onto the line through two randomly sampled vectors. A
query uses one priority queue for all trees in a forest, where a node's priority is the query's
minimum signed margin to the splitting hyperplanes on the path to that node. Vectors in the first
leaves popped from the queue are scored exactly, and the per-shard results are merged.

An extra coordinate gives all vectors the same norm, which reduces MIPS to angular nearest neighbour
search (Bachrach et al., 2014). The number of leaves to visit is calibrated per shard: it is
increased until a sample of queries reaches the target recall against brute-force search.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, forall, size, xxhash64

from carelake.llm.arrays import Ragged, deserialize_arrays, serialize_arrays
from carelake.llm.batches import Batches, rebatch_by_weight, groups
from carelake.llm.frames import hash_partition, compute_num_partitions
from carelake.llm.hits import TopKHits, search_shards, rank_hits
from carelake.storage.scratch import materialize

# Vectors per shard and per query block. A task holds one shard and one block in memory.
SHARD_ROWS = 16_384
BLOCK_ROWS = 4096

CALIBRATION_QUERIES = 128
QUERIES_PER_STEP = 256
QUEUE_GROWTH = 128


class Forest(NamedTuple):
    """Complete binary trees over the distinct vectors of a shard.

    Nodes are numbered in level order across all trees: the roots are `trees` to 2 * `trees` - 1,
    node n has children 2n and 2n + 1, and the leaves follow the last internal node.
    """

    vectors: np.ndarray
    ids: np.ndarray
    id_offsets: np.ndarray
    roots: np.ndarray
    poles: np.ndarray
    medians: np.ndarray
    leaves: np.ndarray


def build_forests(
    vectors: DataFrame,
    k: int = 20,
    recall: float = 0.96,
    trees: int = 32,
    leaf_size: int = 64,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Index `vec_id` and `embedding`, returning a materialised table with one forest per row.

    `visits` is the number of leaves to search, calibrated so that 128 of the shard's own vectors
    reach the target `recall` at k. The `recall` column holds the recall actually measured.
    Rows with a null ID are skipped, as are vectors that are null, empty or zero, or that contain a
    null or non-finite element. Other columns are ignored.
    """
    if not (0 < recall <= 1 and trees >= 1 and leaf_size >= 2):
        raise ValueError(
            "A forest needs a recall in (0, 1], a tree and leaves of two or more."
        )

    def build_shards(batches: Batches) -> Batches:
        for partition_id, ids, matrix in _iter_matrices(batches, shard_rows):
            forest = grow_forest(ids, matrix, trees, leaf_size, seed=partition_id)
            visits, measured_recall = _calibrate(forest, ids, matrix, k, recall)
            row = {
                "shard": partition_id,
                "visits": visits,
                "recall": measured_recall,
                "forest": serialize_arrays(forest),
            }
            yield pa.RecordBatch.from_pylist([row])

    schema = "shard long, visits long, recall double, forest binary"
    return materialize(
        _partition_vectors(vectors, shard_rows).mapInArrow(build_shards, schema),
        "forests",
    )


def find_nearest_neighbours(
    forests: DataFrame, queries: DataFrame, k: int = 20, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return each query's approximate k nearest neighbours as query_id, rank, vec_id and score.

    Queries are read from `vec_id` and `embedding` and validated like indexed rows. The score is
    the double-precision inner product of the original vectors, and ties go to the smaller vec_id.
    Results exclude the query's own ID and vectors of a different dimension. If fewer than k
    vectors remain, all are returned. Rows that share an ID are deduplicated, keeping the highest
    score. The result is empty if either input is empty.
    """

    def build_blocks(batches: Batches) -> Batches:
        for _, ids, matrix in _iter_matrices(batches, block_rows):
            yield pa.record_batch({"queries": [serialize_arrays([ids, matrix])]})

    def search_shard(pair: pa.StructScalar) -> TopKHits:
        forest = Forest(*deserialize_arrays(pair["forest"].as_py()))
        return search_forest(
            forest,
            *deserialize_arrays(pair["queries"].as_py()),
            k,
            pair["visits"].as_py(),
        )

    blocks = _partition_vectors(queries, block_rows).mapInArrow(
        build_blocks, "queries binary"
    )
    blocks = materialize(blocks, "queries")
    return rank_hits(search_shards(forests, blocks, search_shard), k, "vec_id")


def grow_forest(
    ids: np.ndarray, matrix: np.ndarray, trees: int, leaf_size: int, seed: int
) -> Forest:
    """Build a forest, deduplicating the vectors first so that duplicates cannot fill a leaf."""
    vectors, inverse = np.unique(matrix, axis=0, return_inverse=True)
    num_vectors = len(vectors)
    ids_by_vector = Ragged.gathered(ids, inverse, len(vectors))
    points = _project_to_sphere(vectors)
    rng = np.random.default_rng(seed)
    depth = max(0, math.ceil(math.log2(num_vectors / leaf_size)))
    pivots = np.zeros((trees << depth, 2), np.int32)
    medians = np.zeros(len(pivots), np.float32)
    leaves = []
    for root in range(trees, 2 * trees):
        order = np.arange(num_vectors, dtype=np.int32)
        for level in range(depth):
            nodes = _split_evenly(order, level)
            node_ids = (root << level) + np.arange(nodes.rows)
            first = rng.integers(nodes.sizes)
            second = (first + rng.integers(1, nodes.sizes)) % nodes.sizes
            pivots[node_ids] = order[
                nodes.offsets[:-1, None] + np.column_stack([first, second])
            ]
            projections = np.vecdot(
                points[order],
                _compute_split_normals(points, pivots[node_ids])[nodes.owners],
            )
            sort_indices = np.argsort(nodes.owners * 4.0 + projections)
            midpoints = _split_evenly(order, level + 1).offsets[1::2]
            medians[node_ids] = (
                projections[sort_indices[midpoints - 1]]
                + projections[sort_indices[midpoints]]
            ) / 2
            order = order[sort_indices]
        # Leaf sizes differ by at most one; pad the shorter leaves by repeating their last vector.
        bounds = _split_evenly(order, depth).offsets
        positions = bounds[:-1, None] + np.arange(np.diff(bounds).max())
        leaves.append(order[np.minimum(positions, bounds[1:, None] - 1)])
    roots = np.arange(trees, 2 * trees)
    return Forest(
        vectors, *ids_by_vector, roots, pivots, medians, np.concatenate(leaves)
    )


def search_forest(
    forest: Forest, query_ids: np.ndarray, queries: np.ndarray, k: int, visits: int
) -> TopKHits:
    """Return each query's top k hits from its first `visits` leaves.

    Queries with too few candidates are retried with twice as many leaves.
    """
    top_k = TopKHits(query_ids, k)
    if queries.shape[1] != forest.vectors.shape[1]:
        return top_k
    normals = _compute_split_normals(_project_to_sphere(forest.vectors), forest.poles)[
        :, :-1
    ].copy()
    for start in range(0, len(queries), QUERIES_PER_STEP):
        rows = np.arange(start, min(start + QUERIES_PER_STEP, len(queries)))
        leaf_budget = visits
        while len(rows):
            candidate_mask = _find_candidates(
                forest, normals, queries[rows], leaf_budget
            )
            has_enough = np.count_nonzero(candidate_mask, axis=1) >= min(
                k + 1, len(forest.vectors)
            )
            _rank_candidates(
                forest, queries, rows[has_enough], candidate_mask[has_enough], top_k
            )
            rows = rows[~has_enough]
            leaf_budget = 2 * leaf_budget
    return top_k


def _find_candidates(
    forest: Forest, normals: np.ndarray, queries: np.ndarray, visits: int
) -> np.ndarray:
    """Return a boolean mask per query of the vectors in its first `visits` leaves.

    Each query's priority queue is a row of `nodes` and `priorities`, so pops are vectorised over
    queries. The nearer child replaces the popped node, and the farther one is appended to the row.
    """
    unit_queries = _l2_normalize(queries).astype(np.float32)
    candidate_mask = np.zeros((len(queries), len(forest.vectors)), bool)
    remaining_visits = np.full(len(queries), min(visits, len(forest.leaves)))
    visited = np.zeros((len(queries), remaining_visits[0]), int)
    nodes = np.tile(forest.roots, (len(queries), 1))
    priorities = np.full(nodes.shape, np.inf, np.float32)
    queue_ends = np.full(len(queries), len(forest.roots))
    while len(rows := np.flatnonzero(remaining_visits)):
        if queue_ends.max() == nodes.shape[1]:
            nodes = np.pad(nodes, ((0, 0), (0, QUEUE_GROWTH)))
            priorities = np.pad(
                priorities, ((0, 0), (0, QUEUE_GROWTH)), constant_values=-np.inf
            )
        top_slots = priorities.argmax(axis=1)[rows]
        popped = nodes[rows, top_slots]

        is_leaf = popped >= len(normals)
        leaf_rows = rows[is_leaf]
        remaining_visits[leaf_rows] -= 1
        visited[leaf_rows, remaining_visits[leaf_rows]] = popped[is_leaf] - len(normals)
        priorities[leaf_rows, top_slots[is_leaf]] = -np.inf

        rows = rows[~is_leaf]
        top_slots = top_slots[~is_leaf]
        popped = popped[~is_leaf]
        projections = np.vecdot(
            unit_queries.take(rows, axis=0), normals.take(popped, axis=0)
        )
        margins = projections - forest.medians[popped]
        parent_priorities = priorities[rows, top_slots]
        near_children = 2 * popped + (margins > 0)
        nodes[rows, top_slots], nodes[rows, queue_ends[rows]] = (
            near_children,
            near_children ^ 1,
        )
        priorities[rows, top_slots] = np.minimum(parent_priorities, np.abs(margins))
        priorities[rows, queue_ends[rows]] = np.minimum(
            parent_priorities, -np.abs(margins)
        )
        queue_ends[rows] += 1
    for query_mask, leaves in zip(candidate_mask, visited):
        query_mask.put(forest.leaves.take(leaves, axis=0), True)
    return candidate_mask


def _rank_candidates(
    forest: Forest,
    queries: np.ndarray,
    rows: np.ndarray,
    candidate_mask: np.ndarray,
    top_k: TopKHits,
) -> None:
    """Score the candidates and update `top_k`, shortlisting k + 1 to allow for a self-match."""
    if not len(rows):
        return
    shortlist_size, shortlists = top_k.k + 1, []
    for row, query_mask in zip(rows, candidate_mask):
        candidates = np.flatnonzero(query_mask)
        scores = np.einsum(
            "ij,j->i", forest.vectors.take(candidates, axis=0), queries[row]
        )
        cutoff_index = max(len(scores) - shortlist_size, 0)
        in_shortlist = scores >= np.partition(scores, cutoff_index)[cutoff_index]
        shortlists.append(
            (
                np.full(np.count_nonzero(in_shortlist), row),
                candidates[in_shortlist],
                scores[in_shortlist],
            )
        )
    rows, candidates, scores = map(np.concatenate, zip(*shortlists))
    ids = Ragged(forest.ids, forest.id_offsets).heads(candidates, shortlist_size)
    ids = ids.keep(ids.values != top_k.query_ids[rows[ids.owners]])
    top_k.offer(rows[ids.owners], ids.values, scores[ids.owners])


def _calibrate(
    forest: Forest, ids: np.ndarray, matrix: np.ndarray, k: int, target_recall: float
) -> tuple[int, float]:
    """Return the number of leaves to visit for `target_recall`, and the measured recall.

    Rows are already in random order, so the first ones serve as the query sample.
    """
    ids = ids[:CALIBRATION_QUERIES]
    queries = matrix[:CALIBRATION_QUERIES]
    ground_truth = TopKHits(ids, k)
    full_mask = np.ones((len(ids), len(forest.vectors)), bool)
    _rank_candidates(forest, queries, np.arange(len(ids)), full_mask, ground_truth)
    is_valid = ground_truth.scores > -np.inf
    visits = len(forest.roots)
    while True:
        hits = search_forest(forest, ids, queries, k, visits)
        is_retrieved = (ground_truth.ids[:, :, None] == hits.ids[:, None, :]).any(
            axis=2
        )
        measured_recall = (
            float(is_retrieved[is_valid].mean()) if is_valid.any() else 1.0
        )
        if measured_recall >= target_recall or visits >= len(forest.leaves):
            return visits, measured_recall
        visits = math.ceil(visits * 1.4)


def _split_evenly(order: np.ndarray, level: int) -> Ragged:
    return Ragged(order, np.arange(2**level + 1) * len(order) >> level)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale vectors to unit length, leaving zero vectors unchanged."""
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.divide(vectors, norms, out=np.zeros_like(vectors), where=norms > 0)


def _project_to_sphere(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max()
    squared_norms = np.vecdot(vectors, vectors)
    return _l2_normalize(
        np.column_stack([vectors, np.sqrt(squared_norms.max() - squared_norms)])
    ).astype(np.float32)


def _compute_split_normals(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return _l2_normalize(points[pivots[:, 0]] - points[pivots[:, 1]])


def _partition_vectors(vectors: DataFrame, rows_per_partition: int) -> DataFrame:
    """Hash valid vectors into partitions of about `rows_per_partition`, each sorted by dimension."""
    df = vectors.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    df = df.filter(
        col("vec_id").isNotNull()
        & forall("embedding", lambda value: F.abs(value) < math.inf)
        & exists("embedding", lambda value: value != 0)
    )
    return (
        hash_partition(df, compute_num_partitions(df.count(), rows_per_partition))
        .withColumn("dimension", size("embedding"))
        .sortWithinPartitions("dimension", xxhash64(*df.columns))
    )


def _iter_matrices(
    batches: Batches, rows_per_partition: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (partition ID, vector IDs, matrix) for each partition and dimension.

    Groups larger than twice `rows_per_partition` are split.
    """
    for (partition_id, dimension), group_batches in groups(
        batches, "part", "dimension"
    ):
        for chunk in rebatch_by_weight(
            group_batches,
            2 * rows_per_partition,
            lambda batch: np.ones(len(batch), int),
        ):
            matrix = chunk["embedding"].flatten().to_numpy().reshape(-1, dimension)
            yield partition_id, chunk["vec_id"].to_numpy(), matrix
