"""Approximate nearest neighbour tests, checked against brute-force inner product search."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from carelake.llm import neighbours, queries
from tests.compare import assert_same_rows
from tests.llm.corpus import table


def vectors(spark, rows):
    return table(
        spark, rows, {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())}
    )


def compute_recall(results, matrix, k=20):
    """Return mean recall@k over every twentieth row, also validating hit order and scores."""
    recalls = []
    for query_id in range(0, len(matrix), 20):
        hits = sorted(hit for hit in results if hit.query_id == query_id)
        scores = (matrix * matrix[query_id]).sum(axis=1)
        ids = [hit.vec_id for hit in hits]
        assert [hit.rank for hit in hits] == list(
            range(1, k + 1)
        ) and query_id not in ids
        assert [hit.score for hit in hits] == pytest.approx(scores[ids], rel=1e-12)
        assert hits == sorted(hits, key=lambda hit: (-hit.score, hit.vec_id))
        scores[query_id] = -np.inf
        recalls.append(np.isin(np.argsort(-scores, kind="stable")[:k], ids).mean())
    return np.mean(recalls)


def test_sample_recall_meets_threshold(spark, samples):
    embeddings = pq.read_table(samples / "sf0.1" / "embeddings.parquet").sort_by(
        "vec_id"
    )
    matrix = np.array(embeddings["embedding"].to_pylist())
    results = queries.nearest_embeddings(spark, str(samples / "sf0.1")).collect()
    assert compute_recall(results, matrix) >= 0.93


def test_recall_holds_with_varying_norms_and_many_duplicates(spark):
    rng = np.random.default_rng(3)
    matrix = rng.normal(size=(3000, 24)) * rng.lognormal(0, 0.4, (3000, 1))
    matrix[rng.choice(3000, 1000, replace=False)] = 2 * matrix[0]
    embeddings = vectors(spark, enumerate(matrix.tolist()))
    forests = neighbours.build_forests(embeddings, trees=12, shard_rows=1000)
    results = neighbours.find_nearest_neighbours(
        forests, embeddings.filter("vec_id % 20 = 0"), block_rows=100
    )
    assert forests.count() == 3 and compute_recall(results.collect(), matrix) >= 0.93


def test_finds_clustered_vectors_with_few_leaf_visits():
    rng = np.random.default_rng(4)
    matrix = np.repeat(rng.normal(size=(200, 32)), 25, axis=0)
    matrix += 0.1 * rng.normal(size=matrix.shape)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    ids = np.arange(len(matrix))
    forest = neighbours.grow_forest(ids, matrix, trees=8, leaf_size=32, seed=0)
    results = neighbours.search_forest(forest, ids[::50], matrix[::50], k=10, visits=12)
    assert (results.ids // 25 == ids[::50, None] // 25).mean() > 0.98


def test_excludes_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid = [None, [], [0.0, 0.0], [1.0, None], [math.nan, 1.0], [-math.inf, 1.0]]
    valid = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (3, [2.0, 1.0]),
        (2, [2.0, -1.0]),
        (4, [-1.0, 0.0]),
    ]
    embeddings = vectors(
        spark, [*valid, (5, [1.0] * 900), (None, [9.0, 9.0]), *enumerate(invalid, 6)]
    )
    results = neighbours.find_nearest_neighbours(
        neighbours.build_forests(embeddings), embeddings.filter("vec_id <> 2")
    )
    assert_same_rows(
        results,
        [(1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, 4, -1.0)]
        + [(3, 1, 2, 3.0), (3, 2, 1, 2.0), (3, 3, 4, -2.0)]
        + [(4, 1, 1, -1.0), (4, 2, 2, -2.0), (4, 3, 3, -2.0)],
    )


def test_empty_input_returns_no_rows(spark):
    embeddings = vectors(spark, [])
    assert (
        neighbours.find_nearest_neighbours(
            neighbours.build_forests(embeddings), embeddings
        ).collect()
        == []
    )
