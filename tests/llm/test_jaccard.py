"""Tests for the Jaccard similarity join against brute-force pairwise comparison."""

import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from carelake.llm import jaccard, partenum, queries
from carelake.llm.arrays import Ragged, sizes_to_offsets
from tests.brute_force import components
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    edge_case_rows,
    generate_words,
)


def brute_force_jaccard_clusters(rows, percent=75, width=5):
    def extract_shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())
        starts = range(max(len(words) - width + 1, bool(words)))
        return {tuple(words[start : start + width]) for start in starts}

    shingle_sets = [extract_shingles(text) for _, text in rows]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(a & b))
        and 100 * overlap >= percent * (len(a) + len(b) - overlap)
    ]
    roots = components(range(len(rows)), edges)
    cluster_sizes = Counter(roots.values())
    min_doc_ids = {}
    for doc_id, row_index in sorted(
        (row[0], n) for n, row in enumerate(rows) if row[0] is not None
    ):
        min_doc_ids.setdefault(roots[row_index], doc_id)
    return [
        (
            doc_id,
            len(shingle_sets[row_index]),
            min_doc_ids.get(roots[row_index]),
            cluster_sizes[roots[row_index]],
        )
        for row_index, (doc_id, _) in enumerate(rows)
    ]


@pytest.mark.parametrize("threshold", [0.6, 0.75, 0.9, 1.0])
def test_sets_at_threshold_share_a_signature(threshold):
    rng = np.random.default_rng(5)
    scheme = partenum.Scheme.for_threshold(threshold)
    for union_size in [*range(1, 150), 256, 257, 341, 342, 1024, 4096, 5000]:
        elements = rng.integers(0, 2**64, union_size, np.uint64)
        hamming_distance = int(union_size * (1 - scheme.threshold))
        for num_right_only in {0, hamming_distance // 2}:
            pair = [
                np.sort(elements[num_right_only:]),
                np.sort(elements[: union_size - hamming_distance + num_right_only]),
            ]
            signatures = scheme.sign(
                Ragged(np.concatenate(pair), sizes_to_offsets([len(x) for x in pair]))
            )
            emitted_signatures = [set(), set()]
            for row, (set_index, num_spare) in enumerate(
                zip(signatures.sets, signatures.spare)
            ):
                assert num_spare >= 0
                emitted_signatures[set_index] |= set(
                    np.sort(signatures.values.row(row))[num_spare:]
                )
            assert emitted_signatures[0] & emitted_signatures[1]


def test_dense_clusters_chains_shared_passages_and_edge_cases_match_brute_force(
    spark, draw
):
    original = generate_words(draw, 120)
    shared_passage = generate_words(draw, 60)
    texts = [apply_random_edits(draw, original, draw.randrange(6)) for _ in range(250)]
    texts += [
        shared_passage + generate_words(draw, draw.randrange(40)) for _ in range(150)
    ]
    chain = generate_words(draw, 700)
    texts += [chain[start : start + 100] for start in range(0, 600, 12)]
    for num_shingles in (4, 16, 20, 64, 68, 400):
        # A text with exactly 75% of the shingles meets the threshold; with one fewer, it does not.
        for num_missing in (0, 1):
            words = [
                f"{num_shingles}.{num_missing}.{n}" for n in range(num_shingles + 4)
            ]
            texts += [words, words[: num_shingles * 3 // 4 + 4 - num_missing]]
    long_text = generate_words(draw, 40_000)
    texts += [long_text, apply_random_edits(draw, long_text, 500)]
    texts += [["Few", "Words"], ["few\twords"], ["É"], ["é"]]
    draw.shuffle(texts)
    rows = (
        [(n, " ".join(words)) for n, words in enumerate(texts)]
        + edge_case_rows(1000)
        + [(1000, "")]
    )
    clusters = jaccard.find_jaccard_components(
        documents(spark, rows), block_shingles=8_000
    )
    assert_same_rows(clusters, brute_force_jaccard_clusters(rows))


def test_refines_overly_coarse_band(spark, draw, monkeypatch):
    monkeypatch.setattr(partenum, "LOWEST_BAND_GROUPS", 2)
    rows = [
        (n, " ".join(draw.sample("abcdefghijklmnop", 5 + n % 8))) for n in range(90)
    ]
    clusters = jaccard.find_jaccard_components(
        documents(spark, rows), threshold=0.8, width=1
    )
    assert_same_rows(clusters, brute_force_jaccard_clusters(rows, percent=80, width=1))


def test_sample_clusters_match_brute_force(spark, sample_dir, sample_documents):
    rows = [(row["doc_id"], row["text"]) for row in sample_documents]
    assert_same_rows(
        queries.near_duplicate_classes(spark, sample_dir),
        brute_force_jaccard_clusters(rows),
    )


def test_deduplication_keeps_one_unchanged_row_per_cluster(spark, draw):
    words = generate_words(draw, 200)
    text = " ".join(words)
    near_duplicate = " ".join(apply_random_edits(draw, words, 1))
    expected_rows = [
        (2, near_duplicate),
        (5, "alone"),
        (6, None),
        (7, ""),
        (7, ""),
        (None, "twice"),
    ]
    docs = documents(
        spark,
        [*expected_rows, (2, near_duplicate), (3, text), (None, text), (None, "twice")],
    )
    deduplicated = jaccard.drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert_same_rows(
        deduplicated.select("doc_id", "text", "digest"),
        [(*row, "extra") for row in expected_rows],
    )


def test_empty_input_returns_no_clusters(spark):
    assert jaccard.find_jaccard_components(documents(spark, [])).collect() == []
