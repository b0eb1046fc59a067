"""Tests for BM25 search against brute-force scoring of every query-document pair."""

import math
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import regex
from pyspark.sql.functions import col

from carelake.llm import bm25, postings, queries
from carelake.llm.arrays import Ragged
from carelake.llm.hits import TopKHits
from tests.compare import assert_same_rows
from tests.llm.corpus import documents, edge_case_rows, generate_words


def brute_force_bm25(docs, query_rows, k, k1=1.2, b=0.75):
    def count_terms(text):
        # Lowercase per character so dotted capital I stays one character and sigma has no final form.
        lowered = "".join(char.lower()[0] for char in text or "")
        return Counter(regex.findall(r"[\p{L}\p{M}\p{N}]+", lowered))

    docs = [(doc_id, count_terms(text)) for doc_id, text in docs if doc_id is not None]
    doc_freqs = Counter(term for _, counts in docs for term in counts)
    idf = {
        term: math.log(1 + (len(docs) - n + 0.5) / (n + 0.5))
        for term, n in doc_freqs.items()
    }
    avg_doc_length = sum(counts.total() for _, counts in docs) / len(docs)
    scores_by_query = {}
    for query_id, text in query_rows:
        query_counts, scores = count_terms(text), scores_by_query.setdefault(
            query_id, {}
        )
        for doc_id, counts in docs:
            length_norm = k1 * (1 - b + b * counts.total() / avg_doc_length)
            term_scores = [
                query_counts[term]
                * idf[term]
                * counts[term]
                * (k1 + 1)
                / (counts[term] + length_norm)
                for term in query_counts.keys() & counts.keys()
            ]
            if term_scores and query_id is not None:
                scores[doc_id] = max(scores.get(doc_id, 0), round(sum(term_scores), 6))
    return [
        (query_id, rank, doc_id, scores[doc_id])
        for query_id, scores in scores_by_query.items()
        for rank, doc_id in enumerate(
            sorted(scores, key=lambda d: (-scores[d], d))[:k], start=1
        )
    ]


def make_queries(spark, rows):
    return documents(spark, rows).withColumn("query_id", col("doc_id"))


@pytest.mark.parametrize("k, k1, b", [(3, 1.2, 0.75), (40, 0.0, 1.0)])
def test_sharded_search_returns_global_top_k(spark, draw, k, k1, b):
    rows = [
        (n, " ".join(generate_words(draw, draw.randrange(1, 120)))) for n in range(1500)
    ]
    rows += [(2000 + n, rows[0][1]) for n in range(60)]
    rows += [
        (3000, " ".join(generate_words(draw, 80_000))),
        (1, "w2 shares an id"),
        *edge_case_rows(4000),
    ]
    query_rows = rows[:25] + rows[-14:] + [(9000, "unheard"), (9001, "W2999, w17")]
    index = bm25.build_index(documents(spark, rows), shard_bytes=150_000)
    hits = bm25.search(
        index, make_queries(spark, query_rows), k, k1, b, block_bytes=200_000
    )
    assert_same_rows(hits, brute_force_bm25(rows, query_rows, k, k1, b))


def test_similar_documents_matches_brute_force_on_sample(
    spark, sample_dir, sample_documents
):
    rows = [(row["doc_id"], row["text"]) for row in sample_documents]
    expected = brute_force_bm25(rows, [row for row in rows if row[0] % 20 == 0], 10)
    assert_same_rows(queries.similar_documents(spark, sample_dir), expected)


def test_search_prunes_most_matching_documents(draw, monkeypatch):
    monkeypatch.setattr(postings, "SEGMENT_DOCUMENTS", 500)
    texts = [
        " ".join(generate_words(draw, draw.randrange(20, 200))) for _ in range(4000)
    ]
    terms, counts = postings.count_terms(pa.record_batch({"text": texts}))
    query_counts = counts.take(np.arange(50))
    weights = np.log(4001 / np.bincount(counts.values["term"]))[
        query_counts.values["term"]
    ]
    top_hits = TopKHits(np.arange(50), 5)
    num_scored = 0
    for segment in postings.build_segments(
        Ragged(np.arange(4000), np.arange(4001)), counts
    ):
        reader = postings.SegmentReader(
            segment, postings.TfSaturation(1.2, 0.75, 110), len(terms)
        )
        num_scored += reader.search(
            Ragged(query_counts.values["term"], query_counts.offsets), weights, top_hits
        )
    assert top_hits.ids[:, 0].tolist() == list(range(50))
    assert num_scored < 0.02 * 50 * 4000


def test_peak_memory_does_not_grow_with_query_block_size(draw):
    texts = [" ".join(generate_words(draw, 200)) for _ in range(256)]
    terms, counts = postings.count_terms(pa.record_batch({"text": texts}))
    idf = np.log(257 / np.bincount(counts.values["term"]))
    segment = next(
        postings.build_segments(Ragged(np.arange(256), np.arange(257)), counts)
    )

    def measure_peak_bytes(num_queries):
        entries, offsets = counts.take(np.arange(num_queries) % 256)
        weights = idf[entries["term"]]
        top_hits = TopKHits(np.arange(num_queries), 1)
        reader = postings.SegmentReader(
            segment, postings.TfSaturation(1.2, 0.75, 200), len(terms)
        )
        tracemalloc.start()
        try:
            reader.search(Ragged(entries["term"], offsets), weights, top_hits)
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert measure_peak_bytes(8192) < 1.5 * measure_peak_bytes(256)


def test_reused_segment_reader_is_exact_for_new_terms_and_weights(draw):
    texts = [" ".join(generate_words(draw, draw.randrange(5, 400))) for _ in range(400)]
    terms, counts = postings.count_terms(pa.record_batch({"text": texts}))
    saturation = postings.TfSaturation(1.2, 0.75, 200)
    term_freqs = np.zeros((400, len(terms)))
    term_freqs[counts.owners, counts.values["term"]] = counts.values["count"]
    impacts = saturation.of(term_freqs, term_freqs.sum(axis=1, keepdims=True))
    segments = postings.build_segments(Ragged(np.arange(400), np.arange(401)), counts)
    segments = [
        postings.SegmentReader(segment, saturation, len(terms)) for segment in segments
    ]
    for query_ids, scale in (
        (np.arange(3), 10),
        (np.arange(150), 0.1),
        (np.arange(150, 300), 1000),
    ):
        query_counts = counts.take(query_ids)
        weights = np.array([scale * draw.uniform(0.1, 3) for _ in query_counts.values])
        top_hits = TopKHits(query_ids, 5)
        weight_matrix = np.zeros((len(query_ids), len(terms)))
        for segment in segments:
            segment.search(
                Ragged(query_counts.values["term"], query_counts.offsets),
                weights,
                top_hits,
            )
        weight_matrix[query_counts.owners, query_counts.values["term"]] = weights
        expected = np.argsort(-(weight_matrix @ impacts.T).round(6), kind="stable")[
            :, :5
        ]
        assert top_hits.ids.tolist() == expected.tolist()


def test_multi_wave_search_over_split_shards_returns_top_k(spark, draw, monkeypatch):
    monkeypatch.setattr(bm25, "WAVE_GROWTH", 2)
    rows = [
        (n, " ".join(generate_words(draw, draw.randrange(1, 80)))) for n in range(300)
    ]
    rows += [(500, " ".join(generate_words(draw, 80)))] * 200
    index = bm25.build_index(documents(spark, rows), shard_bytes=20_000)
    assert 4 < index.size < index.shards.count()
    hits = bm25.search(index, make_queries(spark, rows[:60]), 4, block_bytes=3_000)
    assert_same_rows(hits, brute_force_bm25(rows, rows[:60], 4))


@pytest.mark.parametrize(
    "docs, questions", [([], [(1, "a")]), ([(1, None)], [(1, "a"), (2, "")])]
)
def test_empty_corpus_or_queries_return_no_hits(spark, docs, questions):
    index = bm25.build_index(documents(spark, docs))
    assert bm25.search(index, make_queries(spark, questions)).collect() == []
    assert bm25.search(index, make_queries(spark, [])).collect() == []
