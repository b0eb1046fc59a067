"""Build one shard of an inverted index and search it with block-max WAND.

WAND scores a document only if the upper bounds of its matching query terms sum to at least the
current k-th best score; such a document is a pivot (Broder et al., 2003). Block-max WAND takes each
bound from the posting list block that contains the document (Ding and Suel, 2011). This
implementation advances the cursors of a whole batch of queries together, one segment of documents
at a time, so that each stage is vectorized:

1. A query skips the segment if the sum of its terms' maximum scores is below its threshold.
2. Otherwise, block maxima are summed per document to find the pivots.
3. Only the pivots are scored exactly, which raises the threshold for later documents.

Full-document queries have hundreds of terms, so pruning requires tight bounds. Posting lists are
therefore split by term frequency, documents are numbered by length, and a new block starts whenever
document length grows by a few percent (Kane and Tompa, 2018; Mallia et al., 2017).

Summing bounds dominates the runtime. Long lists store their bounds as dense rows of one byte per
document, which are added in bulk; only short lists are traversed posting by posting.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from carelake.llm.arrays import (
    Ragged,
    unique_counts,
    narrowed,
    sizes_to_offsets,
    run_offsets,
    concat_ranges,
    concat_ragged,
)
from carelake.llm.batches import Words, rebatch_by_bytes
from carelake.llm.hits import TopKHits

SEGMENT_DOCUMENTS = 8192
SEGMENT_POSTINGS = 1 << 20
BLOCK_LENGTH_GROWTH = 1.04

# Clusters with fewer documents than this are merged into one.
MIN_CLUSTER_SIZE = 128

# Lists covering DENSE_SHARE of a segment's documents are also stored densely. A step reads such a
# list by matrix multiplication if its term averages over PRODUCT_SHARE occurrences per query.
DENSE_SHARE, PRODUCT_SHARE = 0.016, 0.12
QUERIES_PER_STEP = 128

# Chunk sizes for summing bounds: bytes of dense rows (to fit the CPU cache) and sparse postings.
GATHERED_BYTES, WALKED_POSTINGS = 1 << 19, 1 << 14

# Round scores so that ties do not depend on summation order.
SCORE_DECIMALS = 6

TERM_COUNT_DTYPE = np.dtype([("term", np.int32), ("count", np.int32)])


class TfSaturation(NamedTuple):
    """The document-dependent factor of BM25: length-normalized term frequency saturation."""

    k1: float
    b: float
    mean_length: float

    def of(self, counts: np.ndarray, doc_lengths: np.ndarray) -> np.ndarray:
        length_norm = self.k1 * (1 - self.b + self.b * doc_lengths / self.mean_length)
        return counts * (self.k1 + 1.0) / (counts + length_norm)


class Segment(NamedTuple):
    """Posting lists for a group of documents, sorted by term, frequency and document.

    Duplicate texts are indexed as one document, with their IDs sorted ascending in `doc_ids`.
    """

    doc_ids: np.ndarray
    id_offsets: np.ndarray
    lengths: np.ndarray
    terms: np.ndarray
    list_sizes: np.ndarray
    block_sizes: np.ndarray
    block_counts: np.ndarray
    docs: np.ndarray


def count_terms(batch: pa.RecordBatch) -> Words:
    """Return TERM_COUNT_DTYPE entries for each text. Terms are lowercased alphanumeric runs."""
    slices = [
        _count_terms_in_slice(chunk["text"]) for chunk in rebatch_by_bytes([batch])
    ]
    encoded_terms = pa.concat_arrays(
        [part.vocabulary for part in slices]
    ).dictionary_encode()
    term_ids = encoded_terms.indices.to_numpy()
    for start, part in zip(
        sizes_to_offsets([len(part.vocabulary) for part in slices]), slices
    ):
        part.texts.values["term"] = term_ids[start + part.texts.values["term"]]
    return Words(encoded_terms.dictionary, concat_ragged(part.texts for part in slices))


def _count_terms_in_slice(texts: pa.Array) -> Words:
    terms, occurrences = Words.lower_case_terms(texts, with_digits=True)
    keys, counts = unique_counts(occurrences.owners << 32 | occurrences.values)
    entries = np.empty(len(keys), TERM_COUNT_DTYPE)
    entries["term"], entries["count"] = keys & 0xFFFFFFFF, counts
    return Words(terms, Ragged.from_owners(entries, keys >> 32, len(texts)))


def cluster_documents(doc_terms: Ragged, rows: np.ndarray) -> Ragged:
    """Cluster non-empty rows, roughly by language, with the longest first in each cluster.

    Each document votes for its most frequent term, and is then labeled with whichever of its terms
    maximizes votes * term frequency.
    """
    entries = list(map(doc_terms.row, rows))
    top_terms = np.array([row["term"][row["count"].argmax()] for row in entries], int)
    votes = np.bincount(
        top_terms, minlength=doc_terms.values["term"].max(initial=0) + 1
    )
    labels = [
        row["term"][(row["count"] * votes[row["term"]]).argmax()] for row in entries
    ]
    _, labels, sizes = np.unique(
        np.array(labels, int), return_inverse=True, return_counts=True
    )
    labels[sizes[labels] < MIN_CLUSTER_SIZE] = len(sizes)
    order = np.lexsort((-doc_terms.sizes[rows], labels))
    return Ragged(rows[order], run_offsets(labels[order]))


def build_segments(doc_ids: Ragged, doc_terms: Ragged) -> Iterator[Segment]:
    """Build the segments of a shard.

    Similar documents are co-located, so unrelated queries can skip most or all of a segment.
    """
    doc_lengths = doc_terms.sums(doc_terms.values["count"])
    clusters = cluster_documents(doc_terms, np.flatnonzero(doc_lengths))
    for cluster in map(clusters.row, range(clusters.rows)):
        for chunk in _split_by_capacity(doc_terms.sizes[cluster], SEGMENT_POSTINGS):
            for start in range(chunk.start, chunk.stop, SEGMENT_DOCUMENTS):
                rows = cluster[start : min(start + SEGMENT_DOCUMENTS, chunk.stop)]
                rows = rows[np.argsort(doc_lengths[rows], kind="stable")]
                yield _build_segment(
                    doc_ids.take(rows), doc_lengths[rows], doc_terms.take(rows)
                )


def _split_by_capacity(sizes: np.ndarray, capacity: int) -> list[slice]:
    """Split into contiguous slices that each total under `capacity`, excluding their last item."""
    offsets = sizes_to_offsets(sizes)
    boundaries = np.append(
        offsets.searchsorted(np.arange(0, offsets[-1], capacity)), len(sizes)
    )
    return [slice(*endpoints) for endpoints in pairwise(np.unique(boundaries).tolist())]


def _build_segment(
    doc_ids: Ragged, doc_lengths: np.ndarray, doc_terms: Ragged
) -> Segment:
    terms = doc_terms.values["term"]
    counts = doc_terms.values["count"]
    order = np.argsort(terms.astype(np.int64) << 32 | counts, kind="stable")
    terms = terms[order]
    counts = counts[order]
    docs = doc_terms.owners[order]
    length_buckets = (np.log(doc_lengths) / np.log(BLOCK_LENGTH_GROWTH)).astype(int)
    list_offsets = run_offsets(terms)
    block_offsets = run_offsets(terms, counts, length_buckets[docs])
    downcast_arrays = map(
        narrowed,
        (
            np.diff(list_offsets),
            np.diff(block_offsets),
            counts[block_offsets[:-1]],
            docs,
        ),
    )
    return Segment(*doc_ids, doc_lengths, terms[list_offsets[:-1]], *downcast_arrays)


class ShardReader:
    """Reader for the segments of a shard. Term IDs are indices into `term_hashes`."""

    def __init__(
        self,
        term_hashes: np.ndarray,
        segments: Iterable[Segment],
        saturation: TfSaturation,
    ):
        self._by_hash = np.argsort(term_hashes).astype(np.int32)
        self._hashes = term_hashes[self._by_hash]
        self._segments = [
            SegmentReader(segment, saturation, len(term_hashes) + 1)
            for segment in segments
        ]

    def numbers(self, term_hashes: np.ndarray) -> np.ndarray:
        """Look up term IDs by hash. Out-of-vocabulary terms map to one past the last ID."""
        positions = self._hashes.searchsorted(term_hashes)
        in_bounds = np.flatnonzero(positions < len(self._hashes))
        matched = in_bounds[
            self._hashes[positions[in_bounds]] == term_hashes[in_bounds]
        ]
        term_ids = np.full(len(term_hashes), len(self._hashes))
        term_ids[matched] = self._by_hash[positions[matched]]
        return term_ids

    def search(self, queries: Ragged, weights: np.ndarray, top_hits: TopKHits) -> None:
        for segment in self._segments:
            segment.search(queries, weights, top_hits)


class SegmentReader:
    """Reader for one segment, with block and list maxima computed from corpus statistics.

    Reusable across any number of query batches, each processed in steps to bound memory usage.
    """

    def __init__(self, segment: Segment, saturation: TfSaturation, vocab_size: int):
        self.doc_ids = Ragged(segment.doc_ids, segment.id_offsets)
        self.docs = segment.docs
        self.starts = sizes_to_offsets(segment.list_sizes)
        self.sizes = segment.list_sizes
        self._saturation = saturation
        self._lengths = segment.lengths

        # Term frequency is constant in a block, so its first (shortest) document scores highest.
        min_lengths = segment.lengths[
            self.docs[sizes_to_offsets(segment.block_sizes)[:-1]]
        ]
        block_maxima = saturation.of(segment.block_counts, min_lengths).astype(
            np.float32
        )
        self.bounds = np.repeat(block_maxima, segment.block_sizes)
        self._maxima = np.maximum.reduceat(self.bounds, self.starts[:-1])

        # Terms missing from the segment map to a sentinel: one past the last posting list ID.
        list_ids = np.arange(len(segment.terms), dtype=np.int32)
        self._list_of_term = np.full(vocab_size, len(list_ids), np.int32)
        self._list_of_term[segment.terms] = list_ids

        # Forward index for scoring pivots: the same postings, sorted by document.
        doc_order = np.argsort(self.docs, kind="stable")
        doc_list_ids = np.repeat(list_ids, self.sizes).take(doc_order)
        self._doc_lists = Ragged.from_owners(doc_list_ids, self.docs, self.doc_ids.rows)
        self._doc_counts = np.repeat(segment.block_counts, segment.block_sizes).take(
            doc_order
        )
        self._impacts: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        self._asked = np.zeros(len(list_ids))
        self._dense: _QuantizedBlockMaxima | None = None

    def search(self, queries: Ragged, weights: np.ndarray, top_hits: TopKHits) -> int:
        """Update `top_hits` for queries of weighted terms. Return the number of pivots scored."""
        if self._dense is None:
            min_weights = np.full(len(self.sizes), np.inf)
            for step in self._steps(queries, weights):
                np.minimum.at(min_weights, step.lists.values, step.weights)
            self._dense = _QuantizedBlockMaxima(self, min_weights)
        num_scored = 0
        for step in self._steps(queries, weights):
            max_scores = step.lists.sums(
                step.weights * self._maxima.take(step.lists.values)
            )
            active_queries = np.flatnonzero(max_scores >= step.thresholds(top_hits))
            if len(active_queries):
                num_scored += self._advance(step.take(active_queries), top_hits)
        return num_scored

    def _steps(self, queries: Ragged, weights: np.ndarray) -> Iterator["_Step"]:
        for start in range(0, queries.rows, QUERIES_PER_STEP):
            offsets = queries.offsets[start : start + QUERIES_PER_STEP + 1]
            list_ids = self._list_of_term.take(queries.values[offsets[0] : offsets[-1]])
            matched = np.flatnonzero(list_ids < len(self.sizes))
            matched_offsets = matched.searchsorted(offsets - offsets[0])
            list_ids = Ragged(list_ids.take(matched).astype(np.intp), matched_offsets)
            yield _Step(
                start + np.arange(list_ids.rows),
                list_ids,
                weights[offsets[0] :].take(matched),
            )

    def _advance(self, step: "_Step", top_hits: TopKHits) -> int:
        bounds, num_scored = self._summed_bounds(step), 0
        pivots = np.flatnonzero(bounds >= step.thresholds(top_hits)[:, None])
        if len(pivots) > 2 * top_hits.k * len(step.rows):
            # Score the pivots with the highest bounds first, which prunes most of the others.
            kth_bounds = np.partition(bounds, -top_hits.k)[:, -top_hits.k]
            is_top_k = bounds.take(pivots) >= kth_bounds[pivots // bounds.shape[1]]
            num_scored += self._offer(step, pivots[is_top_k], top_hits)
            pivots = pivots[~is_top_k]
            pivots = pivots[
                bounds.take(pivots)
                >= step.thresholds(top_hits)[pivots // bounds.shape[1]]
            ]
        return num_scored + self._offer(step, pivots, top_hits)

    def _summed_bounds(self, step: "_Step") -> np.ndarray:
        """Sum the block maxima for each (query, document) pair in a step."""
        dense_rows = self._dense.place_of_list.take(step.lists.values)
        query_indices = step.lists.owners
        dense = np.flatnonzero(dense_rows >= 0)
        sparse = np.flatnonzero(dense_rows < 0)
        dense_rows = dense_rows.take(dense).astype(np.intp)
        weights = step.weights.take(dense)
        bounds = self._dense.sums(
            len(step.rows), query_indices.take(dense), dense_rows, weights
        )
        list_ids = step.lists.values.take(sparse)
        row_offsets = query_indices.take(sparse) * bounds.shape[1]
        starts = self.starts.take(list_ids)
        sizes = self.sizes.take(list_ids).astype(np.intp)
        weights = step.weights.take(sparse).astype(np.float32)
        for chunk in _split_by_capacity(sizes, WALKED_POSTINGS):
            entries = np.repeat(np.arange(chunk.stop - chunk.start), sizes[chunk])
            postings = (starts[chunk] - sizes_to_offsets(sizes[chunk])[:-1]).take(
                entries
            )
            postings += np.arange(len(postings))
            flat_indices = row_offsets[chunk].take(entries)
            contributions = weights[chunk].take(entries)
            flat_indices += self.docs.take(postings)
            contributions *= self.bounds.take(postings)
            np.add.at(bounds.reshape(-1), flat_indices, contributions)
        return bounds

    def _offer(self, step: "_Step", pivots: np.ndarray, top_hits: TopKHits) -> int:
        if len(pivots):
            query_indices, docs = np.divmod(pivots, self.doc_ids.rows)
            scores = np.fromiter(self._scores(step, query_indices, docs), float).round(
                SCORE_DECIMALS
            )
            doc_ids = self.doc_ids.heads(docs, top_hits.k)
            top_hits.offer(
                step.rows[query_indices][doc_ids.owners],
                doc_ids.values,
                scores[doc_ids.owners],
            )
        return len(pivots)

    def _scores(
        self, step: "_Step", query_indices: np.ndarray, docs: np.ndarray
    ) -> Iterator[float]:
        """Yield the exact BM25 score per (query, document). `query_indices` must be ascending."""
        for start, end in pairwise(run_offsets(query_indices).tolist()):
            query_slice = slice(
                step.lists.offsets[query_indices[start]],
                step.lists.offsets[query_indices[start] + 1],
            )
            self._asked[step.lists.values[query_slice]] = step.weights[query_slice]
            for list_ids, impacts in map(self._impacts_of, docs[start:end].tolist()):
                yield self._asked.take(list_ids).dot(impacts)
            self._asked[step.lists.values[query_slice]] = 0

    def _impacts_of(self, doc: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a document's posting list IDs and its exact impact in each.

        Computed lazily and cached, since most documents are never scored.
        """
        if doc not in self._impacts:
            counts = Ragged(self._doc_counts, self._doc_lists.offsets).row(doc)
            impacts = self._saturation.of(counts, self._lengths[doc])
            self._impacts[doc] = self._doc_lists.row(doc), impacts
        return self._impacts[doc]


class _Step(NamedTuple):
    """A sub-batch of queries for one segment: their batch indices, posting lists and weights."""

    rows: np.ndarray
    lists: Ragged
    weights: np.ndarray

    def take(self, queries: np.ndarray) -> "_Step":
        weights = Ragged(self.weights, self.lists.offsets).take(queries).values
        return _Step(self.rows[queries], self.lists.take(queries), weights)

    def thresholds(self, top_hits: TopKHits) -> np.ndarray:
        """Return, for each query, the minimum bound at which a document becomes a pivot."""
        # Relax the thresholds to allow for float32 summation error and score rounding.
        tolerance_factor = 1 + (self.lists.sizes + 8) * float(np.finfo(np.float32).eps)
        min_bounds = (
            top_hits.needed[self.rows] - 10.0**-SCORE_DECIMALS
        ) / tolerance_factor
        return np.maximum(min_bounds, np.finfo(np.float32).tiny).astype(np.float32)


class _QuantizedBlockMaxima:
    """Weighted block maxima of long posting lists, rounded up to uint8 with a per-document scale.

    `weights` holds the expected weight of one query occurrence of each term, or infinity if the
    term is not expected. Bounds are valid for any weight, and tight for multiples of these.
    """

    def __init__(self, reader: SegmentReader, weights: np.ndarray):
        num_docs = reader.doc_ids.rows
        is_long = reader.sizes > DENSE_SHARE * num_docs + 2
        list_ids = np.flatnonzero(is_long & (weights > 0) & (weights < np.inf))
        self.place_of_list = np.full(len(reader.sizes), -1, np.int32)
        self.place_of_list[list_ids] = np.arange(len(list_ids))
        self._weights = weights[list_ids]
        sizes = reader.sizes[list_ids]

        is_dense = np.repeat(self.place_of_list >= 0, reader.sizes)
        indices = reader.docs[is_dense].astype(np.intp)
        weighted_bounds = reader.bounds[is_dense] * np.repeat(
            self._weights.astype(np.float32), sizes
        )
        self._units = np.zeros(num_docs, np.float32)
        np.maximum.at(self._units, indices, weighted_bounds / 254)
        weighted_bounds = np.ceil(weighted_bounds / self._units.take(indices)).astype(
            np.uint8
        )
        indices += np.repeat(np.arange(len(list_ids)) * num_docs, sizes)
        self._levels = np.zeros((len(list_ids), num_docs), np.uint8)
        self._levels.put(indices, weighted_bounds)

    def sums(
        self,
        queries: int,
        query_indices: np.ndarray,
        dense_rows: np.ndarray,
        weights: np.ndarray,
    ) -> np.ndarray:
        """Sum the bounds for each (query, document) pair.

        Query `query_indices[i]` reads row `dense_rows[i]`. `query_indices` must be ascending.
        """
        num_lists, num_docs = self._levels.shape
        multipliers = (weights / self._weights.take(dense_rows)).astype(np.float32)
        use_matmul = (
            np.bincount(dense_rows, multipliers, num_lists)
            > PRODUCT_SHARE * queries + 4
        )
        is_common = use_matmul.take(dense_rows)
        common = np.flatnonzero(is_common)
        rare = np.flatnonzero(~is_common)
        coefficients = np.zeros((queries, use_matmul.sum()), np.float32)
        columns = (np.cumsum(use_matmul) - 1).take(dense_rows.take(common))
        coefficients.put(
            query_indices.take(common) * coefficients.shape[1] + columns,
            multipliers.take(common),
        )
        bounds = coefficients @ self._levels[use_matmul].astype(np.float32)

        rare = np.repeat(rare, np.ceil(multipliers.take(rare)).astype(np.intp))
        rare_rows = Ragged.from_owners(
            dense_rows.take(rare), query_indices.take(rare), queries
        )
        # Up to 257 uint8 values can be summed without overflowing uint16.
        chunk_size = min(257, 1 + GATHERED_BYTES // num_docs)
        for query_bounds, (query_start, query_end) in zip(
            bounds, pairwise(rare_rows.offsets.tolist())
        ):
            for start in range(query_start, query_end, chunk_size):
                rows = self._levels.take(
                    rare_rows.values[start : min(start + chunk_size, query_end)], axis=0
                )
                query_bounds += np.add.reduce(rows, dtype=np.uint16)
        bounds *= self._units
        return bounds
