"""PartEnum signatures for a Jaccard threshold (Arasu, Ganti and Kaushik, 2006).

Sets are bucketed into size bands bounded by powers of two, and a pair is compared in the band of
the larger set. Each set therefore has signatures in its own band and in any higher band that could
contain a match. Within a band, the threshold bounds the Hamming distance d between matching sets.
Each band partitions the element domain into groups, and each group into PARTS parts. Every
combination of AGREEING parts in a group yields one signature: the hash of the set's elements in
those parts.

A differing element changes only the SUBSETS_PER_PART signatures that cover its part, so matching
sets share all but at most SUBSETS_PER_PART * d signatures. This allows prefix filtering: if every
set emits its first SUBSETS_PER_PART * d + 1 signatures in a global order, matching sets emit at
least one in common. Signatures that cover no elements carry no information and are dropped. There
are enough groups to still leave spare signatures, which lets a set omit its most frequent ones.
"""

import math
from fractions import Fraction
from itertools import combinations
from typing import NamedTuple

import numpy as np

from carelake.llm.arrays import (
    Ragged,
    mix64,
    sizes_to_offsets,
    run_offsets,
    concat_ranges,
)

PARTS, AGREEING = 3, 2
SUBSETS = list(combinations(range(PARTS), AGREEING))
SUBSETS_PER_PART = math.comb(PARTS - 1, AGREEING - 1)

# Ratio of generated signatures to the required prefix length, for the largest set in a band.
SURPLUS = 1.25

# Sets of up to 2 ** LOWEST_BAND elements share a band, whose parts rarely hold two elements.
LOWEST_BAND, LOWEST_BAND_GROUPS = 4, 1 << 16

# Added to the other bands' group counts, so that a small set is unlikely to span too few groups.
EXTRA_GROUPS = 16


class Signatures(NamedTuple):
    """Row i of `values` holds the signatures of set `sets[i]` in band `bands[i]`.

    `spare[i]` is the number of signatures that can be omitted. A negative value means that the band
    is partitioned too coarsely for this set, so a match could be missed.
    """

    sets: np.ndarray
    bands: np.ndarray
    spare: np.ndarray
    values: Ragged


class Scheme(NamedTuple):
    """A similarity threshold and the number of groups in each band."""

    threshold: Fraction
    groups: np.ndarray

    @classmethod
    def for_threshold(cls, threshold: float) -> "Scheme":
        if not 0.6 <= threshold <= 1:
            raise ValueError(
                "These signatures serve similarity thresholds from 0.6 to 1."
            )
        exact_threshold = Fraction(threshold).limit_denominator(10_000)
        max_sizes = 1 << np.arange(32)
        prefix_lengths = (
            SUBSETS_PER_PART
            * _max_hamming_distance(max_sizes, max_sizes, exact_threshold)
            + 1
        )
        # A low threshold leaves many parts empty, so compensate for the dropped signatures.
        surplus = SURPLUS * max(1, 16 * float(1 - exact_threshold) ** 2) ** 2
        group_counts = (
            np.ceil(surplus * prefix_lengths / len(SUBSETS)).astype(np.int64)
            + EXTRA_GROUPS
        )
        group_counts[LOWEST_BAND] = LOWEST_BAND_GROUPS
        return cls(exact_threshold, group_counts)

    def refined(self, bands: list[int]) -> "Scheme":
        """Return a copy of the scheme with twice as many groups in the given bands."""
        return self._replace(
            groups=self.groups << np.isin(np.arange(len(self.groups)), bands)
        )

    def sign(self, sets: Ragged) -> Signatures:
        """Compute signatures for sets of 64-bit hashes, each sorted ascending. Skip empty sets."""
        max_match_sizes = (
            sets.sizes * self.threshold.denominator // self.threshold.numerator
        )
        band_counts = (
            _get_size_band(max_match_sizes) - _get_size_band(sets.sizes) + 1
        ) * (sets.sizes > 0)
        set_ids = np.repeat(np.arange(sets.rows), band_counts)
        bands = concat_ranges(_get_size_band(sets.sizes), band_counts)
        banded_sets = sets.take(set_ids)

        # Each part is a hash range, so the elements of a group are contiguous.
        rows = banded_sets.owners
        high_bits = (banded_sets.values >> np.uint64(33)).astype(np.int64)
        group_ids, part_ids = np.divmod(
            high_bits * (PARTS * self.groups[bands])[rows] >> 31, PARTS
        )
        nonempty_groups = Ragged(banded_sets.values, run_offsets(rows, group_ids))
        part_hashes = np.zeros((PARTS, nonempty_groups.rows), np.uint64)
        np.add.at(
            part_hashes.reshape(-1),
            part_ids * nonempty_groups.rows + nonempty_groups.owners,
            mix64(banded_sets.values),
        )

        subset_hashes = np.column_stack(
            [part_hashes[list(subset)].sum(axis=0) for subset in SUBSETS]
        ).ravel()
        rows = rows[nonempty_groups.offsets[:-1]]
        salts = (bands[rows, None] * len(SUBSETS) + np.arange(len(SUBSETS))).astype(
            np.uint64
        )
        offsets = len(SUBSETS) * sizes_to_offsets(
            np.bincount(rows, minlength=len(bands))
        )
        signatures = Ragged(mix64(subset_hashes + salts.ravel()), offsets).keep(
            subset_hashes != 0
        )

        band_match_sizes = np.minimum(max_match_sizes[set_ids], 1 << bands)
        prefix_lengths = (
            SUBSETS_PER_PART
            * _max_hamming_distance(banded_sets.sizes, band_match_sizes, self.threshold)
            + 1
        )
        return Signatures(set_ids, bands, signatures.sizes - prefix_lengths, signatures)


def _get_size_band(sizes: np.ndarray) -> np.ndarray:
    return np.maximum(np.searchsorted(1 << np.arange(32), sizes), LOWEST_BAND)


def _max_hamming_distance(
    sizes: np.ndarray, other_sizes: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return the largest Hamming distance at which sets of these sizes still meet the threshold."""
    distance_ratio = (1 - threshold) / (1 + threshold)
    return (
        (sizes + other_sizes) * distance_ratio.numerator // distance_ratio.denominator
    )


def cluster_similar_sets(sets: Ragged, threshold: Fraction) -> np.ndarray:
    """Label each set with the representative of its connected component in the similarity graph.

    The traversal counts exact overlaps using an inverted index of the unvisited sets, so a large
    cluster of near-duplicates takes a few passes rather than one per member.
    """
    numerator = threshold.numerator
    denominator = threshold.denominator
    sizes, labels = sets.sizes, np.arange(sets.rows)
    _, element_ids, frequencies = np.unique(
        sets.values, return_inverse=True, return_counts=True
    )
    shared = Ragged(element_ids, sets.offsets).keep(frequencies[element_ids] > 1)
    # Prune by an upper bound: a pair's overlap is at most the mean of their shared element counts.
    slack = shared.sizes * (numerator + denominator) - 2 * numerator * sizes
    is_pending = (
        (shared.sizes * denominator >= numerator * sizes)
        & (slack + slack.max() >= 0)
        & (sizes > 0)
    )
    index, num_indexed = None, math.inf
    for root in np.argsort(-slack, kind="stable"):
        stack = [root] if is_pending[root] else []
        is_pending[root] = False
        while stack and len(candidates := np.flatnonzero(is_pending)):
            row = stack.pop()
            if slack[row] + slack[candidates].max() < 0:
                continue
            if 4 * len(candidates) <= num_indexed:
                index = _build_inverted_index(shared, candidates, len(frequencies))
                num_indexed = len(candidates)
            overlaps = np.bincount(
                index.take(shared.row(row)).values, minlength=sets.rows
            )[candidates]
            neighbors = candidates[
                overlaps * (numerator + denominator)
                >= numerator * (sizes[candidates] + sizes[row])
            ]
            is_pending[neighbors], labels[neighbors] = False, root
            stack.extend(neighbors)
    return labels


def _build_inverted_index(sets: Ragged, rows: np.ndarray, num_elements: int) -> Ragged:
    """Map each element to the subset of `rows` that contain it."""
    selected_sets = sets.take(rows)
    postings = np.sort(selected_sets.values << 32 | rows[selected_sets.owners])
    return Ragged.from_owners(postings & 0xFFFFFFFF, postings >> 32, num_elements)
