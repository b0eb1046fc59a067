"""Subword segmentation lattices and the forward-backward algorithm."""

import base64
from collections.abc import Sequence
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from carelake.llm.arrays import Ragged, sizes_to_offsets, concat_ranges

END_OF_WORD = 256


def read_pieces(path: str) -> list[bytes]:
    """Read the vocabulary from a rank file with one base64-encoded piece and its rank per line."""
    return [
        base64.b64decode(line.split()[0])
        for line in Path(path).read_bytes().splitlines()
    ]


class Trie(NamedTuple):
    """A byte-level vocabulary trie, stored as arrays per depth.

    `nodes` encodes each node as parent * 257 + byte. `pieces` holds the ID of the piece ending at
    each node, or -1 if there is none.
    """

    nodes: list[np.ndarray]
    pieces: list[np.ndarray]
    size: int

    @classmethod
    def of(cls, pieces: Sequence[bytes]) -> "Trie":
        """Build a trie, adding any missing single bytes so that every word can be segmented."""
        pieces = dict.fromkeys([*pieces, *(bytes([byte]) for byte in range(256))])
        piece_ids = {piece: piece_id for piece_id, piece in enumerate(pieces)}
        trie, parents, remaining = (
            cls([], [], len(piece_ids)),
            {b"": 0},
            list(piece_ids),
        )
        while remaining := [
            piece for piece in remaining if len(piece) > len(trie.nodes)
        ]:
            prefixes = dict.fromkeys(
                piece[: len(trie.nodes) + 1] for piece in remaining
            )
            trie.nodes.append(
                np.array([parents[p[:-1]] * 257 + p[-1] for p in prefixes], np.int32)
            )
            trie.pieces.append(
                np.array([piece_ids.get(p, -1) for p in prefixes], np.int32)
            )
            parents = {prefix: index for index, prefix in enumerate(prefixes)}
        return trie


class Lattice:
    """A segmentation lattice with a state per position in each word and an arc per matching piece.

    States are ordered by position, so each step of the forward algorithm is vectorised over words.
    """

    def __init__(self, words: Ragged, trie: Trie):
        sizes = words.sizes
        size_order = np.argsort(-sizes, kind="stable")
        states_per_position = np.cumsum(np.bincount(sizes)[::-1])[::-1]
        states = Ragged(
            concat_ranges(np.zeros_like(states_per_position), states_per_position),
            sizes_to_offsets(states_per_position),
        )
        positions = states.owners
        self._word = size_order[states.values]
        self._firsts = np.argsort(size_order)
        self._lasts = states.offsets[sizes] + self._firsts
        next_byte = np.append(words.values, 0).astype(np.int32)[
            words.offsets[self._word] + positions
        ]
        next_byte[self._lasts] = END_OF_WORD
        next_state = (
            np.arange(len(positions)) + states_per_position[positions]
        ).astype(np.int32)

        arcs_by_position = [[] for _ in states_per_position]
        sources = targets = np.arange(len(positions), dtype=np.int32)
        nodes = np.zeros_like(sources)
        for children, pieces in zip(trie.nodes, trie.pieces):
            nodes = pc.index_in(nodes * 257 + next_byte[targets], pa.array(children))
            has_child = nodes.is_valid().to_numpy(zero_copy_only=False)
            nodes = nodes.drop_null().to_numpy()
            sources = sources[has_child]
            targets = next_state[targets[has_child]]
            is_arc = pieces[nodes] >= 0
            arcs = sources[is_arc], targets[is_arc], pieces[nodes[is_arc]]
            bounds = pairwise(np.searchsorted(arcs[0], states.offsets).tolist())
            for outgoing_arcs, (start, end) in zip(arcs_by_position, bounds):
                if end > start:
                    outgoing_arcs.append([column[start:end] for column in arcs])
        self._arcs = [
            arcs for outgoing_arcs in arcs_by_position for arcs in outgoing_arcs
        ]

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return the log-likelihood per word and model, marginalised over all segmentations.

        `log_probabilities` has shape (pieces, models).
        """
        return self._sweep(log_probabilities, self._firsts, self._arcs)[self._lasts]

    def expected_counts(
        self, log_probabilities: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Return expected piece counts under one model, given word frequencies in `weights`."""
        reversed_arcs = [
            (targets, sources, pieces)
            for sources, targets, pieces in reversed(self._arcs)
        ]
        forward = self._sweep(log_probabilities, self._firsts, self._arcs)
        backward = self._sweep(log_probabilities, self._lasts, reversed_arcs)
        backward += (np.log(weights) - forward[self._lasts])[self._word]
        sources, targets, pieces = map(np.concatenate, zip(*self._arcs))
        weighted_posteriors = np.exp(
            forward[sources] + log_probabilities[pieces] + backward[targets]
        )
        return np.bincount(pieces, weighted_posteriors, len(log_probabilities))

    def _sweep(
        self, log_probabilities: np.ndarray, start_states: np.ndarray, arcs: list
    ) -> np.ndarray:
        log_sums = np.full((len(self._word), *log_probabilities.shape[1:]), -np.inf)
        log_sums[start_states] = 0
        for sources, targets, pieces in arcs:
            incoming = log_sums.take(sources, axis=0) + log_probabilities.take(
                pieces, axis=0
            )
            log_sums[targets] = np.logaddexp(log_sums.take(targets, axis=0), incoming)
        return log_sums
