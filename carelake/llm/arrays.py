"""NumPy helpers for vectorised batch processing within a task."""

import io
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges [start, start + size) into one array."""
    offsets = sizes_to_offsets(sizes)
    indices = np.repeat(starts - offsets[:-1], sizes)
    indices += np.arange(offsets[-1])
    return indices


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def unique_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts."""
    values = np.sort(values)
    offsets = run_offsets(values)
    return values[offsets[:-1]], np.diff(offsets)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of 64-bit integers."""
    values = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    return values ^ (values >> np.uint64(31))


def narrowed(values: np.ndarray) -> np.ndarray:
    """Downcast counts to the smallest unsigned dtype that fits them."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0))))


def serialize_arrays(arrays: Iterable[np.ndarray]) -> bytes:
    """Serialize arrays into one binary column value, which Spark transfers without decoding."""
    buffer = io.BytesIO()
    for array in arrays:
        np.save(buffer, array)
    return buffer.getvalue()


def deserialize_arrays(blob: bytes) -> list[np.ndarray]:
    buffer, arrays = io.BytesIO(blob), []
    while buffer.tell() < len(blob):
        arrays.append(np.load(buffer))
    return arrays


class Ragged(NamedTuple):
    """A ragged array of variable-length rows: row i is values[offsets[i]:offsets[i + 1]]."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_owners(
        cls, values: np.ndarray, row_indices: np.ndarray, num_rows: int
    ) -> "Ragged":
        """Build a ragged array from values that are already sorted by row index."""
        return cls(
            values, sizes_to_offsets(np.bincount(row_indices, minlength=num_rows))
        )

    @classmethod
    def gathered(
        cls, values: np.ndarray, row_indices: np.ndarray, num_rows: int
    ) -> "Ragged":
        """Group unsorted values by row index, deduplicating and sorting each row."""
        row_indices, values = np.unique(
            np.column_stack([row_indices, values]), axis=0
        ).T
        return cls.from_owners(values, row_indices, num_rows)

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(self.rows), self.sizes)

    def row(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def take(self, indices: np.ndarray) -> "Ragged":
        """Select rows by index. Values are not copied for consecutive ascending indices."""
        if len(indices) and (np.diff(indices) == 1).all():
            offsets = self.offsets[indices[0] : indices[-1] + 2]
            return Ragged(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])
        starts = self.offsets[indices]
        sizes = self.offsets[indices + 1] - starts
        return Ragged(
            self.values[concat_ranges(starts, sizes)], sizes_to_offsets(sizes)
        )

    def heads(self, indices: np.ndarray, max_size: int) -> "Ragged":
        """Select rows by index, truncating each to its first `max_size` values."""
        sizes = np.minimum(self.offsets[indices + 1] - self.offsets[indices], max_size)
        return Ragged(
            self.values[concat_ranges(self.offsets[indices], sizes)],
            sizes_to_offsets(sizes),
        )

    def keep(self, mask: np.ndarray) -> "Ragged":
        """Filter values by a boolean mask, preserving the number of rows."""
        return Ragged(self.values[mask], sizes_to_offsets(mask)[self.offsets])

    def squeezed(self) -> "Ragged":
        """Remove consecutive duplicate values within each row."""
        is_run_start = np.ones(len(self.values) + 1, bool)
        is_run_start[1:-1] = self.values[1:] != self.values[:-1]
        is_run_start[self.offsets] = True
        return self.keep(is_run_start[:-1])

    def substitute(self, lookup: "Ragged") -> "Ragged":
        """Replace each value v with all values in row v of `lookup`."""
        values, offsets = lookup.take(self.values)
        return Ragged(values, offsets[self.offsets])

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Return the per-row sum of `weights`, which has one entry per value."""
        non_empty = self.sizes > 0
        sums = np.zeros((self.rows, *weights.shape[1:]), weights.dtype)
        sums[non_empty] = np.add.reduceat(weights, self.offsets[:-1][non_empty])
        return sums


def concat_ragged(parts: Iterable[Ragged]) -> Ragged:
    """Concatenate the rows of several ragged arrays, preserving order."""
    values, sizes = zip(*((part.values, part.sizes) for part in parts))
    return Ragged(np.concatenate(values), sizes_to_offsets(np.concatenate(sizes)))
