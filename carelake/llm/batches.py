"""Helpers for rebatching Arrow record batches and tokenizing their text within a task."""

import string
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from carelake.llm.arrays import Ragged, sizes_to_offsets, run_offsets

Batches = Iterable[pa.RecordBatch]

# Bytes of text processed at a time. Intermediate arrays are roughly 20 times this size.
SLICE_BYTES = 2 << 20

# Fixed overhead counted per row, so that batches of empty strings are also bounded.
ROW_OVERHEAD_BYTES = 64


def rebatch_by_bytes(
    batches: Batches, max_bytes: int = SLICE_BYTES, column: str = "text"
) -> Batches:
    """Rebatch rows to at most `max_bytes` of `column`. An oversized row gets its own batch."""

    def get_row_sizes(batch: pa.RecordBatch) -> np.ndarray:
        return (
            pc.binary_length(batch[column]).fill_null(0).to_numpy() + ROW_OVERHEAD_BYTES
        )

    return rebatch_by_weight(batches, max_bytes, get_row_sizes)


def rebatch_by_weight(
    batches: Batches, max_weight: int, weight_fn: Callable[[pa.RecordBatch], np.ndarray]
) -> Batches:
    """Merge and split batches to limit the total row weight of each to `max_weight`."""
    buffer, remaining = [], max_weight
    for batch in batches:
        offsets = sizes_to_offsets(weight_fn(batch))
        start = 0
        while start < len(batch):
            fit_end = (
                np.searchsorted(offsets, offsets[start] + remaining, side="right") - 1
            )
            end = max(fit_end, start + (not buffer))
            if end > start:
                buffer.append(batch[start:end])
                remaining -= offsets[end] - offsets[start]
            if end < len(batch):
                yield _flush_buffer(buffer)
                remaining = max_weight
            start = end
    if buffer:
        yield _flush_buffer(buffer)


def _flush_buffer(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Concatenate the buffered batches into one and clear the buffer."""
    batch = pa.concat_batches(buffer)
    buffer.clear()
    release_unused_memory()
    return batch


def release_unused_memory() -> None:
    """Return freed memory to the OS, as a long-lived worker's pools would otherwise retain it."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def map_slices(func: Callable[[pa.Array], pa.Array], column: pa.Array) -> pa.Array:
    """Apply `func` to bounded slices of a string or binary column and concatenate the results."""
    slices = rebatch_by_bytes([pa.record_batch({"text": column})])
    return pa.concat_arrays([func(batch["text"]) for batch in slices])


def groups(batches: Batches, *keys: str) -> Iterator[tuple[tuple, Batches]]:
    """Group rows into (key, batches) pairs. Rows must be sorted by the integer columns `keys`."""

    def iter_key_runs() -> Batches:
        for batch in batches:
            offsets = run_offsets(*(batch[key].to_numpy() for key in keys))
            yield from (batch[start:end] for start, end in pairwise(offsets))

    return groupby(
        iter_key_runs(), lambda run: tuple(run[key][0].as_py() for key in keys)
    )


def rebatch_by_key(batches: Batches, key: str) -> Batches:
    """Rebatch rows sorted by the integer column `key` so that no key spans multiple batches."""
    buffer = []
    for batch in rebatch_by_bytes(batches):
        if buffer and buffer[-1][key][-1] != batch[key][0] == batch[key][-1]:
            yield _flush_buffer(buffer)
        if last_run_start := run_offsets(batch[key].to_numpy())[-2]:
            buffer.append(batch[:last_run_start])
            yield _flush_buffer(buffer)
        buffer.append(batch[last_run_start:])
    if buffer:
        yield _flush_buffer(buffer)


def arrow_to_ragged(column: pa.Array, dtype=np.uint8) -> Ragged:
    """View a string or binary column as a ragged array of `dtype` without copying its data."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset :][: len(column) + 1]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return Ragged(values, (offsets - offsets[0]) // values.itemsize)


def ragged_to_arrow(ragged: Ragged, arrow_type: pa.DataType = pa.binary()) -> pa.Array:
    """Convert a ragged array to a binary column, or one of UTF-8 bytes to a string column."""
    offsets = pa.array(ragged.offsets * ragged.values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(ragged.values).view(np.uint8))
    return pa.Array.from_buffers(arrow_type, ragged.rows, [None, offsets, data])


def ragged_to_list_array(ragged: Ragged) -> pa.Array:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(ragged.offsets, pa.int32()), ragged.values)


class Words(NamedTuple):
    """Tokenized texts, dictionary-encoded so that each distinct word is processed only once."""

    vocabulary: pa.Array
    texts: Ragged

    @classmethod
    def from_lists(cls, word_lists: pa.ListArray) -> "Words":
        """Dictionary-encode lists of words, dropping empty strings."""
        words = word_lists.flatten()
        encoded = words.dictionary_encode()
        texts = Ragged(
            encoded.indices.to_numpy(),
            sizes_to_offsets(word_lists.value_lengths().to_numpy()),
        )
        return cls(
            encoded.dictionary, texts.keep(pc.binary_length(words).to_numpy() > 0)
        )

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> "Words":
        """Tokenize on ASCII whitespace (space and U+0009 to U+000D)."""
        return cls.from_lists(pc.ascii_split_whitespace(texts))

    @classmethod
    def lower_case_terms(cls, texts: pa.Array, with_digits: bool) -> "Words":
        """Tokenize into lowercase runs of letters, combining marks and, optionally, digits."""
        # A translation table handles ASCII; only distinct words with other separators need a regex.
        term_chars = (string.ascii_letters + string.digits * with_digits).encode()
        byte_map = bytes(
            byte if byte in term_chars or byte >= 0x80 else 0x20 for byte in range(256)
        )
        data = arrow_to_ragged(texts)
        translated = np.frombuffer(
            data.values.tobytes().translate(byte_map.lower()), np.uint8
        )
        words = cls.between_spaces(
            ragged_to_arrow(Ragged(translated, data.offsets), pa.string())
        )
        lower_vocab = pc.utf8_lower(words.vocabulary)
        has_non_alpha = pc.invert(pc.utf8_is_alpha(lower_vocab))
        separators = r"[^\pL\pM\pN]+" if with_digits else r"[^\pL\pM]+"
        replacements = pc.replace_substring_regex(
            lower_vocab.filter(has_non_alpha), separators, " "
        )
        terms = cls.between_spaces(
            pc.replace_with_mask(lower_vocab, has_non_alpha, replacements)
        )
        return cls(terms.vocabulary, words.texts.substitute(terms.texts))

    @classmethod
    def cut(cls, texts: Ragged, is_start: np.ndarray) -> "Words":
        """Split UTF-8 texts before each byte flagged in `is_start`, preserving every byte."""
        is_start = np.append(is_start, True)
        is_start[texts.offsets] = True
        boundaries = np.flatnonzero(is_start)
        encoded = ragged_to_arrow(
            Ragged(texts.values, boundaries), pa.string()
        ).dictionary_encode()
        offsets = np.searchsorted(boundaries, texts.offsets)
        return cls(encoded.dictionary, Ragged(encoded.indices.to_numpy(), offsets))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the 64-bit XXH3 hash of each string."""
    values = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def build_byte_mask(byte_values: Iterable[int]) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is True for `byte_values`."""
    return np.isin(np.arange(256), list(byte_values))
