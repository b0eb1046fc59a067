"""Vectorized 64-bit hashing of word n-grams over batches of texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from carelake.llm.arrays import Ragged, mix64, sizes_to_offsets, concat_ranges
from carelake.llm.batches import Words, hash_strings

# Base of the polynomial hash. Any odd number with well-distributed bits works.
HASH_BASE = np.uint64(0xD1342543DE82EF95)


def hash_ngrams(word_hashes: Ragged, width: int) -> Ragged:
    """Hash every window of `width` consecutive words. Shorter non-empty rows yield one n-gram."""
    sizes = word_hashes.sizes
    starts = word_hashes.offsets[:-1] + width * np.arange(word_hashes.rows)
    padded = np.zeros(
        len(word_hashes.values) + width * (word_hashes.rows + 1), np.uint64
    )
    padded[concat_ranges(starts, sizes)] = word_hashes.values
    ngram_hashes = np.full(len(padded) - width, width, np.uint64)
    for shift in range(width):
        ngram_hashes *= HASH_BASE
        ngram_hashes += padded[shift : shift - width]
    counts = np.maximum(sizes - width + 1, sizes > 0)
    return Ragged(
        mix64(ngram_hashes[concat_ranges(starts, counts)]), sizes_to_offsets(counts)
    )


def to_sorted_sets(ragged: Ragged) -> Ragged:
    """Return each row's distinct values in ascending order. Sorts the input rows in place."""
    for row in range(ragged.rows):
        ragged.row(row).sort()
    return ragged.squeezed()


def build_shingle_sets(texts: pa.Array, width: int) -> Ragged:
    """Return each text's set of word n-gram hashes, using ASCII-only lowercasing and whitespace."""
    vocabulary, word_ids = Words.between_spaces(pc.ascii_lower(texts))
    return to_sorted_sets(
        hash_ngrams(
            Ragged(hash_strings(vocabulary)[word_ids.values], word_ids.offsets), width
        )
    )
