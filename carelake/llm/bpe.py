"""Distributed BPE encoding by tree merge, and decoding.

A long text is recursively split in half, ignoring word boundaries, and the leaves are encoded by
separate tasks. The halves are then merged bottom-up. Each merge retokenizes a window around the
boundary, doubling it until its prefix matches the left side and its suffix matches the right side.
The result is exact: pre-tokenization depends on only a few characters of context, and a sequence
is the BPE of a word if and only if each adjacent token pair is the BPE of its own bytes
(Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). Every pair in the merged
sequence is valid because it occurs in the left side, the window or the right side.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, lit, octet_length

from carelake.llm.batches import (
    Batches,
    rebatch_by_bytes,
    groups,
    map_slices,
    ragged_to_arrow,
    arrow_to_ragged,
)
from carelake.llm.frames import select_id_and_text, limit_arrow_batch_size
from carelake.llm.tokenizer import TOKEN_DTYPE, ByteBpe

LEAF_BYTES = 16 << 10

# Tokens at each end of a window that must match after retokenizing (at least four characters).
MIN_MATCHING_TOKENS = 16

ENCODED_SCHEMA = "doc_id long, ids binary"
LEAF_SCHEMA = "doc_id long, tree_high long, tree_low long, leaf int"


def encode_documents(
    docs: DataFrame, tokenizer_path: str, leaf_bytes: int = LEAF_BYTES
) -> DataFrame:
    """Encode each row of `docs`, returning doc_id and `ids` (packed little-endian uint32).

    Texts larger than `leaf_bytes` are encoded as trees; the rest are encoded directly without
    a shuffle. A null or empty text yields no tokens. Null doc_ids and duplicate rows are
    preserved, other columns are ignored, and empty input returns an empty result.
    """
    if leaf_bytes < 8:
        raise ValueError("A leaf must have room for two characters, which is 8 bytes.")
    tokenizer = ByteBpe(tokenizer_path)

    def encode_leaves(batches: Batches) -> Batches:
        for batch in rebatch_by_bytes(batches):
            ids = ragged_to_arrow(tokenizer.encode_all(batch["text"]))
            yield batch.drop_columns("text").append_column("ids", ids)

    def merge_trees(batches: Batches) -> Batches:
        trees = groups(batches, "tree_high", "tree_low")
        merged = (
            batch
            for _, leaves in trees
            for batch in _merge_tree_rows(tokenizer, leaves)
        )
        return rebatch_by_bytes(merged, column="ids")

    texts = select_id_and_text(docs)
    is_long = octet_length("text") > leaf_bytes
    encoded_long_docs = (
        texts.filter(is_long)
        .mapInArrow(
            lambda batches: _explode_leaves(batches, leaf_bytes),
            f"{LEAF_SCHEMA}, text string",
        )
        .repartition("tree_high", "leaf")
        .mapInArrow(encode_leaves, f"{LEAF_SCHEMA}, ids binary")
        .repartition("tree_high")
        .sortWithinPartitions("tree_high", "tree_low", "leaf")
        .mapInArrow(merge_trees, ENCODED_SCHEMA)
    )
    return (
        texts.filter(~is_long)
        .mapInArrow(encode_leaves, ENCODED_SCHEMA)
        .unionByName(encoded_long_docs)
    )


def decode_documents(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode the `ids` column into `text`, replacing that column if it exists.

    Special tokens are decoded literally, unknown ids are skipped, and invalid UTF-8 becomes
    U+FFFD. Null ids decode to an empty string. All rows and all other columns are preserved.
    """
    vocab_bytes = ByteBpe(tokenizer_path).spellings

    def decode_slice(column: pa.Array) -> pa.Array:
        ids = arrow_to_ragged(column, TOKEN_DTYPE)
        decoded_bytes = ragged_to_arrow(
            ids.keep(ids.values < vocab_bytes.rows).substitute(vocab_bytes)
        )
        return pa.array(
            [text.decode(errors="replace") for text in decoded_bytes.to_pylist()]
        )

    @arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return map_slices(decode_slice, ids)

    return limit_arrow_batch_size(encoded).withColumn(
        "text", decode(coalesce("ids", lit(b"")))
    )


def split_into_leaves(text: bytes, leaf_bytes: int) -> Iterator[bytes]:
    """Recursively halve UTF-8 text at character boundaries into leaves of at most `leaf_bytes`."""
    if len(text) <= leaf_bytes:
        yield text
        return
    middle = len(text) // 2
    while _is_continuation_byte(text[middle]):
        middle -= 1
    yield from split_into_leaves(text[:middle], leaf_bytes)
    yield from split_into_leaves(text[middle:], leaf_bytes)


def merge_encoded_leaves(
    tokenizer: ByteBpe, leaves: Sequence[np.ndarray]
) -> np.ndarray:
    """Merge the token ids of consecutive leaves into the encoding of the full text."""
    if len(leaves) == 1:
        return leaves[0]
    middle = len(leaves) // 2
    left = merge_encoded_leaves(tokenizer, leaves[:middle])
    right = merge_encoded_leaves(tokenizer, leaves[middle:])
    return _retokenize_boundary(tokenizer, np.concatenate([left, right]), len(left))


def _retokenize_boundary(
    tokenizer: ByteBpe, ids: np.ndarray, boundary: int
) -> np.ndarray:
    def is_inside_character(position: int) -> bool:
        return position < len(ids) and _is_continuation_byte(
            tokenizer.spellings.row(ids[position])[0]
        )

    # A special token split by the boundary must fit between the compared prefix and suffix.
    radius = MIN_MATCHING_TOKENS + tokenizer.longest_marker + MIN_MATCHING_TOKENS
    while True:
        start = max(boundary - radius, 0)
        end = min(boundary + radius, len(ids))
        while is_inside_character(start):
            start -= 1
        while is_inside_character(end):
            end += 1
        old_ids = ids[start:end]
        new_ids = tokenizer.encode(tokenizer.spell(old_ids).decode())
        prefix_matches = start == 0 or np.array_equal(
            new_ids[:MIN_MATCHING_TOKENS], old_ids[:MIN_MATCHING_TOKENS]
        )
        suffix_matches = end == len(ids) or np.array_equal(
            new_ids[-MIN_MATCHING_TOKENS:], old_ids[-MIN_MATCHING_TOKENS:]
        )
        if prefix_matches and suffix_matches:
            return np.concatenate([ids[:start], new_ids, ids[end:]])
        radius *= 2


def _is_continuation_byte(byte: int) -> bool:
    return byte & 0xC0 == 0x80


def _explode_leaves(batches: Batches, leaf_bytes: int) -> Batches:
    """Emit one row per leaf, keyed by a 128-bit hash that only exact duplicate rows share."""
    id_fields = dict.fromkeys(["doc_id", "tree_high", "tree_low"], pa.int64())
    schema = pa.schema(id_fields | {"leaf": pa.int32(), "text": pa.string()})
    for batch in rebatch_by_bytes(batches):
        rows = []
        for doc_id, text in zip(
            batch["doc_id"].to_pylist(), batch["text"].cast(pa.binary())
        ):
            digest = xxhash.xxh3_128_digest(f"{doc_id}:".encode() + text.as_py())
            tree_key = np.frombuffer(digest, np.int64).tolist()
            rows += [
                (doc_id, *tree_key, *leaf)
                for leaf in enumerate(split_into_leaves(text.as_py(), leaf_bytes))
            ]
        yield pa.record_batch(list(map(list, zip(*rows))), schema=schema)


def _merge_tree_rows(tokenizer: ByteBpe, leaf_batches: Batches) -> Batches:
    """Merge a tree's deduplicated leaves and repeat the result for each copy of the input row."""
    leaves, num_rows = {}, 0
    for batch in leaf_batches:
        leaves.update(zip(batch["leaf"].to_pylist(), batch["ids"].to_pylist()))
        num_rows += len(batch)
        doc_id = batch["doc_id"][:1]
    ids = merge_encoded_leaves(
        tokenizer, [np.frombuffer(leaf, TOKEN_DTYPE) for leaf in leaves.values()]
    )
    return [pa.record_batch({"doc_id": doc_id, "ids": [ids.tobytes()]})] * (
        num_rows // len(leaves)
    )
