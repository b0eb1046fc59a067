"""Hierarchical packing of documents into training sequences of several context sizes.

Based on Yao et al., "Hierarchical Balance Packing" (2025). Spark hash-partitions the corpus into
pools of bounded size, which also mixes its sources, and each pool is packed in four stages:

1. Route: split each document into chunks of the largest window size, and assign the remainder to
   the tier with the smallest window that fits it.
2. Pack: build sequences by best fit, tier by tier, starting from the largest window.
3. Fill: fill remaining space with whole pieces from smaller tiers. Split one only if none fits.
4. Balance: group sequences of the same tier and similar attention cost into steps, and assign them
   to data-parallel ranks so that each gets the same token count and nearly the same cost.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline, substring

from carelake.llm.arrays import Ragged, sizes_to_offsets, concat_ragged
from carelake.llm.batches import (
    Batches,
    rebatch_by_bytes,
    groups,
    ragged_to_list_array,
    ragged_to_arrow,
)
from carelake.llm.frames import (
    get_default_parallelism,
    hash_partition,
    select_id_and_text,
    compute_num_partitions,
    text_bytes,
    total,
)
from carelake.llm.tokenizer import TOKEN_DTYPE, ByteBpe

CONTEXT_WINDOWS = (512, 1024, 2048)

# Target text size per pool: a few thousand documents, enough to fill most gaps exactly.
POOL_BYTES = 8 << 20
POOLS_PER_TASK = 16

SEQUENCE_SCHEMA = """sequence_id long, window int, step long, rank int, ids binary,
    pieces array<struct<doc_id long, start long, length long, doc_tokens long, offset long>>"""


class Piece(NamedTuple):
    """A span of `length` tokens from the document at pool index `doc`. Sorts by length."""

    length: int
    doc: int
    start: int


class Pack(NamedTuple):
    window: int
    pieces: list[Piece]

    @property
    def cost(self) -> int:
        """Attention cost: the sum of squared piece lengths, as attention never crosses pieces."""
        return sum(piece.length**2 for piece in self.pieces)


def pack_documents(
    docs_df: DataFrame,
    tokenizer_path: str,
    end_id: int,
    windows: Sequence[int] = CONTEXT_WINDOWS,
    ranks: int = 8,
    pool_bytes: int = POOL_BYTES,
) -> DataFrame:
    """Tokenize and pack documents, returning one row per sequence (see SEQUENCE_SCHEMA).

    Each document is terminated with `end_id`, and every token belongs to exactly one piece. `ids`
    holds little-endian unsigned 32-bit integers. All but at most one sequence per pool fill their
    window. Sequence and step IDs are unique but not consecutive, and depend only on the input rows.

    A null or empty text encodes to just `end_id`. Null doc_ids are kept, duplicate rows are packed
    separately, and documents of equal length are ordered by hash. Other columns are ignored, and
    empty input produces no sequences.
    """
    windows = sorted(set(windows))
    if not windows or windows[0] < 1 or ranks < 1:
        raise ValueError("Packing needs at least one window and one rank.")
    tokenizer = ByteBpe(tokenizer_path)

    def pack_pool(
        pool: pa.RecordBatch, sequence_ids: count, step_ids: count
    ) -> pa.RecordBatch:
        token_ids = _encode_pool(tokenizer, pool, end_id)
        steps = plan_balanced_steps(
            pack_into_tiers(token_ids.sizes.tolist(), windows), windows, ranks
        )
        assignments = [
            (next(sequence_ids), step_id, rank, pack)
            for step, step_id in zip(steps, step_ids)
            for rank, pack in step
        ]
        return _build_sequence_batch(assignments, token_ids, pool["doc_id"])

    def pack_pools(batches: Batches) -> Batches:
        for (partition_id,), partition_batches in groups(batches, "part"):
            sequence_ids = count(partition_id << 32)
            step_ids = count(partition_id << 32)
            for pool in rebatch_by_bytes(partition_batches, 2 * pool_bytes):
                yield pack_pool(pool, sequence_ids, step_ids)

    texts_df = select_id_and_text(docs_df)
    num_pools = compute_num_partitions(total(texts_df, text_bytes()), pool_bytes)
    num_waves = compute_num_partitions(
        num_pools, POOLS_PER_TASK * get_default_parallelism(docs_df)
    )
    return hash_partition(
        texts_df, num_pools, num_waves * get_default_parallelism(docs_df)
    ).mapInArrow(pack_pools, SEQUENCE_SCHEMA)


def explode_pieces(sequences_df: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, slicing `ids` to that piece's tokens."""
    pieces_df = sequences_df.select(
        "sequence_id", "window", "step", "rank", "ids", inline("pieces")
    )
    start_byte = col("offset") * TOKEN_DTYPE.itemsize + 1
    num_bytes = col("length") * TOKEN_DTYPE.itemsize
    return pieces_df.withColumn(
        "ids", substring("ids", start_byte.cast("int"), num_bytes.cast("int"))
    )


class _TierQueues:
    """Pending pieces, with one queue per window tier, each sorted by length."""

    def __init__(self, windows: Sequence[int]):
        self.windows = windows
        self.waiting: list[list[Piece]] = [[] for _ in windows]

    def route(self, piece: Piece) -> None:
        insort(self.waiting[bisect_left(self.windows, piece.length)], piece)

    def take(self, capacity: int) -> Piece | None:
        """Pop the longest piece that fits, else a prefix of the shortest. Return None if empty."""
        for tier in reversed(self.waiting):
            if num_fitting := bisect_left(tier, (capacity + 1,)):
                return tier.pop(num_fitting - 1)
        for tier in self.waiting:
            if tier:
                length, doc_index, start = tier.pop(0)
                self.route(Piece(length - capacity, doc_index, start + capacity))
                return Piece(capacity, doc_index, start)
        return None


def pack_into_tiers(doc_lengths: Sequence[int], windows: Sequence[int]) -> list[Pack]:
    """Route documents to tiers by length and pack them. `windows` must be sorted ascending."""
    queues = _TierQueues(windows)
    max_window = windows[-1]
    for doc_index, length in enumerate(doc_lengths):
        for start in range(0, length, max_window):
            queues.route(Piece(min(max_window, length - start), doc_index, start))
    packs = []
    for window, tier in reversed(list(zip(windows, queues.waiting))):
        while tier:
            pieces, num_tokens = [], 0
            while num_tokens < window and (piece := queues.take(window - num_tokens)):
                pieces.append(piece)
                num_tokens += piece.length
            packs.append(Pack(windows[bisect_left(windows, num_tokens)], pieces))
    return packs


def plan_balanced_steps(
    packs: Sequence[Pack], windows: Sequence[int], ranks: int
) -> Iterator[list[tuple[int, Pack]]]:
    """Yield training steps as lists of (rank, pack) assignments.

    Each rank gets as many packs as fit in the largest window, except in a tier's last step.
    """
    for window in windows:
        tier = sorted(
            (pack for pack in packs if pack.window == window), key=lambda p: -p.cost
        )
        packs_per_step = ranks * (windows[-1] // window)
        for start in range(0, len(tier), packs_per_step):
            yield _assign_to_ranks(tier[start : start + packs_per_step], ranks)


def _assign_to_ranks(packs: Sequence[Pack], ranks: int) -> list[tuple[int, Pack]]:
    """Assign one pack per rank in each round, giving the costliest to the least-loaded rank.

    `packs` must be sorted by descending cost.
    """
    loads, assignments = [0] * ranks, []
    for start in range(0, len(packs), ranks):
        for rank, pack in zip(
            sorted(range(ranks), key=loads.__getitem__), packs[start:]
        ):
            loads[rank] += pack.cost
            assignments.append((rank, pack))
    return assignments


def _encode_pool(tokenizer: ByteBpe, pool: pa.RecordBatch, end_id: int) -> Ragged:
    encoded_batches = (
        tokenizer.encode_all(batch["text"]) for batch in rebatch_by_bytes([pool])
    )
    return concat_ragged(
        _append_end_token(token_ids, end_id) for token_ids in encoded_batches
    )


def _append_end_token(token_ids: Ragged, end_id: int) -> Ragged:
    return Ragged(
        np.insert(token_ids.values, token_ids.offsets[1:], end_id),
        sizes_to_offsets(token_ids.sizes + 1),
    )


def _build_sequence_batch(
    assignments: list[tuple], token_ids: Ragged, doc_ids: pa.Array
) -> pa.RecordBatch:
    """Build a record batch of sequences from (sequence_id, step, rank, pack) assignments."""
    sequence_ids, steps, ranks, packs = zip(*assignments)
    lengths, doc_indices, starts = np.array(
        [piece for pack in packs for piece in pack.pieces]
    ).T
    pieces = Ragged(doc_indices, sizes_to_offsets([len(pack.pieces) for pack in packs]))
    piece_offsets = sizes_to_offsets(lengths)
    sequence_offsets = piece_offsets[pieces.offsets]
    source_offsets = (token_ids.offsets[doc_indices] + starts).tolist()
    packed_ids = np.concatenate(
        [
            token_ids.values[offset:][:size]
            for offset, size in zip(source_offsets, lengths)
        ]
    )
    piece_fields = {
        "doc_id": doc_ids.take(doc_indices),
        "start": starts,
        "length": lengths,
        "doc_tokens": token_ids.sizes[doc_indices],
        "offset": piece_offsets[:-1] - sequence_offsets[pieces.owners],
    }
    return pa.record_batch(
        {
            "sequence_id": pa.array(sequence_ids, pa.int64()),
            "window": pa.array([pack.window for pack in packs], pa.int32()),
            "step": pa.array(steps, pa.int64()),
            "rank": pa.array(ranks, pa.int32()),
            "ids": ragged_to_arrow(Ragged(packed_ids, sequence_offsets)),
            "pieces": ragged_to_list_array(
                Ragged(pa.record_batch(piece_fields).to_struct_array(), pieces.offsets)
            ),
        }
    )
