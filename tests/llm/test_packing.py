"""Sequence packing tests: each token packed exactly once, full windows and balanced steps."""

import zlib
from collections import Counter, defaultdict

import numpy as np

from carelake.llm import packing, queries
from carelake.llm.tokenizer import TOKEN_DTYPE
from tests.compare import assert_same_rows
from tests.llm.corpus import documents, edge_case_rows, generate_words


def test_fills_large_windows_with_short_pieces_before_splitting():
    packs = packing.pack_into_tiers([16 + 11, 5, 13, 3, 6, 2, 4], [4, 8, 16])
    assert [
        (pack.window, [piece.length for piece in pack.pieces]) for pack in packs
    ] == [
        (16, [16]),
        (16, [13, 3]),
        (16, [11, 5]),
        (8, [6, 2]),
        (4, [4]),
    ]


def test_splits_piece_when_none_fits_remaining_capacity():
    first, remainder = packing.pack_into_tiers([10, 10], [4, 16])
    assert first.pieces == [(10, 1, 0), (6, 0, 0)] and remainder == (4, [(4, 0, 6)])


def test_steps_balance_tokens_and_cost_across_ranks(draw):
    windows = packing.CONTEXT_WINDOWS
    lengths = [int(draw.lognormvariate(6, 1)) + 1 for _ in range(5000)]
    steps = list(
        packing.plan_balanced_steps(
            packing.pack_into_tiers(lengths, windows), windows, ranks=4
        )
    )
    partial_steps, idle_fractions = 0, []
    for step in steps:
        assert len({pack.window for _, pack in step}) == 1
        tokens, costs = np.zeros(4), np.zeros(4)
        for rank, pack in step:
            tokens[rank] += pack.window
            costs[rank] += pack.cost
        partial_steps += set(tokens) != {2048}
        idle_fractions.append(1 - costs.mean() / costs.max())
    assert partial_steps <= len(windows) and np.mean(idle_fractions) < 0.01


def test_packs_each_token_exactly_once_for_edge_case_rows(
    spark, draw, tokenizer_path, library
):
    rows = [(n, " ".join(generate_words(draw, draw.randrange(90)))) for n in range(300)]
    rows += [(500, " ".join(generate_words(draw, 40_000))), *edge_case_rows(1000)]
    options = {"end_id": 7, "windows": (32, 128), "ranks": 2, "pool_bytes": 60_000}
    sequences = packing.pack_documents(
        documents(spark, rows), tokenizer_path, **options
    )
    pieces = packing.explode_pieces(sequences).collect()

    expected = Counter(
        (doc_id, position, token)
        for doc_id, text in rows
        for position, token in enumerate([*library.encode(text or "").ids, 7])
    )
    assert expected == Counter(
        (piece.doc_id, position, token)
        for piece in pieces
        for position, token in enumerate(
            np.frombuffer(piece.ids, TOKEN_DTYPE).tolist(), piece.start
        )
    )
    reordered = documents(spark, rows[::-1]).repartition(3)
    repacked = packing.pack_documents(reordered, tokenizer_path, **options)
    assert sorted(repacked.collect()) == sorted(sequences.collect())


def test_packs_sample_without_gaps(spark, sample_dir, sample_documents, library):
    tokens_by_doc = {
        row["doc_id"]: np.array([*library.encode(row["text"]).ids, 1], TOKEN_DTYPE)
        for row in sample_documents
    }
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    doc_offsets = defaultdict(int)
    sequence_lengths = defaultdict(int)
    windows = {}
    for piece in sorted(pieces):
        tokens = tokens_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            doc_offsets[piece.doc_id],
            len(tokens),
        )
        assert piece.ids_crc32 == zlib.crc32(tokens[piece.start :][: piece.length])
        doc_offsets[piece.doc_id] += piece.length
    assert_same_rows(
        doc_offsets.items(),
        [(doc_id, len(tokens)) for doc_id, tokens in tokens_by_doc.items()],
    )
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
        windows[piece.sequence_id] = piece.window
    assert set(windows.values()) == set(packing.CONTEXT_WINDOWS)
    assert all(
        sequence_lengths[sequence_id] <= window
        for sequence_id, window in windows.items()
    )
    assert (
        sum(
            sequence_lengths[sequence_id] < window
            for sequence_id, window in windows.items()
        )
        <= 1
    )


def test_empty_input_returns_no_sequences(spark, tokenizer_path):
    assert (
        packing.pack_documents(documents(spark, []), tokenizer_path, 1).collect() == []
    )
