"""Tests for the helpers that rebatch Arrow data within tasks."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from carelake.llm.batches import (
    ROW_OVERHEAD_BYTES,
    rebatch_by_bytes,
    groups,
    ragged_to_arrow,
    arrow_to_ragged,
    rebatch_by_key,
)

no_database = settings(database=None, deadline=None)


def make_text_batches(texts: list[list[str]]) -> list[pa.RecordBatch]:
    return [
        pa.record_batch({"text": pa.array(batch_texts, pa.string())})
        for batch_texts in texts
    ]


@no_database
@given(st.lists(st.lists(st.text(max_size=200))), st.integers(1, 600))
def test_rebatch_by_bytes_preserves_rows_and_order_within_limit(texts, max_bytes):
    rebatched = [
        batch["text"].to_pylist()
        for batch in rebatch_by_bytes(make_text_batches(texts), max_bytes)
    ]
    assert sum(rebatched, []) == sum(texts, [])
    for batch_texts in rebatched:
        assert (
            len(batch_texts) == 1
            or 0
            < sum(len(text.encode()) + ROW_OVERHEAD_BYTES for text in batch_texts)
            <= max_bytes
        )


@no_database
@given(st.lists(st.binary()), st.integers(0, 3))
def test_sliced_column_round_trips_through_ragged(values, offset):
    column = pa.array(values, pa.binary())[offset:]
    assert ragged_to_arrow(arrow_to_ragged(column)).to_pylist() == values[offset:]


def test_groups_span_batches_and_are_never_split():
    keys = np.repeat([3, 5, 8, 9], [1, 12, 2, 9])
    batches = pa.table({"key": keys, "text": ["x" * 1_000_000] * len(keys)}).to_batches(
        5
    )
    group_sizes = {key: sum(map(len, runs)) for (key,), runs in groups(batches, "key")}
    assert group_sizes == {3: 1, 5: 12, 8: 2, 9: 9}
    keys_per_batch = [
        set(batch["key"].to_pylist()) for batch in rebatch_by_key(batches, "key")
    ]
    assert len(keys_per_batch) > 1 and sorted(
        key for batch_keys in keys_per_batch for key in batch_keys
    ) == list(group_sizes)
