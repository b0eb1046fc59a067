"""Tests for tree-based BPE encoding and decoding against the `tokenizers` library."""

import hashlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from carelake.llm import bpe, queries
from carelake.llm.tokenizer import TOKEN_DTYPE, ByteBpe, get_vocabulary_path
from tests.compare import assert_same_rows
from tests.llm.corpus import documents, edge_case_rows, generate_words, table

FRAGMENTS = [
    *" \n\t.,'!aé你🙂7  \x1c\x85",
    "  ",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
    "a" * 90,
]
tricky_texts = st.lists(st.sampled_from(FRAGMENTS), max_size=300).map("".join)


@pytest.fixture(scope="module")
def tokenizer(tokenizer_path):
    return ByteBpe(tokenizer_path)


def encode_token_ids(reference_tokenizer, text):
    return reference_tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(database=None, deadline=None, max_examples=150)
@given(
    st.lists(tricky_texts, min_size=1, max_size=12).map("".join), st.integers(8, 200)
)
def test_merged_leaves_match_full_text_encoding(tokenizer, library, text, leaf_bytes):
    leaves = [
        tokenizer.encode(leaf.decode())
        for leaf in bpe.split_into_leaves(text.encode(), leaf_bytes)
    ]
    assert bpe.merge_encoded_leaves(tokenizer, leaves).tolist() == encode_token_ids(
        library, text
    )


@settings(database=None, deadline=None, max_examples=150)
@given(st.lists(tricky_texts | st.text(), max_size=8))
def test_word_deduplication_preserves_encoding(tokenizer, library, texts):
    ids = tokenizer.encode_all(pa.array(texts, pa.string()))
    assert [ids.row(n).tolist() for n in range(ids.rows)] == [
        encode_token_ids(library, t) for t in texts
    ]


def test_cache_eviction_preserves_encoding(draw, tokenizer_path, library, monkeypatch):
    monkeypatch.setattr("carelake.llm.tokenizer.CACHED_WORDS", 100)
    small_cache_tokenizer = ByteBpe(tokenizer_path)
    for _ in range(20):
        text = " ".join(generate_words(draw, 300))
        assert small_cache_tokenizer.encode_all(
            pa.array([text])
        ).values.tolist() == encode_token_ids(library, text)


def test_edge_case_and_long_texts_round_trip(spark, draw, tokenizer_path, library):
    long_texts = [
        " ".join(generate_words(draw, 30_000)),
        "b" + "a" * 20_001,
        "!" + " " * 5_001 + "x",
        "".join(draw.choices("你好世界🙂0123456789", k=9_000)),
        "".join(draw.choices(FRAGMENTS, k=4_000)),
    ]
    rows = [
        *enumerate(long_texts),
        (1, long_texts[1]),
        (None, long_texts[2]),
        *edge_case_rows(100),
    ]
    encoded = bpe.encode_documents(
        documents(spark, rows), tokenizer_path, leaf_bytes=700
    )
    decoded = bpe.decode_documents(encoded, tokenizer_path).collect()
    assert_same_rows(
        [
            (doc_id, np.frombuffer(ids, TOKEN_DTYPE).tolist(), text)
            for doc_id, ids, text in decoded
        ],
        [
            (doc_id, encode_token_ids(library, text), text or "")
            for doc_id, text in rows
        ],
    )


def test_decoding_arbitrary_ids_matches_reference(spark, draw, tokenizer_path, library):
    id_lists = [draw.choices([*range(90, 260), 50_256, 70_000], k=n) for n in range(60)]
    rows = [(np.array(ids, TOKEN_DTYPE).tobytes(), "old") for ids in id_lists] + [
        (None, None)
    ]
    encoded = table(spark, rows, {"blob": pa.binary(), "text": pa.string()})
    decoded = bpe.decode_documents(
        encoded.withColumn("ids", encoded.blob), tokenizer_path
    )
    expected = [
        library.decode(ids, skip_special_tokens=False) for ids in [*id_lists, []]
    ]
    assert_same_rows(decoded.select("text"), zip(expected))


def test_sample_digests_match_reference(spark, sample_dir, sample_documents, library):
    def build_expected_row(doc_id, text, **_):
        ids = np.array(encode_token_ids(library, text), TOKEN_DTYPE)
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(x).hexdigest() for x in (ids, text.encode())),
        )

    expected = [build_expected_row(**row) for row in sample_documents]
    assert_same_rows(queries.token_round_trip(spark, sample_dir), expected)


def test_empty_input_returns_no_rows(spark, tokenizer_path):
    encoded = bpe.encode_documents(documents(spark, []), tokenizer_path)
    assert bpe.decode_documents(encoded, tokenizer_path).collect() == []


def test_rejects_tokenizer_that_alters_input():
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe(get_vocabulary_path("word_bpe_49k.json"))
