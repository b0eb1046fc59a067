"""A byte-level BPE tokenizer that loads a tokenizer.json file and encodes batches of texts."""

import gc
import json
import os
import string
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from carelake.llm.arrays import Ragged, sizes_to_offsets, concat_ragged
from carelake.llm.batches import (
    Words,
    build_byte_mask,
    ragged_to_arrow,
    arrow_to_ragged,
)

# Token ids are transferred and stored as little-endian unsigned 32-bit integers.
TOKEN_DTYPE = np.dtype("<u4")

# Bytes that map to themselves in byte-level vocabularies. The rest map to code points from U+0100.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

# No token spans a visible character followed by one of BLANKS, or a letter followed by one of MARKS.
BLANKS, MARKS = " \n", ".,"

# Per-task word cache limit. Above it, the least frequently used words are evicted down to half.
CACHED_WORDS = 200_000
WORDS_PER_CALL = 256


def get_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to $TOKENIZER_DIR."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))


class ByteBpe:
    """Encodes like the tokenizers library, without adding special tokens, truncating or padding.

    The tokenizer.json is read once on the driver and serialized with the tasks.
    """

    def __init__(self, path: str):
        self._definition = Path(path).read_text("utf-8")
        config = json.loads(self._definition)
        if not _is_plain_byte_bpe(config):
            raise ValueError(
                f"{path} is not a byte-level BPE that leaves its input unchanged."
            )
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self.longest_marker = max(map(len, added_tokens), default=0)
        self.spellings = _build_decode_table(config["model"]["vocab"] | added_tokens)
        self._model: Tokenizer | None = None
        self._known_words = pa.array([], pa.string())
        self._known_ids = Ragged(np.zeros(0, TOKEN_DTYPE), sizes_to_offsets([]))
        self._times_met = np.zeros(0, np.int32)

    def encode(self, text: str) -> np.ndarray:
        if self._model is None:
            self._model = _load_single_threaded_tokenizer(self._definition)
        (encoding,) = self._model.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoding.ids, TOKEN_DTYPE)

    def encode_all(self, texts: pa.Array) -> Ragged:
        """Return each text's token ids. Only words missing from the task's cache are tokenized."""
        data = arrow_to_ragged(texts)
        words = Words.cut(data, _find_safe_split_points(data.values))
        if len(self._known_words) > CACHED_WORDS:
            self._forget_rare_words()
        cache_indices = np.full(len(words.vocabulary), -1)
        # Build the hash table on the batch vocabulary, since it is smaller than the cache.
        matches = pc.index_in(self._known_words, words.vocabulary)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        new_words = words.vocabulary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known_words) + np.arange(
            len(new_words)
        )
        self._known_words = pa.concat_arrays([self._known_words, new_words])
        self._known_ids = concat_ragged(
            [self._known_ids, self._encode_words(new_words)]
        )
        self._times_met = np.pad(self._times_met, (0, len(new_words)))
        self._times_met[cache_indices] += 1
        return words.texts.substitute(self._known_ids.take(cache_indices))

    def spell(self, ids: np.ndarray) -> bytes:
        return self.spellings.take(ids).values.tobytes()

    def _forget_rare_words(self) -> None:
        top_indices = np.argsort(self._times_met, kind="stable")[-(CACHED_WORDS // 2) :]
        self._known_words = self._known_words.take(top_indices)
        self._known_ids = self._known_ids.take(top_indices)
        self._times_met = self._times_met[top_indices]

    def _encode_words(self, words: pa.Array) -> Ragged:
        """Return each word's token ids. Adjacent words that cannot merge are encoded together."""
        data = arrow_to_ragged(words)
        is_boundary = np.append(~_find_safe_split_points(data.values), True)[
            data.offsets
        ]
        is_boundary[::WORDS_PER_CALL] = True
        chunks = ragged_to_arrow(
            Ragged(data.values, data.offsets[is_boundary]), pa.string()
        ).to_pylist()
        ids = np.concatenate([np.zeros(0, TOKEN_DTYPE), *map(self.encode, chunks)])
        return Ragged(
            ids,
            np.searchsorted(sizes_to_offsets(self.spellings.sizes[ids]), data.offsets),
        )


def _load_single_threaded_tokenizer(tokenizer_json: str) -> Tokenizer:
    # Free any tokenizers that earlier tasks on this worker left in reference cycles.
    gc.collect()
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _is_plain_byte_bpe(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        (model["type"], pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (config["normalizer"] or pre_tokenizer["add_prefix_space"])
        and not (model.get("dropout") or model.get("ignore_merges"))
        and all(_is_plain_added_token(token) for token in config["added_tokens"])
    )


def _is_plain_added_token(token: dict) -> bool:
    is_context_sensitive = token["lstrip"] or token["rstrip"] or token["single_word"]
    content = token["content"]
    return (
        content.isascii()
        and not is_context_sensitive
        and not set(content) & set(BLANKS + MARKS)
    )


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask of bytes where the tokenizer starts a new word regardless of wider context."""
    is_letter = build_byte_mask(string.ascii_letters.encode())
    is_blank = build_byte_mask(BLANKS.encode())
    is_visible = build_byte_mask(range(0x21, 0x7F))
    positions = np.flatnonzero(build_byte_mask((BLANKS + MARKS).encode())[data[2:]]) + 2
    prev_bytes = data[positions - 1]
    # No two-byte character from U+00C0 onwards is whitespace.
    after_visible = (
        is_visible[prev_bytes] | build_byte_mask(range(0xC3, 0xE0))[data[positions - 2]]
    )
    is_start = np.zeros(len(data), bool)
    is_start[positions] = np.where(
        is_blank[data[positions]], after_visible, is_letter[prev_bytes]
    )
    return is_start


def _build_decode_table(vocabulary: dict[str, int]) -> Ragged:
    """Build a lookup table from token id to raw bytes."""
    non_printable = (byte for byte in range(256) if byte not in PRINTABLE_BYTES)
    codepoint_to_byte = dict(enumerate(non_printable, start=0x100))
    token_bytes = [b""] * (max(vocabulary.values()) + 1)
    for token, token_id in vocabulary.items():
        token_bytes[token_id] = token.translate(codepoint_to_byte).encode("latin-1")
    return arrow_to_ragged(pa.array(token_bytes))
