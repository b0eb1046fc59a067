"""Language identification using unigram models marginalised over all segmentations.

All languages share one fixed, public vocabulary of subword pieces; only the piece probabilities
are learned, per language, by expectation maximisation (as in Kudo, 2018). A text's likelihood is
the sum over all its segmentations, computed with the forward algorithm. No piece spans two words,
so the sum factorises over words, and both training and scoring process only distinct words.

A word is a lowercased run of letters with a leading space. To support scripts without spaces, words
are split every MAX_WORD_BYTES bytes, so every letter still contributes to the score.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from carelake.llm.arrays import Ragged, unique_counts, sizes_to_offsets, concat_ranges
from carelake.llm.batches import (
    Batches,
    Words,
    rebatch_by_bytes,
    rebatch_by_weight,
    groups,
    map_slices,
    ragged_to_arrow,
    arrow_to_ragged,
)
from carelake.llm.frames import limit_arrow_batch_size, sanitize_text
from carelake.llm.lattice import Lattice, Trie, read_pieces
from carelake.storage.scratch import materialize, scratch_scope

UNDETERMINED = "und"
MAX_WORD_BYTES = 256

# The model is shipped in task closures; this limit caps it at a few hundred megabytes.
MAX_LANGUAGES = 512

# Size budget per lattice: number of states times number of languages scored.
LATTICE_CELLS = 1 << 20


class LanguageModel(NamedTuple):
    """Per-language unigram models. `log_probabilities` has shape (pieces, languages)."""

    trie: Trie
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return log-likelihoods with shape (texts, languages)."""
        words, occurrences = extract_words(texts)
        chunks = _rebatch_for_lattice(
            [pa.record_batch({"word": words})], len(self.languages)
        )
        lattices = (
            Lattice(arrow_to_ragged(chunk["word"]), self.trie) for chunk in chunks
        )
        word_scores = [
            lattice.log_likelihoods(self.log_probabilities) for lattice in lattices
        ]
        word_scores = np.concatenate([np.zeros((0, len(self.languages))), *word_scores])
        return np.column_stack(
            [occurrences.sums(scores[occurrences.values]) for scores in word_scores.T]
        )

    def predict(self, texts: pa.Array) -> pa.StructArray:
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        label_indices = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            log_joint = (self.log_likelihoods(texts) + self.log_priors)[has_letter]
            label_indices[has_letter] = log_joint.argmax(axis=1)
            scores[has_letter] = 1 / np.exp(
                log_joint - log_joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
        labels = pa.array([*self.languages, UNDETERMINED]).take(label_indices)
        return pa.record_batch({"lang_pred": labels, "score": scores}).to_struct_array()


def train_language_model(
    docs: DataFrame, pieces_path: str, passes: int = 3, smoothing: float = 0.01
) -> LanguageModel:
    """Train a model on the full `text` of every row with a non-null `lang`.

    Duplicate rows are counted each time, null and empty texts contribute only to the priors, and
    other columns are ignored. If there are no labelled rows, the model has no languages.
    """
    docs = limit_arrow_batch_size(docs)
    trie = Trie.of(read_pieces(pieces_path))
    labelled = docs.select(
        col("lang").cast("string"), sanitize_text().alias("text")
    ).dropna()
    doc_counts = dict(sorted(labelled.groupBy("lang").count().take(MAX_LANGUAGES + 1)))
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values.")
    log_probabilities = np.full((trie.size, len(doc_counts)), -np.log(trie.size))
    with scratch_scope():
        word_counts = materialize(_count_words(labelled, list(doc_counts)), "words")
        for _ in range(passes):
            counts = (
                _compute_expected_counts(word_counts, trie, log_probabilities)
                + smoothing
            )
            log_probabilities = np.log(counts / counts.sum(axis=0))
    return LanguageModel(
        trie, list(doc_counts), np.log(list(doc_counts.values())), log_probabilities
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace `lang_pred` and its posterior probability `score`, using only `text`.

    Null texts and texts without letters get `und` and a score of 0, as do all texts if the model
    has no languages. Ties go to the language that sorts first. All rows and other columns are kept.
    """
    docs = limit_arrow_batch_size(docs)
    prediction = _predict_language(model)
    return docs.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


def keep_identified(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    wanted: list[str] | None = None,
) -> DataFrame:
    """Filter to rows predicted to be in a `wanted` language with at least `min_score`.

    Rows are returned unchanged. `wanted` defaults to all of the model's languages; with that
    default, a model with no languages drops only texts without letters.
    """
    if not model.languages and wanted is None:
        return docs.filter(sanitize_text().rlike(r"\p{L}"))
    docs = limit_arrow_batch_size(docs)
    prediction = _predict_language(model)
    is_wanted = prediction["lang_pred"].isin(
        model.languages if wanted is None else wanted
    )
    return docs.filter(is_wanted & (prediction["score"] >= min_score))


def extract_words(texts: pa.Array) -> Words:
    """Tokenise texts into space-prefixed words as bytes, split every MAX_WORD_BYTES bytes."""
    terms, occurrences = Words.lower_case_terms(texts, with_digits=False)
    prefixed = arrow_to_ragged(pc.binary_join_element_wise("", terms, " "))
    chunk_counts = -(-prefixed.sizes // MAX_WORD_BYTES)
    starts = np.repeat(
        prefixed.offsets[:-1], chunk_counts
    ) + MAX_WORD_BYTES * concat_ranges(0 * chunk_counts, chunk_counts)
    words = ragged_to_arrow(
        Ragged(prefixed.values, np.append(starts, len(prefixed.values)))
    )
    return Words(
        words,
        occurrences.substitute(
            Ragged(np.arange(len(starts)), sizes_to_offsets(chunk_counts))
        ),
    )


def _predict_language(model: LanguageModel) -> Column:
    @arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        return map_slices(model.predict, texts)

    return predict(sanitize_text())


def _rebatch_for_lattice(batches: Batches, num_languages: int) -> Batches:
    return rebatch_by_weight(
        batches,
        LATTICE_CELLS // num_languages,
        lambda b: arrow_to_ragged(b["word"]).sizes + 1,
    )


def _count_words(labelled: DataFrame, languages: list[str]) -> DataFrame:
    def count_words(batches: Batches) -> Batches:
        for batch in rebatch_by_bytes(batches):
            words, occurrences = extract_words(batch["text"])
            language_ids = (
                pc.index_in(batch["lang"], pa.array(languages))
                .to_numpy()
                .astype(np.int64)
            )
            keys, counts = unique_counts(
                language_ids[occurrences.owners] << 32 | occurrences.values
            )
            word_column = words.take(keys & 0xFFFFFFFF)
            yield pa.record_batch(
                {"language": keys >> 32, "word": word_column, "count": counts}
            )

    counts = labelled.mapInArrow(count_words, "language long, word binary, count long")
    return counts.groupBy("language", "word").agg(F.sum("count").alias("count"))


def _compute_expected_counts(
    word_counts: DataFrame, trie: Trie, log_probabilities: np.ndarray
) -> np.ndarray:
    """Run one E-step over all words. Data collected to the driver is bounded by the model size."""

    def compute_partial_counts(batches: Batches) -> Batches:
        for (language_id,), language_batches in groups(batches, "language"):
            language_log_probs = log_probabilities[:, language_id].copy()
            counts = np.zeros(trie.size)
            for chunk in _rebatch_for_lattice(language_batches, 4):
                lattice = Lattice(arrow_to_ragged(chunk["word"]), trie)
                counts += lattice.expected_counts(
                    language_log_probs, chunk["count"].to_numpy()
                )
            piece_ids = np.flatnonzero(counts)
            flat_indices = piece_ids * log_probabilities.shape[1] + language_id
            yield pa.record_batch({"cell": flat_indices, "count": counts[piece_ids]})

    partial_counts = word_counts.sortWithinPartitions("language").mapInArrow(
        compute_partial_counts, "cell long, count double"
    )
    flat_indices, sums = partial_counts.groupBy("cell").sum("count").toArrow().columns
    counts = np.zeros(log_probabilities.shape)
    counts.flat[flat_indices.to_numpy()] = sums.to_numpy()
    return counts
