"""Language identification tests: lattice marginalization, held-out accuracy and edge cases."""

import numpy as np
import pyarrow as pa
import pytest

from carelake.llm import frames, language, queries
from carelake.llm.batches import arrow_to_ragged
from carelake.llm.lattice import Lattice, Trie
from carelake.llm.tokenizer import get_vocabulary_path
from tests.compare import assert_same_rows
from tests.llm.corpus import documents

PIECES = [b"a", b"b", b"ab", b"ba", b"aab", b"abab", b"bbbb"]

# Synthetic training sentences.
TRAINING_TEXTS = {
    "en": "the weather is nice and the children are playing with their friends",
    "de": "das Wetter ist schön und die Kinder spielen mit ihren Freunden",
    "ru": "погода хорошая и дети играют со своими друзьями",
    "zh": "天气很好孩子们在和朋友们一起玩",
}


@pytest.fixture
def pieces_path():
    return get_vocabulary_path(queries.LANGUAGE_PIECES_FILE)


def segmentations(word):
    if not word:
        yield []
    for piece_id, piece in enumerate(PIECES):
        if word.startswith(piece):
            yield from ([piece_id, *rest] for rest in segmentations(word[len(piece) :]))


def test_lattice_marginalizes_over_all_segmentations(draw):
    words = [bytes(draw.choices(b"ab", k=draw.randrange(1, 12))) for _ in range(40)]
    trie = Trie.of(PIECES)
    weights = np.arange(1.0, 41)
    probs = np.random.default_rng(0).dirichlet(np.ones(trie.size), size=2).T
    likelihoods, counts = [], np.zeros(trie.size)
    for word, weight in zip(words, weights):
        paths = [(path, probs[path].prod(axis=0)) for path in segmentations(word)]
        likelihoods.append(sum(prob for _, prob in paths))
        for path, prob in paths:
            np.add.at(counts, path, weight * prob[0] / likelihoods[-1][0])
    lattice = Lattice(arrow_to_ragged(pa.array(words)), trie)
    assert lattice.log_likelihoods(np.log(probs)) == pytest.approx(np.log(likelihoods))
    assert lattice.expected_counts(np.log(probs[:, 0]), weights) == pytest.approx(
        counts
    )


def test_held_out_accuracy_meets_threshold(spark, sample_dir, sample_documents):
    labels = {row["doc_id"]: row["lang"] for row in sample_documents}
    predictions = queries.document_languages(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(labels)
    assert all(0 <= row.score <= 1 for row in predictions)
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        > 0.99
    )


def test_edge_case_predictions_depend_only_on_full_text(spark, pieces_path):
    training_rows = [(1, text, lang) for lang, text in TRAINING_TEXTS.items()] * 20
    training_rows += [(None, None, "en"), (2, "der die das " * 99, None)]
    model = language.train_language_model(
        documents(spark, training_rows, "lang"), pieces_path
    )
    expected = {
        "THE FRIENDS!!! 123": "en",
        "Друзья играют": "ru",
        "孩子们很好" * 20_000: "zh",
        "the children " * 2_000 + "die Kinder spielen " * 30_000: "de",
        None: "und",
        "": "und",
        "12 + 3 🙂 ́": "und",
    }
    docs = documents(spark, [(None, text, "ru") for text in expected] * 2, "lang")
    predictions = language.identify_languages(docs, model)
    assert predictions.columns == docs.columns
    assert_same_rows(
        predictions.selectExpr("text", "lang_pred", "round(score)"),
        [(text, lang, float(lang != "und")) for text, lang in expected.items()] * 2,
    )
    filtered = language.keep_identified(docs, model, wanted=["en"])
    assert_same_rows(
        filtered.select("text", "score"), [("THE FRIENDS!!! 123", "extra")] * 2
    )


def test_training_and_inference_set_default_arrow_batch_size(spark, pieces_path):
    ((config_key, batch_size),) = frames.ARROW_DEFAULTS.items()
    docs = documents(spark, [(1, TRAINING_TEXTS["en"], "en")], "lang")
    spark.conf.unset(config_key)
    model = language.train_language_model(docs, pieces_path, 1)
    assert spark.conf.get(config_key) == batch_size
    for transform in (language.identify_languages, language.keep_identified):
        spark.conf.unset(config_key)
        transform(docs, model)
        assert spark.conf.get(config_key) == batch_size


def test_language_ties_break_alphabetically(spark, pieces_path):
    docs = documents(spark, [(1, "same", "b"), (2, "same", "a")], "lang")
    predictions = language.identify_languages(
        docs, language.train_language_model(docs, pieces_path, 1)
    )
    assert_same_rows(predictions.select("lang_pred", "score"), [("a", 0.5)] * 2)


@pytest.mark.parametrize("rows", [[], [(1, "unlabelled", None)]])
def test_language_is_undetermined_without_labels(spark, pieces_path, rows):
    docs = documents(spark, rows, "lang")
    model = language.train_language_model(docs, pieces_path, 1)
    predictions = language.identify_languages(docs, model)
    assert_same_rows(
        predictions.select("lang_pred", "score"), [("und", 0.0)] * len(rows)
    )
    assert language.keep_identified(docs, model).count() == len(rows)
