"""NBSVM quality classifier: a support vector machine on naive Bayes features.

Follows Wang and Manning, "Baselines and Bigrams" (2012). Each text is represented by binary hashed
n-gram features. Each feature is scaled by its log-count ratio between the two classes, computed
over all labelled rows. A linear model with hinge loss is then fitted to a bounded sample of those
rows by dual coordinate descent (Hsieh et al., 2008).
"""

import string
import warnings
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, xxhash64

from carelake.llm.arrays import (
    Ragged,
    unique_counts,
    mix64,
    sizes_to_offsets,
    concat_ranges,
)
from carelake.llm.batches import (
    Batches,
    Words,
    rebatch_by_bytes,
    groups,
    hash_strings,
    map_slices,
    ragged_to_arrow,
    arrow_to_ragged,
)
from carelake.llm.frames import (
    select_id_and_text,
    limit_arrow_batch_size,
    broadcast_or_salted_join,
    sanitize_text,
)
from carelake.llm.shingles import to_sorted_sets, hash_ngrams
from carelake.storage.scratch import materialize, scratch_scope

FEATURE_BITS = 20
NUM_FEATURES = 1 << FEATURE_BITS

WORD_WIDTHS, SHAPE_WIDTHS = (1, 2), (1, 2, 3)

# Features are binary, so the fraction of repeated trigrams is unary-encoded in this many levels.
REPETITION_LEVELS = 32


class QualityModel(NamedTuple):
    """A trained NBSVM. `weights` holds each feature's log-count ratio times its SVM weight."""

    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> pa.Array:
        """Return each text's margin mapped to [0, 1], with 0.5 on the decision boundary."""
        features = extract_features(texts)
        margins = features.sums(self.weights[features.values].astype(float)) + self.bias
        return pa.array((1 + np.tanh(margins)) / 2)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    sample_rows: int = 10_000,
    sample_features: int = 16_000_000,
    min_documents: int = 3,
    cost: float = 0.1,
) -> QualityModel:
    """Train a model on the `text` of documents whose `doc_id` is labelled 0 or 1 in `labels`.

    The SVM is fitted to at most `sample_rows` rows, sampled by id hash, or fewer if the sample
    would exceed roughly `sample_features` non-zero features. Features that occur in fewer than
    `min_documents` labelled rows are dropped. Null labels, null ids, ids with conflicting labels
    and extra columns are ignored. Documents are not deduplicated. With no training examples,
    all scores are 0.5.
    """
    with scratch_scope():
        valid_labels = materialize(_get_consistent_labels(labels, label_col), "labels")
        examples = broadcast_or_salted_join(
            select_id_and_text(docs), valid_labels, ["doc_id"], "inner"
        )
        counts = _count_features_by_class(examples)
        row_budget = sample_features * examples.count() // max(1, counts.sum())
        ratios = compute_log_count_ratios(counts, min_documents)
        features, targets = _sample_examples(
            examples, min(sample_rows, max(1, int(row_budget))), ratios != 0
        )
    weights, bias = fit_linear_svm(features, ratios, targets, cost)
    return QualityModel((weights * ratios).astype(np.float32), bias)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace `score`, in [0, 1], and `predicted`, which is 1 when the score is >= 0.5.

    The score depends only on the full `text`. Null or empty text has no features and is scored
    by the bias alone. All rows and all other columns are preserved.
    """
    scored = limit_arrow_batch_size(docs).withColumn("score", _predict_score(model))
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows whose text scores at least `min_score`, unchanged."""
    return limit_arrow_batch_size(docs).filter(_predict_score(model) >= min_score)


def extract_features(texts: pa.Array) -> Ragged:
    """Return each text's distinct features: word n-grams, word-shape n-grams and repetition."""
    vocabulary, word_ids = Words.between_spaces(texts)
    words = Ragged(
        hash_strings(pc.utf8_lower(vocabulary))[word_ids.values], word_ids.offsets
    )
    shapes = Ragged(
        mix64(hash_strings(_to_word_shapes(vocabulary)))[word_ids.values],
        word_ids.offsets,
    )
    trigrams = hash_ngrams(words, 3)
    repeats = trigrams.sizes - to_sorted_sets(trigrams).sizes
    levels = REPETITION_LEVELS * repeats // np.maximum(trigrams.sizes, 1)
    feature_groups = [
        *(hash_ngrams(words, width) for width in WORD_WIDTHS),
        *(hash_ngrams(shapes, width) for width in SHAPE_WIDTHS),
        Ragged(mix64(concat_ranges(0 * levels, levels)), sizes_to_offsets(levels)),
    ]
    keys = [
        group.owners << FEATURE_BITS | group.values.view(int) & NUM_FEATURES - 1
        for group in feature_groups
    ]
    keys, _ = unique_counts(np.concatenate(keys))
    features = (keys & NUM_FEATURES - 1).astype(np.int32)
    return Ragged.from_owners(features, keys >> FEATURE_BITS, len(texts))


def compute_log_count_ratios(counts: np.ndarray, min_documents: int) -> np.ndarray:
    """Compute log-count ratios from (class, feature) document counts. Rare features get 0."""
    ratios = np.zeros(counts.shape[1])
    is_frequent = counts.sum(axis=0) >= min_documents
    smoothed = counts[:, is_frequent] + 1.0
    negative, positive = np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
    ratios[is_frequent] = positive - negative
    return ratios


def fit_linear_svm(
    features: Ragged,
    scales: np.ndarray,
    targets: np.ndarray,
    cost: float,
    tolerance: float = 0.1,
    max_passes: int = 1000,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimise (|w|^2 + bias^2) / 2 + cost * total hinge loss.

    Each step solves the dual problem for one row. Rows whose dual variables stay at a bound leave
    the active set (shrinking). Training stops when a full pass finds no projected gradient larger
    than `tolerance` in magnitude.
    """
    weights = np.zeros(len(scales))
    bias = 0.0
    duals = np.zeros(features.rows)
    rng = np.random.default_rng(0)
    active = np.arange(features.rows)
    for _ in range(max_passes):
        max_gradient, updated_rows = 0.0, []
        for row in rng.permutation(active):
            feature_ids = features.row(row)
            values = targets[row] * scales[feature_ids]
            gradient = weights[feature_ids] @ values + targets[row] * bias - 1
            step = (
                min(max(duals[row] - gradient / (values @ values + 1), 0), cost)
                - duals[row]
            )
            if step:
                duals[row] += step
                weights[feature_ids] += step * values
                bias += step * targets[row]
                max_gradient = max(max_gradient, abs(gradient))
                updated_rows.append(row)
        if max_gradient <= tolerance and len(active) == features.rows:
            break
        active = (
            np.array(updated_rows)
            if max_gradient > tolerance
            else np.arange(features.rows)
        )
    else:
        warnings.warn(
            f"The quality model has not converged in {max_passes} passes.", stacklevel=2
        )
    return weights, float(bias)


def _to_word_shapes(words: pa.Array) -> pa.Array:
    """Collapse each run of ASCII uppercase to A, of other letters to a and of digits to 0."""
    lowercase_bytes = string.ascii_lowercase.encode() + bytes(range(0x80, 0x100))
    char_classes = bytes.maketrans(
        lowercase_bytes + string.ascii_uppercase.encode() + string.digits.encode(),
        b"a" * len(lowercase_bytes) + b"A" * 26 + b"0" * 10,
    )
    data = arrow_to_ragged(words)
    shapes = np.frombuffer(data.values.tobytes().translate(char_classes), np.uint8)
    return ragged_to_arrow(Ragged(shapes, data.offsets).squeezed())


def _predict_score(model: QualityModel) -> Column:
    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return map_slices(model.score, texts)

    return score(sanitize_text())


def _get_consistent_labels(labels: DataFrame, label_col: str) -> DataFrame:
    return (
        labels.select(
            col("doc_id").cast("long"), col(label_col).cast("int").alias("label")
        )
        .filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
        .drop("highest")
    )


def _count_features_by_class(examples: DataFrame) -> np.ndarray:
    """Count documents per class and feature. Each task emits one row per stripe of its counts."""
    num_stripes = 256

    def count_features(batches: Batches) -> Batches:
        counts = np.zeros(2 * NUM_FEATURES, np.int64)
        for batch in rebatch_by_bytes(batches):
            features = extract_features(batch["text"])
            flat_indices = (
                batch["label"].to_numpy()[features.owners] * NUM_FEATURES
                + features.values
            )
            np.add.at(counts, flat_indices, 1)
        rows = Ragged(counts, np.arange(num_stripes + 1) * len(counts) // num_stripes)
        yield pa.record_batch(
            {"stripe": np.arange(num_stripes), "counts": ragged_to_arrow(rows)}
        )

    def merge_counts(batches: Batches) -> Batches:
        for (stripe,), chunks in groups(batches, "stripe"):
            parts = (
                arrow_to_ragged(chunk["counts"], np.int64).values.reshape(
                    len(chunk), -1
                )
                for chunk in chunks
            )
            sums = sum(part.sum(axis=0) for part in parts)
            yield pa.record_batch({"stripe": [stripe], "counts": [sums.tobytes()]})

    schema = "stripe long, counts binary"
    partial_counts = examples.mapInArrow(count_features, schema)
    totals = (
        partial_counts.repartition("stripe")
        .sortWithinPartitions("stripe")
        .mapInArrow(merge_counts, schema)
    )
    counts = np.zeros((num_stripes, 2 * NUM_FEATURES // num_stripes), np.int64)
    for stripe, sums in totals.collect():
        counts[stripe] = np.frombuffer(sums, np.int64)
    return counts.reshape(2, NUM_FEATURES)


def _sample_examples(
    examples: DataFrame, num_rows: int, feature_mask: np.ndarray
) -> tuple[Ragged, np.ndarray]:
    """Return the selected features and -1/+1 labels of the rows with the lowest id hashes."""

    def extract_selected_features(texts: pa.Array) -> pa.Array:
        all_features = extract_features(texts)
        return ragged_to_arrow(all_features.keep(feature_mask[all_features.values]))

    @arrow_udf("binary")
    def features_udf(texts: pa.Array) -> pa.Array:
        return map_slices(extract_selected_features, texts)

    examples = examples.withColumn("draw", xxhash64("doc_id"))
    max_hash = (
        examples.select("draw")
        .orderBy("draw")
        .limit(num_rows)
        .agg(F.max("draw"))
        .first()[0]
    )
    candidates = examples.filter(col("draw") <= max_hash)
    candidates = candidates.select(
        "draw", "label", features_udf("text").alias("features")
    )
    sample = candidates.orderBy("draw", "features").limit(num_rows).toArrow()
    targets = 2.0 * sample["label"].to_numpy() - 1
    return arrow_to_ragged(sample["features"].combine_chunks(), np.int32), targets
