"""Quality classifier tests: convergence, held-out accuracy and edge cases."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from carelake.llm import quality, queries
from carelake.llm.arrays import Ragged
from tests.brute_force import roc_auc
from tests.llm.corpus import documents, edge_case_rows, generate_words, table


def make_labels(spark, rows):
    return table(spark, rows, {"doc_id": pa.int64(), "quality": pa.int32()})


def test_log_count_ratios_apply_smoothing_and_skip_rare_features():
    ratios = quality.compute_log_count_ratios(
        np.array([[3, 0, 1], [1, 5, 0]]), min_documents=2
    )
    assert ratios == pytest.approx(
        [np.log((2 / 8) / (4 / 5)), np.log((6 / 8) / (1 / 5)), 0]
    )


def test_linear_svm_minimizes_regularized_hinge_loss():
    rng = np.random.default_rng(2)
    feature_mask = rng.random((80, 12)) < 0.4
    scales = rng.normal(size=12)
    labels = np.where(feature_mask[:, 0] ^ (rng.random(80) < 0.15), 1.0, -1.0)
    row_indices, features = np.nonzero(feature_mask)
    features = Ragged.from_owners(features, row_indices, 80)
    fitted = np.append(
        *quality.fit_linear_svm(features, scales, labels, 0.5, 1e-7, max_passes=10**5)
    )

    def loss(params):
        margins = labels * (feature_mask * scales @ params[:-1] + params[-1])
        return params @ params / 2 + 0.5 * np.maximum(1 - margins, 0).sum()

    assert all(
        loss(fitted + 0.003 * step) > loss(fitted)
        for step in rng.normal(size=(500, 13))
    )


def test_held_out_auc_and_accuracy_meet_thresholds(spark, samples):
    folder = samples / "sf0.1"
    scored = queries.quality_scores(spark, str(folder)).toArrow().to_pandas()
    assert len(scored) == 10_000 and scored.score.between(0, 1).all()
    assert (scored.predicted == (scored.score >= 0.5)).all()
    held_out = scored[scored.held_out].merge(
        pq.read_table(folder / "labels.parquet").to_pandas()
    )
    assert roc_auc(held_out.quality == 1, held_out.score) > 0.98
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() > 0.96


def test_scores_edge_case_rows_without_truncating_long_texts(spark, draw):
    # Odd-numbered documents contain synthetic spam.
    def make_text(length, is_spam=False):
        return ("$$$ " if is_spam else " ").join(generate_words(draw, length))

    rows = [(n, make_text(60, n % 2)) for n in range(200)] + edge_case_rows(1000)
    long_text = make_text(60_000)
    rows += [(500, long_text), (501, f"{long_text} {make_text(60, is_spam=True)}")]
    labels = [(n, 1 - n % 2) for n in range(150)] + [
        (0, 1),
        (2, 0),
        (None, 1),
        (4, None),
        (1000, 1),
    ]
    docs = documents(spark, rows)
    model = quality.train_quality_model(
        docs, make_labels(spark, labels), sample_rows=100
    )
    scored = quality.score_quality(docs, model)
    assert scored.columns == docs.columns
    scores = {row.doc_id: row.score for row in scored.collect()}
    assert all((scores[n] >= 0.5) == (n % 2 == 0) for n in range(200))
    assert scores[501] < scores[500] and 0 < scores[1000] == scores[1001] < 1
    assert quality.filter_by_quality(docs, model).count() == sum(
        scores[n] >= 0.5 for n, _ in rows
    )


@pytest.mark.parametrize("rows", [[], [(1, "unlabelled")]])
def test_scores_are_neutral_without_labels(spark, rows):
    docs = documents(spark, rows)
    model = quality.train_quality_model(docs, make_labels(spark, []))
    assert [row.score for row in quality.score_quality(docs, model).collect()] == [
        0.5
    ] * len(rows)
