"""Tests for the models: holdout accuracy, convergence to exact optima and absence of data leakage."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from carelake.models import segments
from carelake.models.anomalies import patient_anomaly_scores
from carelake.models.code_suggestions import procedure_code_suggestion
from carelake.models.denials import claim_denial_model
from carelake.models.forecast import (
    forecast_claims,
    monthly_claims_forecast,
    project_volume,
)
from carelake.models.future_spend import next_year_risk_model, predict_high_spend
from carelake.models.prices import fit_prices, procedure_price_fit
from carelake.models.segments import patient_segments
from carelake.quality.cleaning import read_clean
from carelake.specs import spec_sql
from tests.brute_force import roc_auc, log_loss
from tests.compare import assert_same_rows, query
from tests.rows import DAY, LATE, claim, exclusion_entry, patient, procedure


@pytest.fixture
def large_dir(samples) -> str:
    return str(samples / "sf0.1")


def to_pandas(df):
    return df.toArrow().to_pandas()


def compute_exact_prices(data_dir: str) -> dict[str, tuple[int, float]]:
    """Solve the dense normal equations and return each code's billed procedure count and price."""
    billed_amounts = Counter()
    visits = defaultdict(Counter)
    for _, patient_id, amount, day, *_ in query(
        data_dir, spec_sql("valid_claims")
    ).fetchall():
        billed_amounts[patient_id, day] += amount
    for _, patient_id, code, _, day, _ in query(
        data_dir, spec_sql("valid_procedures")
    ).fetchall():
        visits[patient_id, day][code] += 1
    codes = sorted({code for visit in visits.values() for code in visit})
    billed_keys = [key for key in visits if key[1] and key in billed_amounts]
    counts = np.array(
        [[visits[key][code] for code in codes] for key in billed_keys], float
    )
    weighted = counts.T / counts.sum(axis=1)
    prices = np.linalg.solve(
        weighted @ counts + np.eye(len(codes)),
        weighted @ [billed_amounts[key] for key in billed_keys] + 500,
    )
    return dict(zip(codes, zip(counts.sum(axis=0), prices)))


@pytest.mark.parametrize("solver", ["auto", "l-bfgs"])
def test_prices_match_least_squares_optimum(spark, dirty_dir, solver):
    clean = read_clean(spark, dirty_dir)
    expected = compute_exact_prices(dirty_dir)
    fitted = fit_prices(clean.claims, clean.procedures, solver).collect()
    assert sorted(row.procedure_code for row in fitted) == list(expected)
    for code, billed_count, price in fitted:
        assert (billed_count, price) == (
            expected[code][0],
            pytest.approx(expected[code][1], rel=1e-3),
        )


def test_price_fit_raises_when_not_converged(spark, dirty_dir):
    clean = read_clean(spark, dirty_dir)
    with pytest.raises(ArithmeticError, match="not converged"):
        fit_prices(clean.claims, clean.procedures, "l-bfgs", max_passes=1)


def test_segmentation_raises_when_not_converged(spark, dirty_dir, monkeypatch):
    monkeypatch.setattr(segments, "MAX_PASSES", 1)
    with pytest.raises(ArithmeticError, match="settled"):
        patient_segments(spark, dirty_dir)


def test_code_present_on_every_visit_is_priced(spark, tables):
    data_dir = tables(claims=[claim(claim_amount=900.0)], procedures=[procedure()])
    assert_same_rows(procedure_price_fit(spark, data_dir), [("X", 1, 700.0)])


def test_unbilled_code_keeps_default_price(spark, tables):
    data_dir = tables(
        procedures=[procedure(), procedure(procedure_code="", procedure_date=None)]
    )
    assert_same_rows(
        procedure_price_fit(spark, data_dir), [("X", 0, 500.0), ("", 0, 500.0)]
    )


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "sf0.1"])
def test_segments_converge_with_low_within_cluster_variance(spark, samples, size):
    segments_pdf = to_pandas(patient_segments(spark, str(samples / size)))
    totals_pdf = segments_pdf[
        ["total_claims", "total_claim_amount", "total_procedures"]
    ]
    features = np.column_stack([segments_pdf.age, np.log1p(totals_pdf)])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert segments_pdf.patient_id.is_unique and set(segments_pdf.segment) == set(
        range(6)
    )
    centroids = np.array(
        [features[segments_pdf.segment == segment].mean(axis=0) for segment in range(6)]
    )
    nearest_segments = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest_segments == segments_pdf.segment).mean() >= 0.95
    assert ((features - centroids[segments_pdf.segment]) ** 2).sum() <= 0.25 * (
        features**2
    ).sum()


@pytest.mark.parametrize("ages", [[40], [10, 11, 12, 13, 14, 90]])
def test_few_distinct_feature_vectors_get_separate_segments(spark, tables, ages):
    patients = [
        patient(f"P{n}", age=age) for n, age in enumerate(ages + ages[:1] * 200)
    ]
    segments_df = (
        patient_segments(spark, tables(patients=patients))
        .select("age", "segment")
        .distinct()
    )
    assert sorted(segment for _, segment in segments_df.collect()) == list(
        range(len(ages))
    )


def test_denial_model_beats_baseline_on_holdout_claims(spark, large_dir):
    scored_pdf = to_pandas(claim_denial_model(spark, large_dir))
    sql = f"""
        SELECT count(*) FILTER (year(claim_date) >= 2024), avg((claim_status = 'DENIED')::INTEGER)
            FILTER (year(claim_date) < 2024 AND claim_status IN ('APPROVED', 'DENIED'))
        FROM ({spec_sql("enriched_pairs")})"""
    [(holdout_count, training_denial_rate)] = query(large_dir, sql).fetchall()
    assert len(scored_pdf) == holdout_count
    assert scored_pdf.denial_probability.between(0, 1, inclusive="neither").all()
    decided_pdf = scored_pdf[scored_pdf.claim_status.isin(["APPROVED", "DENIED"])]
    is_denied = decided_pdf.claim_status == "DENIED"
    assert roc_auc(is_denied, decided_pdf.denial_probability) >= 0.68
    assert log_loss(is_denied, decided_pdf.denial_probability) < log_loss(
        is_denied, training_denial_rate
    )


@pytest.mark.parametrize("large_claims", ["DENIED", "APPROVED"])
def test_denial_score_ignores_status_of_scored_claim(spark, tables, large_claims):
    training_fields = {"claim_date": date(2023, 5, 1)}
    training = [
        claim(**training_fields),
        claim(claim_amount=9e4, claim_status=large_claims, **training_fields),
    ]
    holdout = [
        claim(claim_amount=9e4, claim_status=status)
        for status in ("APPROVED", "DENIED", None)
    ]
    data_dir = tables(patients=[patient(state=None)], claims=training * 20 + holdout)
    (probability,) = {
        row.denial_probability for row in claim_denial_model(spark, data_dir).collect()
    }
    assert 0.8 < probability < 1 if large_claims == "DENIED" else probability == 0.5


def test_risk_model_matches_or_beats_prior_year_spend_baseline(spark, large_dir):
    scored_pdf = to_pandas(next_year_risk_model(spark, large_dir))
    is_high_spend = scored_pdf.spend_2024 > 10_000
    probability = scored_pdf.risk_probability
    assert (
        scored_pdf.patient_id.is_unique
        and probability.between(0, 1, inclusive="neither").all()
    )
    assert (
        roc_auc(is_high_spend, probability)
        >= roc_auc(is_high_spend, scored_pdf.spend_2023) - 0.01
    )
    assert log_loss(is_high_spend, probability) < log_loss(
        is_high_spend, (scored_pdf.spend_2023 > 10_000).mean()
    )


def test_target_year_does_not_leak_into_risk_score(spark, dirty_dir):
    clean = read_clean(spark, dirty_dir)
    score_dfs = [
        predict_high_spend(
            clean.patients,
            clean.claims.where(F.year("claim_date") <= max_year),
            clean.procedures.where(F.year("procedure_date") <= max_year),
            2024,
        ).select("patient_id", "risk_probability")
        for max_year in (2023, 9999)
    ]
    assert_same_rows(*score_dfs)


def test_forecast_beats_seasonal_naive_baseline(spark, large_dir):
    sql = f"SELECT state, month, count(*) FROM ({spec_sql('enriched_pairs')}) GROUP BY ALL"
    counts = Counter({row[:2]: row[2] for row in query(large_dir, sql).fetchall()})
    error = naive_error = 0
    for state, month, actual, forecast in monthly_claims_forecast(
        spark, large_dir
    ).collect():
        assert actual == counts[state, month] and forecast >= 0
        error += abs(actual - forecast)
        naive_error += abs(actual - counts[state, month.replace("2024", "2023")])
    assert 0 < error <= 0.9 * naive_error


def test_holdout_months_do_not_leak_into_forecast(spark, dirty_dir):
    clean = read_clean(spark, dirty_dir)
    forecast_start = date(2024, 7, 1)
    forecast_dfs = [
        forecast_claims(clean.patients, claims_df, forecast_start).drop("actual_claims")
        for claims_df in (
            clean.claims,
            clean.claims.where(col("claim_date") < forecast_start),
        )
    ]
    assert_same_rows(*forecast_dfs)


def test_projection_extrapolates_seasonality_and_trend():
    history = {
        month: (10 + month % 12) * 2 ** (month // 12 + 2) for month in range(-24, 0)
    }
    assert project_volume(history, 3) == pytest.approx([40, 44, 48])
    assert project_volume({-1: 5, -2: 5}, 1) == pytest.approx([5])


def test_forecast_is_robust_to_outlier_date(large_dir):
    sql = f"""
        SELECT date_diff('month', DATE '2024-07-01', claim_date) AS past, count(*)
        FROM ({spec_sql("enriched_pairs")}) WHERE past < 0 GROUP BY past"""
    history = Counter(dict(query(large_dir, sql).fetchall()))
    for year in (1, 1900, 2019, 2021):
        forecast_with_outlier = project_volume(
            history + Counter([12 * (year - 2024) + 1]), 6
        )
        assert forecast_with_outlier == pytest.approx(
            project_volume(history, 6), rel=0.01
        )


def test_forecast_uses_history_regardless_of_age(spark, tables):
    claims = [claim(claim_date=date(2019, month, 1)) for month in (1, 2, 3)] * 4
    forecast_df = monthly_claims_forecast(
        spark, tables(patients=[patient()], claims=claims)
    )
    assert_same_rows(forecast_df.select("forecast_claims"), [(4.0,)] * 6)


def test_code_suggestions_generalize_to_unseen_spellings(spark, large_dir):
    labeled_pdf = to_pandas(procedure_code_suggestion(spark, large_dir)).dropna(
        subset="procedure_code"
    )
    sql = """
        SELECT DISTINCT lower(trim(procedure_name, ' ')) FROM medical_procedures
        WHERE procedure_code IS NOT NULL AND delivery_date <= DATE '2024-06-30'"""
    training_names = {name for (name,) in query(large_dir, sql).fetchall()}
    is_correct = labeled_pdf.suggested_code == labeled_pdf.procedure_code
    assert is_correct.mean() >= 0.99
    assert (
        is_correct[
            ~labeled_pdf.procedure_name.str.strip(" ").str.lower().isin(training_names)
        ].mean()
        >= 0.7
    )


def test_code_suggestion_depends_only_on_procedure_name(spark, tables):
    training = [("KNEE", "Knee Scan")] * 3 + [
        ("HIP", "knee scan"),
        ("HIP", "Open Hip Repair"),
    ]
    expected = {
        " KNEE SCAN ": "KNEE",
        "opn hip repar": "HIP",
        "жук": "KNEE",
        "": "KNEE",
    }
    procedures = [
        procedure(procedure_code=code, procedure_name=name) for code, name in training
    ]
    procedures += [
        procedure(procedure_code=code, procedure_name=name, delivery_date=LATE)
        for name in [*expected, None]
        for code in ("WRONG", None)
    ]
    suggestions_df = procedure_code_suggestion(spark, tables(procedures=procedures))
    assert_same_rows(
        suggestions_df.select("procedure_name", "suggested_code"),
        [*expected.items()] * 2,
    )


def test_injected_anomalies_are_flagged_with_expected_reason(spark, tables):
    rng, claims, procedures = random.Random(5), [], []

    def add_visits(patient_id, count, has_procedure=True, **overrides):
        for offset in range(count):
            day = DAY + timedelta(offset)
            amount = rng.uniform(100, 400)
            claims.append(claim("C", patient_id, amount, claim_date=day) | overrides)
            procedures.extend(
                [procedure("R", patient_id, procedure_date=day)] * has_procedure
            )

    for n in range(300):
        add_visits(f"P{n}", rng.randrange(4, 12))
    add_visits("HIGH_VOLUME", 900)
    add_visits("LARGE_CLAIM", 6, claim_amount=500_000.0)
    add_visits("OFTEN_DENIED", 10, claim_status="denied")
    add_visits("CLAIMS_WITHOUT_CARE", 10, has_procedure=False)
    add_visits("ALREADY_LISTED", 10, claim_status="denied")
    data_dir = tables(
        patients=[
            patient(patient_id) for patient_id in {row["patient_id"] for row in claims}
        ],
        claims=claims,
        procedures=procedures,
        problem_list=[exclusion_entry("ALREADY_LISTED")],
    )
    flagged_df = patient_anomaly_scores(spark, data_dir).where("is_proposed")
    injected_anomalies = [
        "HIGH_VOLUME",
        "LARGE_CLAIM",
        "OFTEN_DENIED",
        "CLAIMS_WITHOUT_CARE",
    ]
    assert_same_rows(
        flagged_df.select("patient_id", "main_reason"),
        zip(injected_anomalies, injected_anomalies),
    )
