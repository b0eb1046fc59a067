"""Predict which patients will spend above the medium-risk threshold next year."""

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bit_count, col, expr, lit, log1p, signum

from carelake.functions.bands import MEDIUM_RISK_THRESHOLD
from carelake.functions.money import round_for_comparison
from carelake.marts.rollups import build_activity_events
from carelake.models.logistic import fit_probability_model
from carelake.quality.cleaning import read_clean
from carelake.storage.scratch import materialize

# SQL aggregates computed over each patient's events for a given year.
YEARLY_MEASURES = {
    "spend": "sum(claim_amount)",
    "late_spend": "sum(IF(quarter(day) = 4, claim_amount, 0))",
    "claims": "count(claim_amount)",
    "procedures": "count(procedure_code)",
    "month_bits": "bit_or(shiftleft(1, month(day)))",
}


def predict_high_spend(
    patients: DataFrame, claims: DataFrame, procedures: DataFrame, year: int
) -> DataFrame:
    """Predict each patient's probability of spending above the threshold in `year`.

    The model is trained on features from `year - 2` and labels from `year - 1`, then scores
    features from `year - 1`. Actual spend in `year` is returned for evaluation only.
    """
    history = materialize(
        _aggregate_yearly_measures(patients, claims, procedures, year), "years"
    )
    training_df = history.select(
        _build_feature_vector(year - 2).alias("features"),
        (round_for_comparison(f"spend_{year - 1}") > MEDIUM_RISK_THRESHOLD).alias(
            "label"
        ),
        lit(1).alias("weight"),
    )
    score = fit_probability_model(
        training_df, "risk_probability", _smoothed_positive_rate
    )
    output_cols = ["patient_id", f"spend_{year - 1}", f"spend_{year}"]
    return score(
        history.select(*output_cols, _build_feature_vector(year - 1).alias("features"))
    )


def _aggregate_yearly_measures(
    patients: DataFrame, claims: DataFrame, procedures: DataFrame, end_year: int
) -> DataFrame:
    measures = (
        expr(f"{aggregate} FILTER (WHERE year(day) = {year})").alias(f"{name}_{year}")
        for year in range(end_year - 2, end_year + 1)
        for name, aggregate in YEARLY_MEASURES.items()
    )
    by_patient = (
        build_activity_events(claims, procedures).groupBy("patient_id").agg(*measures)
    )
    ages = patients.groupBy("patient_id").agg(F.max("age").alias("age"))
    return ages.join(by_patient, "patient_id", "left").fillna(0)


def _build_feature_vector(year: int) -> Column:
    active_months = bit_count(f"month_bits_{year}")
    log_totals = (
        log1p(f"{name}_{year}")
        for name in ("spend", "late_spend", "claims", "procedures")
    )
    return array_to_vector(
        array(
            col("age"),
            signum(active_months),
            log1p(active_months),
            log1p(col(f"spend_{year}") / MEDIUM_RISK_THRESHOLD),
            *log_totals,
        )
    )


def _smoothed_positive_rate(positives: int, negatives: int) -> float:
    return (positives + 1) / (positives + negatives + 2)


def next_year_risk_model(
    spark: SparkSession, data_dir: str, year: int = 2024
) -> DataFrame:
    """Predict high-spend patients in `year` from the previous year's activity."""
    clean = read_clean(spark, data_dir)
    return predict_high_spend(clean.patients, clean.claims, clean.procedures, year)
