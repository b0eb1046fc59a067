"""Detect patients with anomalous claim and procedure activity as exclusion list candidates.

Each signal measures standard deviations above a baseline. The anomaly score is the L2 norm of
the signals, and the strongest signal is reported as the reason for manual review.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    greatest,
    lit,
    percentile_approx,
    sqrt,
    struct,
    try_divide,
    when,
)

from carelake.marts.rollups import filter_known_patients, sums
from carelake.operators.frames import union_all
from carelake.quality.cleaning import CleanTables
from carelake.quality.rules import flag_excluded, has_valid_fields
from carelake.sources.feeds import PATIENTS, Feeds, read_feeds
from carelake.storage.scratch import materialize

# Signals that compare a log-scaled magnitude with that of other patients.
MAGNITUDE_SIGNALS = {
    "HIGH_VOLUME": "ln(total_claims + total_procedures)",
    "LARGE_CLAIM": "ln(largest_claim)",
}

# Signals that compare a rate, given as (numerator, denominator), with the population rate.
RATE_SIGNALS = {
    "OFTEN_DENIED": ("denied_claims", "total_claims"),
    "CLAIMS_WITHOUT_CARE": ("unsupported_days", "claim_days"),
    "CARE_WITHOUT_CLAIMS": ("unbilled_days", "procedure_days"),
}

# Minimum score to propose a patient who is not already on the exclusion list.
ANOMALY_SCORE_THRESHOLD = 4.0

# Z-score of the 90th percentile of a normal distribution.
NORMAL_P90 = 1.2816

# Floor on the standard deviation of a log magnitude, so low variance does not inflate z-scores.
MIN_STDDEV = 0.25


def score_anomalies(feeds: Feeds) -> DataFrame:
    """Score each valid patient id with activity. Excluded patients are also scored, and flagged."""
    clean = CleanTables(feeds)
    valid_patients = feeds.patients.filter(has_valid_fields(PATIENTS))
    features = materialize(
        filter_known_patients(
            _aggregate_activity_features(clean.claims, clean.procedures), valid_patients
        ),
        "habits",
    )
    signals = _build_anomaly_signals(features)
    score = sqrt(sum(col(name) ** 2 for name in signals))
    top_signal = greatest(
        *(struct(col(name).alias("size"), lit(name).alias("name")) for name in signals)
    )
    return (
        flag_excluded(features, feeds.problem_list)
        .withColumns(signals)
        .select(
            "patient_id",
            "total_claims",
            "total_procedures",
            score.alias("anomaly_score"),
            when(score > 0, top_signal["name"]).alias("main_reason"),
            "is_listed",
            ((score >= ANOMALY_SCORE_THRESHOLD) & ~col("is_listed")).alias(
                "is_proposed"
            ),
        )
    )


def _aggregate_activity_features(claims: DataFrame, procedures: DataFrame) -> DataFrame:
    events = union_all(
        [
            claims.selectExpr(
                "patient_id", "claim_date AS day", "claim_amount", "claim_status"
            ),
            procedures.selectExpr(
                "patient_id", "procedure_date AS day", "procedure_code"
            ),
        ]
    )
    daily_activity = events.groupBy("patient_id", "day").agg(
        count("claim_amount").alias("total_claims"),
        count("procedure_code").alias("total_procedures"),
        count_if(col("claim_status") == "DENIED").alias("denied_claims"),
        F.max("claim_amount").alias("largest_claim"),
    )
    has_date = col("day").isNotNull()
    has_claims = col("total_claims") > 0
    has_procedures = col("total_procedures") > 0
    return daily_activity.groupBy("patient_id").agg(
        count_if(has_date & has_claims).alias("claim_days"),
        count_if(has_date & has_procedures).alias("procedure_days"),
        count_if(has_date & ~has_procedures).alias("unsupported_days"),
        count_if(has_date & ~has_claims).alias("unbilled_days"),
        F.max("largest_claim").alias("largest_claim"),
        *sums("total_claims", "total_procedures", "denied_claims"),
    )


def _build_anomaly_signals(features: DataFrame) -> dict[str, Column]:
    """Return a z-score column for each signal, clipped to 0 at or below the baseline.

    Baselines use quantiles and rates that weight every patient equally, so a few high-volume
    patients cannot dominate them.
    """
    baselines = features.select(
        *(
            percentile_approx(F.expr(expr), [0.5, 0.9], accuracy=500).alias(name)
            for name, expr in MAGNITUDE_SIGNALS.items()
        ),
        *(
            avg(try_divide(count_col, total_col)).alias(name)
            for name, (count_col, total_col) in RATE_SIGNALS.items()
        ),
    ).first()
    z_scores = {}
    for name, expr in MAGNITUDE_SIGNALS.items():
        median, p90 = baselines[name] or (0.0, 0.0)
        stddev = max((p90 - median) / NORMAL_P90, MIN_STDDEV)
        z_scores[name] = (F.expr(expr) - median) / stddev
    for name, (count_col, total_col) in RATE_SIGNALS.items():
        rate = baselines[name] or 0.0
        # Add 1 to the variance so a single rare event in a small sample is not an outlier.
        stddev = sqrt(1 + col(total_col) * rate * (1 - rate))
        z_scores[name] = (col(count_col) - col(total_col) * rate) / stddev
    return {name: greatest(z_score, lit(0.0)) for name, z_score in z_scores.items()}


def patient_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute patient anomaly scores and propose candidates for the exclusion list."""
    return score_anomalies(read_feeds(spark, data_dir))
