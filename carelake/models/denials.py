"""Predict claim denial probability from historical claim decisions."""

from datetime import date

from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from carelake.marts.enrichment import enrich_claims, count_same_day_procedures
from carelake.models.logistic import fit_probability_model
from carelake.quality.cleaning import read_clean
from carelake.sources.feeds import CLAIMS

# Model features. Numeric values are bucketed so that any number of claims aggregates to a few
# thousand weighted examples and training does not rescan the claims.
FEATURE_EXPRESSIONS = {
    "amount_step": "floor(4 * ln(claim_amount)) / 4",
    "procedure_step": "floor(log2(1 + related_procedures))",
    "is_unsupported": "related_procedures = 0",
    "age_class": "age_group",
    "state_class": "state",
}
NUM_HASHED_FEATURES = 2**13


def score_denials(training: DataFrame, enriched_claims: DataFrame) -> DataFrame:
    """Score enriched claims with a model fit on the approved and denied claims in `training`.

    If `training` does not contain both classes, every probability is 0.5.
    """
    feature_cols = [
        F.expr(expr).alias(name) for name, expr in FEATURE_EXPRESSIONS.items()
    ]
    hasher = FeatureHasher(
        inputCols=list(FEATURE_EXPRESSIONS),
        outputCol="features",
        numFeatures=NUM_HASHED_FEATURES,
    )
    status = col("claim_status")
    examples = (
        training.filter(status.isin("APPROVED", "DENIED"))
        .groupBy(*feature_cols, (status == "DENIED").alias("label"))
        .agg(count("*").alias("weight"))
        .sortWithinPartitions(*FEATURE_EXPRESSIONS, "label")
    )
    predict = fit_probability_model(
        hasher.transform(examples), "denial_probability", lambda *_: 0.5
    )
    return predict(
        hasher.transform(enriched_claims.select(*CLAIMS.fields, *feature_cols))
    ).drop(*FEATURE_EXPRESSIONS)


def claim_denial_model(
    spark: SparkSession, data_dir: str, score_from: date = date(2024, 1, 1)
) -> DataFrame:
    """Train on claims before `score_from` and predict denial probability from that date onward."""
    clean = read_clean(spark, data_dir)
    same_day_counts = count_same_day_procedures(clean.procedures)
    in_scoring_period = col("claim_date") >= score_from
    training_claims, scoring_claims = (
        enrich_claims(
            clean.patients,
            clean.claims.filter(period_filter),
            same_day_counts.filter(period_filter),
        )
        for period_filter in (~in_scoring_period, in_scoring_period)
    )
    return score_denials(training_claims, scoring_claims)
