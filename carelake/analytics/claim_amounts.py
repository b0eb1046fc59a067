"""Claim amount outliers, quantiles and audit samples by peer group (state and age group)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    least,
    lit,
    sha2,
)

from carelake.marts.enrichment import with_demographics
from carelake.operators.frames import with_merge_bucket
from carelake.operators.joins import lookup_join, null_safe_join
from carelake.operators.ranking import (
    top_n_per_group,
    value_at_percentile,
    value_positions,
)
from carelake.quality.cleaning import read_clean
from carelake.storage.scratch import materialize

PEER_GROUP_COLUMNS = ["state", "age_group"]

# A KLL sketch of this size has a rank error of about 0.02%.
SKETCH_SIZE = 16_384


def find_outlier_claims(
    enriched_claims: DataFrame, iqr_multiplier: float = 3
) -> DataFrame:
    """Return claims whose amount exceeds Q3 + `iqr_multiplier` * IQR for their peer group."""
    quartiles = (
        value_positions(enriched_claims, PEER_GROUP_COLUMNS, "claim_amount")
        .groupBy(*PEER_GROUP_COLUMNS)
        .agg(
            value_at_percentile("claim_amount", 25).alias("q1"),
            value_at_percentile("claim_amount", 75).alias("q3"),
        )
    )
    upper_fence = col("q3") + iqr_multiplier * (col("q3") - col("q1"))
    thresholds = materialize(quartiles.withColumn("upper_fence", upper_fence), "fences")
    return (
        lookup_join(enriched_claims, thresholds, PEER_GROUP_COLUMNS, match_nulls=True)
        .filter("claim_amount > upper_fence")
        .select(
            "claim_id",
            "patient_id",
            "claim_amount",
            *PEER_GROUP_COLUMNS,
            "q1",
            "q3",
            "upper_fence",
        )
    )


def compute_amount_quantiles(enriched_claims: DataFrame) -> DataFrame:
    """Compute exact count, min and max and approximate p50, p90 and p99 amounts per peer group."""
    partial_aggregates = (
        with_merge_bucket(enriched_claims)
        .groupBy(*PEER_GROUP_COLUMNS, "lane")
        .agg(
            count("*").alias("claims"),
            F.min("claim_amount").alias("least"),
            F.max("claim_amount").alias("greatest"),
            kll_sketch_agg_double("claim_amount", SKETCH_SIZE).alias("sketch"),
        )
    )
    merged_sketch = kll_merge_agg_double("sketch")
    return partial_aggregates.groupBy(*PEER_GROUP_COLUMNS).agg(
        F.sum("claims").alias("total_claims"),
        F.min("least").alias("min_amount"),
        *(
            kll_sketch_get_quantile_double(merged_sketch, lit(percentile / 100)).alias(
                f"p{percentile}"
            )
            for percentile in (50, 90, 99)
        ),
        F.max("greatest").alias("max_amount"),
    )


def sample_claims_for_audit(
    enriched_claims: DataFrame, sample_size: int = 25
) -> DataFrame:
    """Sample up to `sample_size` claim IDs per peer group, with weights summing to the group size.

    IDs are selected in SHA-256 digest order, so the sample is pseudorandom but an auditor can
    reproduce it with any tool.
    """
    unique_claims = enriched_claims.groupBy(*PEER_GROUP_COLUMNS, "claim_id").agg(
        F.max("claim_amount").alias("claim_amount")
    )
    # Count claim_amount rather than rows so both branches reuse the same shuffle of unique_claims.
    stratum_sizes = unique_claims.groupBy(*PEER_GROUP_COLUMNS).agg(
        count("claim_amount").alias("stratum_size")
    )
    sampled_claims = top_n_per_group(
        unique_claims,
        PEER_GROUP_COLUMNS,
        [sha2("claim_id", 256)],
        sample_size,
        "draw_no",
    )
    weight = col("stratum_size") / least("stratum_size", lit(sample_size))
    return null_safe_join(sampled_claims, stratum_sizes, PEER_GROUP_COLUMNS).select(
        *PEER_GROUP_COLUMNS,
        "draw_no",
        "claim_id",
        "claim_amount",
        "stratum_size",
        weight.alias("sample_weight"),
    )


def _load_claims_with_peer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = read_clean(spark, data_dir)
    return with_demographics(clean.claims, clean.patients, *PEER_GROUP_COLUMNS)


def claim_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag claims that are within the fixed amount limit but are outliers in their peer group."""
    return find_outlier_claims(_load_claims_with_peer_groups(spark, data_dir))


def approx_claim_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and upper-percentile claim amounts, as a few large claims skew the mean."""
    return compute_amount_quantiles(_load_claims_with_peer_groups(spark, data_dir))


def claims_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible, weighted sample of claims stratified by state and age group."""
    return sample_claims_for_audit(_load_claims_with_peer_groups(spark, data_dir))
