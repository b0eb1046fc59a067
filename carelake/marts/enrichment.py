"""The three analytical datasets: patient summary, enriched claims and procedure analytics.

The clean patients table may contain duplicate ids. Each duplicate row gets the patient's full
totals, and joins fan out that patient's claims and procedures once per row.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_set,
    count,
    lit,
    sort_array,
    try_divide,
    when,
    year,
)

from carelake.functions.bands import age_group
from carelake.functions.dates import month_label
from carelake.marts.rollups import ACTIVITY_TOTALS, with_risk_and_lifetime_value
from carelake.operators.joins import lookup_join
from carelake.storage.scratch import materialize

# Claim amount that adds as much to the complexity score as one same-day procedure.
DOLLARS_PER_COMPLEXITY_POINT = 1000


def aggregate_claim_history(claims: DataFrame) -> DataFrame:
    """Return the claim count, total amount and first and last claim dates per patient id."""
    return claims.groupBy("patient_id").agg(
        count("*").alias("total_claims"),
        F.sum("claim_amount").alias("total_claim_amount"),
        F.min("claim_date").alias("first_claim_date"),
        F.max("claim_date").alias("last_claim_date"),
    )


def aggregate_procedure_history(procedures: DataFrame) -> DataFrame:
    """Return the procedure count, distinct codes and last procedure date per patient id.

    The collected set is bounded by code cardinality, however many procedures a patient has.
    """
    return procedures.groupBy("patient_id").agg(
        count("*").alias("total_procedures"),
        sort_array(collect_set("procedure_code")).alias("procedure_codes"),
        F.max("procedure_date").alias("last_procedure_date"),
    )


def summarize_patients(
    patients: DataFrame, claims: DataFrame, procedures: DataFrame
) -> DataFrame:
    """Add claim and procedure totals, risk band and lifetime value to each patient row."""
    return summarize_histories(
        patients,
        aggregate_claim_history(claims),
        aggregate_procedure_history(procedures),
    )


def summarize_histories(patients: DataFrame, *histories: DataFrame) -> DataFrame:
    """Build the patient summary from per-id aggregates that together cover claims and procedures."""
    summary = patients
    for history in histories:
        summary = lookup_join(
            summary, history, ["patient_id"], "left", keyed_like=patients
        )
    avg_amount = coalesce(try_divide("total_claim_amount", "total_claims"), lit(0.0))
    return with_risk_and_lifetime_value(summary.fillna(0, ACTIVITY_TOTALS)).withColumn(
        "avg_claim_amount", avg_amount
    )


def with_demographics(
    claims: DataFrame, patients: DataFrame, *columns: str
) -> DataFrame:
    """Join claims to every matching patient row, dropping claims with no match."""
    demographics = patients.withColumn("age_group", age_group()).select(
        "patient_id", *columns
    )
    return lookup_join(claims, demographics, ["patient_id"], spread_by=["claim_amount"])


def count_same_day_procedures(procedures: DataFrame) -> DataFrame:
    """Count `related_procedures` per patient id and day, keyed by `claim_date` to join to claims."""
    return procedures.groupBy(
        "patient_id", col("procedure_date").alias("claim_date")
    ).agg(count("*").alias("related_procedures"))


def enrich_claims(
    patients: DataFrame, claims: DataFrame, same_day_counts: DataFrame
) -> DataFrame:
    """Add patient demographics, same-day procedure counts and a complexity score to claims."""
    claims_with_counts = lookup_join(
        claims,
        same_day_counts,
        ["patient_id", "claim_date"],
        "left",
        spread_by=["claim_amount"],
    )
    demographics = patients.select(
        "patient_id", "age", "gender", "city", "state", age_group()
    )
    enriched = lookup_join(
        claims_with_counts,
        demographics,
        ["patient_id"],
        keyed_like=claims,
        spread_by=["claim_amount"],
    )
    complexity = col("claim_amount") / DOLLARS_PER_COMPLEXITY_POINT + col(
        "related_procedures"
    )
    return enriched.fillna(0, ["related_procedures"]).withColumn(
        "claim_complexity", complexity
    )


def build_patient_profiles(patients: DataFrame, claims: DataFrame) -> DataFrame:
    """Return each patient row's age, gender and average claim amount (null without claims).

    The result is materialized because the planner would otherwise estimate this join to be
    larger than the procedures table.
    """
    avg_amounts = claims.groupBy("patient_id").agg(
        avg("claim_amount").alias("avg_patient_claim")
    )
    demographics = patients.select("patient_id", "age", "gender")
    return materialize(
        lookup_join(demographics, avg_amounts, ["patient_id"], "left"), "profiles"
    )


def get_profiles_from_summary(summary: DataFrame) -> DataFrame:
    """Derive the `build_patient_profiles` result from the patient summary, without reading claims."""
    avg_amount = when(col("total_claims") > 0, col("avg_claim_amount"))
    return summary.select(
        "patient_id", "age", "gender", avg_amount.alias("avg_patient_claim")
    )


def enrich_procedures(procedures: DataFrame, profiles: DataFrame) -> DataFrame:
    """Join procedures to every matching patient profile and add month and year columns.

    The profiles are precomputed, so the largest table is joined only once.
    """
    joined = lookup_join(
        procedures, profiles, ["patient_id"], spread_by=["procedure_id"]
    )
    return joined.withColumns(
        {
            "procedure_month": month_label("procedure_date"),
            "procedure_year": year("procedure_date"),
        }
    )
