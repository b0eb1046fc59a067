"""Business metrics by month, state and risk band."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    avg,
    col,
    count,
    count_if,
    row_number,
    try_divide,
)

from carelake.functions.dates import month_label, month_start
from carelake.functions.money import round_for_comparison
from carelake.marts.rollups import CLAIM_METRICS, aggregate_claim_metrics, sums


def compute_monthly_metrics(patients: DataFrame, claims: DataFrame) -> DataFrame:
    """Compute claim volume, revenue, distinct patients and approvals per month.

    Claims without a date are grouped under a null month.
    """
    by_month = [month_start("claim_date").alias("month")]
    monthly_totals = (
        aggregate_claim_metrics(patients, claims, by_claim=by_month)
        .groupBy("month")
        .agg(*sums(*CLAIM_METRICS), count("*").alias("unique_patients"))
    )
    return with_monthly_ratios(monthly_totals.withColumn("month", month_label("month")))


def with_monthly_ratios(monthly_totals: DataFrame) -> DataFrame:
    """Add ratios to monthly totals. The approval rate's denominator includes undecided claims."""
    return monthly_totals.withColumns(
        {
            "avg_claim_amount": try_divide("total_revenue", "total_claims"),
            "approval_rate": 100 * try_divide("approved_claims", "total_claims"),
            "revenue_per_patient": try_divide("total_revenue", "unique_patients"),
        }
    )


def compute_population_metrics(
    patient_summary: DataFrame, *group_cols: str
) -> DataFrame:
    """Compute patient row counts, averages and total lifetime value per group.

    Patients without activity count as zeros.
    """
    return patient_summary.groupBy(*group_cols).agg(
        count("*").alias("patient_count"),
        count_if(col("patient_risk_score") == "HIGH").alias("high_risk_patients"),
        avg("age").alias("avg_age"),
        avg("total_claim_amount").alias("avg_spend"),
        avg("total_procedures").alias("avg_procedures"),
        F.sum("patient_lifetime_value").alias("total_value"),
    )


def compute_state_metrics(patient_summary: DataFrame) -> DataFrame:
    """Rank states by total patient lifetime value, breaking ties by state."""
    rank_window = Window.orderBy(
        round_for_comparison("total_value").desc(), asc_nulls_first("state")
    )
    return compute_population_metrics(patient_summary, "state").select(
        "state",
        "patient_count",
        col("avg_spend").alias("avg_claim_per_patient"),
        "avg_age",
        col("total_value").alias("total_state_value"),
        row_number().over(rank_window).alias("state_rank"),
    )


def compute_risk_metrics(patient_summary: DataFrame) -> DataFrame:
    """Compute metrics per risk band. `avg_claims` is an amount, not a claim count."""
    return compute_population_metrics(patient_summary, "patient_risk_score").select(
        "patient_risk_score",
        "patient_count",
        col("avg_spend").alias("avg_claims"),
        "avg_procedures",
        "total_value",
    )
