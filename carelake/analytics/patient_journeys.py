"""Longitudinal patient reports: risk timelines, episodes of care and cohort retention.

Events are pre-aggregated to one row per patient-day or patient-month before any window. Window
partition size is therefore bounded by the date range, even for a hot key with a third of all events.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, first, lag, unix_date

from carelake.functions.bands import risk_band
from carelake.functions.dates import month_label, month_index, month_start
from carelake.functions.money import round_to_cents
from carelake.marts.rollups import (
    ACTIVITY_TOTALS,
    build_activity_events,
    activity_total_aggs,
    filter_known_patients,
    sums,
)
from carelake.quality.cleaning import read_clean

DAYS_IN_TRAILING_YEAR = 365


def build_spend_timeline(patients: DataFrame, claims: DataFrame) -> DataFrame:
    """Compute cumulative spend, trailing-year spend and risk band per patient and claim date."""
    daily_spend = (
        claims.filter("claim_date IS NOT NULL")
        .groupBy("patient_id", "claim_date")
        .agg(F.sum("claim_amount").alias("day_amount"))
        .withColumn("day_no", unix_date("claim_date"))
    )
    patient_window = Window.partitionBy("patient_id").orderBy("day_no")
    trailing_year_window = patient_window.rangeBetween(
        1 - DAYS_IN_TRAILING_YEAR, Window.currentRow
    )
    # Amounts are positive, so any change in risk band is an increase.
    band_increased = col("patient_risk_score") != lag(
        "patient_risk_score", 1, "LOW"
    ).over(patient_window)
    return (
        filter_known_patients(daily_spend, patients)
        .withColumn("cumulative_amount", F.sum("day_amount").over(patient_window))
        .withColumn(
            "trailing_year_amount", F.sum("day_amount").over(trailing_year_window)
        )
        .withColumn(
            "patient_risk_score", risk_band(round_to_cents("cumulative_amount"))
        )
        .withColumn("band_rose", band_increased)
        .drop("day_no")
    )


def build_care_episodes(
    patients: DataFrame,
    claims: DataFrame,
    procedures: DataFrame,
    max_gap_days: int = 30,
) -> DataFrame:
    """Sessionize each patient's dated events into episodes, splitting on gaps over `max_gap_days`."""
    daily_activity = (
        build_activity_events(claims, procedures)
        .filter("day IS NOT NULL")
        .groupBy("patient_id", "day")
        .agg(*activity_total_aggs())
    )
    patient_window = Window.partitionBy("patient_id").orderBy("day")
    episode_index = count_if(col("gap") > max_gap_days).over(patient_window)
    return (
        filter_known_patients(daily_activity, patients)
        .withColumn("gap", datediff("day", lag("day").over(patient_window)))
        .withColumn("episode_no", (episode_index + 1).cast("int"))
        .groupBy("patient_id", "episode_no")
        .agg(
            F.min("day").alias("start_date"),
            F.max("day").alias("end_date"),
            count("*").alias("active_days"),
            *sums(*ACTIVITY_TOTALS),
        )
    )


def compute_cohort_retention(patients: DataFrame, claims: DataFrame) -> DataFrame:
    """Compute retention and revenue by cohort (month of first claim) and months elapsed."""
    patient_months = (
        claims.filter("claim_date IS NOT NULL")
        .groupBy("patient_id", month_start("claim_date").alias("month"))
        .agg(F.sum("claim_amount").alias("revenue"))
    )
    cohort_months = (
        filter_known_patients(patient_months, patients)
        .withColumn("cohort", F.min("month").over(Window.partitionBy("patient_id")))
        .groupBy("cohort", "month")
        .agg(count("*").alias("active_patients"), *sums("revenue"))
    )
    cohort_window = Window.partitionBy("cohort").orderBy("month")
    # All of a cohort's patients are active in its first month.
    cohort_size = first("active_patients").over(cohort_window)
    return cohort_months.select(
        month_label("cohort").alias("cohort_month"),
        (month_index("month") - month_index("cohort")).alias("months_since"),
        cohort_size.alias("cohort_size"),
        "active_patients",
        (col("active_patients") / cohort_size).alias("retention"),
        "revenue",
        (F.sum("revenue").over(cohort_window) / cohort_size).alias(
            "cumulative_revenue_per_patient"
        ),
    )


def patient_risk_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each patient's spend over time and flag the dates their risk band increased."""
    clean = read_clean(spark, data_dir)
    return build_spend_timeline(clean.patients, clean.claims)


def care_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each patient's claims and procedures into episodes of care."""
    clean = read_clean(spark, data_dir)
    return build_care_episodes(clean.patients, clean.claims, clean.procedures)


def patient_cohort_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly retention and revenue for each first-claim cohort."""
    clean = read_clean(spark, data_dir)
    return compute_cohort_retention(clean.patients, clean.claims)
