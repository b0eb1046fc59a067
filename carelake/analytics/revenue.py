"""Claim revenue over time and across demographics.

All metrics match the enriched claims, so they reconcile with the monthly performance report.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    month,
    year,
)

from carelake.functions.bands import age_group
from carelake.functions.dates import month_label, month_index, month_start
from carelake.marts.publish import claims_enriched
from carelake.marts.rollups import aggregate_claim_metrics, sums
from carelake.quality.cleaning import read_clean
from carelake.storage.lake import Lake, Table

PATIENT_SKETCHES = Table(
    "patient_sketches",
    "metrics/patient-sketches",
    {
        "state": "string",
        "month": "string",
        "total_claims": "bigint",
        "patients": "binary",
    },
)

# A HyperLogLog sketch of 2^14 registers takes at most 16 kB and has a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def compute_revenue_trend(patients: DataFrame, claims: DataFrame) -> DataFrame:
    """Compute revenue growth and running totals for dated claims, windowing over one row per month."""
    by_month = [month_start("claim_date").alias("start")]
    monthly_totals = (
        aggregate_claim_metrics(
            patients, claims.filter("claim_date IS NOT NULL"), by_claim=by_month
        )
        .groupBy("start")
        .agg(*sums("total_claims", "total_revenue"))
    )
    revenue = col("total_revenue")
    month_window = Window.orderBy(month_index("start"))
    ytd_window = Window.partitionBy(year("start")).orderBy("start")

    def sum_revenue_between(start_offset: int, end_offset: int) -> Column:
        return F.sum(revenue).over(month_window.rangeBetween(start_offset, end_offset))

    return monthly_totals.select(
        month_label("start").alias("month"),
        "total_claims",
        "total_revenue",
        (revenue / sum_revenue_between(-1, -1)).alias("month_over_month"),
        (revenue / sum_revenue_between(-12, -12)).alias("year_over_year"),
        sum_revenue_between(-2, 0).alias("trailing_3m_revenue"),
        F.sum(revenue).over(ytd_window).alias("year_to_date_revenue"),
    )


def compute_seasonality(patients: DataFrame, claims: DataFrame) -> DataFrame:
    """Compute monthly seasonal indices per age group, where 1 is a twelfth of the group's total."""
    monthly_totals = (
        aggregate_claim_metrics(
            patients,
            claims.filter("claim_date IS NOT NULL"),
            by_patient=[age_group()],
            by_claim=[month("claim_date").alias("month_of_year")],
        )
        .groupBy("age_group", "month_of_year")
        .agg(*sums("total_claims", "total_revenue"))
    )

    def seasonal_index(metric: str) -> Column:
        return 12 * col(metric) / F.sum(metric).over(Window.partitionBy("age_group"))

    return monthly_totals.withColumns(
        {
            "avg_claim_amount": col("total_revenue") / col("total_claims"),
            "claims_index": seasonal_index("total_claims"),
            "revenue_index": seasonal_index("total_revenue"),
        }
    )


def build_kpi_cube(patients: DataFrame, claims: DataFrame) -> DataFrame:
    """Build a cube of claim metrics over state, age group and gender.

    `rollup_level` is a bitmask of the rolled-up dimensions. The cube expands each input row
    eightfold, so claims are pre-aggregated to one row per patient.
    """
    dimensions = ["state", "age_group", "gender"]
    cube = (
        aggregate_claim_metrics(
            patients, claims, by_patient=["state", age_group(), "gender"]
        )
        .cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("rollup_level"),
            *sums("total_claims", "total_revenue"),
            count_distinct("patient_id").alias("unique_patients"),
            (100 * F.sum("approved_claims") / F.sum("total_claims")).alias(
                "approval_rate"
            ),
        )
    )
    return cube.selectExpr("rollup_level", "* EXCEPT (rollup_level)")


def build_patient_sketches(patients: DataFrame, claims: DataFrame) -> DataFrame:
    """Compute the claim count and an HLL sketch of patient IDs per state and month."""
    by_month = [month_start("claim_date").alias("month")]
    return (
        aggregate_claim_metrics(
            patients, claims, by_patient=["state"], by_claim=by_month
        )
        .groupBy("state", "month")
        .agg(
            *sums("total_claims"),
            hll_sketch_agg("patient_id", HLL_LG_CONFIG_K).alias("patients"),
        )
        .withColumn("month", month_label("month"))
    )


def roll_up_sketches(sketches: DataFrame) -> DataFrame:
    """Merge HLL sketches to estimate distinct patients by state and month, with all subtotals."""
    cube = sketches.cube("state", "month").agg(
        grouping_id().cast("int").alias("rollup_level"),
        *sums("total_claims"),
        hll_sketch_estimate(hll_union_agg("patients")).alias("unique_patients"),
    )
    return cube.selectExpr("rollup_level", "* EXCEPT (rollup_level)")


def build_status_report(
    enriched_claims: DataFrame, group: str, states: Sequence[str]
) -> DataFrame:
    """Aggregate one age group's claims by state and status, with partition pruning on stored tables."""
    return (
        enriched_claims.filter(
            (col("age_group") == group) & col("state").isin(list(states))
        )
        .groupBy("state", "claim_status")
        .agg(
            count("*").alias("total_claims"),
            F.sum("claim_amount").alias("total_amount"),
            count_distinct("patient_id").alias("unique_patients"),
        )
    )


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report month-over-month and year-over-year revenue trends."""
    clean = read_clean(spark, data_dir)
    return compute_revenue_trend(clean.patients, clean.claims)


def seasonal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the seasonality of claims and revenue for each age group."""
    clean = read_clean(spark, data_dir)
    return compute_seasonality(clean.patients, clean.claims)


def claims_kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute claim KPIs for dashboards by state, age group and gender, with all subtotals."""
    clean = read_clean(spark, data_dir)
    return build_kpi_cube(clean.patients, clean.claims)


def approx_unique_patients(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Store a patient sketch per state and month and estimate distinct patients from them."""
    clean = read_clean(spark, data_dir)
    sketches = build_patient_sketches(clean.patients, clean.claims)
    return roll_up_sketches(Lake(spark, target).publish(PATIENT_SKETCHES, sketches))


def enriched_partition_report(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    group: str = "SENIOR",
    states: Sequence[str] = ("VQ", "BZ", "01"),
) -> DataFrame:
    """Publish the enriched claims and report on selected partitions of the stored table."""
    return build_status_report(claims_enriched(spark, data_dir, target), group, states)
