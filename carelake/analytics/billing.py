"""Reconcile claims with procedures. Patient and date are the only available join keys."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    datediff,
    desc,
    expr,
    isnull,
    sort_array,
    struct,
    try_divide,
    when,
)

from carelake.functions.money import PROCEDURE_VALUE, total
from carelake.marts.rollups import (
    build_activity_events,
    activity_total_aggs,
    filter_known_patients,
    sums,
)
from carelake.operators.joins import asof_join
from carelake.quality.cleaning import read_clean


def find_duplicate_billings(claims: DataFrame) -> DataFrame:
    """Find (patient, date, amount) combinations billed under more than one claim ID."""
    return (
        claims.filter("claim_date IS NOT NULL")
        .select("patient_id", "claim_date", "claim_amount", "claim_id")
        .distinct()
        .groupBy("patient_id", "claim_date", "claim_amount")
        .agg(
            count("*").alias("claim_count"),
            F.min("claim_id").alias("first_claim_id"),
            F.max("claim_id").alias("last_claim_id"),
        )
        .filter("claim_count > 1")
        .withColumn("excess_amount", expr("claim_amount * (claim_count - 1)"))
    )


def allocate_revenue_by_code(claims: DataFrame, procedures: DataFrame) -> DataFrame:
    """Allocate each patient's claim amounts evenly across same-day procedures and sum by code.

    Before the window, each patient-day is pre-aggregated to one row per procedure code plus
    one row for its claims.
    """
    daily_code_totals = (
        build_activity_events(claims.filter("claim_date IS NOT NULL"), procedures)
        .groupBy("patient_id", "day", "procedure_code")
        .agg(*activity_total_aggs())
    )
    day_window = Window.partitionBy("patient_id", "day")
    procedure_count = col("total_procedures")
    amount_per_procedure = try_divide(
        F.sum("total_claim_amount").over(day_window),
        F.sum(procedure_count).over(day_window),
    )
    return (
        daily_code_totals.withColumns(
            {
                "is_billed": F.sum("total_claims").over(day_window) > 0,
                "amount_each": amount_per_procedure,
            }
        )
        .filter("procedure_code IS NOT NULL")
        .groupBy("procedure_code")
        .agg(
            *sums("total_procedures"),
            total(when(col("is_billed"), procedure_count)).alias("billed_procedures"),
            total(col("amount_each") * procedure_count).alias("allocated_amount"),
        )
        .withColumn(
            "avg_allocated_amount", try_divide("allocated_amount", "billed_procedures")
        )
    )


def find_unbilled_days(
    patients: DataFrame, claims: DataFrame, procedures: DataFrame, grace_days: int = 30
) -> DataFrame:
    """Find each patient's procedure dates with no claim that day or in the next `grace_days` days.

    Uses a single window over the patient's active days, in descending order, to avoid a range join.
    """
    daily_activity = (
        build_activity_events(claims, procedures)
        .filter("day IS NOT NULL")
        .groupBy("patient_id", "day")
        .agg(*activity_total_aggs(), collect_set("procedure_code").alias("codes"))
    )
    date_desc_window = Window.partitionBy("patient_id").orderBy(desc("day"))
    next_claim_date = F.min(when(col("total_claims") > 0, col("day"))).over(
        date_desc_window
    )
    return (
        filter_known_patients(daily_activity, patients)
        .withColumn("days_to_claim", datediff(next_claim_date, "day"))
        .filter(isnull("days_to_claim") | (col("days_to_claim") > grace_days))
        .select(
            "patient_id",
            col("day").alias("procedure_date"),
            "total_procedures",
            sort_array("codes").alias("procedure_codes"),
            (PROCEDURE_VALUE * col("total_procedures")).alias("estimated_value"),
        )
    )


def link_to_procedure_days(claims: DataFrame, procedures: DataFrame) -> DataFrame:
    """Join each claim to the patient's latest procedure date on or before it (no lookback limit)."""
    procedure_days = (
        procedures.groupBy("patient_id", "procedure_date")
        .agg(
            count("*").alias("procedures_that_day"),
            F.min(struct("procedure_id", "procedure_code")).alias("first"),
        )
        .select("patient_id", "procedure_date", "procedures_that_day", "first.*")
    )
    claim_columns = ["claim_id", "patient_id", "claim_amount", "claim_date"]
    linked_claims = asof_join(
        claims.select(*claim_columns),
        procedure_days,
        "patient_id",
        "claim_date",
        "procedure_date",
    )
    return linked_claims.selectExpr(
        *claim_columns,
        "procedure_date",
        "datediff(claim_date, procedure_date) AS days_after",
        "coalesce(procedures_that_day, 0) AS procedures_that_day",
        "procedure_id",
        "procedure_code",
    )


def duplicate_billing_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find services that may have been billed more than once."""
    return find_duplicate_billings(read_clean(spark, data_dir).claims)


def procedure_cost_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate claim amounts to the codes of same-day procedures."""
    clean = read_clean(spark, data_dir)
    return allocate_revenue_by_code(clean.claims, clean.procedures)


def unbilled_procedure_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find procedure dates not followed by a claim within 30 days."""
    clean = read_clean(spark, data_dir)
    return find_unbilled_days(clean.patients, clean.claims, clean.procedures)


def claim_preceding_procedure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link claims to the latest procedure as of the claim date, so later-dated claims also match."""
    clean = read_clean(spark, data_dir)
    return link_to_procedure_days(clean.claims, clean.procedures)
