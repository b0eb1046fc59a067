"""Backlog aging and decision turnaround times for pending claims."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_and, col, count, expr, struct, when

from carelake.functions.dates import month_label, month_start
from carelake.operators.ranking import histogram_positions, value_at_percentile
from carelake.quality.cleaning import read_clean
from carelake.settings import RUN_DATE

IS_PENDING = "claim_status = 'PENDING'"
IS_DECIDED = "claim_status IN ('APPROVED', 'DENIED')"

# Inclusive upper bound of each aging bucket, in days.
AGE_BUCKETS = {"FUTURE": -1, "0-30": 30, "31-60": 60, "61-90": 90}


def compute_pending_backlog(claims: DataFrame) -> DataFrame:
    """Aggregate pending, never-decided claims by aging bucket, using each ID's earliest claim date."""
    open_claims = (
        claims.filter(f"{IS_PENDING} OR {IS_DECIDED}")
        .groupBy("claim_id")
        .agg(
            bool_and(expr(IS_PENDING)).alias("is_open"),
            F.max("claim_amount").alias("amount"),
            F.max("days_since_claim").alias("age"),
        )
        .filter("is_open")
    )
    return open_claims.groupBy(_age_bucket(col("age")).alias("age_bucket")).agg(
        count("*").alias("open_claims"),
        F.sum("amount").alias("open_amount"),
        avg("age").alias("avg_days_since_claim"),
    )


def _age_bucket(age_days: Column) -> Column:
    bucket = when(age_days.isNull(), "UNDATED")
    for label, max_age_days in AGE_BUCKETS.items():
        bucket = bucket.when(age_days <= max_age_days, label)
    return bucket.otherwise("OVER_90")


def get_pending_claim_outcomes(claims: DataFrame) -> DataFrame:
    """Return the `opened` date, `outcome` and `wait` in days of each claim that was ever pending.

    The outcome is the first decision delivered on or after `opened`, or OPEN if there is none.
    Ties resolve to APPROVED because it sorts before DENIED.
    """
    opened_dates = (
        claims.filter(IS_PENDING)
        .groupBy("claim_id")
        .agg(F.min("delivery_date").alias("opened"))
    )
    # After deduplication, even a high-volume junk ID has at most two decisions per delivery date.
    decisions = claims.filter(IS_DECIDED).select(
        "claim_id", "delivery_date", "claim_status"
    )
    is_on_or_after_open = col("delivery_date") >= col("opened")
    first_decision = F.min(
        when(is_on_or_after_open, struct("delivery_date", "claim_status"))
    )
    return (
        opened_dates.join(decisions.distinct(), "claim_id", "left")
        .groupBy("claim_id", "opened")
        .agg(first_decision.alias("decision"))
        .selectExpr(
            "claim_id",
            "opened",
            "coalesce(decision.claim_status, 'OPEN') AS outcome",
            "datediff(decision.delivery_date, opened) AS wait",
        )
    )


def compute_decision_turnaround(claims: DataFrame) -> DataFrame:
    """Compute claim count and mean, median and max turnaround by month opened and outcome."""
    group_columns = ["opened_month", "outcome"]
    histogram = (
        get_pending_claim_outcomes(claims)
        .groupBy(month_start("opened").alias("opened_month"), "outcome", "wait")
        .agg(count("*").alias("copies"))
    )
    return (
        histogram_positions(histogram, group_columns, col("wait"))
        .groupBy(*group_columns)
        .agg(
            F.sum("copies").alias("claim_count"),
            expr("sum(wait * copies) / sum(copies)").alias("avg_days"),
            value_at_percentile("wait", 50).alias("median_days"),
            F.max("wait").alias("max_days"),
        )
        .withColumn("opened_month", month_label("opened_month"))
    )


def pending_claims_aging(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Build an aging report of the claims still pending on the run date."""
    return compute_pending_backlog(read_clean(spark, data_dir, run_date).claims)


def claim_decision_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the outcomes of pending claims and their decision turnaround in days."""
    return compute_decision_turnaround(read_clean(spark, data_dir).claims)
