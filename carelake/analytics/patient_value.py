"""Patient value reports: city metrics, top patients and spend concentration."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, expr, row_number, try_divide

from carelake.functions.money import round_to_cents
from carelake.marts.metrics import compute_population_metrics
from carelake.marts.rollups import (
    spend_by_patient,
    with_activity_totals,
    with_risk_and_lifetime_value,
)
from carelake.operators.ranking import top_n_per_group, value_positions
from carelake.quality.cleaning import read_clean
from carelake.storage.scratch import materialize


def compute_city_metrics(patient_values: DataFrame) -> DataFrame:
    """Compute each city's patient counts, total value, and value share and rank within its state."""
    state_window = Window.partitionBy("state")
    rank_window = state_window.orderBy(
        round_to_cents("total_value").desc(), asc_nulls_first("city")
    )
    return compute_population_metrics(patient_values, "state", "city").select(
        "state",
        "city",
        "patient_count",
        "high_risk_patients",
        col("total_value").alias("total_city_value"),
        try_divide("total_value", F.sum("total_value").over(state_window)).alias(
            "state_share"
        ),
        row_number().over(rank_window).alias("city_rank"),
    )


def get_top_patients_by_value(
    patients: DataFrame, claims: DataFrame, procedures: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each state's `top_n` patients by lifetime value, including former residents."""
    residents = patients.select("state", "patient_id").distinct()
    patient_values = with_risk_and_lifetime_value(
        with_activity_totals(residents, claims, procedures)
    )
    order_by = [round_to_cents("patient_lifetime_value").desc(), col("patient_id")]
    return top_n_per_group(
        patient_values, ["state"], order_by, top_n, "patient_rank"
    ).select(
        "state",
        "patient_rank",
        "patient_id",
        "total_claim_amount",
        "total_procedures",
        "patient_lifetime_value",
    )


def assign_spend_buckets(
    patients: DataFrame, claims: DataFrame, num_buckets: int = 100
) -> DataFrame:
    """Aggregate patient IDs into equal-sized buckets by descending spend, using exact ranks.

    Patients tied on spend, such as the many with no claims, are collapsed into a single rank
    range, which is then split across the buckets it overlaps.
    """
    # Materialize first: a retried task could sum in a different order, changing the
    # floating-point result and therefore its shuffle partition.
    spend = materialize(spend_by_patient(patients, claims).select("spend"), "spend")
    rank_ranges = value_positions(spend, [], "spend", descending=True)
    bucket_overlaps = rank_ranges.selectExpr(
        "*",
        f"""explode(sequence(
                {num_buckets} * (last_position - copies) div group_size + 1,
                ({num_buckets} * last_position - 1) div group_size + 1)) AS bucket""",
    ).selectExpr(
        "CAST(bucket AS int) AS bucket",
        "spend",
        f"""least(last_position, bucket * group_size div {num_buckets})
            - greatest(last_position - copies, (bucket - 1) * group_size div {num_buckets}) AS ids""",
    )
    cumulative_window = Window.orderBy("bucket")
    global_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_share = try_divide(
        F.sum("total_spend").over(cumulative_window),
        F.sum("total_spend").over(global_window),
    )
    return (
        bucket_overlaps.filter("ids > 0")
        .groupBy("bucket")
        .agg(
            F.sum("ids").alias("patient_count"),
            expr("sum(spend * ids)").alias("total_spend"),
            F.min("spend").alias("min_spend"),
            F.max("spend").alias("max_spend"),
        )
        .withColumn("cumulative_share", cumulative_share)
    )


def city_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the state analysis by city."""
    clean = read_clean(spark, data_dir)
    return compute_city_metrics(
        with_risk_and_lifetime_value(
            with_activity_totals(clean.patients, clean.claims, clean.procedures)
        )
    )


def top_patients_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each state's top ten patients by lifetime value, for case management."""
    clean = read_clean(spark, data_dir)
    return get_top_patients_by_value(clean.patients, clean.claims, clean.procedures)


def spend_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cumulative share of total spend for the top 1%, 2%, etc. of patients."""
    clean = read_clean(spark, data_dir)
    return assign_spend_buckets(clean.patients, clean.claims)
