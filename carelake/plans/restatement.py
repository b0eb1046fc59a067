"""Restate published metrics to reflect late-arriving claims and patients, and new exclusions."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, when

from carelake.functions.bands import risk_band
from carelake.functions.money import round_to_cents
from carelake.marts.metrics import (
    compute_monthly_metrics,
    compute_risk_metrics,
    compute_state_metrics,
)
from carelake.marts.rollups import spend_by_patient, sums
from carelake.marts.tables import (
    MONTHLY_PERFORMANCE,
    PATIENT_SUMMARY,
    RISK_ANALYSIS,
    STATE_ANALYSIS,
)
from carelake.operators.frames import union_all
from carelake.quality.cleaning import CleanTables
from carelake.settings import CUTOFF
from carelake.sources.feeds import Feeds, read_feeds
from carelake.storage import files
from carelake.storage.lake import CLOSED_MARKER, READY_MARKER, Lake, Table
from carelake.storage.merge import recover_interrupted_merge, merge_rows
from carelake.storage.scratch import materialize, scratch_scope

MONTH_CHANGES = Table(
    "month_changes",
    "logs/month-changes",
    {
        "month": "string",
        "claims_before": "bigint",
        "claims_after": "bigint",
        "revenue_before": "double",
        "revenue_after": "double",
        "patients_before": "bigint",
        "patients_after": "bigint",
        "change_type": "string",
    },
)

PREVIOUS_MONTHLY_PERFORMANCE = MONTHLY_PERFORMANCE.at("earlier-months")

# Metrics compared to detect a restated month, mapped from short name to source column.
COMPARED_METRICS = {
    "claims": "total_claims",
    "revenue": "total_revenue",
    "patients": "unique_patients",
}


def restate_months(lake: Lake, feeds: Feeds) -> DataFrame:
    """Upsert the monthly metrics for all deliveries to date and delete obsolete months.

    A late-arriving patient or an exclusion can affect any month, so all months are recomputed.
    Returns the changes per month, which are also stored as the latest restatement log. The
    previous metrics are snapshotted until success, so a retry compares against the same baseline.
    """
    recover_interrupted_merge(lake, MONTHLY_PERFORMANCE)
    if not lake.has(MONTHLY_PERFORMANCE):
        lake.write(MONTHLY_PERFORMANCE, lake.no_rows(MONTHLY_PERFORMANCE))
    clean = CleanTables(feeds)
    with scratch_scope(), _snapshot_monthly_metrics(lake) as before:
        restated = materialize(
            compute_monthly_metrics(clean.patients, clean.claims), "months"
        )
        months = (
            lake.read(MONTHLY_PERFORMANCE)
            .select("month")
            .union(restated.select("month"))
        )
        merge_rows(lake, MONTHLY_PERFORMANCE, months.distinct(), lambda _: restated)
        return lake.publish(MONTH_CHANGES, compare_months(before, restated))


@contextmanager
def _snapshot_monthly_metrics(lake: Lake) -> Iterator[DataFrame]:
    """Yield the first attempt's snapshot of the monthly metrics, kept until an attempt succeeds."""
    created_dir = None
    if not lake.open_stages(PREVIOUS_MONTHLY_PERFORMANCE):
        created_dir = files.ManagedFolder(
            lake.spark, lake.staging_area(PREVIOUS_MONTHLY_PERFORMANCE), "restatement"
        )
        Lake(lake.spark, created_dir.path).write(
            PREVIOUS_MONTHLY_PERFORMANCE, lake.read(MONTHLY_PERFORMANCE)
        )
        lake.mark(created_dir.path, READY_MARKER)
    (staging_path,) = lake.open_stages(PREVIOUS_MONTHLY_PERFORMANCE)
    yield Lake(lake.spark, staging_path).read(PREVIOUS_MONTHLY_PERFORMANCE)
    lake.mark(staging_path, CLOSED_MARKER)
    if created_dir:
        created_dir.remove()


def restate_populations(lake: Lake) -> None:
    """Recompute the state and risk analyses from the stored patient summary."""
    recover_interrupted_merge(lake, PATIENT_SUMMARY)
    summary = lake.read(PATIENT_SUMMARY)
    lake.write_all(
        {
            STATE_ANALYSIS: compute_state_metrics(summary),
            RISK_ANALYSIS: compute_risk_metrics(summary),
        }
    )


def compare_months(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two sets of monthly metrics and label each month NEW, REMOVED, SAME or RESTATED."""
    combined = union_all(
        df.selectExpr(
            "month",
            *(
                f"{column} AS {name}_{suffix}"
                for name, column in COMPARED_METRICS.items()
            ),
        )
        for suffix, df in (("before", before), ("after", after))
    )
    counts_match = expr(
        "claims_before = claims_after AND patients_before = patients_after"
    )
    change_type = (
        when(col("claims_before") == 0, "NEW")
        .when(col("claims_after") == 0, "REMOVED")
        .when(
            counts_match
            & (round_to_cents("revenue_before") == round_to_cents("revenue_after")),
            "SAME",
        )
        .otherwise("RESTATED")
    )
    metric_sums = sums(*combined.drop("month").columns)
    return (
        combined.groupBy("month")
        .agg(*metric_sums)
        .withColumn("change_type", change_type)
    )


def count_risk_band_transitions(before: CleanTables, after: CleanTables) -> DataFrame:
    """Count patient ids per risk band transition. Ids with no clean patient row are ABSENT."""

    def assign_risk_bands(clean: CleanTables, suffix: str) -> DataFrame:
        return spend_by_patient(clean.patients, clean.claims).select(
            "patient_id",
            risk_band("spend").alias(f"band_{suffix}"),
            col("spend").alias(f"spend_{suffix}"),
        )

    return (
        assign_risk_bands(before, "before")
        .join(assign_risk_bands(after, "after"), "patient_id", "full")
        .fillna("ABSENT", ["band_before", "band_after"])
        .groupBy("band_before", "band_after")
        .agg(count("*").alias("patient_count"), *sums("spend_before", "spend_after"))
    )


def monthly_restatement(
    spark: SparkSession, data_dir: str, target: str | None = None, cutoff: date = CUTOFF
) -> DataFrame:
    """Publish the monthly metrics as of the cutoff, restate them and return the changes."""
    lake = Lake(spark, target)
    feeds = read_feeds(spark, data_dir)
    baseline = CleanTables(feeds.delivered_through(cutoff))
    lake.write(
        MONTHLY_PERFORMANCE, compute_monthly_metrics(baseline.patients, baseline.claims)
    )
    return restate_months(lake, feeds)


def risk_band_migration(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Count the patients who entered, left or changed risk band since the cutoff."""
    feeds = read_feeds(spark, data_dir)
    return count_risk_band_transitions(
        CleanTables(feeds.delivered_through(cutoff)), CleanTables(feeds)
    )
