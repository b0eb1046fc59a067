"""Delete newly excluded patients from published outputs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from carelake.marts import tables
from carelake.plans.refresh import RefreshRun
from carelake.session import run_concurrently
from carelake.settings import CUTOFF
from carelake.sources.feeds import PROBLEM_LIST, Feeds, read_feeds
from carelake.storage.lake import Lake, Table
from carelake.storage.merge import delete_rows, recover_interrupted_merge
from carelake.storage.scratch import materialize, scratch_scope

# Row-level outputs that contain only valid, non-excluded patients.
PATIENT_LEVEL_OUTPUTS = (
    tables.PATIENTS_CLEAN,
    tables.PATIENT_SUMMARY,
    tables.CLAIMS_ENRICHED,
    tables.PROCEDURE_ANALYTICS,
)

REMOVAL_LOG = Table(
    "removal_log",
    "logs/removed-patients",
    {
        "patient_id": "string",
        "listed_on": "date",
        "patient_rows": "bigint",
        "claim_rows": "bigint",
        "claim_amount": "double",
        "procedure_rows": "bigint",
    },
)


def retract_patients(lake: Lake, feeds: Feeds, after: date) -> None:
    """Log and delete the patients with exclusion list entries delivered later than `after`.

    The log is written before any deletes and records each patient only once, so a retry
    completes the deletion without losing or duplicating log entries.
    """
    entries = feeds.delivered_after(after).problem_list.dropna(subset=["patient_id"])
    exclusions = entries.groupBy("patient_id").agg(
        F.min("delivery_date").alias("listed_on")
    )
    with scratch_scope():
        exclusions = materialize(exclusions, "listed")
        lake.append(REMOVAL_LOG, _find_unlogged_removals(lake, exclusions))
        excluded_ids = exclusions.select("patient_id")
        run_concurrently(
            lake.spark,
            lambda table: delete_rows(lake, table, excluded_ids),
            PATIENT_LEVEL_OUTPUTS,
        )


def _find_unlogged_removals(lake: Lake, exclusions: DataFrame) -> DataFrame:
    """Build missing log entries from the patient summary to avoid scanning the large outputs."""
    recover_interrupted_merge(lake, tables.PATIENT_SUMMARY)
    if lake.has(REMOVAL_LOG):
        exclusions = exclusions.join(lake.read(REMOVAL_LOG), "patient_id", "left_anti")
    return (
        lake.read(tables.PATIENT_SUMMARY)
        .join(exclusions, "patient_id")
        .groupBy("patient_id", "listed_on")
        .agg(
            count("*").alias("patient_rows"),
            F.sum("total_claims").alias("claim_rows"),
            F.sum("total_claim_amount").alias("claim_amount"),
            F.sum("total_procedures").alias("procedure_rows"),
        )
    )


def excluded_patient_retraction(
    spark: SparkSession, data_dir: str, target: str | None = None, cutoff: date = CUTOFF
) -> DataFrame:
    """Publish with the exclusions as of the cutoff, apply later ones and return the removal log."""
    lake = Lake(spark, target)
    feeds = read_feeds(spark, data_dir)
    feed_overrides = {PROBLEM_LIST: feeds.delivered_through(cutoff).problem_list}
    RefreshRun(lake, feeds.replacing(feed_overrides)).publish(PATIENT_LEVEL_OUTPUTS)
    retract_patients(lake, feeds, cutoff)
    return lake.read(REMOVAL_LOG)
