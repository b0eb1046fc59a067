"""Incrementally update the patient summary without rescanning historical claims and procedures.

Running totals are stored for every id with activity, even without a matching patient, so
late-arriving patients pick up their earlier history. The totals carry a high-water mark, the
last delivery date they include. Updates process only later deliveries, making them idempotent.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    collect_list,
    flatten,
    size,
    sort_array,
    when,
)

from carelake.marts.enrichment import (
    aggregate_claim_history,
    aggregate_procedure_history,
    summarize_histories,
)
from carelake.marts.rollups import ACTIVITY_TOTALS, sums
from carelake.marts.tables import PATIENT_SUMMARY
from carelake.operators.frames import union_all
from carelake.quality.cleaning import CleanTables
from carelake.settings import CUTOFF, RUN_DATE
from carelake.sources.feeds import Feeds, read_feeds
from carelake.storage.increments import KeyedTable
from carelake.storage.lake import Lake, Table
from carelake.storage.scratch import materialize, scratch_scope

CARE_TOTALS = Table(
    "care_totals",
    "state/care-totals",
    {
        "patient_id": "string",
        "total_claims": "bigint",
        "total_claim_amount": "double",
        "first_claim_date": "date",
        "last_claim_date": "date",
        "total_procedures": "bigint",
        "procedure_codes": "array<string>",
        "last_procedure_date": "date",
        "counted_through": "date",
    },
)

REPORTED_COLUMNS = (
    "patient_id",
    "age",
    "state",
    "total_claims",
    "total_claim_amount",
    "avg_claim_amount",
    "last_claim_date",
    "total_procedures",
    "procedure_codes",
    "patient_risk_score",
    "patient_lifetime_value",
)


def care_totals_table(lake: Lake) -> KeyedTable:
    """Return the running totals table. Each update appends rows for the changed ids only."""
    return KeyedTable(lake, CARE_TOTALS, ["patient_id"])


def load_summary(lake: Lake, feeds: Feeds, run_date: date = RUN_DATE) -> None:
    """Overwrite the running totals and the patient summary with a full load of `feeds`."""
    care_totals_table(lake).replace(_merge_totals(_compute_deltas(feeds)))
    _publish_summary(lake, feeds, run_date)


def update_summary(lake: Lake, feeds: Feeds, run_date: date = RUN_DATE) -> None:
    """Merge deliveries past the high-water mark into the totals, then rebuild the summary.

    `feeds` must contain complete delivery days, and all patients and exclusions to date. Only
    the summary is fully rewritten, because each of its rows includes the run date.
    """
    totals_table = care_totals_table(lake)
    stored_totals = totals_table.read()
    high_water_mark = stored_totals.agg(F.max("counted_through")).first()[0] or date.min
    with scratch_scope():
        deltas = materialize(
            _compute_deltas(feeds.delivered_after(high_water_mark)), "new"
        )
        existing = stored_totals.join(
            deltas.select("patient_id"), "patient_id", "left_semi"
        )
        totals_table.upsert(
            _merge_totals(existing.unionByName(deltas)), totals_table.next_batch()
        )
    _publish_summary(lake, feeds, run_date)


def _compute_deltas(feeds: Feeds) -> DataFrame:
    """Aggregate the deliveries into deltas: per id, one row for claims and one for procedures."""
    clean = CleanTables(feeds)
    delivery_dates = union_all(
        df.select("delivery_date") for df in (feeds.claims, feeds.procedures)
    )
    histories = union_all(
        [
            aggregate_claim_history(clean.claims),
            aggregate_procedure_history(clean.procedures),
        ]
    )
    return histories.withColumn(
        "counted_through", delivery_dates.agg(F.max("delivery_date")).scalar()
    )


def _merge_totals(partial_totals: DataFrame) -> DataFrame:
    """Combine at most three rows per id (its stored totals and two deltas) into one."""
    codes = sort_array(array_distinct(flatten(collect_list("procedure_codes"))))
    return partial_totals.groupBy("patient_id").agg(
        *sums(*ACTIVITY_TOTALS),
        when(size(codes) > 0, codes).alias("procedure_codes"),
        F.min("first_claim_date").alias("first_claim_date"),
        F.max("last_claim_date").alias("last_claim_date"),
        F.max("last_procedure_date").alias("last_procedure_date"),
        F.max("counted_through").alias("counted_through"),
    )


def _publish_summary(lake: Lake, feeds: Feeds, run_date: date) -> None:
    patients = CleanTables(feeds, run_date).patients
    lake.write(
        PATIENT_SUMMARY, summarize_histories(patients, care_totals_table(lake).read())
    )


def patient_summary_incremental(
    spark: SparkSession, data_dir: str, target: str | None = None, cutoff: date = CUTOFF
) -> DataFrame:
    """Load deliveries up to the cutoff, apply later ones incrementally and return the summary."""
    lake = Lake(spark, target)
    feeds = read_feeds(spark, data_dir)
    load_summary(lake, feeds.delivered_through(cutoff))
    update_summary(lake, feeds)
    return lake.read(PATIENT_SUMMARY).select(*REPORTED_COLUMNS)
