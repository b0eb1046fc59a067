"""Backfill late-arriving procedures into the procedure analytics table by year partition."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count, count_distinct, trunc

from carelake.functions.dates import in_years
from carelake.marts.enrichment import enrich_procedures, build_patient_profiles
from carelake.marts.rollups import filter_known_patients
from carelake.marts.tables import PROCEDURE_ANALYTICS
from carelake.operators.frames import collect_distinct_years
from carelake.operators.joins import null_safe_join
from carelake.quality.cleaning import CleanTables
from carelake.settings import CUTOFF
from carelake.sources.feeds import Feeds, read_feeds
from carelake.storage.lake import Lake
from carelake.storage.merge import recover_interrupted_merge
from carelake.storage.scratch import materialize


def backfill_years(lake: Lake, feeds: Feeds, after: date) -> None:
    """Rebuild only the year partitions with procedures delivered later than `after`.

    `feeds` must contain all deliveries to date. Partitions are rebuilt from the feeds, never from
    stored rows, so the backfill is idempotent and safe to retry.
    """
    _backfill(lake, feeds, after, _build_patient_profiles(feeds))


def _build_patient_profiles(feeds: Feeds) -> DataFrame:
    clean = CleanTables(feeds)
    return build_patient_profiles(clean.patients, clean.claims)


def _backfill(lake: Lake, feeds: Feeds, after: date, profiles: DataFrame) -> None:
    late_procedures = CleanTables(feeds.delivered_after(after)).procedures
    patient_years = late_procedures.select(
        "patient_id", trunc("procedure_date", "year").alias("start")
    )
    years = collect_distinct_years(
        filter_known_patients(patient_years.distinct(), profiles), "start"
    )
    if not years:
        return
    affected = CleanTables(feeds).procedures.filter(in_years("procedure_date", years))
    recover_interrupted_merge(lake, PROCEDURE_ANALYTICS)
    lake.write_partitions(PROCEDURE_ANALYTICS, enrich_procedures(affected, profiles))


def procedure_year_backfill(
    spark: SparkSession, data_dir: str, target: str | None = None, cutoff: date = CUTOFF
) -> DataFrame:
    """Load procedures up to the cutoff, backfill later deliveries and report changes by year."""
    lake = Lake(spark, target)
    feeds = read_feeds(spark, data_dir)
    profiles = _build_patient_profiles(feeds)
    initial_tables = CleanTables(feeds.delivered_through(cutoff))
    initial_load = lake.publish(
        PROCEDURE_ANALYTICS, enrich_procedures(initial_tables.procedures, profiles)
    )
    counts_before = materialize(
        initial_load.groupBy("procedure_year").agg(count("*").alias("rows_before")),
        "years",
    )
    _backfill(lake, feeds, cutoff, profiles)
    return _compare_years(counts_before, lake.read(PROCEDURE_ANALYTICS))


def _compare_years(counts_before: DataFrame, backfilled: DataFrame) -> DataFrame:
    stats_after = backfilled.groupBy("procedure_year").agg(
        count("*").alias("rows_after"),
        count_distinct("patient_id").alias("unique_patients"),
        avg("avg_patient_claim").alias("mean_patient_claim"),
    )
    comparison = null_safe_join(
        stats_after, counts_before, ["procedure_year"], "left"
    ).fillna(0, ["rows_before"])
    return comparison.selectExpr(
        "procedure_year",
        "rows_before",
        "rows_after",
        "rows_before <> rows_after AS changed",
        "unique_patients",
        "mean_patient_claim",
    )
