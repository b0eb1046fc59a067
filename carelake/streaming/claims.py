"""Row-level enrichment and deduplication of the claims stream."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp

from carelake.marts.enrichment import enrich_claims, count_same_day_procedures
from carelake.marts.tables import CLAIMS_ENRICHED
from carelake.operators.joins import lookup_join
from carelake.quality.cleaning import CleanTables
from carelake.sources.feeds import (
    CLAIMS,
    PATIENTS,
    PROBLEM_LIST,
    PROCEDURES,
    Feeds,
    read_feeds,
)
from carelake.storage.increments import AppendOnlyTable
from carelake.storage.lake import Lake, Table
from carelake.storage.scratch import materialize
from carelake.streaming.arrivals import replay
from carelake.streaming.sinks import await_queries, start

LIVE_ENRICHED = Table(
    "live_claims_enriched",
    "live/claims-enriched",
    {
        **CLAIMS.fields,
        "state": "string",
        "age_group": "string",
        "related_procedures": "bigint",
        "claim_complexity": "double",
    },
    partition_by=CLAIMS_ENRICHED.partition_by,
    many_partitions=True,
    free_text=CLAIMS_ENRICHED.free_text,
)
DISTINCT_CLAIMS = Table("distinct_claims", "live/distinct-claims", CLAIMS.fields)


def deduplicate_stream(
    stream_df: DataFrame, key_columns: Sequence[Column | str]
) -> DataFrame:
    """Emit each distinct key once, in the micro-batch where it first appears.

    `dropDuplicates` would shuffle all duplicates of a key to one task, whereas this uses partial
    aggregation within each task first. A key is new if all its rows share one batch timestamp.
    """
    return (
        stream_df.withColumn("seen_at", current_timestamp())
        .groupBy(*key_columns)
        .agg((F.min("seen_at") == F.max("seen_at")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )


def enrich_arrivals(lake: Lake, feeds: Feeds) -> DataFrame:
    """Enrich incoming claims with static patient and procedure data and append them.

    Each micro-batch cleans and aggregates only the patients and dates its claims reference.
    """
    output_table = AppendOnlyTable(lake, LIVE_ENRICHED)

    def write_batch(claims_df: DataFrame, batch_id: int) -> None:
        clean_tables = CleanTables(filter_feeds_for_claims(claims_df, feeds))
        procedure_counts_df = count_same_day_procedures(clean_tables.procedures)
        output_table.append(
            enrich_claims(clean_tables.patients, claims_df, procedure_counts_df),
            batch_id,
        )

    await_queries(
        start(CleanTables(feeds).claims, lake, LIVE_ENRICHED.name, write_batch)
    )
    return output_table.read()


def filter_feeds_for_claims(claims_df: DataFrame, feeds: Feeds) -> Feeds:
    """Filter the feeds to the patients in `claims_df` and their procedures on the claim dates.

    The join keys are materialized first, so a small set is broadcast without shuffling the feeds.
    """
    patient_dates_df = claims_df.selectExpr(
        "patient_id", "claim_date AS procedure_date"
    ).distinct()
    patient_dates_df = materialize(patient_dates_df, "claim-days")
    patient_ids_df = patient_dates_df.select("patient_id")
    keys_by_feed = {
        PATIENTS: patient_ids_df,
        PROBLEM_LIST: patient_ids_df,
        PROCEDURES: patient_dates_df,
    }
    return feeds.replacing(
        {
            feed: lookup_join(feeds[feed], keys_df, keys_df.columns, "left_semi")
            for feed, keys_df in keys_by_feed.items()
        }
    )


def drop_resent_claims(lake: Lake, feeds: Feeds) -> DataFrame:
    """Deduplicate the claims stream, appending each claim version when it first arrives.

    Duplicates can arrive arbitrarily late, so the state never expires and grows with the number
    of distinct claims. The RocksDB state store keeps it off the executor heap.
    """
    output_table = AppendOnlyTable(lake, DISTINCT_CLAIMS)
    deduplicated_df = deduplicate_stream(CleanTables(feeds).claims, list(CLAIMS.fields))
    await_queries(
        start(deduplicated_df, lake, DISTINCT_CLAIMS.name, output_table.append)
    )
    return output_table.read()


def stream_claims_enriched(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Replay the claims as a stream and validate and enrich them as they arrive."""
    return replay(
        enrich_arrivals, Lake(spark, target), read_feeds(spark, data_dir), [CLAIMS]
    )


def stream_claims_dedup(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Replay the claims as a stream, keeping changed versions and dropping exact duplicates."""
    return replay(
        drop_resent_claims, Lake(spark, target), read_feeds(spark, data_dir), [CLAIMS]
    )
