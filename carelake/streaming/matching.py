"""Match claims to procedures by patient and date of service, regardless of arrival order.

A stream-stream join would pair every claim on a busy day with every procedure and keep all rows
in state indefinitely. Instead, each micro-batch is aggregated to one row per claim and one
procedure count per patient and day, then stored by date of service. Only the dates affected by
a batch are read and matched again.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count_if, isnull, lit, unix_date

from carelake.functions.dates import week_start
from carelake.operators.frames import union_all
from carelake.operators.joins import lookup_join
from carelake.quality.cleaning import CleanTables
from carelake.sources.feeds import CLAIMS, PROCEDURES, Feeds, read_feeds
from carelake.storage.increments import KeyedTable
from carelake.storage.lake import Lake, Table
from carelake.storage.scratch import materialize
from carelake.streaming.arrivals import replay
from carelake.streaming.sinks import await_queries, start

PATIENT_DAY_KEYS = ["patient_id", "claim_date"]

MATCHES = Table(
    "same_day_matches",
    "live/same-day-matches",
    {
        "claim_id": "string",
        "patient_id": "string",
        "claim_date": "date",
        "claim_amount": "double",
        "related_procedures": "bigint",
    },
)

# State table of received claims and daily procedure counts (the rows with a null claim_id).
# Partitioning by date would turn each batch's late rows into hundreds of small files, so the table
# is partitioned by week and sorted by date. A retried batch overwrites its own partitions.
ARRIVALS = Table(
    "same_day_arrivals",
    "state/same-day-arrivals",
    MATCHES.columns | {"week": "date", "batch": "bigint"},
    partition_by=("week", "batch"),
)


def match_arrivals(lake: Lake, feeds: Feeds) -> DataFrame:
    """Upsert claims that have a same-day procedure, along with their procedure counts."""
    clean = CleanTables(feeds)
    matches = KeyedTable(lake, MATCHES, ["claim_id", *PATIENT_DAY_KEYS])
    events = union_all(
        [
            clean.claims.select(*PATIENT_DAY_KEYS, "claim_id", "claim_amount"),
            clean.procedures.selectExpr("patient_id", "procedure_date AS claim_date"),
        ]
    ).filter("claim_date IS NOT NULL")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_arrivals = materialize(
            _aggregate_arrivals(batch_df).withColumn("batch", lit(batch_id)), "arrivals"
        )
        sorted_arrivals = new_arrivals.hint("rebalance", "week").sortWithinPartitions(
            "week", "batch", "claim_date"
        )
        lake.write_partitions(ARRIVALS, sorted_arrivals)
        matches.upsert(
            _match_affected_days(
                new_arrivals, read_arrivals_for_dates(lake, new_arrivals)
            ),
            batch_id,
        )

    await_queries(start(events, lake, MATCHES.name, write_batch))
    return matches.read()


def read_arrivals_for_dates(lake: Lake, arrivals: DataFrame) -> DataFrame:
    """Read all arrivals for the dates in the stored `arrivals`, listing only those weeks' paths."""
    by_week = arrivals.groupBy(col("week").cast("string"))
    days_by_week = dict(by_week.agg(collect_set(unix_date("claim_date"))).collect())
    if not days_by_week:
        return lake.no_rows(ARRIVALS)
    reader = lake.spark.read.schema(ARRIVALS.schema).option(
        "basePath", lake.path(ARRIVALS)
    )
    dates_sql = ", ".join(
        f"date_from_unix_date({day})" for days in days_by_week.values() for day in days
    )
    partition_paths = (lake.path(ARRIVALS.partition(week)) for week in days_by_week)
    # During predicate pushdown, Spark shifts dates that fall in the Julian-Gregorian cutover gap.
    return reader.parquet(*partition_paths).filter(
        f"claim_date IN ({dates_sql}) OR claim_date < '1583-01-01'"
    )


def _aggregate_arrivals(events: DataFrame) -> DataFrame:
    return (
        events.groupBy(*PATIENT_DAY_KEYS, "claim_id")
        .agg(
            F.max("claim_amount").alias("claim_amount"),
            count_if(isnull("claim_id")).alias("related_procedures"),
        )
        .withColumn("week", week_start("claim_date"))
    )


def _match_affected_days(
    new_arrivals: DataFrame, stored_arrivals: DataFrame
) -> DataFrame:
    procedure_counts = materialize(
        stored_arrivals.filter("claim_id IS NULL")
        .join(
            new_arrivals.select(*PATIENT_DAY_KEYS).distinct(),
            PATIENT_DAY_KEYS,
            "left_semi",
        )
        .groupBy(*PATIENT_DAY_KEYS)
        .agg(F.sum("related_procedures").alias("related_procedures")),
        "procedure-days",
    )
    claims = stored_arrivals.filter("claim_id IS NOT NULL").drop("related_procedures")
    return (
        lookup_join(claims, procedure_counts, PATIENT_DAY_KEYS)
        .groupBy(*PATIENT_DAY_KEYS, "claim_id", "related_procedures")
        .agg(F.max("claim_amount").alias("claim_amount"))
    )


def stream_same_day_match(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Replay claims and procedures as streams and match them by patient and day."""
    feeds = read_feeds(spark, data_dir)
    return replay(match_arrivals, Lake(spark, target), feeds, [CLAIMS, PROCEDURES])
