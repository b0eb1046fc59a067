"""Streaming aggregates by month, patient and procedure code.

Rows can arrive over a year late and must still be counted, so there is no watermark. State is kept
per group rather than per row, and tasks partially aggregate their rows before updating it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    lit,
)

from carelake.functions.dates import month_label, month_start, week_start
from carelake.marts.metrics import with_monthly_ratios
from carelake.marts.rollups import (
    CLAIM_METRICS,
    build_activity_events,
    activity_total_aggs,
    claim_metric_aggs,
    filter_known_patients,
    sums,
    weight_by_patient_rows,
    with_risk_and_lifetime_value,
)
from carelake.marts.tables import MONTHLY_PERFORMANCE
from carelake.operators.frames import union_all
from carelake.quality.cleaning import CleanTables
from carelake.quality.monitoring import ON_TIME_DAYS
from carelake.sources.feeds import CLAIMS, PROCEDURES, Feeds, read_feeds
from carelake.storage.increments import AppendOnlyTable, KeyedTable
from carelake.storage.lake import Lake, Table
from carelake.streaming.arrivals import replay
from carelake.streaming.claims import deduplicate_stream
from carelake.streaming.sinks import await_queries, start

LIVE_MONTHS = Table(
    "live_months", "live/monthly-performance", MONTHLY_PERFORMANCE.columns
)
LIVE_PATIENTS = Table(
    "live_patients",
    "live/patient-risk",
    {
        "patient_id": "string",
        "total_claims": "bigint",
        "total_claim_amount": "double",
        "total_procedures": "bigint",
        "last_activity_date": "date",
        "patient_risk_score": "string",
        "patient_lifetime_value": "double",
    },
)
LIVE_VOLUME = Table(
    "live_volume",
    "live/procedure-volume",
    {
        "window_start": "date",
        "window_end": "date",
        "procedure_code": "string",
        "on_time_procedures": "bigint",
        "late_procedures": "bigint",
    },
)
MISDATED_PROCEDURES = Table(
    "misdated_procedures", "quarantine/misdated-procedures", PROCEDURES.stored_fields
)

WEEKS_PER_WINDOW = 4


def update_months(lake: Lake, feeds: Feeds) -> DataFrame:
    """Incrementally update the stored monthly metrics with new claims.

    Distinct patient counts are not additive across batches, but counts of each patient's first
    occurrence in a month are. These are unioned with the claims, so a batch never reads earlier
    claims.
    """
    clean = CleanTables(feeds)
    monthly_table = KeyedTable(lake, LIVE_MONTHS, ["month"])
    claims = clean.claims.select(
        "patient_id",
        month_start("claim_date").alias("month"),
        "claim_amount",
        "claim_status",
    )
    first_occurrences = deduplicate_stream(claims, ["patient_id", "month"]).withColumn(
        "is_new", lit(True)
    )
    additive_cols = [*CLAIM_METRICS, "unique_patients"]

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        by_patient = batch_df.groupBy("patient_id", "month").agg(
            *claim_metric_aggs(), count("is_new").alias("unique_patients")
        )
        increments = weight_by_patient_rows(
            by_patient, clean.patients, CLAIM_METRICS
        ).select(
            month_label("month").alias("month"),
            *additive_cols,
            lit(True).alias("is_added")
        )
        updated_totals = (
            union_all(
                [
                    increments,
                    monthly_table.read(before=batch_id).select("month", *additive_cols),
                ]
            )
            .groupBy("month")
            .agg(*sums(*additive_cols), bool_or("is_added").alias("has_changed"))
            .filter("has_changed")
        )
        monthly_table.upsert(with_monthly_ratios(updated_totals), batch_id)

    await_queries(
        start(
            union_all([claims, first_occurrences]), lake, LIVE_MONTHS.name, write_batch
        )
    )
    return monthly_table.read()


def update_patients(lake: Lake, feeds: Feeds) -> DataFrame:
    """Upsert each active patient's totals, risk band and lifetime value."""
    clean = CleanTables(feeds)
    patient_table = KeyedTable(lake, LIVE_PATIENTS, ["patient_id"])
    totals = (
        build_activity_events(clean.claims, clean.procedures)
        .groupBy("patient_id")
        .agg(*activity_total_aggs(), F.max("day").alias("last_activity_date"))
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        patient_table.upsert(
            with_risk_and_lifetime_value(
                filter_known_patients(batch_df, clean.patients)
            ),
            batch_id,
        )

    await_queries(start(totals, lake, LIVE_PATIENTS.name, write_batch))
    return patient_table.read()


def update_volume(lake: Lake, feeds: Feeds) -> DataFrame:
    """Count on-time and late procedures per code in four-week windows that start each Monday.

    Rows with a null date, or a procedure date after the delivery date, are quarantined.
    """
    volume_table = KeyedTable(lake, LIVE_VOLUME, ["window_start", "procedure_code"])
    quarantine_table = AppendOnlyTable(lake, MISDATED_PROCEDURES)
    procedures = CleanTables(feeds).procedures
    lag_days = datediff("delivery_date", "procedure_date")
    # Use date arithmetic because timestamp windows depend on the time zone.
    window_starts = (date_sub("monday", 7 * weeks) for weeks in range(WEEKS_PER_WINDOW))
    counts = (
        procedures.filter(lag_days >= 0)
        .withColumn("monday", week_start("procedure_date"))
        .withColumn("window_start", explode(array(*window_starts)))
        .groupBy("window_start", "procedure_code")
        .agg(
            count_if(lag_days <= ON_TIME_DAYS).alias("on_time_procedures"),
            count_if(lag_days > ON_TIME_DAYS).alias("late_procedures"),
        )
        .withColumn("window_end", date_add("window_start", 7 * WEEKS_PER_WINDOW))
    )
    invalid_procedures = procedures.filter(lag_days.isNull() | (lag_days < 0))
    await_queries(
        start(counts, lake, LIVE_VOLUME.name, volume_table.upsert),
        start(
            invalid_procedures, lake, MISDATED_PROCEDURES.name, quarantine_table.append
        ),
    )
    return volume_table.read()


def stream_monthly_performance(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Replay claims as a stream and update the monthly metrics."""
    return replay(
        update_months, Lake(spark, target), read_feeds(spark, data_dir), [CLAIMS]
    )


def stream_patient_risk(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Replay claims and procedures as streams and update each patient's risk."""
    feeds = read_feeds(spark, data_dir)
    return replay(update_patients, Lake(spark, target), feeds, [CLAIMS, PROCEDURES])


def stream_procedure_volume(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Replay procedures as a stream and track their volume in sliding windows."""
    return replay(
        update_volume, Lake(spark, target), read_feeds(spark, data_dir), [PROCEDURES]
    )
