"""Read-only preflight checks that report whether a landing folder is ready for a run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, expr, lit

from carelake.functions.money import total
from carelake.operators.frames import union_all
from carelake.session import run_concurrently, with_defaults
from carelake.sources.archive import read_archive, restore_files
from carelake.sources.audit import audit_folder
from carelake.sources.feeds import ALL_FEEDS, PATIENTS, Feed
from carelake.sources.ingest import parse_feed
from carelake.sources.landing import LandingBatch
from carelake.storage import files
from carelake.storage.scratch import materialize, scratch_path, scratch_scope

COUNT_COLUMNS = (
    "accepted_files",
    "refused_files",
    "loadable_rows",
    "malformed_lines",
    "resent_rows",
    "unknown_patient_rows",
)


def preflight_folder(spark: SparkSession, source: str) -> tuple[DataFrame, DataFrame]:
    """Return a per-feed report with `COUNT_COLUMNS` and a `ready` flag, and a per-file audit.

    A feed is ready if it has at least one loadable row and no file with a bad header. A row's
    resend count is its total count in the feed minus its highest count in any single file.
    A feed without a folder has zero counts, and an unreadable file fails the job.
    """
    audit = materialize(audit_folder(with_defaults(spark), source), "audit")
    file_counts = audit.filter("feed IS NOT NULL").selectExpr(
        "feed",
        "int(file_status = 'ACCEPTED') AS accepted_files",
        "int(file_status = 'BAD_HEADER') AS refused_files",
    )
    feed_names = explode(lit([feed.name for feed in ALL_FEEDS])).alias("feed")
    zero_counts = spark.range(1).select(
        feed_names, *(lit(0).alias(col) for col in COUNT_COLUMNS)
    )
    present_feeds = [
        feed for feed in ALL_FEEDS if files.exists(spark, f"{source}/{feed.folder}")
    ]
    with scratch_scope() as scope:
        parsed = run_concurrently(
            spark, lambda feed: parse_feed(spark, source, feed), present_feeds
        )
        batches = dict(zip(present_feeds, parsed))
        row_counts = [_row_counts(feed, batches) for feed in present_feeds]
        report = (
            union_all([zero_counts, file_counts, *row_counts])
            .groupBy("feed")
            .agg(*(total(col).alias(col) for col in COUNT_COLUMNS))
            .withColumn("ready", expr("loadable_rows > 0 AND refused_files = 0"))
        )
        return scope.keep(report, "preflight"), audit


def _row_counts(feed: Feed, batches: dict[Feed, LandingBatch]) -> DataFrame:
    """Return a feed's partial counts for the `COUNT_COLUMNS` that require parsing."""
    df = batches[feed].rows_with_paths()
    record_counts = (
        df.groupBy(*feed.fields, "file_path")
        .count()
        .groupBy(*feed.fields)
        .agg(
            expr("sum(count) AS loadable_rows"),
            expr("sum(count) - max(count) resent_rows"),
        )
    )
    orphans = df.dropna(subset="patient_id").groupBy("patient_id").count()
    if PATIENTS in batches:
        patient_ids = (
            batches[PATIENTS].rows_with_paths().select("patient_id").distinct()
        )
        orphans = orphans.join(patient_ids, "patient_id", "left_anti")
    malformed = batches[feed].malformed_lines().selectExpr("1 AS malformed_lines")
    counts = union_all(
        [record_counts, orphans.selectExpr("count AS unknown_patient_rows"), malformed]
    )
    return counts.withColumn("feed", lit(feed.name))


def landing_folder_preflight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the archived landing folder and check whether each feed is ready for a run."""
    source = scratch_path(spark, "landing")
    restore_files(read_archive(spark, data_dir), source, *ALL_FEEDS)
    report, _ = preflight_folder(spark, source)
    return report
