"""Batch ingestion of the CSV feeds, with a quarantine for malformed lines and rejected files."""

from pyspark.sql import DataFrame, SparkSession

from carelake.session import run_concurrently
from carelake.sources.archive import (
    audit_files,
    malformed_lines,
    read_archive,
    restore_files,
)
from carelake.sources.feeds import (
    ALL_FEEDS,
    CLAIMS,
    PATIENTS,
    PROBLEM_LIST,
    PROCEDURES,
    Feed,
    Feeds,
)
from carelake.sources.folders import TextFolder
from carelake.sources.landing import LandingBatch, Store
from carelake.storage.lake import Lake, Table
from carelake.storage.scratch import materialize, scratch_path

MALFORMED_LINES = Table(
    "malformed_lines",
    "quarantine/malformed-lines",
    {
        "feed": "string",
        "file_path": "string",
        "line_text": "string",
        "reason": "string",
    },
    partition_by=("feed",),
)
REFUSED_FILES = Table(
    "refused_files",
    "quarantine/refused-files",
    {"feed": "string", "file_path": "string"},
    partition_by=("feed",),
)


def parse_feed(
    spark: SparkSession, source: str, feed: Feed, store: Store = materialize
) -> LandingBatch:
    """Parse all CSV files of one feed in the landing folder `source`."""
    folder = TextFolder(spark, source, feed.folder)
    return LandingBatch(folder.lines(spark.read), folder, feed, store)


def ingest_feed(
    lake: Lake, source: str, feed: Feed, store: Store = materialize
) -> DataFrame:
    """Return a feed's typed rows, quarantining malformed lines and rejected files in the lake."""
    batch = parse_feed(lake.spark, source, feed, store)
    lake.write_all(
        {
            MALFORMED_LINES.partition(feed.name): batch.malformed_lines(),
            REFUSED_FILES.partition(feed.name): batch.refused_files(),
        }
    )
    return batch.rows()


def ingest_feeds(lake: Lake, source: str, store: Store = materialize) -> Feeds:
    """Ingest all four feeds from the landing folder `source`."""
    dfs = run_concurrently(
        lake.spark, lambda feed: ingest_feed(lake, source, feed, store), ALL_FEEDS
    )
    return Feeds(dict(zip(ALL_FEEDS, dfs)).__getitem__)


def count_quarantined(lake: Lake) -> DataFrame:
    """Count the lines and files quarantined by the last ingestion, by feed and reason."""
    rejected_files = lake.read(REFUSED_FILES).selectExpr(
        "feed", "'BAD_HEADER' AS reason"
    )
    quarantined = (
        lake.read(MALFORMED_LINES).select("feed", "reason").union(rejected_files)
    )
    return quarantined.groupBy("feed", "reason").count()


def _ingest_archived(
    spark: SparkSession, data_dir: str, target: str | None, feed: Feed
) -> DataFrame:
    source = scratch_path(spark, "landing")
    restore_files(read_archive(spark, data_dir), source, feed)
    return ingest_feed(Lake(spark, target), source, feed)


def ingest_patients_csv(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Restore the archived patient files and read them into typed rows."""
    return _ingest_archived(spark, data_dir, target, PATIENTS)


def ingest_claims_csv(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Restore the archived claim files and read them into typed rows."""
    return _ingest_archived(spark, data_dir, target, CLAIMS)


def ingest_procedures_csv(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Restore the archived procedure files and read them into typed rows."""
    return _ingest_archived(spark, data_dir, target, PROCEDURES)


def ingest_problem_list_csv(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Restore the archived exclusion list files and read them into typed rows."""
    return _ingest_archived(spark, data_dir, target, PROBLEM_LIST)


def landing_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, before a run, whether each archived file will be loaded."""
    return audit_files(read_archive(spark, data_dir))


def csv_malformed_lines(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Quarantine the archived lines that violate their feed's schema, with raw text and reason."""
    lake = Lake(spark, target)
    archive = read_archive(spark, data_dir)
    lake.write_all(
        {
            MALFORMED_LINES.partition(feed.name): malformed_lines(archive, feed)
            for feed in ALL_FEEDS
        }
    )
    return lake.read(MALFORMED_LINES)
