"""Incremental ingestion: each run loads only the CSV files that have not been processed yet."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    crc32,
    lit,
    width_bucket,
)
from pyspark.sql.streaming import StreamingQuery

from carelake.operators.frames import union_all
from carelake.session import run_concurrently
from carelake.settings import RUN_DATE
from carelake.sources.archive import read_archive, restore_files
from carelake.sources.feeds import ALL_FEEDS, Feed
from carelake.sources.folders import TextFolder
from carelake.sources.landing import LandingBatch
from carelake.storage.increments import AppendOnlyTable
from carelake.storage.lake import Lake, Table
from carelake.streaming.arrivals import STREAM_OPTIONS, create_inbox
from carelake.streaming.sinks import checkpoint_root, await_queries, start

# The lake's landing zone. Any job can read it as a folder of feed tables.
LANDED = "landed"


def landed_rows_table(lake: Lake, feed: Feed) -> AppendOnlyTable:
    """Return the table of a feed's typed rows, with their delivery date and source file."""
    return _landing_table(lake, feed.table_path(LANDED), feed.stored_fields)


def malformed_lines_table(lake: Lake, feed: Feed) -> AppendOnlyTable:
    """Return the quarantine table holding the raw text of a feed's malformed lines."""
    columns = {"line_text": "string", "reason": "string"}
    return _landing_table(lake, f"{LANDED}/malformed-lines/{feed.name}", columns)


def refused_files_table(lake: Lake, feed: Feed) -> AppendOnlyTable:
    """Return the table of a feed's files that were rejected for an invalid header."""
    return _landing_table(lake, f"{LANDED}/refused-files/{feed.name}", {})


def _landing_table(lake: Lake, folder: str, columns: dict[str, str]) -> AppendOnlyTable:
    return AppendOnlyTable(
        lake, Table(LANDED, folder, columns | {"file_path": "string"})
    )


def land_new_files(
    lake: Lake, source_path: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Ingest new files for all feeds in `source_path` and return cumulative per-file counts.

    The run date is used as the delivery date. A file's own date may precede the last merge,
    which would cause its rows to be skipped.
    """
    await_queries(
        *(_start_feed_stream(lake, source_path, feed, run_date) for feed in ALL_FEEDS)
    )
    lines_df = union_all(
        df.withColumns({"feed": lit(feed.name), "has_landed": lit(has_landed)})
        for feed in ALL_FEEDS
        for df, has_landed in (
            (
                landed_rows_table(lake, feed).read().select("file_path", "patient_id"),
                True,
            ),
            (malformed_lines_table(lake, feed).read().select("file_path"), False),
        )
    )
    return lines_df.groupBy("file_path", "feed").agg(
        count_if("has_landed").alias("rows_landed"),
        count_if(~col("has_landed")).alias("lines_set_aside"),
        count_distinct("patient_id").alias("patient_ids"),
    )


def _start_feed_stream(
    lake: Lake, source_path: str, feed: Feed, run_date: date
) -> StreamingQuery:
    folder = TextFolder(
        lake.spark,
        source_path,
        feed.folder,
        f"{checkpoint_root(lake)}/copies/{feed.name}",
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        landing_batch = LandingBatch(batch_df, folder, feed)
        parsed_df = landing_batch.rows_with_paths().withColumn(
            "delivery_date", lit(run_date)
        )
        dfs_by_table = {
            landed_rows_table(lake, feed): parsed_df,
            malformed_lines_table(lake, feed): landing_batch.malformed_lines(),
            refused_files_table(lake, feed): landing_batch.refused_files(),
        }
        run_concurrently(
            lake.spark,
            lambda table: table.append(dfs_by_table[table], batch_id),
            dfs_by_table,
        )

    lines_df = folder.lines(lake.spark.readStream.options(**STREAM_OPTIONS))
    return start(lines_df, lake, f"landing-{feed.name}", write_batch)


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, target: str | None = None, waves: int = 2
) -> DataFrame:
    """Replay the archived files in `waves` batches, ingesting each batch in a separate run."""
    lake = Lake(spark, target)
    archive_df = read_archive(spark, data_dir)
    source_path = create_inbox(lake)
    file_bucket = width_bucket(crc32("file_path"), lit(0), lit(2**32), waves)
    for bucket in range(1, waves + 1):
        restore_files(archive_df.filter(file_bucket == bucket), source_path, *ALL_FEEDS)
        summary_df = land_new_files(lake, source_path)
    return summary_df
