"""Pre-run audit of which files in a landing folder will be loaded."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, coalesce, col, count_if, when

from carelake.functions.text import is_blank
from carelake.sources.feeds import ALL_FEEDS, Feed
from carelake.sources.folders import (
    CSV_SUFFIX,
    TextFolder,
    first_block_position,
    path_table,
)


def audit_folder(spark: SparkSession, source: str) -> DataFrame:
    """Return the feed, data line count and load status of each file in a landing folder.

    Every file is read, and an unreadable file fails the job.
    """
    folder = TextFolder(spark, source, only_csv=False)

    def first_line_matches(condition: Column) -> Column:
        return F.min(when(condition, col("position"))).eqNullSafe(F.min("position"))

    has_data = ~is_blank("line_text")
    line = col("line_text")
    header_feeds = (
        when(first_line_matches(line == feed.header), feed.name) for feed in ALL_FEEDS
    )
    part_stats = (
        folder.lines(spark.read)
        .withColumn("position", first_block_position())
        .groupBy("file_uri")
        .agg(
            (count_if(has_data) - first_line_matches(has_data).cast("int")).alias(
                "data_lines"
            ),
            coalesce(*header_feeds).alias("headed_as"),
        )
    )
    has_header = bool_and(
        col("headed_as").eqNullSafe(feed_attribute(lambda feed: feed.name))
    )
    file_stats = (
        folder.with_paths(part_stats)
        .groupBy("file_path")
        .agg(F.sum("data_lines").alias("data_lines"), has_header.alias("has_header"))
    )
    empty_file_stats = path_table(spark, folder.empty_files).selectExpr(
        "*", "0L", "false"
    )
    return with_file_status(file_stats.union(empty_file_stats))


def with_file_status(file_stats: DataFrame) -> DataFrame:
    """Derive `feed` and `file_status` from `file_path`, `data_lines` and `has_header`."""
    feed_name = feed_attribute(lambda feed: feed.name)
    status = (
        when(feed_name.isNull() | ~col("file_path").endswith(CSV_SUFFIX), "IGNORED")
        .when(~col("has_header"), "BAD_HEADER")
        .when(col("data_lines") == 0, "EMPTY")
        .otherwise("ACCEPTED")
    )
    return file_stats.select(
        "file_path", feed_name.alias("feed"), "data_lines", status.alias("file_status")
    )


def in_folder_of(feed: Feed) -> Column:
    return col("file_path").startswith(f"{feed.folder}/")


def feed_attribute(getter: Callable[[Feed], str]) -> Column:
    """Return an attribute of the feed whose folder contains `file_path`, or null if none does."""
    return coalesce(*(when(in_folder_of(feed), getter(feed)) for feed in ALL_FEEDS))
