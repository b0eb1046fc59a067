"""The line archive: a landing folder stored as a single table with one row per file line."""

from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, concat_ws, count_if, floor, lit, when

from carelake.functions.text import is_blank
from carelake.operators.joins import lookup_join
from carelake.session import run_concurrently
from carelake.sources.audit import in_folder_of, feed_attribute, with_file_status
from carelake.sources.csv_lines import parse_lines
from carelake.sources.feeds import Feed
from carelake.sources.folders import record_paths, hash_path_column

ARCHIVE_TABLE = "landing_lines"
ARCHIVE_SCHEMA = "file_path string, line_no bigint, line_text string"

# Longer files are restored in parts, so that no single task has to write a huge file.
LINES_PER_PART = 1_000_000


def read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(
        f"{data_dir}/{ARCHIVE_TABLE}.parquet"
    )


def restore_files(
    archive: DataFrame, source: str, *feeds: Feed, lines_per_part: int = LINES_PER_PART
) -> None:
    """Restore the feeds' archived files, valid or not, into the landing folder `source`.

    Paths can be arbitrarily long, so each file is written to a folder named after its path hash.
    """
    paths = (
        archive.filter(reduce(or_, map(in_folder_of, feeds)))
        .select("file_path")
        .distinct()
    )
    steps = [
        partial(_restore_parts, archive, source, feed, lines_per_part) for feed in feeds
    ]
    steps.append(partial(record_paths, paths, source))
    run_concurrently(archive.sparkSession, lambda step: step(), steps)


def _restore_parts(
    archive: DataFrame, source: str, feed: Feed, lines_per_part: int
) -> None:
    """Write files in parts, each starting with the file's first line (empty if it is missing)."""
    lines = archive.filter(in_folder_of(feed)).withColumn(
        "part", floor(col("line_no") / lines_per_part)
    )
    first_lines = lines.filter("line_no = 1").drop("part", "line_no")
    part_headers = (
        lines.select("file_path", "part")
        .distinct()
        .join(first_lines, "file_path", "left")
        .fillna({"line_text": ""})
        .withColumn("line_no", lit(1))
    )
    (
        part_headers.unionByName(lines.filter("line_no > 1"))
        .withColumn("file", hash_path_column(col("file_path")))
        .repartition("file", "part")
        .sortWithinPartitions("file", "part", "line_no")
        .select("file", "part", _escape_line_text().alias("line_text"))
        .write.mode("append")
        .partitionBy("file", "part")
        .text(f"{source}/{feed.folder}")
    )


def audit_files(archive: DataFrame) -> DataFrame:
    """Return the feed, data line count and load status of each archived file."""
    file_stats = archive.groupBy("file_path").agg(
        count_if(_is_data_line()).alias("data_lines"),
        bool_or(_is_header(feed_attribute(lambda feed: feed.header))).alias(
            "has_header"
        ),
    )
    return with_file_status(file_stats)


def malformed_lines(archive: DataFrame, feed: Feed) -> DataFrame:
    """Return a feed's archived lines that ingestion would quarantine, with the reason."""
    lines = archive.filter(in_folder_of(feed) & col("file_path").endswith(".csv"))
    accepted_files = lines.filter(_is_header(feed.header)).select("file_path")
    malformed = parse_lines(lines.filter(_is_data_line()), feed).filter(
        "reason IS NOT NULL"
    )
    return lookup_join(
        malformed.select("file_path", "line_text", "reason"),
        accepted_files,
        ["file_path"],
        "left_semi",
        keyed_like=lines,
    )


def _escape_line_text() -> Column:
    """Double a file's byte order mark and a line's trailing CR, as reading strips one of each."""
    text = col("line_text")
    bom = when((col("line_no") == 1) & text.startswith("\ufeff"), "\ufeff")
    return concat_ws("", bom, text, when(text.endswith("\r"), "\r"))


def _is_header(header: Column | str) -> Column:
    return (col("line_no") == 1) & col("line_text").eqNullSafe(header)


def _is_data_line() -> Column:
    return (col("line_no") > 1) & ~is_blank("line_text")
