"""Parsing and header validation for a feed's CSV files at any depth of a landing folder.

A file is accepted only if its name ends in `.csv` and its first line is the feed's header. Files
are scanned as splittable text, so a very large file is parsed once, in parallel. Headers are
validated afterwards, and the parsed lines of rejected files are then filtered out.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, when

from carelake.functions.text import is_blank
from carelake.operators.joins import lookup_join
from carelake.sources.csv_lines import parse_lines
from carelake.sources.feeds import Feed
from carelake.sources.folders import TextFolder, first_block_position
from carelake.storage.scratch import materialize

# Materializes a DataFrame under a name and reads it back.
Store = Callable[[DataFrame, str], DataFrame]


class LandingBatch:
    """A batch of landing folder lines, parsed once into rows, malformed lines and rejected files."""

    def __init__(
        self,
        lines: DataFrame,
        folder: TextFolder,
        feed: Feed,
        store: Store = materialize,
    ):
        self._feed = feed
        self._parsed = store(_parse(lines, feed), f"{feed.name}-lines")
        manifest = folder.with_paths(_check_headers(self._parsed, feed))
        self._manifest = store(manifest, f"{feed.name}-files")

    def rows(self) -> DataFrame:
        """Return the well-formed lines as typed rows."""
        if set(self._feed.fields.values()) == {"string"}:
            return self.rows_with_paths().drop("file_path")
        # A header never parses as a valid row if the schema has a numeric or date column, so an
        # anti-join against the rejected files is enough and avoids joining the full manifest.
        rejected = materialize(
            self._manifest.filter("NOT has_header").select("file_uri"), "refused"
        )
        df = lookup_join(
            self._parsed.filter("reason IS NULL"), rejected, ["file_uri"], "left_anti"
        )
        return df.select(*self._feed.fields)

    def rows_with_paths(self) -> DataFrame:
        """Return the typed rows with their source `file_path`."""
        return self._data_lines(isnull("reason")).select(
            *self._feed.fields, "file_path"
        )

    def malformed_lines(self) -> DataFrame:
        is_malformed = col("reason").isNotNull() & ~is_blank("line_text")
        return self._data_lines(is_malformed).select("file_path", "line_text", "reason")

    def refused_files(self) -> DataFrame:
        return self._manifest.filter("NOT has_header").select("file_path").distinct()

    def _data_lines(self, condition: Column) -> DataFrame:
        accepted_files = self._manifest.filter("has_header")
        lines = lookup_join(
            self._parsed.filter(condition), accepted_files, ["file_uri"]
        )
        return lines.filter("position IS DISTINCT FROM header_position")


def _parse(lines: DataFrame, feed: Feed) -> DataFrame:
    """Parse the lines and assign an increasing `position` to those in a file's first block.

    The raw text is kept only where it is needed: on headers and malformed lines.
    """
    parsed = parse_lines(lines.withColumn("position", first_block_position()), feed)
    text = col("line_text")
    needs_raw_text = col("reason").isNotNull() | (text == feed.header)
    return parsed.withColumn("line_text", when(needs_raw_text, text)).drop(
        "in_first_block"
    )


def _check_headers(parsed: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per CSV file, flagging whether its first line is the expected header."""
    header_position = F.min(when(col("line_text") == feed.header, col("position")))
    return (
        parsed.filter("position IS NOT NULL")
        .groupBy("file_uri")
        .agg(
            header_position.alias("header_position"),
            header_position.eqNullSafe(F.min("position")).alias("has_header"),
        )
    )
