"""Recursive reader for the text files in a landing folder, including hidden files.

Spark's readers skip files and folders whose names start with `_` or `.`, so these are found by
a separate listing and read from copies. Copies and files restored from the line archive are
stored under `file=<path hash>/part=<n>`, and a small lookup table in `_paths` resolves each hash
to its original path. Every part of a file starts with that file's first line.
"""

import hashlib
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    left,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    replace,
    sha2,
    substr,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from carelake.operators.frames import union_all
from carelake.storage import files
from carelake.storage.scratch import scratch_path

CSV_SUFFIX = ".csv"
PATHS_TABLE = "_paths"
HASHED_FOLDER_PATTERN = rf"/file=([0-9a-f]{{32}}(?:\{CSV_SUFFIX})?)/part=\d+/[^/]+$"

# Never skip corrupt or missing files, regardless of the session config.
LISTING_OPTIONS = {
    "recursiveFileLookup": "true",
    "ignoreCorruptFiles": "false",
    "ignoreMissingFiles": "false",
}


class TextFolder:
    """Reader for the files in `subfolder` of the landing folder `source`; CSV only by default.

    The folder must exist and is never modified. Hidden files are copied to scratch space or,
    for a stream that must recognize them across runs, to the persistent folder `copies`.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        subfolder: str = "",
        copies: str | None = None,
        only_csv: bool = True,
    ):
        self._spark = spark
        self._source = source
        self._only_csv = only_csv
        self._root = files.absolute_path(spark, source).rstrip("/")
        self._folders = [f"{source}/{subfolder}"]
        input_uris = (
            spark.read.options(**LISTING_OPTIONS).text(self._folders[0]).inputFiles()
        )
        visible = {
            unquote(urlsplit(uri).path).removeprefix(f"{self._root}/")
            for uri in input_uris
        }
        listing = files.list_file_sizes(spark, self._folders[0])
        sizes = {
            f"{subfolder}/{path}".lstrip("/"): size for path, size in listing.items()
        }
        included = [path for path in sizes if self._is_wanted(path)]
        self.empty_files = [path for path in included if not sizes[path]]
        hidden = [path for path in included if sizes[path] and path not in visible]
        if copies or hidden:
            self._folders.append(copies or scratch_path(spark, "copies"))
            self._copy(hidden, self._folders[-1])

    def lines(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        """Read the lines as a batch or stream with `file_uri`, `in_first_block` and `line_text`."""
        reader, uri = reader.options(**LISTING_OPTIONS), col("_metadata.file_path")
        if self._only_csv:
            reader = reader.option("pathGlobFilter", f"{{*{CSV_SUFFIX},part-*.txt}}")
        return union_all(
            reader.text(folder, lineSep="\n")
            .filter(
                uri.endswith(CSV_SUFFIX)
                | uri.contains(f"{CSV_SUFFIX}/part=")
                | lit(not self._only_csv)
            )
            .selectExpr(
                "_metadata.file_path AS file_uri",
                "_metadata.file_block_start = 0 AS in_first_block",
                r"IF(endswith(value, '\r'), left(value, length(value) - 1), value) AS line_text",
            )
            for folder in self._folders
        )

    def with_paths(self, files_df: DataFrame) -> DataFrame:
        """Add each `file_uri`'s original `file_path`, relative to the landing folder."""
        tables = (
            f"{folder}/{PATHS_TABLE}/rows"
            for folder in (self._source, *self._folders[1:])
        )
        reader = files_df.sparkSession.read.schema("file_path string")
        paths = reader.parquet(
            *(table for table in tables if files.exists(self._spark, table))
        )
        path_lookup = paths.distinct().withColumn(
            "file", hash_path_column(col("file_path"))
        )
        absolute_path = _percent_decode(
            regexp_replace("file_uri", "^[^:/]+:(//[^/]*)?", "")
        )
        relative_path = substr(absolute_path, lit(len(self._root) + 2))
        return (
            files_df.withColumn(
                "file", regexp_extract("file_uri", HASHED_FOLDER_PATTERN, 1)
            )
            .join(path_lookup, "file", "left")
            .select(
                *files_df.columns,
                coalesce("file_path", relative_path).alias("file_path"),
            )
        )

    def _is_wanted(self, path: str) -> bool:
        return path.endswith(CSV_SUFFIX) or not (
            self._only_csv or path.startswith(f"{PATHS_TABLE}/")
        )

    def _copy(self, paths: list[str], folder: str) -> None:
        files.make_folder(self._spark, folder)
        targets = {
            path: f"{folder}/file={_hash_path(path)}/part=0/part-0.txt"
            for path in paths
        }
        new_paths = [
            path for path in paths if not files.exists(self._spark, targets[path])
        ]
        if new_paths:
            record_paths(path_table(self._spark, new_paths), folder)
        for path in new_paths:
            files.copy(self._spark, f"{self._source}/{path}", targets[path])


def path_table(spark: SparkSession, paths: list[str]) -> DataFrame:
    return spark.createDataFrame(pa.table({"file_path": pa.array(paths, pa.string())}))


def record_paths(paths: DataFrame, folder: str) -> None:
    """Record the original `file_path` of files stored in `folder` under their path hash."""
    paths.write.parquet(f"{folder}/{PATHS_TABLE}/rows", mode="append")


def hash_path_column(path: Column) -> Column:
    """Hash a path to a short name, preserving the `.csv` suffix if present."""
    return concat_ws(
        "", left(sha2(path, 256), lit(32)), when(path.endswith(CSV_SUFFIX), CSV_SUFFIX)
    )


def _hash_path(path: str) -> str:
    return hashlib.sha256(path.encode()).hexdigest()[:32] + CSV_SUFFIX * path.endswith(
        CSV_SUFFIX
    )


def first_block_position() -> Column:
    """Return a monotonically increasing id for lines in a file's first block, otherwise null."""
    return when(col("in_first_block"), monotonically_increasing_id())


def _percent_decode(text: Column) -> Column:
    """Decode a percent-encoded path, preserving `+`, which form decoding turns into a space."""
    return url_decode(replace(text, lit("+"), lit("%2B")))
