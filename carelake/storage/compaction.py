"""Compact the small files that appends leave in a table, and split oversized files."""

import json
import math
from collections import defaultdict
from itertools import accumulate
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, struct, xxhash64

from carelake.operators.joins import lookup_join
from carelake.storage import files
from carelake.storage.lake import (
    CLOSED_MARKER,
    NULL_PARTITION,
    READY_MARKER,
    Lake,
    Table,
)
from carelake.storage.merge import (
    recover_interrupted_merge,
    recover_partition_swap,
    list_staging_folders,
)

TARGET_BYTES = 128 << 20

# Compaction can improve compression so much that the output files need another pass.
MAX_PASSES = 4


def compact(spark: SparkSession, folder: str, target_bytes: int = TARGET_BYTES) -> None:
    """Rewrite the partitions of a Parquet folder whose files are too small or too large.

    A partition is skipped if its files average at least about half the target size and none
    exceeds twice the target. The schema and partitioning are inferred from the files. Old files
    are replaced only after all new ones are written, and a retry first recovers any interrupted
    partition swap.
    """
    parent, _, name = files.qualified_path(spark, folder).rpartition("/")
    lake = Lake(spark, parent)
    table_ref = Table(name, name, {})
    recover_interrupted_merge(lake, table_ref)
    for stage in lake.open_stages(table_ref, "compaction"):
        recover_partition_swap(
            spark, folder, json.loads(files.read_text(spark, f"{stage}/abandoned.json"))
        )
        lake.mark(stage, CLOSED_MARKER)

    stage = files.ManagedFolder(spark, lake.staging_area(table_ref), "compaction")
    files.write_text(
        spark,
        f"{stage.path}/abandoned.json",
        json.dumps(list_staging_folders(spark, folder)),
    )
    lake.mark(stage.path, READY_MARKER)
    for _ in range(MAX_PASSES):
        if not (file_counts := _plan_file_counts(spark, folder, target_bytes)):
            break
        table, df = _repartition_for_compaction(lake, table_ref, file_counts)
        (lake.write_partitions if table.partition_by else lake.write)(table, df)
    stage.remove()


def _plan_file_counts(
    spark: SparkSession, folder: str, target_bytes: int
) -> dict[str, int]:
    """Return the target file count for each partition folder that needs compaction."""
    sizes_by_partition = defaultdict(list)
    for path, size in files.list_file_sizes(spark, folder).items():
        if not files.is_hidden(path):
            sizes_by_partition[path.rpartition("/")[0]].append(size)
    return {
        partition: math.ceil(sum(sizes) / target_bytes)
        for partition, sizes in sizes_by_partition.items()
        if len(sizes) > math.ceil(2 * sum(sizes) / target_bytes)
        or max(sizes) > 2 * target_bytes
    }


def _repartition_for_compaction(
    lake: Lake, table_ref: Table, file_counts: dict[str, int]
) -> tuple[Table, DataFrame]:
    """Return the inferred table and the rows to compact, with one task per output file.

    Partition values are read as strings so that rows are written back to their original folders.
    """
    spark = lake.spark
    partition_specs = [_parse_partition_values(partition) for partition in file_counts]
    paths = [f"{lake.path(table_ref)}/{partition}" for partition in file_counts]
    partition_columns = list(partition_specs[0])
    inferred_df = spark.read.parquet(*paths, mergeSchema=True, recursiveFileLookup=True)
    columns = dict(inferred_df.dtypes) | dict.fromkeys(partition_columns, "string")
    table = Table(table_ref.name, table_ref.folder, columns, tuple(partition_columns))

    *task_offsets, num_tasks = accumulate(file_counts.values(), initial=0)
    plan = {
        column: pa.array([spec[column] for spec in partition_specs], pa.string())
        for column in partition_columns
    }
    plan = spark.createDataFrame(
        pa.table(plan | {"_first": task_offsets, "_files": [*file_counts.values()]})
    )
    df = (
        spark.read.schema(table.schema)
        .option("basePath", lake.path(table_ref))
        .parquet(*paths)
    )
    df = df.withColumn("_origin", struct("_metadata.file_name", "_metadata.row_index"))
    if partition_columns:
        df = lookup_join(df, plan, partition_columns, match_nulls=True)
    else:
        df = df.withColumns({"_first": lit(0), "_files": lit(num_tasks)})
    task_id = (col("_first") + pmod(xxhash64("_origin"), col("_files"))).cast("int")
    return table, df.repartitionById(num_tasks, task_id).sortWithinPartitions(
        *partition_columns, "_origin"
    )


def _parse_partition_values(partition_path: str) -> dict[str, str | None]:
    pairs = (segment.split("=", 1) for segment in partition_path.split("/") if segment)
    return {
        key: None if value == NULL_PARTITION else unquote(value) for key, value in pairs
    }
