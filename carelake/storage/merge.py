"""Fault-tolerant, row-level merges and deletes for lake tables.

The merge keys and their replacement rows are first written to a staging folder. The affected
partitions are then rewritten once, and Spark swaps them in. Applying a staged merge is
idempotent, so the next merge recovers an interrupted one by reapplying it.
"""

import json
import uuid
from collections.abc import Callable, Iterable
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, lit, nullif, to_json

from carelake.operators.frames import is_broadcastable, union_all
from carelake.operators.joins import lookup_join
from carelake.storage import files
from carelake.storage.lake import CLOSED_MARKER, READY_MARKER, Lake, Table
from carelake.storage.scratch import materialize, scratch_scope

# Prefix of the folders where Spark stages new partitions before swapping them into a table.
SPARK_STAGING = ".spark-staging"

MergeTransform = Callable[[DataFrame], DataFrame]


def merge_rows(
    lake: Lake, table: Table, keys_df: DataFrame, transform: MergeTransform | None
) -> None:
    """Replace rows matching `keys_df` with the output of `transform`, or delete them if it is None.

    `keys_df` holds distinct values for a subset of the table's columns; matching is null-safe.
    `transform` receives the matched rows and may return rows for any of these keys, in any
    partition. Only partitions with deleted or inserted rows are rewritten.
    """
    recover_interrupted_merge(lake, table)
    stage = files.ManagedFolder(lake.spark, lake.staging_area(table), "merge")
    staging_lake = Lake(lake.spark, stage.path)
    with scratch_scope():
        # Staging gives the planner the keys' size, so it can broadcast a small set without a shuffle.
        keys_df = staging_lake.publish(
            _project_table(table, "keys", keys_df.columns), keys_df
        )
        existing_df, updates_df = lake.read(table), lake.no_rows(table)
        matched_df = _join_on_keys(existing_df, keys_df, "left_semi")
        if transform:
            matched_df = materialize(matched_df, "matched")
            updates_df = staging_lake.publish(
                _project_table(table, "rows", table.columns), transform(matched_df)
            )
        if not table.partition_by:
            lake.write(
                table,
                _join_on_keys(existing_df, keys_df, "left_anti").unionByName(
                    updates_df
                ),
            )
        elif row_counts := _count_rows_after_merge(
            table, existing_df, matched_df, updates_df
        ):
            plan = {"keys": keys_df.columns, "remaining": row_counts}
            plan["abandoned"] = list_staging_folders(lake.spark, lake.path(table))
            files.write_text(lake.spark, f"{stage.path}/plan.json", json.dumps(plan))
            lake.mark(stage.path, READY_MARKER)
            _commit_staged_merge(lake, table, stage.path)
    stage.remove()


def delete_rows(lake: Lake, table: Table, keys_df: DataFrame) -> None:
    """Delete rows matching `keys_df`, rewriting only the affected partitions."""
    merge_rows(lake, table, keys_df, None)


def recover_interrupted_merge(lake: Lake, table: Table) -> None:
    """Commit any write or merge that was fully staged but failed before completing."""
    for stage_path in lake.open_stages(table, "write"):
        lake.move_in(table, stage_path)
    for stage_path in lake.open_stages(table, "merge"):
        _commit_staged_merge(lake, table, stage_path)


def list_staging_folders(spark: SparkSession, folder: str) -> list[str]:
    """List the Spark staging folders left in a table's folder by failed partition overwrites."""
    return [
        name
        for name in files.list_folder(spark, folder)
        if name.startswith(SPARK_STAGING)
    ]


def recover_partition_swap(
    spark: SparkSession, folder: str, stale_folders: list[str]
) -> None:
    """Move staged partitions into place where a failed job deleted but did not replace them.

    `stale_folders` is the result of `list_staging_folders` from before that job. Those folders
    hold outdated data and are ignored.
    """
    for name in set(list_staging_folders(spark, folder)) - set(stale_folders):
        paths = files.list_file_sizes(spark, f"{folder}/{name}")
        for partition in {
            path.rpartition("/")[0] for path in paths if not files.is_hidden(path)
        }:
            if not files.exists(spark, f"{folder}/{partition}"):
                files.move(
                    spark, f"{folder}/{name}/{partition}", f"{folder}/{partition}"
                )


def _project_table(table: Table, folder: str, columns: Iterable[str]) -> Table:
    return Table(table.name, folder, {name: table.columns[name] for name in columns})


def _join_on_keys(df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    return lookup_join(df, keys_df, keys_df.columns, how, match_nulls=True)


def _partition_key(table: Table) -> Column:
    """Encode a `table.on_disk` row's partition values as JSON. Empty values are stored as null."""
    values = (nullif(col(name).cast("string"), lit("")) for name in table.partition_by)
    return to_json(array(*values))


def _count_rows_after_merge(
    table: Table, existing_df: DataFrame, deletes_df: DataFrame, inserts_df: DataFrame
) -> dict[str, int]:
    """Return the post-merge row count of each partition with deleted or inserted rows."""
    deltas_df = union_all(
        table.to_disk(df)
        .select(*table.partition_by)
        .withColumns({"change": lit(delta), "moves": lit(is_changed)})
        for df, delta, is_changed in (
            (existing_df, 1, False),
            (deletes_df, -1, True),
            (inserts_df, 1, True),
        )
    )
    counts_df = (
        deltas_df.replace("", None, list(table.partition_by))
        .groupBy(*table.partition_by)
        .agg(F.sum("change").alias("remaining"), bool_or("moves").alias("touched"))
    )
    return dict(
        counts_df.filter("touched").select(_partition_key(table), "remaining").collect()
    )


def _commit_staged_merge(lake: Lake, table: Table, stage_path: str) -> None:
    plan = json.loads(files.read_text(lake.spark, f"{stage_path}/plan.json"))
    recover_partition_swap(lake.spark, lake.path(table), plan["abandoned"])
    staging_lake = Lake(lake.spark, stage_path)
    updates_table = _project_table(table, "rows", table.columns)
    keys_df = staging_lake.read(_project_table(table, "keys", plan["keys"]))
    affected_df = lake.read(table.on_disk).filter(
        _partition_key(table).isin(list(plan["remaining"]))
    )
    merged_df = _join_on_keys(table.from_disk(affected_df), keys_df, "left_anti")
    if staging_lake.has(updates_table):
        merged_df = merged_df.unionByName(staging_lake.read(updates_table))
    elif is_broadcastable(keys_df):
        # A broadcast anti join leaves the rows grouped by partition, so skip the rebalance.
        table = replace(table, many_partitions=False)
    lake.write_partitions(table, merged_df)
    for partition_key, row_count in plan["remaining"].items():
        if not row_count:
            partition_spec = dict(zip(table.partition_by, json.loads(partition_key)))
            _truncate_partition(lake, table.on_disk, partition_spec)
    lake.mark(stage_path, CLOSED_MARKER)


def _truncate_partition(
    lake: Lake, table: Table, partition_spec: dict[str, str | None]
) -> None:
    """Truncate a partition explicitly, since dynamic overwrite skips those with no new rows."""
    view_name = f"{table.name}_{uuid.uuid4().hex}"
    # Spark can target a null partition only if the partition column is a string.
    string_partitioned_table = replace(
        table, columns=table.columns | dict.fromkeys(partition_spec, "string")
    )
    lake.scan(string_partitioned_table).createTempView(view_name)
    partition_clause = ", ".join(f"{column} = :{column}" for column in partition_spec)
    select_list = ", ".join(
        "NULL" for column in table.columns if column not in partition_spec
    )
    try:
        statement = f"INSERT OVERWRITE {view_name} PARTITION ({partition_clause}) SELECT {select_list} WHERE false"
        lake.spark.sql(statement, args=partition_spec)
    finally:
        lake.spark.catalog.dropTempView(view_name)
