"""Incremental tables whose write cost scales with the batch size rather than the table size.

Each batch is written to its own `batch=<id>` folder and is committed by a marker file. Rewriting
a batch overwrites its folder, which gives streaming micro-batches exactly-once semantics. A table
must be kept in sync with its stream's checkpoint.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, lit

from carelake.operators.frames import union_all
from carelake.operators.joins import null_safe_join
from carelake.operators.ranking import top_n_per_group
from carelake.storage import files
from carelake.storage.lake import Lake, Table

# Batch markers: FINISHED commits the batch; SNAPSHOT means it supersedes all earlier batches.
FINISHED_MARKER = "_FINISHED"
SNAPSHOT_MARKER = "_SNAPSHOT"

# A keyed table writes a full snapshot at this batch interval to keep reads fast.
BATCHES_PER_SNAPSHOT = 32


class AppendOnlyTable:
    """A table to which each batch appends rows."""

    def __init__(self, lake: Lake, table: Table):
        self.lake = lake
        self.table = table

    def append(self, df: DataFrame, batch_id: int, *markers: str) -> None:
        self.lake.write(self._batch(batch_id), df)
        for marker in (*markers, FINISHED_MARKER):
            self.lake.mark(self.lake.path(self._batch(batch_id)), marker)

    def read(self) -> DataFrame:
        return self.read_batches(self._live_batches()).drop("batch")

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, including the `batch` column."""
        reader = self.lake.spark.read.schema(
            f"{self.table.on_disk.schema}, batch bigint"
        )
        if batch_ids:
            reader = reader.option("basePath", self.lake.path(self.table))
        df = reader.parquet(
            *(self.lake.path(self._batch(batch_id)) for batch_id in batch_ids)
        )
        return self.table.from_disk(df).select(*self.table.columns, "batch")

    def next_batch(self) -> int:
        """Return the next batch ID for a non-streaming job, reusing an uncommitted batch's ID."""
        return max(self._live_batches(), default=-1) + 1

    def _batch(self, batch_id: int) -> Table:
        return self.table.at(f"{self.table.folder}/batch={batch_id}")

    def _live_batches(self, before: int | None = None) -> list[int]:
        """Return the committed batch IDs, starting from the latest snapshot."""
        spark, live_ids = self.lake.spark, []
        names = files.list_folder(spark, self.lake.path(self.table))
        batch_ids = (
            int(name.removeprefix("batch="))
            for name in names
            if name.startswith("batch=")
        )
        for batch_id in sorted(batch_ids, reverse=True):
            folder = self.lake.path(self._batch(batch_id))
            if (before is None or batch_id < before) and files.exists(
                spark, f"{folder}/{FINISHED_MARKER}"
            ):
                live_ids.insert(0, batch_id)
                if files.exists(spark, f"{folder}/{SNAPSHOT_MARKER}"):
                    break
        return live_ids


class KeyedTable(AppendOnlyTable):
    """A merge-on-read table with one current row per key.

    A batch stores only its changed rows, so write cost does not grow with the table. Reads
    select the latest version of each key.
    """

    def __init__(self, lake: Lake, table: Table, key: Sequence[str]):
        super().__init__(
            lake, replace(table, columns=table.columns | {"is_deleted": "boolean"})
        )
        self.key = key
        self._columns = list(table.columns)

    def replace(self, df: DataFrame) -> None:
        """Replace the table's contents by writing `df` as a new snapshot."""
        self.append(self._versions(df), self.next_batch(), SNAPSHOT_MARKER)

    def upsert(
        self, df: DataFrame, batch_id: int, deletes_df: DataFrame | None = None
    ) -> None:
        """Upsert `df`, which must have at most one row per key, and delete keys in `deletes_df`."""
        changes_df = self._versions(df)
        if deletes_df is not None:
            tombstones_df = deletes_df.select(*self.key, lit(True).alias("is_deleted"))
            changes_df = union_all([changes_df, tombstones_df])
        if (batch_id + 1) % BATCHES_PER_SNAPSHOT:
            self.append(changes_df, batch_id)
        else:
            previous_df = self.read_batches(self._live_batches(batch_id))
            snapshot_df = self._latest(
                previous_df.union(changes_df.withColumn("batch", lit(batch_id)))
            )
            self.append(snapshot_df, batch_id, SNAPSHOT_MARKER)

    def read(self, before: int | None = None) -> DataFrame:
        """Return the current rows, or the table's state just before the given batch.

        The oldest batch holds most rows and is not shuffled as long as later batches are small.
        """
        live_ids = self._live_batches(before)
        base_df = self.read_batches(live_ids[:1])
        changes_df = self.read_batches(live_ids[1:])
        unchanged_df = null_safe_join(
            base_df, changes_df.select(*self.key), self.key, "left_anti"
        )
        return (
            unchanged_df.filter("NOT is_deleted")
            .union(self._latest(changes_df))
            .select(*self._columns)
        )

    def _versions(self, df: DataFrame) -> DataFrame:
        return df.select(*self._columns, lit(False).alias("is_deleted"))

    def _latest(self, versions_df: DataFrame) -> DataFrame:
        latest_df = top_n_per_group(
            versions_df, self.key, [desc("batch")], 1, "recency"
        )
        return latest_df.filter("NOT is_deleted").drop("recency")
