"""A data lake of Parquet tables with explicit schemas under one root folder."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, lit, octet_length, when

from carelake.session import run_concurrently, with_defaults
from carelake.storage import files
from carelake.storage.scratch import scratch_path

# Staging folder markers: the data is fully staged (READY), the target table has been truncated
# (CLEARED), and the operation is committed or aborted (CLOSED).
READY_MARKER = "_READY"
CLEARED_MARKER = "_CLEARED"
CLOSED_MARKER = "_CLOSED"

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Fallback partition for values that cannot be used in a folder name because they may be too long
# after escaping, contain control characters, or are reserved.
OVERFLOW_PARTITION = "__overflow__"
MAX_PARTITION_VALUE_BYTES = 64
INVALID_PARTITION_VALUE_PATTERN = (
    rf"\p{{Cntrl}}|\A(?:{OVERFLOW_PARTITION}|{NULL_PARTITION})\z"
)


@dataclass(frozen=True, eq=False)
class Table:
    """A lake table's location, schema and partitioning.

    Set `many_partitions` if every task would otherwise write a small file to each partition.
    Rows are then shuffled by partition before writing, and Spark splits large partitions.
    `free_text` names a partition column that can contain arbitrary text. Invalid partition values
    go to `OVERFLOW_PARTITION`, with the original value preserved in the `overflow_text` column.
    """

    name: str
    folder: str
    columns: dict[str, str]
    partition_by: tuple[str, ...] = ()
    many_partitions: bool = False
    free_text: str | None = None

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    @property
    def on_disk(self) -> Table:
        """The physical table definition, including `overflow_text` if needed."""
        overflow_columns = {"overflow_text": "string"} if self.free_text else {}
        return replace(self, columns=self.columns | overflow_columns, free_text=None)

    def to_disk(self, df: DataFrame) -> DataFrame:
        """Select the table's columns from `df` and convert them to the `on_disk` schema."""
        df = df.select(*self.columns)
        if not self.free_text:
            return df
        raw_value = col(self.free_text)
        is_invalid = (
            octet_length(raw_value) > MAX_PARTITION_VALUE_BYTES
        ) | raw_value.rlike(INVALID_PARTITION_VALUE_PATTERN)
        partition_value = when(is_invalid, OVERFLOW_PARTITION).otherwise(raw_value)
        return df.withColumns(
            {
                self.free_text: partition_value,
                "overflow_text": when(is_invalid, raw_value),
            }
        )

    def from_disk(self, df: DataFrame) -> DataFrame:
        """Reverse `to_disk`, using a union to preserve partition pruning on `free_text`."""
        if not self.free_text:
            return df
        is_overflow = col(self.free_text).eqNullSafe(OVERFLOW_PARTITION)
        restored_df = df.filter(is_overflow).withColumn(
            self.free_text, col("overflow_text")
        )
        return df.filter(~is_overflow).union(restored_df).drop("overflow_text")

    def at(self, folder: str) -> Table:
        """Return a copy of this table definition that points to another folder."""
        return replace(self, folder=folder)

    def partition(self, value: str) -> Table:
        """Return a table definition for one value of the first partition column."""
        partition_column, *subpartition_columns = self.partition_by
        columns = {
            name: data_type
            for name, data_type in self.columns.items()
            if name != partition_column
        }
        return Table(
            self.name,
            f"{self.folder}/{partition_column}={value}",
            columns,
            tuple(subpartition_columns),
        )


class Lake:
    """Reads and writes tables under `root`, or in scratch space if no root is given.

    Concurrent writes to the same table are not supported.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = with_defaults(spark)
        self.root = root or scratch_path(spark, "lake")

    def path(self, table: Table) -> str:
        return f"{self.root}/{table.folder}"

    def has(self, table: Table) -> bool:
        return files.exists(self.spark, self.path(table))

    def scan(self, table: Table) -> DataFrame:
        """Read the table with its partition columns last.

        The explicit schema prevents a partition value such as `01` from being inferred as a number.
        Null and empty partition values share one folder and are both read as null.
        """
        reader = self.spark.read.schema(table.on_disk.schema)
        return table.from_disk(reader.parquet(self.path(table)))

    def read(self, table: Table) -> DataFrame:
        """Read the table with its columns in schema order."""
        return self.scan(table).select(*table.columns)

    def no_rows(self, table: Table) -> DataFrame:
        null_columns = (
            lit(None).cast(data_type).alias(name)
            for name, data_type in table.columns.items()
        )
        return self.spark.range(0, numPartitions=1).select(*null_columns)

    def write(self, table: Table, df: DataFrame) -> None:
        """Overwrite the table, so that reruns are idempotent.

        Existing data stays readable until all new files are written, so `df` may depend on it.
        Pending staged changes are then aborted so that recovery cannot restore stale rows.
        """
        if not (self.has(table) or self.open_stages(table)):
            self.append(table, df)
            return
        stage = files.ManagedFolder(self.spark, self.staging_area(table), "write")
        try:
            self._writer(table, df).parquet(f"{stage.path}/rows")
        except Exception:
            stage.remove()
            raise
        for pending_stage in self.open_stages(table):
            self.mark(pending_stage, CLOSED_MARKER)
        self.mark(stage.path, READY_MARKER)
        self.move_in(table, stage.path)
        stage.remove()

    def write_all(self, dfs_by_table: dict[Table, DataFrame]) -> None:
        """Overwrite multiple tables concurrently."""
        run_concurrently(
            self.spark,
            lambda table: self.write(table, dfs_by_table[table]),
            dfs_by_table,
        )

    def publish(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the table and read it back."""
        self.write(table, df)
        return self.read(table)

    def write_partitions(self, table: Table, df: DataFrame) -> None:
        """Overwrite only the partitions present in `df`, using dynamic partition overwrite.

        Spark swaps the partitions only after all their new files are written, so `df` may be
        read from the table itself.
        """
        writer = self._writer(table, df).option("partitionOverwriteMode", "dynamic")
        writer.mode("overwrite").parquet(self.path(table))

    def append(self, table: Table, df: DataFrame) -> None:
        self._writer(table, df).mode("append").parquet(self.path(table))

    def staging_area(self, table: Table) -> str:
        return f"{self.root}/staging/{table.folder}"

    def mark(self, folder: str, marker: str) -> None:
        files.write_text(self.spark, f"{folder}/{marker}")

    def open_stages(self, table: Table, prefix: str = "") -> list[str]:
        """Return the staging folders that are fully written but may not have been committed."""
        staging_root = self.staging_area(table)
        names = (
            name
            for name in files.list_folder(self.spark, staging_root)
            if name.startswith(prefix)
        )
        return [
            f"{staging_root}/{name}"
            for name in names
            if {READY_MARKER, CLOSED_MARKER}.intersection(
                files.list_folder(self.spark, f"{staging_root}/{name}")
            )
            == {READY_MARKER}
        ]

    def move_in(self, table: Table, stage_path: str) -> None:
        """Replace the table's data with the staged files. Safe to resume after a failure."""
        if not files.exists(self.spark, f"{stage_path}/{CLEARED_MARKER}"):
            writer = self._writer(table, self.no_rows(table)).mode("overwrite")
            writer.option("partitionOverwriteMode", "static").parquet(self.path(table))
            self.mark(stage_path, CLEARED_MARKER)
        for name in files.list_folder(self.spark, f"{stage_path}/rows"):
            if name != "_SUCCESS":
                files.move(
                    self.spark,
                    f"{stage_path}/rows/{name}",
                    f"{self.path(table)}/{name}",
                )
        self.mark(stage_path, CLOSED_MARKER)

    @staticmethod
    def _writer(table: Table, df: DataFrame) -> DataFrameWriter:
        df = table.to_disk(df)
        if table.many_partitions:
            df = df.hint("rebalance", *table.partition_by)
        return df.write.partitionBy(*table.partition_by)
