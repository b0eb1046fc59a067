"""Register data lake tables in the Spark session catalog."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from carelake.operators.frames import union_all
from carelake.session import run_concurrently
from carelake.storage import files
from carelake.storage.lake import Lake, Table


def register_tables(lake: Lake, database: str, tables: Sequence[Table]) -> None:
    """Register external tables and their partitions, replacing existing catalog entries."""
    spark = lake.spark
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} LOCATION :folder",
        args={"folder": files.qualified_path(spark, f"{lake.root}/catalog")},
    )
    run_concurrently(
        spark, lambda table: _register_table(lake, database, table), tables
    )


def describe_tables(
    spark: SparkSession, database: str, tables: Sequence[Table]
) -> DataFrame:
    """Return the column count, partition columns and row count of each catalog table."""

    def describe_table(table: Table) -> DataFrame:
        qualified_name = _quote_identifier(database, table.name)
        columns = spark.catalog.listColumns(qualified_name)
        partition_columns = ",".join(
            column.name for column in columns if column.isPartition
        )
        return spark.table(qualified_name).agg(
            lit(table.name).alias("table_name"),
            lit(len(columns)).alias("column_count"),
            lit(partition_columns).alias("partition_columns"),
            count("*").alias("row_count"),
        )

    return union_all(run_concurrently(spark, describe_table, tables))


def _register_table(lake: Lake, database: str, table: Table) -> None:
    spark = lake.spark
    qualified_name = _quote_identifier(database, table.name)
    if spark.catalog.tableExists(qualified_name):
        # Dropping an external table only removes metadata; dropping a managed one deletes its data.
        if spark.catalog.getTable(qualified_name).tableType != "EXTERNAL":
            raise ValueError(
                f"{qualified_name} exists and is not an external table; it is left as it is."
            )
        spark.sql(f"DROP TABLE {qualified_name}")
    partition_clause = (
        f"PARTITIONED BY ({', '.join(table.partition_by)})"
        if table.partition_by
        else ""
    )
    spark.sql(
        f"CREATE TABLE {qualified_name} ({table.schema}) USING parquet {partition_clause} LOCATION :folder",
        args={"folder": files.qualified_path(spark, lake.path(table))},
    )
    if table.partition_by:
        spark.catalog.recoverPartitions(qualified_name)


def _quote_identifier(*parts: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)
