"""Small helpers for building DataFrames."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

# About the square root of the number of tasks that scan a very large feed.
NUM_MERGE_BUCKETS = 1024


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_merge_bucket(df: DataFrame) -> DataFrame:
    """Add a `lane` bucket derived from the partition ID, for merging sketches in two stages.

    Without the per-bucket stage, one task would receive a group's sketch from every scan task.
    """
    return df.withColumn("lane", spark_partition_id() % NUM_MERGE_BUCKETS)


def collect_distinct_years(df: DataFrame, date_col: str) -> list[int | None]:
    """Collect the distinct years in a date column, including None if it has nulls."""
    return [year for (year,) in df.select(F.year(date_col)).distinct().collect()]


def column_lineage_key(df: DataFrame, columns: Iterable[str]) -> str:
    """Return an identifier for `columns` that is stable across filters, projections and joins."""
    return df.select(*columns)._jdf.queryExecution().analyzed().output().mkString(",")


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the planner's size estimate is within the session's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) <= threshold
    )
