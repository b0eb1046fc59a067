"""Exact ranks and quantiles without sorting a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, desc, floor, log1p, signum, when

from carelake.operators.joins import null_safe_join

# Values are sorted within log-scale buckets, each about 0.1% wide.
BUCKETS_PER_LOG_UNIT = 1024


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the top `limit` rows of each group, numbered from 1 in `rank_col`.

    Spark applies the limit within each task before the shuffle, so each task shuffles at most
    `limit` rows per group, regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)


def histogram_positions(
    histogram: DataFrame, group_cols: Sequence[str], order_by: Column
) -> DataFrame:
    """Compute cumulative counts per group for a histogram with frequencies in `copies`.

    Adds `last_position`, the 1-based rank of a value's last occurrence, and `group_size`. One task
    sorts each group's histogram, so the values must have low cardinality, such as days.
    """
    group_window = Window.partitionBy(*group_cols)
    running_window = group_window.orderBy(order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return histogram.withColumns(
        {
            "last_position": F.sum("copies").over(running_window),
            "group_size": F.sum("copies").over(group_window),
        }
    )


def value_positions(
    df: DataFrame, group_cols: Sequence[str], value_col: str, descending: bool = False
) -> DataFrame:
    """Return each group's distinct finite values with `copies`, `last_position` and `group_size`.

    Duplicate values are aggregated into one row, then sorted within narrow buckets. Only a
    group's bucket counts go to a single task, which computes each bucket's starting offset.
    """
    direction = desc if descending else asc
    bucket = floor(signum(value_col) * log1p(F.abs(value_col)) * BUCKETS_PER_LOG_UNIT)
    value_counts = (
        df.groupBy(*group_cols, value_col)
        .agg(count("*").alias("copies"))
        .withColumn("band", bucket)
    )
    bucket_counts = value_counts.groupBy(*group_cols, "band").agg(
        F.sum("copies").alias("copies")
    )
    bucket_offsets = histogram_positions(
        bucket_counts, group_cols, direction("band")
    ).select(
        *group_cols,
        "band",
        "group_size",
        (col("last_position") - col("copies")).alias("before"),
    )
    bucket_window = Window.partitionBy(*group_cols, "band").orderBy(
        direction(value_col)
    )
    return null_safe_join(value_counts, bucket_offsets, [*group_cols, "band"]).select(
        *group_cols,
        value_col,
        "copies",
        (col("before") + F.sum("copies").over(bucket_window)).alias("last_position"),
        "group_size",
    )


def value_at_percentile(value_col: str, percentile: int) -> Column:
    """Aggregate ranked values to the one at position ceil(percentile / 100 * group size)."""
    reaches_percentile = col("last_position") * 100 >= col("group_size") * percentile
    return F.min(when(reaches_percentile & (col("copies") > 0), col(value_col)))
