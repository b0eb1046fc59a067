"""Raw feed monitoring: column profiles, heavy hitters and delivery lag."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    datediff,
    explode,
    expr,
    inline,
    isnull,
    length,
    lit,
    struct,
    when,
)

from carelake.functions.dates import month_label, month_start
from carelake.functions.money import total
from carelake.functions.text import is_blank
from carelake.operators.frames import union_all, with_merge_bucket
from carelake.operators.ranking import histogram_positions, value_at_percentile
from carelake.quality.cleaning import read_clean
from carelake.quality.rules import has_valid_fields
from carelake.sources.feeds import ALL_FEEDS, CLAIMS, PROCEDURES, Feed, read_feeds

# A row is late if it arrives more than this many days after its service date.
ON_TIME_DAYS = 30
SERVICE_DATES = {CLAIMS: "claim_date", PROCEDURES: "procedure_date"}


def profile_columns(df: DataFrame, feed: Feed) -> DataFrame:
    """Profile each column's missing values, cardinality, skew and length in a single scan."""
    unpivoted = df.select(
        *(_as_text(name, dtype) for name, dtype in feed.fields.items())
    ).unpivot([], list(feed.fields), "column_name", "value")
    value_counts = unpivoted.groupBy("column_name", "value").agg(
        count("*").alias("copies")
    )
    # Placeholder rows ensure an empty table is still profiled. They do not affect the counts.
    placeholders = df.sparkSession.range(0, 1, numPartitions=1).select(
        explode(lit(list(feed.fields))).alias("column_name")
    )
    frequency = F.col("copies")
    is_null = isnull("value")
    string_columns = [name for name, dtype in feed.fields.items() if dtype == "string"]
    is_string = F.col("column_name").isin(string_columns)
    return (
        union_all([value_counts, placeholders])
        .groupBy(lit(feed.table).alias("table_name"), "column_name")
        .agg(
            total(frequency).alias("row_count"),
            total(when(is_null, frequency)).alias("null_count"),
            count("value").alias("distinct_count"),
            F.max(when(is_null, 0).otherwise(frequency)).alias("top_frequency"),
            when(is_string, total(when(is_blank("value"), frequency))).alias(
                "blank_count"
            ),
            when(is_string, F.max(length("value"))).alias("max_length"),
        )
    )


def _as_text(name: str, dtype: str) -> Column:
    """Cast a column to string. Adding zero normalizes -0.0 so that equal doubles still match."""
    value = F.col(name) + 0.0 if dtype == "double" else F.col(name)
    return value.cast("string").alias(name)


def compute_delivery_metrics(df: DataFrame, feed: Feed) -> DataFrame:
    """Compute quality counts and exact lag percentiles per delivery month.

    The counts cover rejected, undated, future-dated and late rows.
    """
    histogram = df.groupBy(
        month_start("delivery_date").alias("delivery_month"),
        has_valid_fields(feed).eqNullSafe(True).alias("is_clean"),
        datediff("delivery_date", SERVICE_DATES[feed]).alias("lag"),
    ).agg(count("*").alias("row_count"))

    def row_count_if(condition: str) -> Column:
        return expr(f"IF({condition}, row_count, 0)")

    lags = histogram.withColumn("copies", row_count_if("is_clean AND lag >= 0"))
    return (
        histogram_positions(lags, ["delivery_month"], F.col("lag"))
        .groupBy(lit(feed.name).alias("feed"), "delivery_month")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum(row_count_if("NOT is_clean")).alias("rejected_rows"),
            F.sum(row_count_if("is_clean AND lag IS NULL")).alias("undated_rows"),
            F.sum(row_count_if("is_clean AND lag < 0")).alias("future_rows"),
            F.sum(row_count_if(f"is_clean AND lag > {ON_TIME_DAYS}")).alias(
                "late_rows"
            ),
            value_at_percentile("lag", 50).alias("median_lag"),
            value_at_percentile("lag", 95).alias("p95_lag"),
        )
        .withColumn("delivery_month", month_label("delivery_month"))
    )


def find_heavy_hitters(
    df: DataFrame, columns: list[str], support: float = 0.002
) -> DataFrame:
    """Find every value that occurs in at least a `support` fraction of the rows.

    The result is approximate, but never includes a value below half of `support`.

    Each task builds a fixed-size frequent-items sketch per column, and only the sketches are
    shuffled. With m counters, the error is at most 3.5 / m of the rows in any input order,
    which is less than a quarter of `support`, so the cutoff is three quarters of `support`.
    """
    sketch_size = int(20 / support)
    top_k = int(2 / support)
    partial_sketches = (
        with_merge_bucket(df)
        .groupBy("lane")
        .agg(
            count("*").alias("total_rows"),
            *(
                expr(f"approx_top_k_accumulate({col}, {sketch_size}) AS {col}")
                for col in columns
            ),
        )
    )
    estimates = (
        struct(
            lit(col).alias("key_column"),
            expr(f"approx_top_k_estimate(approx_top_k_combine({col}), {top_k}) AS top"),
        )
        for col in columns
    )
    # Group by a constant so that empty input, which has no sketch to estimate from, yields no row.
    return (
        partial_sketches.groupBy(lit(True))
        .agg(
            F.sum("total_rows").alias("total_rows"), array(*estimates).alias("sketches")
        )
        .select("total_rows", inline("sketches"))
        .select(
            "key_column",
            inline("top").alias("key_value", "estimated_rows"),
            "total_rows",
        )
        .filter(F.col("estimated_rows") >= 0.75 * support * F.col("total_rows"))
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every field of the four raw feeds."""
    feeds = read_feeds(spark, data_dir)
    return union_all(profile_columns(feeds[feed], feed) for feed in ALL_FEEDS)


def delivery_quality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly data quality and delivery lag for the claim and procedure feeds."""
    feeds = read_feeds(spark, data_dir)
    return union_all(
        compute_delivery_metrics(feeds[feed], feed) for feed in SERVICE_DATES
    )


def approx_frequent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent patient ids and procedure codes in the procedure feed."""
    procedures = read_clean(spark, data_dir).procedures
    return find_heavy_hitters(procedures, ["patient_id", "procedure_code"])
