"""Small-file compaction for the enriched claims table."""

import math
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, count, lit, pmod, xxhash64

from carelake.functions.dates import month_index
from carelake.marts.enrichment import enrich_claims, count_same_day_procedures
from carelake.marts.rollups import sums
from carelake.marts.tables import CLAIMS_ENRICHED
from carelake.operators.frames import get_shuffle_partitions
from carelake.operators.joins import null_safe_join
from carelake.quality.cleaning import CleanTables, read_clean
from carelake.storage.compaction import TARGET_BYTES, compact
from carelake.storage.lake import Lake
from carelake.storage.scratch import materialize

PARTITION_COLUMNS = list(CLAIMS_ENRICHED.partition_by)


def store_by_delivery_month(lake: Lake, clean: CleanTables) -> None:
    """Write the enriched claims with one delivery month per file, simulating monthly appends."""
    month = month_index("delivery_date")
    months = [
        index for (index,) in clean.claims.select(month).distinct().collect()
    ] or [0]
    tasks_per_month = math.ceil(get_shuffle_partitions(clean.claims) / len(months))
    month_position = array_position(lit(months), month) - 1
    partition_id = month_position * tasks_per_month + pmod(
        xxhash64("claim_id", "claim_amount"), lit(tasks_per_month)
    )
    enriched = enrich_claims(
        clean.patients, clean.claims, count_same_day_procedures(clean.procedures)
    )
    enriched = enriched.repartitionById(
        len(months) * tasks_per_month, partition_id.cast("int")
    )
    lake.write(replace(CLAIMS_ENRICHED, many_partitions=False), enriched)


def compute_partition_stats(lake: Lake) -> DataFrame:
    """Return the row count, totals, file count and byte size of each enriched claims partition."""
    claims = lake.scan(CLAIMS_ENRICHED.on_disk)
    claims = claims.select("*", "_metadata.file_path", "_metadata.file_size")
    return (
        CLAIMS_ENRICHED.from_disk(claims)
        .groupBy(*PARTITION_COLUMNS, "file_path", col("file_size").alias("bytes"))
        .agg(
            count("*").alias("row_count"),
            F.sum("claim_amount").alias("total_amount"),
            F.sum("claim_complexity").alias("total_complexity"),
        )
        .groupBy(*PARTITION_COLUMNS)
        .agg(
            *sums("row_count", "total_amount", "total_complexity", "bytes"),
            count("*").alias("files"),
        )
    )


def lake_compaction(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    file_bytes: int = TARGET_BYTES,
) -> DataFrame:
    """Write the enriched claims by month, compact them and report file counts before and after."""
    lake = Lake(spark, target)
    store_by_delivery_month(lake, read_clean(spark, data_dir))
    before = compute_partition_stats(lake).select(
        *PARTITION_COLUMNS, col("files").alias("files_before")
    )
    before = materialize(before, "file-counts")
    compact(spark, lake.path(CLAIMS_ENRICHED), file_bytes)
    return null_safe_join(
        compute_partition_stats(lake), before, PARTITION_COLUMNS
    ).selectExpr(
        "* EXCEPT (files, bytes)", "files AS files_after", "bytes AS bytes_after"
    )
