"""Shared DataFrame helpers for the corpus operators."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    xxhash64,
)

from carelake.llm.batches import ROW_OVERHEAD_BYTES, SLICE_BYTES
from carelake.operators.joins import lookup_join
from carelake.session import with_defaults

# Maximum hash table size to broadcast, in bytes.
BROADCAST_THRESHOLD_BYTES = 64 << 20

# Cap Arrow batches sent to Python at SLICE_BYTES, unless the session overrides the setting.
ARROW_DEFAULTS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(SLICE_BYTES)}


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    with_defaults(df.sparkSession, ARROW_DEFAULTS)
    return df


def sanitize_text(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def select_id_and_text(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    return limit_arrow_batch_size(docs).select(
        col(id_column).cast("long"), sanitize_text().alias("text")
    )


def text_bytes() -> Column:
    return octet_length("text") + ROW_OVERHEAD_BYTES


def total(df: DataFrame, column: Column) -> int:
    return df.agg(F.sum(column)).first()[0] or 0


def get_default_parallelism(df: DataFrame) -> int:
    return df.sparkSession.sparkContext.defaultParallelism


def compute_num_partitions(total_size: int, partition_size: int) -> int:
    return max(1, math.ceil(total_size / partition_size))


def hash_partition(
    df: DataFrame, num_buckets: int, max_tasks: int | None = None
) -> DataFrame:
    """Distribute rows evenly into buckets by hashing all columns; `part` holds the bucket id.

    Each task processes whole buckets in sequence. A bucket's contents and row order do not
    depend on the input partitioning, so a retried task sees the same rows.
    """
    row_hash = xxhash64(*df.columns)
    return (
        df.withColumn("part", pmod(row_hash, lit(num_buckets)).cast("int"))
        .repartitionById(min(num_buckets, max_tasks or num_buckets), "part")
        .sortWithinPartitions("part", row_hash)
    )


def broadcast_or_salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    how: str,
    payload: Column | int = 16,
) -> DataFrame:
    """Join a materialized lookup table, broadcasting it if small and salting the join otherwise.

    `payload` is the size of one lookup row in bytes. The fact rows contain full texts, so
    measuring the lookup is far cheaper than the shuffle it may avoid.
    """
    if total(lookup, lit(payload) + ROW_OVERHEAD_BYTES) <= BROADCAST_THRESHOLD_BYTES:
        return facts.join(broadcast(lookup), list(join_keys), how)
    return lookup_join(facts, lookup, join_keys, how)
