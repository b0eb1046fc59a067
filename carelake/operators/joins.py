"""Skew-aware joins from a fact table to a lookup table, with hot keys salted across tasks.

A catch-all account can hold a third of all claims. Adaptive query execution splits a skewed key
only when both sides of a join come directly from a shuffle, which rules out aggregated lookups
and windows. These joins therefore salt hot keys explicitly.
"""

import math
from collections.abc import Iterator, Sequence
from concurrent.futures import Future
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    desc,
    explode,
    expr,
    last,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from carelake.operators.frames import (
    column_lineage_key,
    is_broadcastable,
    get_shuffle_partitions,
    union_all,
)

SALT_COLUMN = "_slice"

# Fraction of rows sampled to detect hot keys. Affects partitioning only, never results.
PROBE_FRACTION = 0.01

# Salt buckets per shuffle partition that a hot key would fill. Buckets hash to arbitrary
# partitions, so an even distribution requires many small ones.
SALT_BUCKETS_PER_PARTITION = 16

_hot_key_cache: ContextVar[dict[str, Future] | None] = ContextVar(
    "probes", default=None
)


@contextmanager
def shared_probes() -> Iterator[None]:
    """Cache hot-key detection within this context for joins on the same table and key columns."""
    token = _hot_key_cache.set({})
    try:
        yield
    finally:
        _hot_key_cache.reset(token)


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    match_nulls: bool = False,
    keyed_like: DataFrame | None = None,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Perform an inner, left, semi or anti join, salting skewed join keys in `facts`.

    If either side is small, this is a plain join and Spark broadcasts where it can. Otherwise the
    join keys of `facts` are scanned once, eagerly, to detect hot keys. If `facts` is expensive
    to compute, pass a cheaper DataFrame with the same key distribution as `keyed_like`. The salt
    is derived from the input partition ID and, for a finer split, the `spread_by` columns.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"A lookup join keeps or drops fact rows; it cannot be {how!r}."
        )
    probe_df = facts if keyed_like is None else keyed_like
    keys = list(keys)
    if not (is_broadcastable(lookup) or is_broadcastable(probe_df)):
        facts, lookup, keys = _salt_hot_keys(facts, lookup, keys, probe_df, spread_by)
    joined = (
        null_safe_join(facts, lookup, keys, how)
        if match_nulls
        else facts.join(lookup, keys, how)
    )
    return joined.drop(SALT_COLUMN)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join using null-safe equality, keeping the key columns from `left`."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def asof_join(
    events: DataFrame,
    history: DataFrame,
    key: str,
    event_day: str,
    history_day: str,
    *,
    split_hot_keys: bool = True,
) -> DataFrame:
    """Left-join each event to the latest history row for its key on or before the event date.

    `history` must have at most one row per key and day. Both sides are unioned and sorted, so
    the join costs one shuffle and never matches an event to more than one history row. Hot-key
    detection can be disabled when `events` is also unique per key and day.
    """
    history_cols = [column for column in history.columns if column != key]
    event_cols, keys = events.columns, [key]
    history = history.dropna(subset=[key, history_day])
    if split_hot_keys and not is_broadcastable(events):
        events, history, keys = _salt_hot_keys(
            events, history, keys, events, event_cols
        )
    timeline = union_all(
        [
            events.withColumn("_day", col(event_day)),
            history.select(
                *keys,
                col(history_day).alias("_day"),
                struct(*history_cols).alias("_entry"),
            ),
        ]
    )
    is_event = col("_entry").isNull()
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(asc_nulls_first("_day"), is_event)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        timeline.withColumn(
            "_latest", last("_entry", ignorenulls=True).over(running_window)
        )
        .filter(is_event)
        .select(*event_cols, "_latest.*")
    )


def hot_key_slices(df: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Return a mapping from each hot key's hash to its number of salt buckets.

    A key is hot if it would fill more than half of an average shuffle partition, so there are
    fewer than two hot keys per partition regardless of data size.
    """
    num_partitions = get_shuffle_partitions(df)
    counts = (
        df.select(*keys)
        .sample(PROBE_FRACTION, seed=0)
        .select(xxhash64(*keys).alias("key"))
        .rollup("key")
        .agg(F.count("*").alias("seen"))
        .orderBy(desc("seen"), asc_nulls_first("key"))
        .take(2 * num_partitions + 1)
    )
    load_by_key = {
        row.key: num_partitions * row.seen / counts[0].seen for row in counts[1:]
    }
    return {
        key: math.ceil(SALT_BUCKETS_PER_PARTITION * load)
        for key, load in load_by_key.items()
        if load > 0.5
    }


def _get_cached_hot_keys(df: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    cache, new_future = _hot_key_cache.get(), Future()
    future = (
        new_future
        if cache is None
        else cache.setdefault(column_lineage_key(df, keys), new_future)
    )
    if future is new_future:
        try:
            new_future.set_result(hot_key_slices(df, keys))
        except Exception as error:
            new_future.set_exception(error)
    return future.result()


def _salt_hot_keys(
    facts: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    probe_df: DataFrame,
    spread_by: Sequence[str],
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt each hot key's fact rows and replicate its lookup rows to every salt bucket."""
    hot_keys = _get_cached_hot_keys(probe_df, keys)
    if not hot_keys:
        return facts, lookup, keys
    num_buckets = _salt_bucket_count(keys, hot_keys)
    # Hashing the input partition ID also spreads duplicate rows. The salt is independent of row
    # order, so a task retried after executor loss assigns the same buckets.
    salt_hash = xxhash64(spark_partition_id(), *spread_by)
    return (
        facts.withColumn(SALT_COLUMN, pmod(salt_hash, num_buckets).cast("int")),
        lookup.withColumn(SALT_COLUMN, explode(sequence(lit(0), num_buckets - 1))),
        [*keys, SALT_COLUMN],
    )


def _salt_bucket_count(keys: list[str], hot_keys: dict[int, int]) -> Column:
    key_hash = xxhash64(*keys)
    entries = ", ".join(f"{hashed}L, {count}" for hashed, count in hot_keys.items())
    bucket_counts = expr(f"map({entries})")
    # Map lookups take linear time, so a set membership check skips them for non-skewed keys.
    return when(key_hash.isin(list(hot_keys)), bucket_counts[key_hash]).otherwise(1)
