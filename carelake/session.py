"""Spark session configuration and concurrent execution of independent actions."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Defaults that the jobs apply to any session that leaves them unset.
SQL_DEFAULTS = {
    # Use the JVM's case mapping; ICU's takes seconds to initialize in every new executor.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Ids share long prefixes and sort slowly, so use a hash join if all partitions fit this limit.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Each task keeps one writer open per status or risk band to avoid sorting by partition column.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
}

# Defaults for sessions that the library creates itself.
SESSION_DEFAULTS = SQL_DEFAULTS | {
    "spark.sql.session.timeZone": "UTC",
    # Streaming state grows with the number of claims and patients, so keep it off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Static settings that only take effect at application startup.
STARTUP_SETTINGS = {
    "spark.app.name": "carelake",
    "spark.ui.enabled": "false",
    # A refresh generates several hundred classes, many of them more than once.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def start_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master and resources come from `settings` or spark-submit."""
    builder = SparkSession.builder.config(map=STARTUP_SETTINGS | (settings or {}))
    return with_defaults(builder.getOrCreate(), SESSION_DEFAULTS)


def with_defaults(
    spark: SparkSession, defaults: dict[str, str] = SQL_DEFAULTS
) -> SparkSession:
    """Apply defaults for the config keys that neither the cluster nor the caller has set."""
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run `action` on all items concurrently, so straggler tasks do not leave the cluster idle.

    Waits for every action to finish, then returns the results or raises the first failure.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
    return [future.result() for future in futures]
