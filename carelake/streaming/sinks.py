"""Run streaming queries over all available data with exactly-once semantics.

Spark commits a micro-batch only after its writes succeed, and otherwise retries it with the same
ID and rows. Sink tables are idempotent: a retried batch overwrites its earlier output.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from carelake.storage.lake import Lake
from carelake.storage.scratch import scratch_scope


def checkpoint_root(lake: Lake) -> str:
    return f"{lake.root}/checkpoints"


def start(
    stream: DataFrame,
    lake: Lake,
    name: str,
    write_batch: Callable[[DataFrame, int], None],
) -> StreamingQuery:
    """Start a query that passes new data since the last run to `write_batch`, then stops.

    For a streaming aggregation, each batch contains only the updated groups and their new totals.
    """

    def write_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            write_batch(batch_df, batch_id)

    return (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", f"{checkpoint_root(lake)}/{name}")
        .trigger(availableNow=True)
        .foreachBatch(write_batch_with_cleanup)
        .start()
    )


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
