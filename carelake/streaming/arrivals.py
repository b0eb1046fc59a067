"""Read feeds as Parquet file streams, and replay stored deliveries through them."""

from collections.abc import Callable, Iterator, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from carelake.session import run_concurrently
from carelake.settings import CUTOFF
from carelake.sources.feeds import Feed, Feeds
from carelake.storage import files
from carelake.storage.lake import Lake
from carelake.storage.scratch import scratch_path
from carelake.streaming.sinks import checkpoint_root

STREAM_OPTIONS = {
    # Process a backlog in micro-batches of roughly this many input bytes.
    "maxBytesPerTrigger": str(2**40),
    # By default, Spark skips new files whose timestamp is over a week older than the newest file's.
    "maxFileAge": "36500d",
}

StreamJob = Callable[[Lake, Feeds], DataFrame]


def read_feed_streams(
    spark: SparkSession, feeds: Feeds, inbox_path: str, streaming_feeds: Sequence[Feed]
) -> Feeds:
    """Return `feeds` with each of `streaming_feeds` read as a file stream under `inbox_path`."""
    return feeds.replacing(
        {
            feed: spark.readStream.schema(feed.stored_schema)
            .options(**STREAM_OPTIONS)
            .parquet(feed.table_path(inbox_path), recursiveFileLookup=True)
            for feed in streaming_feeds
        }
    )


def replay(
    job: StreamJob,
    lake: Lake,
    feeds: Feeds,
    streaming_feeds: Sequence[Feed],
    stops: Sequence[date] = (CUTOFF,),
) -> DataFrame:
    """Replay stored deliveries through a streaming job in batches and return its final result.

    Each date in `stops` is the inclusive delivery cutoff of a batch. The job runs once per batch,
    restarting from its checkpoint for every batch after the first.
    """
    inbox_path = create_inbox(lake)
    for batch in _split_delivery_batches(feeds, stops):
        _write_to_inbox(lake.spark, batch, inbox_path, streaming_feeds)
        result_df = job(
            lake, read_feed_streams(lake.spark, feeds, inbox_path, streaming_feeds)
        )
    return result_df


def create_inbox(lake: Lake) -> str:
    """Create a replay input folder. Reject a lake with checkpoints to avoid double counting."""
    if files.exists(lake.spark, checkpoint_root(lake)):
        raise ValueError(
            f"Streams have already run in {lake.root}; replay into a new lake."
        )
    return scratch_path(lake.spark, "inbox")


def _split_delivery_batches(feeds: Feeds, stops: Sequence[date]) -> Iterator[Feeds]:
    for cutoff_date in sorted(stops):
        yield feeds.delivered_through(cutoff_date)
        feeds = feeds.delivered_after(cutoff_date)
    yield feeds


def _write_to_inbox(
    spark: SparkSession, batch: Feeds, inbox_path: str, streaming_feeds: Sequence[Feed]
) -> None:
    run_concurrently(
        spark,
        lambda feed: batch[feed].write.parquet(feed.table_path(inbox_path), "append"),
        streaming_feeds,
    )
