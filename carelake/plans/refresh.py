"""Full refresh of all nine outputs from the four feeds, restartable at any point."""

import logging
import uuid
from collections.abc import Callable, Sequence
from datetime import date
from threading import Event

from pyspark.sql import DataFrame, SparkSession

from carelake.marts import tables
from carelake.marts.outputs import OUTPUT_DEPENDENCIES, UPSTREAM_TABLES, build_output
from carelake.operators.joins import shared_probes
from carelake.plans import inventory
from carelake.quality.cleaning import CleanTables
from carelake.session import run_concurrently
from carelake.settings import RUN_DATE
from carelake.sources.archive import read_archive, restore_files
from carelake.sources.feeds import ALL_FEEDS, Feeds, read_feeds
from carelake.sources.ingest import ingest_feeds
from carelake.storage import catalog, files
from carelake.storage.lake import Lake, Table
from carelake.storage.runs import RunRecord
from carelake.storage.scratch import scratch_path, scratch_scope

log = logging.getLogger(__name__)


class RefreshRun:
    """A refresh over a fixed set of inputs. Pass an earlier attempt's `run_id` to resume it.

    Each fully written output gets a success marker with the run id, and retries skip marked
    outputs. The marker is stored in the output's directory, so overwriting the output removes it.
    The first attempt records its run date and last delivery date, and retries reuse both.
    """

    def __init__(
        self,
        lake: Lake,
        feeds: Feeds,
        run_date: date = RUN_DATE,
        run_id: str | None = None,
    ):
        self.lake = lake
        self.run_id = run_id or uuid.uuid4().hex
        self._record = RunRecord(lake, self.run_id)
        self._feeds, self._run_date = feeds, run_date

    @property
    def is_complete(self) -> bool:
        return self._record.has("complete")

    def publish(self, outputs: Sequence[Table] = tables.OUTPUTS) -> None:
        """Write the pending `outputs` concurrently, each as soon as its dependencies finish.

        The run is recorded as complete only when all nine outputs have its success marker.
        """
        clean = self._inputs_of_first_attempt()
        pending = [
            table
            for table in tables.OUTPUTS
            if table in outputs and not self._wrote(table)
        ]
        done_events = {table: Event() for table in pending}
        written = {
            table: self.lake.read(table)
            for table in UPSTREAM_TABLES
            if self._wrote(table)
        }

        def write_output(table: Table) -> None:
            try:
                dependencies = OUTPUT_DEPENDENCIES.get(table, ())
                for dep in done_events.keys() & dependencies:
                    done_events[dep].wait()
                upstream_dfs = {
                    dep: written[dep] for dep in dependencies if dep in written
                }
                self.lake.write(table, build_output(table, clean, upstream_dfs))
                files.write_text(self.lake.spark, self._stamp(table))
                log.info("Run %s wrote %s", self.run_id, self.lake.path(table))
                if table in UPSTREAM_TABLES:
                    written[table] = self.lake.read(table)
            finally:
                done_events[table].set()

        with scratch_scope(), shared_probes():
            run_concurrently(self.lake.spark, write_output, pending)
        if all(map(self._wrote, tables.OUTPUTS)):
            self._record.first("complete", str)

    def _inputs_of_first_attempt(self) -> CleanTables:
        def get_or_record_date(name: str, get_date: Callable[[], date]) -> date:
            return date.fromisoformat(
                self._record.first(name, lambda: get_date().isoformat())
            )

        feeds = self._feeds
        run_date = get_or_record_date("run-date", lambda: self._run_date)
        if feeds.are_dated:
            feeds = feeds.delivered_through(
                get_or_record_date("last-delivery", feeds.last_delivery)
            )
        return CleanTables(feeds, run_date)

    def _wrote(self, table: Table) -> bool:
        return files.exists(self.lake.spark, self._stamp(table))

    def _stamp(self, table: Table) -> str:
        return f"{self.lake.path(table)}/_run-{self.run_id}"


def refresh_from_csv(
    spark: SparkSession,
    landing_dir: str,
    target: str,
    run_date: date,
    run_id: str | None = None,
) -> DataFrame:
    """Ingest the CSV files in `landing_dir` and publish the nine outputs under `target`.

    Logs and returns the number of patients, claims and procedures read, processed and rejected.
    The run fails if any feed cannot be read or any output cannot be written. Parsed feeds are
    retained until the run succeeds, so a retry neither reparses them nor picks up newer files.
    """
    lake = Lake(spark, target)
    run_id = run_id or uuid.uuid4().hex
    with scratch_scope(), RunRecord(lake, run_id).working_tables() as store:
        feeds = ingest_feeds(lake, landing_dir, store)
        RefreshRun(lake, feeds, run_date, run_id).publish()
        counts = inventory.count_feed_rows(lake, feeds).toArrow()
    for row in counts.to_pylist():
        log.info("Kept %(rows_processed)d of %(rows_read)d %(feed)s", row)
    return spark.createDataFrame(counts)


def lake_refresh_from_csv(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Run a full refresh from the archived CSV files and return each output's control total."""
    lake = Lake(spark, target)
    landing_dir = scratch_path(spark, "landing")
    restore_files(read_archive(spark, data_dir), landing_dir, *ALL_FEEDS)
    refresh_from_csv(spark, landing_dir, lake.root, run_date)
    return inventory.compute_control_totals(lake)


def lake_refresh_restart(
    spark: SparkSession, data_dir: str, target: str | None = None, stop_after: int = 4
) -> DataFrame:
    """Simulate an interrupted refresh, resume it and return the row count of each partition."""
    lake = Lake(spark, target)
    interrupted_run = RefreshRun(lake, read_feeds(spark, data_dir))
    interrupted_run.publish(tables.OUTPUTS[:stop_after])
    RefreshRun(
        lake, read_feeds(spark, data_dir), run_id=interrupted_run.run_id
    ).publish()
    return inventory.count_partition_rows(lake)


def lake_consistency_report(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Check that the stored totals are consistent across the nine outputs.

    The lake at `target` is not modified. If `target` is omitted, the feeds are first published
    to scratch space.
    """
    lake = Lake(spark, target)
    if target is None:
        RefreshRun(lake, read_feeds(spark, data_dir), run_date).publish()
    return inventory.check_consistency(lake)


def run_summary(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Publish the three clean tables and report the rows read, processed and rejected."""
    lake = Lake(spark, target)
    feeds = read_feeds(spark, data_dir)
    RefreshRun(lake, feeds, run_date).publish(list(inventory.CLEAN_TABLES.values()))
    return inventory.count_feed_rows(lake, feeds)


def catalog_register_outputs(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_date: date = RUN_DATE,
    database: str = "carelake_preview",
) -> DataFrame:
    """Publish the nine outputs and register them as tables that analysts can query by name."""
    lake = Lake(spark, target)
    RefreshRun(lake, read_feeds(spark, data_dir), run_date).publish()
    catalog.register_tables(lake, database, tables.OUTPUTS)
    return catalog.describe_tables(spark, database, tables.OUTPUTS)
