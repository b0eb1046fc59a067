"""The command line: refresh a lake, keep it current and run reports."""

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Iterable, Sequence
from datetime import date, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from carelake.jobs import JOBS
from carelake.marts.release import MIN_GROUP, release_claims
from carelake.marts.tables import OUTPUTS
from carelake.plans import inventory
from carelake.plans.address_history import load_addresses, merge_addresses
from carelake.plans.backfill import backfill_years
from carelake.plans.current_claims import load_claims, merge_claims
from carelake.plans.incremental_summary import load_summary, update_summary
from carelake.plans.refresh import RefreshRun, refresh_from_csv
from carelake.plans.restatement import restate_months, restate_populations
from carelake.plans.retraction import retract_patients
from carelake.quality.cleaning import CleanTables
from carelake.session import start_session
from carelake.sources.audit import audit_folder
from carelake.sources.feeds import CLAIMS, PROCEDURES, Feeds, read_feeds
from carelake.sources.ingest import count_quarantined
from carelake.sources.preflight import preflight_folder
from carelake.storage import catalog, compaction
from carelake.storage.lake import Lake
from carelake.streaming.arrivals import read_feed_streams
from carelake.streaming.claims import drop_resent_claims, enrich_arrivals
from carelake.streaming.landing import land_new_files
from carelake.streaming.matching import match_arrivals
from carelake.streaming.running_totals import (
    update_months,
    update_patients,
    update_volume,
)

LOADS = {"claims": load_claims, "addresses": load_addresses, "summary": load_summary}
MERGES = {
    "claims": merge_claims,
    "addresses": merge_addresses,
    "summary": update_summary,
    "procedures": backfill_years,
    "exclusions": retract_patients,
}

# Each stream job with the feeds that it reads from the inbox.
STREAMS = {
    "enriched-claims": (enrich_arrivals, [CLAIMS]),
    "distinct-claims": (drop_resent_claims, [CLAIMS]),
    "months": (update_months, [CLAIMS]),
    "patient-risk": (update_patients, [CLAIMS, PROCEDURES]),
    "same-day-matches": (match_arrivals, [CLAIMS, PROCEDURES]),
    "procedure-volume": (update_volume, [PROCEDURES]),
}

DATE_ARGUMENT = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
OPTIONS = {
    "source": {"help": "landing folder with the CSV files of the four feeds"},
    "data": {"help": "folder with the feeds as Parquet tables"},
    "inbox": {"help": "folder in which the streamed feeds' Parquet files arrive"},
    "target": {"help": "root folder of the lake"},
    "output": {"help": "new folder to write the result to, instead of showing it"},
    "database": {"help": "catalog database to register the outputs in"},
    "run-id": {
        "help": "name of the run; a retry under the same name skips finished outputs"
    },
    "run-date": DATE_ARGUMENT | {"help": "day that the run counts as (default: today)"},
    "after": DATE_ARGUMENT
    | {"help": "last delivery day that is already merged", "default": date.min},
    "cutoff": DATE_ARGUMENT
    | {"help": "last delivery day of the first load, for jobs that have one"},
    "folder": {"help": "folder of a stored Parquet table"},
    "file-mib": {"help": "target size of a file", "type": int, "default": 128},
    "key-file": {
        "help": "local file with the secret key of the patient tokens",
        "type": Path,
    },
    "min-group": {
        "help": "fewest patients who may be alike",
        "type": int,
        "default": MIN_GROUP,
    },
}


def audit(spark: SparkSession, args: Namespace) -> None:
    """List every file of a landing folder with its feed and whether it will be loaded."""
    _write_or_show(audit_folder(spark, args.source), args)


def preflight(spark: SparkSession, args: Namespace) -> None:
    """List a landing folder's files, and fail unless each feed is ready for a run."""
    feeds, listed = preflight_folder(spark, args.source)
    _write_or_show(listed, args)
    feeds.show()
    if waiting := sorted(row.feed for row in feeds.filter("NOT ready").collect()):
        raise SystemExit(f"These feeds are not ready: {', '.join(waiting)}")


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Ingest the CSV feeds and publish the nine outputs."""
    refresh_from_csv(spark, args.source, args.target, args.run_date, args.run_id).show()
    count_quarantined(Lake(spark, args.target)).sort("feed", "reason").show()
    _register_tables(spark, args)


def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish the nine outputs from feed tables."""
    feeds = _read_completed_deliveries(spark, args)
    RefreshRun(Lake(spark, args.target), feeds, args.run_date, args.run_id).publish()
    _register_tables(spark, args)


def verify(spark: SparkSession, args: Namespace) -> None:
    """Fail unless the published outputs agree with each other."""
    wrong = (
        inventory.check_consistency(Lake(spark, args.target))
        .filter("NOT agrees")
        .collect()
    )
    if wrong:
        places = sorted(f"{row.output_name} ({row.measure})" for row in wrong)
        raise SystemExit(
            f"These disagree with the patient summary: {', '.join(places)}"
        )


def land(spark: SparkSession, args: Namespace) -> None:
    """Load the CSV files that no earlier run has loaded."""
    land_new_files(Lake(spark, args.target), args.source, args.run_date)


def load(spark: SparkSession, args: Namespace) -> None:
    """Store a table that later deliveries are merged into."""
    _call_with_options(
        LOADS[args.name],
        args,
        Lake(spark, args.target),
        _read_completed_deliveries(spark, args),
    )


def merge(spark: SparkSession, args: Namespace) -> None:
    """Merge new deliveries into stored tables."""
    _call_with_options(
        MERGES[args.name],
        args,
        Lake(spark, args.target),
        _read_completed_deliveries(spark, args),
    )


def restate(spark: SparkSession, args: Namespace) -> None:
    """Bring the three metric tables up to date after merges."""
    lake = Lake(spark, args.target)
    restate_months(lake, _read_completed_deliveries(spark, args))
    restate_populations(lake)


def stream(spark: SparkSession, args: Namespace) -> None:
    """Let a stream job take up the files that have arrived since its last run."""
    job, streamed = STREAMS[args.name]
    feeds = read_feed_streams(spark, read_feeds(spark, args.data), args.inbox, streamed)
    job(Lake(spark, args.target), feeds)


def compact(spark: SparkSession, args: Namespace) -> None:
    """Merge the small files of a stored table."""
    compaction.compact(spark, args.folder, args.file_mib << 20)


def release(spark: SparkSession, args: Namespace) -> None:
    """Publish pseudonymised claims for outside analysts."""
    clean = CleanTables(_read_completed_deliveries(spark, args))
    key = args.key_file.read_text("utf-8").strip()
    release_claims(Lake(spark, args.target), clean, key, args.min_group)


def run(spark: SparkSession, args: Namespace) -> None:
    """Run one job on a folder of feed tables."""
    _write_or_show(_call_with_options(JOBS[args.name], args, spark, args.data), args)


def _write_or_show(result: DataFrame, args: Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def _read_completed_deliveries(spark: SparkSession, args: Namespace) -> Feeds:
    """The deliveries before the run date. More may still come on that day itself."""
    return read_feeds(spark, args.data).delivered_through(
        args.run_date - timedelta(days=1)
    )


def _register_tables(spark: SparkSession, args: Namespace) -> None:
    if args.database:
        catalog.register_tables(Lake(spark, args.target), args.database, OUTPUTS)


def _call_with_options(job: Callable, args: Namespace, *leading):
    """Call `job` with those options that it has further parameters for."""
    names = list(inspect.signature(job).parameters)[len(leading) :]
    given = {name: getattr(args, name, None) for name in names}
    return job(
        *leading, **{name: value for name, value in given.items() if value is not None}
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="carelake", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        action: Callable, required: str, optional: str = "", names: Iterable[str] = ()
    ):
        command = commands.add_parser(
            action.__name__,
            help=action.__doc__,
            description=action.__doc__,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        if names:
            command.add_argument("name", choices=names)
        for option in [*required.split(), *optional.split()]:
            is_required = option in required.split()
            command.add_argument(f"--{option}", required=is_required, **OPTIONS[option])
        command.set_defaults(action=action, run_date=date.today())
        return command

    add(audit, "source", "output")
    add(preflight, "source", "output")
    add(refresh, "source target", "run-date run-id database")
    add(publish, "data target", "run-date run-id database")
    add(verify, "target")
    add(land, "source target", "run-date")
    add(load, "data target", "run-date", LOADS)
    add(merge, "data target", "after run-date", MERGES)
    add(restate, "data target", "run-date")
    add(stream, "data inbox target", names=STREAMS)
    add(compact, "folder", "file-mib")
    add(release, "data target key-file", "min-group run-date")
    any_job = add(run, "data", "target output run-date cutoff")
    any_job.add_argument(
        "name", choices=JOBS, metavar="JOB", help="one of the jobs below"
    )
    any_job.epilog = "\n".join(
        f"{name}\n    {job.__doc__.splitlines()[0]}" for name, job in JOBS.items()
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("carelake").setLevel(logging.INFO)
    args.action(start_session(), args)
