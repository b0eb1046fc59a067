"""Tests for streaming jobs, including restarts and crash recovery."""

import os
from datetime import date, datetime
from pathlib import Path

import pytest

from carelake.sources.feeds import CLAIMS, PROCEDURES, read_feeds
from carelake.specs import spec_sql
from carelake.storage import increments
from carelake.storage.increments import AppendOnlyTable, KeyedTable
from carelake.storage.lake import Lake, Table
from carelake.streaming.arrivals import read_feed_streams, replay
from carelake.streaming.claims import (
    filter_feeds_for_claims,
    drop_resent_claims,
    enrich_arrivals,
)
from carelake.streaming.landing import (
    LANDED,
    land_new_files,
    malformed_lines_table,
    refused_files_table,
)
from carelake.streaming.matching import (
    ARRIVALS,
    read_arrivals_for_dates,
    match_arrivals,
)
from carelake.streaming.running_totals import (
    MISDATED_PROCEDURES,
    update_months,
    update_patients,
    update_volume,
)
from tests.compare import assert_matches_sql, assert_same_rows, explain_plan
from tests.faults import crash_after
from tests.rows import (
    DAY,
    EARLY_DELIVERY,
    LATE,
    claim,
    csv_lines,
    list_data_files,
    make_df,
    patient,
    procedure,
    write_files,
)

STREAM_JOBS = {
    "stream_claims_enriched": (enrich_arrivals, [CLAIMS]),
    "stream_claims_dedup": (drop_resent_claims, [CLAIMS]),
    "stream_monthly_performance": (update_months, [CLAIMS]),
    "stream_patient_risk": (update_patients, [CLAIMS, PROCEDURES]),
    "stream_same_day_match": (match_arrivals, [CLAIMS, PROCEDURES]),
    "stream_procedure_volume": (update_volume, [PROCEDURES]),
}


@pytest.mark.parametrize("name", STREAM_JOBS)
def test_stream_matches_spec_after_out_of_order_data_and_crash(
    spark, lake, dirty_dir, tmp_path, name
):
    (job, streamed_feeds), input_dir = STREAM_JOBS[name], str(tmp_path / "inbox")
    feeds = read_feeds(spark, dirty_dir)
    cutoff_date = date(2023, 8, 15)

    def write_batch(batch):
        for feed in streamed_feeds:
            batch[feed].write.parquet(feed.table_path(input_dir), "append")

    def run_stream():
        return job(lake, read_feed_streams(spark, feeds, input_dir, streamed_feeds))

    write_batch(feeds.delivered_after(cutoff_date))
    run_stream()
    write_batch(feeds.delivered_through(cutoff_date))
    with crash_after(AppendOnlyTable, "append"):
        run_stream()
    assert_matches_sql(run_stream(), dirty_dir, spec_sql(name))


def test_files_are_ingested_exactly_once_across_crashes_and_reruns(lake, tmp_path):
    lines = csv_lines(CLAIMS, [claim("C1", "P1"), claim("C1", "P1"), claim("C2", None)])
    # The last line is deliberately malformed.
    source = write_files(tmp_path / "in", {"raw-data/claims/a.csv": [*lines, "broken"]})
    with crash_after(AppendOnlyTable, "append"):
        land_new_files(lake, source)
    new_files = {
        "raw-data/claims/resent/a.csv": lines,
        "raw-data/claims/bare.csv": lines[1:],
    }
    write_files(tmp_path / "in", new_files)
    land_new_files(lake, source)
    files_before = list_data_files(lake.root)

    assert_same_rows(
        land_new_files(lake, source).drop("feed"),
        [("raw-data/claims/a.csv", 3, 1, 1), ("raw-data/claims/resent/a.csv", 3, 0, 1)],
    )
    assert list_data_files(lake.root) == files_before
    assert_same_rows(
        malformed_lines_table(lake, CLAIMS).read().select("line_text"), [("broken",)]
    )
    assert_same_rows(
        refused_files_table(lake, CLAIMS).read(), [("raw-data/claims/bare.csv",)]
    )


def test_delivery_date_uses_run_date_not_file_mtime(spark, lake, tmp_path):
    for run_date, mtime in (
        (EARLY_DELIVERY, datetime(2024, 3, 5)),
        (LATE, datetime(2022, 5, 1)),
    ):
        path = f"raw-data/claims/{run_date}.csv"
        source = write_files(tmp_path / "in", {path: csv_lines(CLAIMS, [claim()])})
        os.utime(f"{source}/{path}", (mtime.timestamp(), mtime.timestamp()))
        land_new_files(lake, source, run_date)
    assert_same_rows(
        read_feeds(spark, f"{lake.root}/{LANDED}").claims,
        [claim(delivery_date=day).values() for day in (EARLY_DELIVERY, LATE)],
    )


def test_misdated_procedures_are_quarantined(lake, feeds_of):
    sunday = date(2024, 3, 3)
    feeds = feeds_of(
        procedures=[
            procedure("ON_TIME", procedure_date=sunday, delivery_date=date(2024, 4, 2)),
            procedure("LATE", procedure_date=sunday, delivery_date=date(2024, 4, 3)),
            procedure("UNDATED", procedure_date=None),
            procedure("FUTURE", procedure_date=LATE),
        ]
    )
    volume_df = replay(update_volume, lake, feeds, [PROCEDURES], stops=[])
    assert_same_rows(
        volume_df.select("window_start", "on_time_procedures", "late_procedures"),
        [(date(2024, 2, monday), 1, 1) for monday in (5, 12, 19, 26)],
    )
    quarantined_df = AppendOnlyTable(lake, MISDATED_PROCEDURES).read()
    assert_same_rows(quarantined_df.select("procedure_id"), [("UNDATED",), ("FUTURE",)])
    with pytest.raises(ValueError, match="already run"):
        replay(update_volume, lake, feeds, [PROCEDURES])


@pytest.mark.parametrize("job", [update_months, update_patients])
def test_state_advances_without_matching_patients(lake, feeds_of, job):
    feeds = feeds_of(claims=[claim(), claim(delivery_date=LATE)])
    assert replay(job, lake, feeds, [CLAIMS, PROCEDURES]).collect() == []


def test_keyed_table_skips_batches_before_latest_snapshot(spark, lake, monkeypatch):
    monkeypatch.setattr(increments, "BATCHES_PER_SNAPSHOT", 2)
    table = Table("counts", "counts", {"key": "string", "count": "int"})
    keyed_table = KeyedTable(lake, table, ["key"])
    for batch_id, rows in enumerate(
        [[("a", 1), ("b", 1), (None, 1)], [(None, 2)], [("b", 3)]]
    ):
        keyed_table.upsert(make_df(spark, rows, table.schema), batch_id)
    assert_same_rows(keyed_table.read(), [("a", 1), ("b", 3), (None, 2)])
    assert_same_rows(keyed_table.read(before=2), [("a", 1), ("b", 1), (None, 2)])
    assert not any("batch=0" in path for path in keyed_table.read().inputFiles())


def test_read_skips_uncommitted_batch(spark, lake):
    table = AppendOnlyTable(lake, Table("numbers", "numbers", {"id": "bigint"}))
    table.append(spark.range(2), 0)
    with crash_after(Lake, "write"):
        table.append(spark.range(5, 7), 1)
    assert_same_rows(table.read(), [(0,), (1,)])


def test_arrivals_scan_is_pruned_to_batch_dates(spark, lake, feeds_of, tmp_path):
    old_date = date(2024, 1, 5)
    input_dir = str(tmp_path / "inbox")

    def run_batch(**rows_by_feed):
        feeds = feeds_of(**rows_by_feed)
        for feed in (CLAIMS, PROCEDURES):
            feeds[feed].write.parquet(feed.table_path(input_dir), "append")
        return match_arrivals(
            lake, read_feed_streams(spark, feeds, input_dir, [CLAIMS, PROCEDURES])
        )

    run_batch(
        claims=[claim("OLD", claim_date=old_date), claim("OTHER")],
        procedures=[procedure()],
    )
    # Corrupt this file so the next batch fails unless its partition is pruned.
    (pruned_file,) = Path(lake.path(ARRIVALS)).glob(f"week={DAY}/*/*.parquet")
    pruned_file.write_bytes(b"corrupted")
    matches_df = run_batch(
        claims=[claim("NEW", claim_date=LATE)],
        procedures=[procedure(procedure_date=day) for day in (old_date, LATE)],
    )
    assert_same_rows(matches_df.select("claim_id"), [("OLD",), ("OTHER",), ("NEW",)])
    batch_df = lake.read(ARRIVALS).filter("batch = 1")
    assert "In(claim_date, [2024-01-05,2024-09-02])" in explain_plan(
        read_arrivals_for_dates(lake, batch_df)
    )


def test_small_claims_batch_filters_feeds_without_shuffle(feeds_of):
    feeds = feeds_of(
        patients=[patient("P1"), patient("P2")],
        claims=[claim()],
        procedures=[
            procedure(),
            procedure("R2", "P2"),
            procedure("R3", procedure_date=LATE),
        ],
    )
    filtered_feeds = filter_feeds_for_claims(feeds.claims, feeds)
    assert "hashpartitioning" not in explain_plan(filtered_feeds.procedures)
    assert_same_rows(filtered_feeds.procedures.select("procedure_id"), [("R1",)])
    assert_same_rows(filtered_feeds.patients.select("patient_id"), [("P1",)])
