"""Tests for full refresh failure handling, retries and catalog registration."""

from datetime import timedelta
from pathlib import Path

import pytest

from carelake.marts.publish import procedure_analytics
from carelake.marts.tables import CLAIMS_CLEAN, CLAIMS_ENRICHED, OUTPUTS, PATIENTS_CLEAN
from carelake.operators import joins
from carelake.plans.refresh import RefreshRun, lake_consistency_report, refresh_from_csv
from carelake.sources.feeds import ALL_FEEDS, read_feeds
from carelake.specs import spec_sql
from carelake.storage import catalog
from carelake.storage.lake import Lake
from carelake.storage.scratch import materialize
from tests.compare import assert_matches_sql, assert_same_rows
from tests.faults import crash_after
from tests.rows import (
    DAY,
    LATE,
    claim,
    csv_lines,
    list_data_files,
    patient,
    procedure,
    write_files,
)


def test_retry_resumes_failed_run_without_rewriting_completed_tables(
    spark, lake, dirty_dir
):
    failed_run = RefreshRun(lake, read_feeds(spark, dirty_dir))
    with crash_after(Lake, "write", when=lambda table, df: table is CLAIMS_ENRICHED):
        failed_run.publish()
    assert not failed_run.is_complete
    files_before = list_data_files(Path(lake.root, "processed-data"))

    retry_run = RefreshRun(lake, read_feeds(spark, dirty_dir), run_id=failed_run.run_id)
    retry_run.publish()
    assert retry_run.is_complete
    assert list_data_files(Path(lake.root, "processed-data")) == files_before
    for table in OUTPUTS:
        assert_matches_sql(lake.read(table), dirty_dir, spec_sql(table.name))


def test_retry_rewrites_table_overwritten_by_another_run(lake, feeds_of):
    first_run = RefreshRun(lake, feeds_of(patients=[patient("FIRST")]))
    first_run.publish([PATIENTS_CLEAN])
    RefreshRun(lake, feeds_of(patients=[patient("SECOND")])).publish([PATIENTS_CLEAN])
    assert_same_rows(lake.read(PATIENTS_CLEAN).select("patient_id"), [("SECOND",)])
    first_run.publish([PATIENTS_CLEAN])
    assert_same_rows(lake.read(PATIENTS_CLEAN).select("patient_id"), [("FIRST",)])


def test_retry_on_later_date_uses_original_inputs(lake, feeds_of):
    first_run = RefreshRun(
        lake, feeds_of(patients=[patient()], claims=[claim()]), DAY + timedelta(9)
    )
    first_run.publish([CLAIMS_CLEAN])
    updated_feeds = feeds_of(
        patients=[patient()], claims=[claim(), claim("C2", delivery_date=LATE)]
    )
    RefreshRun(lake, updated_feeds, LATE, first_run.run_id).publish()
    assert_same_rows(
        lake.read(CLAIMS_ENRICHED).select("claim_id", "days_since_claim"), [("C1", 9)]
    )


def test_csv_retry_ignores_new_files(spark, lake, tmp_path):
    def write_feed_files(name, **rows_by_feed):
        files = {
            f"{feed.folder}/{name}.csv": csv_lines(
                feed, rows_by_feed.get(feed.name, [])
            )
            for feed in ALL_FEEDS
        }
        return write_files(tmp_path / "in", files)

    source = write_feed_files("first", patients=[patient()], claims=[claim()])
    with crash_after(Lake, "write", when=lambda table, df: table is CLAIMS_ENRICHED):
        refresh_from_csv(spark, source, lake.root, DAY, "nightly")
    write_feed_files("second", claims=[claim("C2")])
    refresh_from_csv(spark, source, lake.root, LATE, "nightly")
    assert_same_rows(
        lake.read(CLAIMS_ENRICHED).select("claim_id", "days_since_claim"), [("C1", 0)]
    )


def test_refresh_probes_each_join_key_for_skew_at_most_once(
    spark, lake, dirty_dir, as_if_large, monkeypatch
):
    probe_calls = []
    monkeypatch.setattr(joins, "hot_key_slices", lambda *args: probe_calls.append(args))
    RefreshRun(lake, read_feeds(spark, dirty_dir)).publish()
    assert (
        len({(min(df.inputFiles()), *keys) for df, keys in probe_calls})
        == len(probe_calls)
        <= 5
    )
    probe_calls.clear()
    procedure_analytics(spark, dirty_dir)
    assert len(probe_calls) == 2


def test_consistency_report_is_read_only_and_detects_truncated_outputs(
    spark, lake, feeds_of
):
    feeds = feeds_of(
        patients=[patient()] * 2, claims=[claim()], procedures=[procedure()]
    )
    RefreshRun(lake, feeds).publish()

    def count_mismatches() -> int:
        files_before = list_data_files(lake.root)
        count = (
            lake_consistency_report(spark, "unused", lake.root)
            .filter("NOT agrees")
            .count()
        )
        assert list_data_files(lake.root) == files_before
        return count

    assert not count_mismatches()
    for table in OUTPUTS:
        backup_df = materialize(lake.read(table), "saved")
        lake.write(table, lake.no_rows(table))
        assert count_mismatches(), table.name
        lake.write(table, backup_df)


def test_reregistering_table_refreshes_partitions(spark, lake, feeds_of):
    for statuses in (["PENDING"], ["01", None]):
        feeds = feeds_of(claims=[claim(claim_status=status) for status in statuses])
        RefreshRun(lake, feeds).publish([CLAIMS_CLEAN])
        catalog.register_tables(lake, "registered_twice", [CLAIMS_CLEAN])
        catalog_df = spark.sql("SELECT claim_status FROM registered_twice.claims_clean")
        assert_same_rows(catalog_df, zip(statuses))


def test_registration_does_not_replace_managed_table(spark, lake):
    spark.sql("CREATE DATABASE taken")
    spark.range(3).write.saveAsTable("taken.claims_clean")
    with pytest.raises(ValueError, match="not an external table"):
        catalog.register_tables(lake, "taken", [CLAIMS_CLEAN])
    assert spark.table("taken.claims_clean").count() == 3
