"""Tests for table merges: idempotency, crash recovery, cross-partition updates and unchanged files."""

from datetime import date, timedelta
from pathlib import Path

import pytest

from carelake.jobs import JOBS
from carelake.marts import tables
from carelake.plans.address_history import (
    ADDRESS_HISTORY,
    load_addresses,
    merge_addresses,
    address_history_table,
)
from carelake.plans.backfill import backfill_years
from carelake.plans.current_claims import CURRENT_CLAIMS, load_claims, merge_claims
from carelake.plans.incremental_summary import CARE_TOTALS, load_summary, update_summary
from carelake.plans.refresh import RefreshRun
from carelake.plans.restatement import restate_months
from carelake.plans.retraction import (
    PATIENT_LEVEL_OUTPUTS,
    REMOVAL_LOG,
    retract_patients,
)
from carelake.settings import CUTOFF
from carelake.storage.increments import AppendOnlyTable
from carelake.storage.lake import CLEARED_MARKER, Lake, Table
from carelake.storage.merge import delete_rows, recover_interrupted_merge, merge_rows
from tests.compare import assert_same_rows
from tests.faults import crash_after
from tests.rows import (
    EARLY_DELIVERY,
    LATE,
    claim,
    list_data_files,
    make_df,
    exclusion_entry,
    partitions,
    patient,
    procedure,
)

COLOURS_TABLE = Table(
    "colours",
    "colours",
    {"id": "int", "colour": "string"},
    ("colour",),
    free_text="colour",
)


@pytest.mark.parametrize("colour", ["red", None, "01", "it's a/b=c", "x" * 300])
def test_deleting_last_row_empties_partition(spark, lake, colour):
    lake.write(
        COLOURS_TABLE, make_df(spark, [(1, colour), (2, "1")], COLOURS_TABLE.schema)
    )
    unaffected_files = {
        path
        for path in list_data_files(lake.path(COLOURS_TABLE))
        if path.startswith("colour=1/")
    }
    delete_rows(lake, COLOURS_TABLE, make_df(spark, [(1,)], "id int"))
    assert_same_rows(lake.read(COLOURS_TABLE), [(2, "1")])
    assert unaffected_files <= list_data_files(lake.path(COLOURS_TABLE))


def test_empty_partition_value_merges_into_null_partition(spark, lake):
    lake.write(COLOURS_TABLE, make_df(spark, [(1, None)], COLOURS_TABLE.schema))
    updates_df = make_df(spark, [(2, "")], COLOURS_TABLE.schema)
    merge_rows(
        lake, COLOURS_TABLE, updates_df.select("id"), lambda existing_df: updates_df
    )
    assert_same_rows(lake.read(COLOURS_TABLE), [(1, None), (2, None)])


def test_merge_recovery_does_not_revert_later_overwrite(spark, lake):
    lake.write(
        COLOURS_TABLE, make_df(spark, [(1, "red"), (2, "red")], COLOURS_TABLE.schema)
    )
    with crash_after(Lake, "write_partitions"):
        delete_rows(lake, COLOURS_TABLE, make_df(spark, [(1,)], "id int"))
    lake.write(COLOURS_TABLE, make_df(spark, [(3, "red")], COLOURS_TABLE.schema))
    recover_interrupted_merge(lake, COLOURS_TABLE)
    assert_same_rows(lake.read(COLOURS_TABLE), [(3, "red")])


def test_merge_retry_moves_claim_to_new_status_partition(lake, feeds_of):
    feeds = feeds_of(
        claims=[
            claim("C1", claim_status="pending"),
            claim("C1", claim_status=None, delivery_date=LATE),
            claim("C1", claim_status="denied", claim_date=None, delivery_date=LATE),
            claim("C2", claim_status="void"),
            claim("C2", claim_amount=-1.0, delivery_date=LATE),
            claim("C3", delivery_date=LATE),
        ]
    )
    load_claims(lake, feeds.delivered_through(CUTOFF))
    with crash_after(Lake, "write_partitions"):
        merge_claims(lake, feeds, CUTOFF)
    merge_claims(lake, feeds, CUTOFF)
    claims_df = lake.read(CURRENT_CLAIMS)
    assert_same_rows(
        claims_df.selectExpr(
            "claim_id", "claim_status", "isnull(claim_date)", "first_delivery"
        ),
        [
            ("C1", "DENIED", True, EARLY_DELIVERY),
            ("C2", "VOID", False, EARLY_DELIVERY),
            ("C3", "APPROVED", False, LATE),
        ],
    )
    assert "claim_status=PENDING" not in partitions(lake.path(CURRENT_CLAIMS))


def test_returning_to_previous_address_creates_new_version(lake, feeds_of):
    days = [EARLY_DELIVERY, date(2024, 5, 1), LATE, date(2024, 10, 1)]
    cities = ["Kest", "Kest", None, "Kest"]
    feeds = feeds_of(
        patients=[
            patient(city=city, delivery_date=day) for city, day in zip(cities, days)
        ]
    )
    load_addresses(lake, feeds.delivered_through(CUTOFF))
    for _ in range(2):
        merge_addresses(lake, feeds, CUTOFF)
    assert_same_rows(
        address_history_table(lake).read(),
        [
            ("P1", 1, "Kest", "VQ", EARLY_DELIVERY, LATE, False),
            ("P1", 2, None, "VQ", LATE, days[3], False),
            ("P1", 3, "Kest", "VQ", days[3], None, True),
        ],
    )


def test_summary_update_is_incremental_and_idempotent(lake, feeds_of):
    shared_rows = {
        "patients": [
            patient("P1"),
            patient("NEW", delivery_date=LATE),
            patient("GONE"),
        ],
        "problem_list": [exclusion_entry("GONE", delivery_date=LATE)],
    }
    initial_feeds = feeds_of(
        claims=[
            claim("C1", "P1", 9_000.0),
            claim("C2", "NEW", 60_000.0),
            claim("C3", "GONE"),
        ],
        procedures=[procedure(procedure_code="Y")],
        **shared_rows,
    )
    incremental_feeds = feeds_of(
        claims=[claim("C4", "P1", 2_000.0, delivery_date=LATE)],
        procedures=[procedure(procedure_code="X", delivery_date=LATE)],
        **shared_rows,
    )
    load_summary(lake, initial_feeds.delivered_through(CUTOFF))
    with crash_after(AppendOnlyTable, "append"):
        update_summary(lake, incremental_feeds)
    update_summary(lake, incremental_feeds)
    assert_same_rows(
        lake.read(tables.PATIENT_SUMMARY).select(
            "patient_id", "total_claim_amount", "procedure_codes", "patient_risk_score"
        ),
        [("P1", 11_000.0, ["X", "Y"], "MEDIUM"), ("NEW", 60_000.0, None, "HIGH")],
    )


def test_backfill_rewrites_only_years_with_new_rows(lake, feeds_of):
    old_date = date(2022, 12, 31)
    recent_date = date(2023, 1, 1)
    feeds = feeds_of(
        patients=[patient()],
        procedures=[
            procedure(procedure_date=day) for day in (old_date, recent_date, None)
        ]
        + [
            procedure(procedure_date=day, delivery_date=LATE)
            for day in (recent_date, None, LATE)
        ]
        + [
            procedure(patient_id="UNKNOWN", procedure_date=old_date, delivery_date=LATE)
        ],
    )
    backfill_years(lake, feeds.delivered_through(CUTOFF), date.min)
    old_partition_dir = f"{lake.path(tables.PROCEDURE_ANALYTICS)}/procedure_year=2022"
    files_before = list_data_files(old_partition_dir)
    for _ in range(2):
        backfill_years(lake, feeds, CUTOFF)
    assert list_data_files(old_partition_dir) == files_before
    assert_same_rows(
        lake.read(tables.PROCEDURE_ANALYTICS).groupBy("procedure_year").count(),
        [(2022, 1), (2023, 2), (2024, 1), (None, 2)],
    )


def test_retraction_retry_deletes_and_logs_patient_once(lake, feeds_of):
    feeds = feeds_of(
        patients=[
            patient("P1"),
            patient("GONE", state=None),
            patient("GONE", state="VQ"),
        ],
        claims=[claim("C1", "P1"), claim("C2", "GONE", 60_000.0)],
        procedures=[
            procedure("R1", "P1"),
            procedure("R2", "GONE", procedure_date=None),
        ],
        problem_list=[
            exclusion_entry(pid, delivery_date=LATE)
            for pid in ("GONE", "UNKNOWN", None)
        ],
    )
    RefreshRun(lake, feeds.delivered_through(CUTOFF)).publish(PATIENT_LEVEL_OUTPUTS)
    with crash_after(Lake, "write_partitions"):
        retract_patients(lake, feeds, CUTOFF)
    retract_patients(lake, feeds, CUTOFF)
    for table in PATIENT_LEVEL_OUTPUTS:
        assert_same_rows(lake.read(table).select("patient_id"), [("P1",)])
    assert_same_rows(lake.read(REMOVAL_LOG), [("GONE", LATE, 2, 2, 120_000.0, 2)])


def test_restatement_retry_upserts_deletes_and_logs_months(lake, feeds_of):
    feeds = feeds_of(
        patients=[patient("P1"), patient("GONE")],
        claims=[
            claim(),
            claim(patient_id="GONE", claim_date=date(2024, 1, 5)),
            claim(claim_date=None),
            claim(claim_date=None, delivery_date=LATE),
            claim(claim_date=LATE, delivery_date=LATE),
        ],
        problem_list=[exclusion_entry("GONE", delivery_date=LATE)],
    )
    RefreshRun(lake, feeds.delivered_through(CUTOFF)).publish(
        [tables.MONTHLY_PERFORMANCE]
    )
    with crash_after(Lake, "move_in"):
        restate_months(lake, feeds)
    assert_same_rows(
        restate_months(lake, feeds).select("month", "change_type"),
        [
            ("2024-01", "REMOVED"),
            ("2024-03", "SAME"),
            ("2024-09", "NEW"),
            (None, "RESTATED"),
        ],
    )
    assert_same_rows(
        lake.read(tables.MONTHLY_PERFORMANCE).select("month", "total_claims"),
        [("2024-03", 1), ("2024-09", 1), (None, 2)],
    )
    assert_same_rows(restate_months(lake, feeds).select("change_type"), [("SAME",)] * 3)


def test_newly_excluded_patient_is_removed_from_address_history(lake, feeds_of):
    feeds = feeds_of(
        patients=[
            patient("P1"),
            patient("GONE"),
            patient("GONE", city="Ro", delivery_date=CUTOFF),
        ],
        problem_list=[exclusion_entry("GONE", delivery_date=LATE)],
    )
    load_addresses(lake, feeds.delivered_through(CUTOFF))
    merge_addresses(lake, feeds, CUTOFF)
    assert_same_rows(address_history_table(lake).read().select("patient_id"), [("P1",)])


def test_daily_merge_has_low_write_amplification(spark, lake, feeds_of):
    days = [CUTOFF - timedelta(3 * n) for n in range(200)]
    feeds = feeds_of(
        patients=[patient(f"P{n}", delivery_date=day) for n, day in enumerate(days)]
        + [patient("P7", city="Ro", delivery_date=LATE)],
        claims=[
            claim(f"C{n}", f"P{n}", delivery_date=day) for n, day in enumerate(days)
        ]
        + [
            claim(claim_id, claim_status="DENIED", delivery_date=LATE)
            for claim_id in ("C1", "NEW")
        ],
    )
    for load in (load_claims, load_addresses, load_summary):
        load(lake, feeds.delivered_through(CUTOFF))
    table_dirs = [
        lake.path(table) for table in (CURRENT_CLAIMS, ADDRESS_HISTORY, CARE_TOTALS)
    ]
    files_before = {table_dir: list_data_files(table_dir) for table_dir in table_dirs}
    merge_claims(lake, feeds, CUTOFF)
    merge_addresses(lake, feeds, CUTOFF)
    update_summary(lake, feeds)
    for table_dir, expected_count in zip(table_dirs, (11, 2, 1)):
        new_files = list_data_files(table_dir) - files_before[table_dir]
        assert len(files_before[table_dir] - list_data_files(table_dir)) <= 0.1 * len(
            files_before[table_dir]
        )
        assert (
            spark.read.parquet(*(f"{table_dir}/{path}" for path in new_files)).count()
            == expected_count
        )


def test_failed_write_preserves_existing_rows(spark, lake):
    lake.write(COLOURS_TABLE, make_df(spark, [(1, "red")], COLOURS_TABLE.schema))
    failing_df = spark.range(9).selectExpr(
        "int(id)", "IF(id < 8, 'blue', raise_error('no')) colour"
    )
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        lake.write(COLOURS_TABLE, failing_df)
    assert_same_rows(lake.read(COLOURS_TABLE), [(1, "red")])


def test_next_merge_completes_write_interrupted_during_commit(spark, lake):
    lake.write(COLOURS_TABLE, make_df(spark, [(1, "red")], COLOURS_TABLE.schema))
    with crash_after(Lake, "mark", when=lambda stage, marker: marker == CLEARED_MARKER):
        lake.write(
            COLOURS_TABLE,
            make_df(spark, [(2, "red"), (3, "blue")], COLOURS_TABLE.schema),
        )
    delete_rows(lake, COLOURS_TABLE, make_df(spark, [(3,)], "id int"))
    assert_same_rows(lake.read(COLOURS_TABLE), [(2, "red")])


def test_recovery_restores_partition_deleted_mid_overwrite(spark, lake):
    lake.write(
        COLOURS_TABLE, make_df(spark, [(1, "red"), (2, "red")], COLOURS_TABLE.schema)
    )
    with crash_after(Lake, "write_partitions"):
        delete_rows(lake, COLOURS_TABLE, make_df(spark, [(1,)], "id int"))
    # Simulate Spark being killed after deleting a partition but before committing its replacement.
    staging_dir = Path(lake.path(COLOURS_TABLE), ".spark-staging-1")
    staging_dir.mkdir()
    Path(lake.path(COLOURS_TABLE), "colour=red").rename(staging_dir / "colour=red")
    recover_interrupted_merge(lake, COLOURS_TABLE)
    assert_same_rows(lake.read(COLOURS_TABLE), [(2, "red")])


@pytest.mark.parametrize(
    "job, column",
    [
        ("claims_clean", "claim_status"),
        ("claims_upsert", "claim_status"),
        ("claims_enriched", "state"),
        ("stream_claims_enriched", "state"),
    ],
)
def test_arbitrary_partition_values_round_trip(spark, tables, job, column):
    values = [
        "X" * 300,
        "Y" * 300,
        "/" * 64,
        "A\0B",
        "__HIVE_DEFAULT_PARTITION__",
        "OK",
    ]
    days = [EARLY_DELIVERY, LATE] * 3
    data_dir = tables(
        patients=[patient(value, state=value) for value in values],
        claims=[
            claim(value, value, claim_status=value, delivery_date=day)
            for value, day in zip(values, days)
        ],
    )
    assert_same_rows(JOBS[job](spark, data_dir).select(column), zip(values))
