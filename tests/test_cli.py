"""End-to-end tests for the command-line interface."""

import hmac
from datetime import date, timedelta
from pathlib import Path

import pytest

from carelake.cli import main
from carelake.jobs import JOBS
from carelake.marts.tables import MONTHLY_PERFORMANCE, PATIENT_SUMMARY
from carelake.sources.feeds import ALL_FEEDS, CLAIMS, PATIENTS
from carelake.sources.preflight import preflight_folder
from carelake.streaming.claims import DISTINCT_CLAIMS
from tests.compare import assert_same_rows
from tests.rows import (
    EARLY_DELIVERY,
    LATE,
    claim,
    csv_lines,
    exclusion_entry,
    patient,
    procedure,
    write_files,
)

SAMPLE_ROWS = {
    "patients": [patient("P1"), patient("P2", state="BZ"), patient("P3", age=130)],
    "claims": [claim("C1", "P1"), claim("C1", "P1"), claim("C2", "P2")],
    "procedures": [procedure()],
}


def test_refresh_loads_csv_and_restate_restores_consistency(
    spark, lake, tables, tmp_path, caplog
):
    files = {
        f"{f.folder}/2024/a.csv": csv_lines(f, SAMPLE_ROWS.get(f.name, []))
        for f in ALL_FEEDS
    }
    source_dir = write_files(tmp_path / "in", files)
    target_arg = f"--target={lake.root}"
    main(
        [
            "refresh",
            f"--source={source_dir}",
            target_arg,
            "--run-date=2024-07-01",
            "--database=nightly",
        ]
    )
    assert "Kept 2 of 3 patients" in caplog.text
    assert_same_rows(
        spark.table("nightly.patient_summary").select(
            "processed_date", "patient_lifetime_value"
        ),
        [(date(2024, 7, 1), 700.0), (date(2024, 7, 1), 100.0)],
    )

    data_arg = "--data=" + tables(
        **SAMPLE_ROWS, problem_list=[exclusion_entry("P2", delivery_date=LATE)]
    )
    main(["merge", "exclusions", data_arg, target_arg, "--after=2024-06-30"])
    with pytest.raises(SystemExit, match=r"state_analysis \(patients\)"):
        main(["verify", target_arg])
    main(["restate", data_arg, target_arg])
    main(["verify", target_arg])
    assert_same_rows(lake.read(PATIENT_SUMMARY).select("patient_id"), [("P1",)])


def test_landed_files_are_merged_incrementally_by_run_date(lake, tmp_path):
    target_arg = f"--target={lake.root}"
    data_arg = f"--data={lake.root}/landed"

    def land_feeds(day: date, rows_by_feed: dict) -> None:
        files = {
            f"{f.folder}/{day}.csv": csv_lines(f, rows_by_feed.get(f.name, []))
            for f in ALL_FEEDS
        }
        source_dir = write_files(tmp_path / "in", files)
        main(["land", f"--source={source_dir}", target_arg, f"--run-date={day}"])

    land_feeds(EARLY_DELIVERY, SAMPLE_ROWS)
    main(["load", "summary", data_arg, target_arg])
    land_feeds(LATE, {"claims": [claim("C3", "P2", 20_000.0)]})
    for run_date, expected_spend in ((LATE, 100.0), (LATE + timedelta(1), 20_100.0)):
        main(["merge", "summary", data_arg, target_arg, f"--run-date={run_date}"])
        summary_df = lake.read(PATIENT_SUMMARY).select(
            "patient_id", "total_claim_amount"
        )
        assert_same_rows(summary_df, [("P1", 200.0), ("P2", expected_spend)])
    main(["restate", data_arg, target_arg])
    assert_same_rows(
        lake.read(MONTHLY_PERFORMANCE).select("total_revenue"), [(20_300.0,)]
    )


def test_preflight_reports_feeds_that_are_not_ready(spark, tmp_path):
    claim_lines = csv_lines(CLAIMS, [*SAMPLE_ROWS["claims"], claim("C3", "UNKNOWN")])
    files = {
        "raw-data/patients/a.csv": csv_lines(PATIENTS, SAMPLE_ROWS["patients"]),
        "raw-data/claims/a.csv": [*claim_lines, "broken on purpose"],
        "raw-data/claims/_resent/.a.csv": claim_lines[:2],
        "raw-data/procedures/wrong-header.csv": claim_lines,
    }
    source_dir = write_files(tmp_path / "in", files)
    paths_before = set(Path(source_dir).rglob("*"))
    assert_same_rows(
        preflight_folder(spark, source_dir)[0],
        [
            ("patients", 1, 0, 3, 0, 0, 0, True),
            ("claims", 2, 0, 5, 1, 1, 1, True),
            ("procedures", 0, 1, 0, 0, 0, 0, False),
            ("problem_list", 0, 0, 0, 0, 0, 0, False),
        ],
    )
    with pytest.raises(SystemExit, match="not ready: problem_list, procedures"):
        main(["preflight", f"--source={source_dir}", f"--output={tmp_path}/files"])
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/files").select("file_path"), zip(files)
    )
    assert set(Path(source_dir).rglob("*")) == paths_before


def test_stream_ingests_inbox_files(lake, tables):
    data_dir = tables(**SAMPLE_ROWS)
    target_arg = f"--target={lake.root}"
    claims_df = lake.spark.read.parquet(f"{data_dir}/insurance_claims.parquet")
    claims_df.write.parquet(f"{data_dir}/inbox/insurance_claims.parquet")
    main(
        [
            "stream",
            "distinct-claims",
            f"--data={data_dir}",
            f"--inbox={data_dir}/inbox",
            target_arg,
        ]
    )
    assert lake.read(DISTINCT_CLAIMS).count() == 2


def test_run_passes_supported_options_to_job(spark, tables, tmp_path):
    output_dir = str(tmp_path / "result")
    data_dir = tables(claims=[claim(claim_status="pending")])
    options = [f"--data={data_dir}", f"--output={output_dir}", "--run-date=2024-04-04"]
    main(["run", "pending_claims_aging", *options])
    assert_same_rows(spark.read.parquet(output_dir), [("31-60", 1, 100.0, 31.0)])


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text("utf-8")
    assert [name for name in JOBS if f"`{name}`" not in readme] == []


def test_run_rejects_unknown_job():
    with pytest.raises(SystemExit):
        main(["run", "no_such_job", "--data=anywhere"])
