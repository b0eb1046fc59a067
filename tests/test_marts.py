"""Tests for the published marts: results on hand-written rows, and query plans."""

import re
from datetime import date

from carelake.analytics.revenue import build_status_report
from carelake.functions.bands import risk_band
from carelake.marts import publish
from carelake.marts.enrichment import summarize_patients
from carelake.marts.metrics import compute_monthly_metrics
from carelake.quality.cleaning import read_clean
from tests.compare import assert_same_rows, explain_plan
from tests.rows import DAY, claim, exclusion_entry, partitions, patient, procedure


def test_spend_at_threshold_stays_in_lower_band(spark, tables):
    # Summed as doubles, P5's 25 claims slightly exceed 10,000 due to floating-point error.
    amounts = {
        "P1": [10_000.0],
        "P2": [10_000.01],
        "P3": [25_000.0, 25_000.0],
        "P4": [50_000.01],
        "P5": [400.1] * 24 + [397.6],
        "P6": [],
    }
    data_dir = tables(
        patients=[patient(patient_id) for patient_id in amounts],
        claims=[
            claim("C", patient_id, amount)
            for patient_id in amounts
            for amount in amounts[patient_id]
        ],
    )
    bands_df = publish.patient_summary(spark, data_dir).select(
        "patient_id", "patient_risk_score"
    )
    assert_same_rows(
        bands_df, zip(amounts, ["LOW", "MEDIUM", "MEDIUM", "HIGH", "LOW", "LOW"])
    )


def test_duplicate_patient_rows_each_get_full_totals(spark, tables):
    data_dir = tables(
        patients=[patient("P1"), patient("P1"), patient("IDLE")],
        claims=[claim(claim_amount=100.0), claim(claim_amount=300.0, claim_date=None)],
        procedures=[procedure(procedure_code=code) for code in "YXX"],
    )
    summary_df = publish.patient_summary(spark, data_dir)
    active_totals = (2, 400.0, 200.0, DAY, DAY, 3, ["X", "Y"], DAY, "LOW", 1900.0)
    inactive_totals = (0, 0.0, 0.0, None, None, 0, None, None, "LOW", 0.0)
    assert_same_rows(
        summary_df.select(summary_df.columns[9:]),
        [active_totals, active_totals, inactive_totals],
    )


def test_claims_join_to_same_day_procedures(spark, tables):
    ages = {"P1": 17, "P2": 18, "P3": 64, "P4": 65, "LISTED": 30}
    data_dir = tables(
        patients=[patient(patient_id, age=age) for patient_id, age in ages.items()],
        claims=[claim("C", patient_id, 500.0) for patient_id in [*ages, "UNKNOWN"]]
        + [claim("UNDATED", "P1", 500.0, claim_date=None)],
        procedures=[
            procedure(procedure_date=day) for day in (DAY, DAY, date(2024, 3, 5), None)
        ],
        problem_list=[exclusion_entry("LISTED")],
    )
    enriched_df = publish.claims_enriched(spark, data_dir)
    assert_same_rows(
        enriched_df.select(
            "claim_id", "age_group", "related_procedures", "claim_complexity"
        ),
        [
            ("C", "PEDIATRIC", 2, 2.5),
            ("C", "ADULT", 0, 0.5),
            ("C", "ADULT", 0, 0.5),
            ("C", "SENIOR", 0, 0.5),
            ("UNDATED", "PEDIATRIC", 0, 0.5),
        ],
    )


def test_average_claim_is_null_for_patient_without_claims(spark, tables):
    data_dir = tables(
        patients=[patient("P1"), patient("P2")],
        claims=[claim(claim_amount=10.0), claim(claim_amount=30.0)],
        procedures=[procedure("R1", "P1"), procedure("R2", "P2", procedure_date=None)],
    )
    analytics_df = publish.procedure_analytics(spark, data_dir)
    assert_same_rows(
        analytics_df.select(
            "patient_id", "avg_patient_claim", "procedure_month", "procedure_year"
        ),
        [("P1", 20.0, "2024-03", 2024), ("P2", None, None, None)],
    )


def test_approval_rate_denominator_includes_undecided_claims(spark, tables):
    claims = [
        claim(claim_status=status) for status in ("approved", "DENIED", "void", None)
    ]
    data_dir = tables(patients=[patient()], claims=[*claims, claim(claim_date=None)])
    assert_same_rows(
        publish.monthly_performance(spark, data_dir),
        [
            ("2024-03", 4, 400.0, 100.0, 1, 1, 1, 25.0, 400.0),
            (None, 1, 100.0, 100.0, 1, 1, 0, 100.0, 100.0),
        ],
    )


def test_null_spend_is_low_risk(spark):
    assert spark.sql("SELECT double(NULL) AS spend").select(
        risk_band("spend")
    ).first() == ("LOW",)


def test_state_rank_breaks_ties_by_name(spark, tables):
    inactive_patients = [patient("IDLE", state=state) for state in ("B", "A", "", None)]
    data_dir = tables(
        patients=[*inactive_patients, patient("P1", state="Z")], claims=[claim()]
    )
    ranks_df = publish.state_analysis(spark, data_dir).select("state_rank", "state")
    assert_same_rows(ranks_df, enumerate(["Z", None, "", "A", "B"], start=1))


def test_rerun_overwrites_all_partitions(spark, tables, tmp_path, configure):
    configure("spark.sql.sources.partitionOverwriteMode", "dynamic")
    first_dir = tables(
        claims=[claim(claim_status="pending"), claim(claim_status="denied")]
    )
    second_dir = tables(claims=[claim(claim_status="denied")])
    publish.claims_clean(spark, first_dir, str(tmp_path))
    assert publish.claims_clean(spark, second_dir, str(tmp_path)).count() == 1
    assert partitions(tmp_path / "processed-data/claims") == {"claim_status=DENIED"}


def test_status_report_prunes_partitions(spark, tables, tmp_path):
    data_dir = tables(
        patients=[patient(age=70, state=state) for state in ("01", "1", "2")],
        claims=[claim()],
    )
    enriched_df = publish.claims_enriched(spark, data_dir, str(tmp_path))
    # Corrupt the partitions that should be pruned, so that scanning them would fail.
    for path in tmp_path.glob("analytics/claims-enriched/*/state=[12]/*.parquet"):
        path.write_bytes(b"corrupted")
    assert_same_rows(
        build_status_report(enriched_df, "SENIOR", ["01"]),
        [("01", "APPROVED", 1, 100.0, 1)],
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, dirty_dir, as_if_large):
    clean = read_clean(spark, dirty_dir)
    plan = explain_plan(
        summarize_patients(clean.patients, clean.claims, clean.procedures)
    )
    assert re.search(r"PushedFilters: .*GreaterThan\(claim_amount,0.0\)", plan)
    assert re.search(r"PushedFilters: .*LessThanOrEqual\(age,120\)", plan)
    assert not re.search(
        "ReadSchema: .*(procedure_name|claim_status|issue_description)", plan
    )
    assert "Broadcast" not in plan


def test_claims_are_aggregated_before_shuffle(spark, dirty_dir, as_if_large):
    clean = read_clean(spark, dirty_dir)
    plan = explain_plan(compute_monthly_metrics(clean.patients, clean.claims))
    shuffle_inputs = re.findall(r"\) Exchange\nInput (.*)", plan)
    assert shuffle_inputs and not any(
        "claim_amount" in columns for columns in shuffle_inputs
    )
