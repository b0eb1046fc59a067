"""Tests for validation and standardization rules at their boundary values."""

import math
from datetime import date

from carelake.quality.cleaning import CleanTables
from carelake.quality.integrity import find_orphan_ids
from carelake.quality.rejects import rejected_rows, score_rows
from carelake.sources.feeds import PATIENTS
from tests.compare import assert_same_rows
from tests.rows import claim, exclusion_entry, patient, procedure


def test_age_limits_are_inclusive(feeds_of):
    feeds = feeds_of(patients=[patient(age=age) for age in (-1, 0, 120, 121, None)])
    assert_same_rows(CleanTables(feeds).patients.select("age"), [(0,), (120,)])


def test_amount_limits_are_exclusive(feeds_of):
    amounts = (0.0, 0.01, 999_999.99, 1e6, math.nan, math.inf, None)
    feeds = feeds_of(claims=[claim(claim_amount=amount) for amount in amounts])
    assert_same_rows(
        CleanTables(feeds).claims.select("claim_amount"), [(0.01,), (999_999.99,)]
    )


def test_validation_runs_before_trimming(feeds_of):
    feeds = feeds_of(
        patients=[patient(""), patient(None), patient("   ", first_name="   ")]
    )
    assert_same_rows(
        CleanTables(feeds).patients.select("patient_id", "first_name"), [("   ", "")]
    )


def test_name_capitalization_splits_on_spaces_only(feeds_of):
    names = {
        "  mARY-jane  o'BRIEN ": "Mary-jane  O'brien",
        "\tbob": "\tbob",
        "élan VITAL": "Élan Vital",
        "жУК ло": "Жук Ло",
    }
    feeds = feeds_of(patients=[patient(raw, last_name=raw) for raw in names])
    assert_same_rows(
        CleanTables(feeds).patients.select("patient_id", "last_name"), names.items()
    )


def test_exclusion_requires_exact_match_and_ignores_nulls(feeds_of):
    feeds = feeds_of(
        patients=[patient("P1"), patient("P2"), patient("P2"), patient("P3")],
        problem_list=[
            exclusion_entry("P1"),
            exclusion_entry("P1"),
            exclusion_entry("p2"),
            exclusion_entry("P3 "),
            exclusion_entry(None),
        ],
    )
    assert_same_rows(
        CleanTables(feeds).patients.select("patient_id"), [("P2",), ("P2",), ("P3",)]
    )


def test_normalizes_status_and_computes_days_since_claim(feeds_of):
    feeds = feeds_of(
        claims=[
            claim(claim_status=" approved ", claim_date=date(2024, 2, 28)),
            claim(claim_status="void", claim_date=date(2024, 3, 4)),
            claim(claim_status=None, claim_date=None),
        ]
    )
    claims_df = CleanTables(feeds, run_date=date(2024, 3, 1)).claims
    assert_same_rows(
        claims_df.select("claim_status", "days_since_claim"),
        [("APPROVED", 2), ("VOID", -3), (None, None)],
    )


def test_rejected_rows_list_all_failed_rules(feeds_of):
    feeds = feeds_of(
        patients=[
            patient("P1", age=None),
            patient(None, last_name=None, age=130),
            patient("P2"),
        ],
        problem_list=[exclusion_entry("P1"), exclusion_entry(None)],
    )
    assert_same_rows(
        rejected_rows(feeds, PATIENTS).select("patient_id", "failed_rules"),
        [
            ("P1", ["BAD_AGE", "LISTED"]),
            (None, ["BAD_AGE", "MISSING_ID", "MISSING_LAST_NAME"]),
        ],
    )
    assert_same_rows(
        score_rows(feeds, PATIENTS).select(
            "patient_id", "data_quality_score", "accepted"
        ),
        [("P1", 60.0, False), (None, 40.0, False), ("P2", 100.0, True)],
    )


def test_orphan_ids_get_first_matching_reason(feeds_of):
    feeds = feeds_of(
        patients=[patient("P1"), patient("P2", age=-1), patient("P3", age=-1)],
        claims=[
            claim(patient_id=patient_id) for patient_id in ("P1", "P2", "P3", " p1")
        ],
        procedures=[procedure(patient_id="P9")],
        problem_list=[exclusion_entry("P3")],
    )
    assert_same_rows(
        find_orphan_ids(feeds).select("patient_id", "reason", "likely_patient_id"),
        [
            ("P2", "REJECTED", None),
            ("P3", "LISTED", None),
            (" p1", "UNKNOWN", "P1"),
            ("P9", "UNKNOWN", None),
        ],
    )
