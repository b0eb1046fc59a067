"""Synthetic malformed and edge-case rows that every job must handle correctly."""

import math
from datetime import date, timedelta

from carelake.sources.feeds import CLAIMS, PATIENTS, PROBLEM_LIST, PROCEDURES, Feed
from tests.rows import (
    DAY,
    EARLY_DELIVERY,
    LATE,
    claim,
    csv_lines,
    exclusion_entry,
    patient,
    procedure,
)

EDGE_CASE_TEXTS = [None, "", "   ", "\tx ", "01", "a/b=c%20", 'say "hi", ok']
EDGE_CASE_DATES = [
    None,
    date(1582, 10, 10),
    date(1900, 1, 1),
    date(2024, 2, 29),
    date(9999, 12, 31),
]
EDGE_CASE_VALUES = {
    "string": EDGE_CASE_TEXTS,
    "int": [None, -1, 0, 17, 18, 64, 65, 120, 121, 2**31 - 1],
    "double": [None, math.nan, math.inf, -math.inf, -0.0, 0.0, 0.01, 999_999.99, 1e6],
    "date": EDGE_CASE_DATES,
}


def _make_edge_case_rows(feed: Feed, row_factory) -> list[dict]:
    """Build otherwise valid rows with each edge-case value per field, delivered early and late."""
    overrides = [
        {field: value}
        for field, dtype in feed.fields.items()
        for value in EDGE_CASE_VALUES[dtype]
    ]
    return [
        row_factory(index) | override | {"delivery_date": delivery_date}
        for index, override in enumerate(overrides)
        for delivery_date in (EARLY_DELIVERY, LATE)
    ]


def _make_skewed_account() -> dict[str, list[dict]]:
    """Build a hot-key account with many duplicate rows and a very large visit."""
    days = [DAY + timedelta(offset) for offset in (0, 1, 31, 62, 63, 400)]
    return {
        "patients": [
            patient("WALK-IN", age=70),
            patient("WALK-IN", age=70, state="01"),
        ],
        "claims": [claim("", "WALK-IN", 25.5, claim_date=day) for day in days] * 150,
        "procedures": [
            procedure(
                f"W{code}",
                "WALK-IN",
                f"W{code:02}",
                procedure_date=day,
                delivery_date=LATE,
            )
            for day in days
            for code in range(70)
        ]
        * 4,
    }


def edge_case_tables() -> dict:
    """Return the edge-case dataset as keyword arguments for `write_tables`."""
    patients = _make_edge_case_rows(PATIENTS, lambda n: patient(f"O{n}", age=66))
    claims = _make_edge_case_rows(CLAIMS, lambda n: claim(f"K{n}", "P1", 10.0 + n))
    procedures = _make_edge_case_rows(PROCEDURES, lambda n: procedure(f"Q{n}"))
    exclusions = _make_edge_case_rows(PROBLEM_LIST, lambda n: exclusion_entry(f"L{n}"))

    claims += [claim(f"OC{n}", f"O{n}", 7.25 * n) for n in range(60)]
    procedures += [procedure(f"OR{n}", f"O{n}") for n in range(60)]
    patients += [
        patient(),
        patient("L8"),
        patient("GONE"),
        patient("NEW", delivery_date=LATE),
    ]
    patients += [patient("É1", first_name=" éVA  жук-ло ", last_name="o'ÑEL" * 80)]
    claims += [
        claim("G1", "GONE", 60_000.0, claim_date=date(2019, 5, 1)),
        claim("N1", "NEW"),
    ]
    claims += [claim("T", "É1", 0.1)] * 3 + [
        claim("T", "É1", 9_999.7, claim_status="pending")
    ]
    procedures += [procedure("G1", "GONE", procedure_date=date(2019, 5, 1))]
    exclusions += [exclusion_entry("GONE", delivery_date=LATE)]

    files = {
        "raw-data/patients/a b+c/%41=1.csv": csv_lines(PATIENTS, patients)
        + ["", "  ", "x,y"],
        "raw-data/claims/_odd.csv": csv_lines(CLAIMS, claims) + [CLAIMS.header],
        "raw-data/claims/late-header.csv": ["", *csv_lines(CLAIMS, [claim()])],
        "raw-data/claims/marked.csv": ["\ufeff" + CLAIMS.header, "M,P1,1,,"],
        "raw-data/claims/returns.csv": [CLAIMS.header, "M,P1,1,,DENIED\r"],
        "raw-data/claims/LOUD.CSV": csv_lines(CLAIMS, [claim()]),
        "raw-data/claims-old/stray.csv": csv_lines(CLAIMS, [claim()]),
        "raw-data/procedures/odd.csv": csv_lines(PROCEDURES, procedures),
        "raw-data-quality/odd.csv": csv_lines(PROBLEM_LIST, exclusions)
        + [PROBLEM_LIST.header],
    }
    skewed_account = _make_skewed_account()
    return {
        "patients": patients + skewed_account["patients"],
        "claims": claims + skewed_account["claims"],
        "procedures": procedures + skewed_account["procedures"],
        "problem_list": exclusions,
        "files": files,
    }
