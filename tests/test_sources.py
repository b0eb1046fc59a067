"""Tests for CSV feed ingestion. All malformed lines and files are synthetic."""

import random
from datetime import date

import pytest
from pyspark.errors import AnalysisException

from carelake.sources.archive import audit_files, read_archive, restore_files
from carelake.sources.audit import audit_folder
from carelake.sources.csv_lines import parse_lines
from carelake.sources.feeds import ALL_FEEDS, CLAIMS, PATIENTS, PROBLEM_LIST
from carelake.sources.ingest import MALFORMED_LINES, REFUSED_FILES, ingest_feed
from carelake.streaming.landing import land_new_files
from tests.compare import assert_same_rows
from tests.rows import claim, csv_lines, make_df, write_files

EDGE_CASE_PATHS = [
    f"raw-data/claims/{path}.csv"
    for path in (
        "a",
        "_b",
        ".d",
        "_late/c",
        ".old/_e",
        "_x=1/f",
        "deeply nested/" * 21 + "g",
    )
]


def parse(spark, lines, feed):
    return parse_lines(
        make_df(spark, [(line,) for line in lines], "line_text string"), feed
    )


def test_fields_are_unquoted_and_cast(spark):
    expected = {
        '"C,1",P1,-5.50,2024-02-29,"a ""b"""': (
            "C,1",
            "P1",
            -5.5,
            date(2024, 2, 29),
            'a "b"',
        ),
        ',"","7",,': (None, None, 7.0, None, None),
        ",,,,": (None, None, None, None, None),
        ' C2 ," P2 ",007,,a\\': (" C2 ", " P2 ", 7.0, None, "a\\"),
        "#C3,null,0,,\\N": ("#C3", "null", 0.0, None, "\\N"),
    }
    parsed_df = parse(spark, expected, CLAIMS).filter("reason IS NULL")
    assert_same_rows(parsed_df.select(*CLAIMS.fields), expected.values())


def test_malformed_lines_get_reason_code(spark):
    amounts = ("unknown", "$120.50", "1e3", "+5", " 5", "5.", ".5", "NaN", '"1,200"')
    days = ("2023-02-30", "2023-1-5", "2023-01-05 ", "2023-01-05T00", "01/05/2023")
    reasons = {f"C,P,{amount},2023-01-05,OK": "BAD_VALUE" for amount in amounts}
    reasons |= {f"C,P,5,{day},OK": "BAD_VALUE" for day in days}
    reasons |= dict.fromkeys(
        ["C,P,x,", "C,P,x,,,", '"C,P",5,,OK', 'C,"P,5,,OK'], "FIELD_COUNT"
    )
    assert_same_rows(
        parse(spark, reasons, CLAIMS).select("line_text", "reason"), reasons.items()
    )


def test_age_must_be_integer_of_at_most_nine_digits(spark):
    lines = [f"P,A,B,{age},F,C,S" for age in ("-999999999", "1000000000", "40.0")]
    assert_same_rows(
        parse(spark, lines, PATIENTS).select("age", "reason"),
        [(-999_999_999, None), (None, "BAD_VALUE"), (None, "BAD_VALUE")],
    )


def test_random_text_round_trips_through_csv(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices('ab ,"\\\té', k=rng.randrange(5))) or None
        for _ in range(6000)
    ]
    rows = [
        *zip(texts[0::3], texts[1::3], texts[2::3]),
        ("P", None, 'long, "text" ' * 20_000),
    ]
    lines = csv_lines(
        PROBLEM_LIST, [dict(zip(PROBLEM_LIST.fields, row)) for row in rows]
    )
    assert_same_rows(
        parse(spark, lines[1:], PROBLEM_LIST).select(*PROBLEM_LIST.fields), rows
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_loads_only_csv_files_with_valid_header(lake, tmp_path, line_end):
    valid_lines = csv_lines(CLAIMS, [claim("GOOD")])
    files = {
        "raw-data/claims/2024/h 1/a+b.csv": [
            *valid_lines,
            "",
            "   ",
            "too,few",
            CLAIMS.header,
            valid_lines[1],
        ],
        "raw-data/claims/header-only.csv": valid_lines[:1],
        "raw-data/claims/unfinished.csv.tmp": valid_lines,
        "raw-data/claims/late-header.csv": ["", *valid_lines],
        "raw-data/claims/reordered.csv": [
            ",".join(reversed(CLAIMS.fields)),
            valid_lines[1],
        ],
    }
    claims_df = ingest_feed(
        lake, write_files(tmp_path / "in box", files, line_end), CLAIMS
    )
    assert_same_rows(
        claims_df.select("claim_id", "claim_status"), [("GOOD", "APPROVED")] * 2
    )
    assert_same_rows(
        lake.read(MALFORMED_LINES),
        [
            ("claims", "raw-data/claims/2024/h 1/a+b.csv", "too,few", "FIELD_COUNT"),
            ("claims", "raw-data/claims/2024/h 1/a+b.csv", CLAIMS.header, "BAD_VALUE"),
        ],
    )
    assert_same_rows(
        lake.read(REFUSED_FILES).select("file_path"),
        [("raw-data/claims/late-header.csv",), ("raw-data/claims/reordered.csv",)],
    )


def test_header_check_uses_first_line_when_file_spans_partitions(
    lake, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", 2000)
    ids = [f"C{i}" for i in range(300)]
    lines = csv_lines(CLAIMS, map(claim, ids))
    files = {
        "raw-data/claims/good.csv": lines,
        "raw-data/claims/bad.csv": ["junk", *[CLAIMS.header, lines[1]] * 100],
    }
    claims_df = ingest_feed(lake, write_files(tmp_path / "in", files), CLAIMS)
    assert_same_rows(claims_df.select("claim_id"), zip(ids))


def test_large_archived_file_is_restored_as_part_files(spark, lake, tables, tmp_path):
    ids = [f"C{i}" for i in range(25)]
    lines = csv_lines(CLAIMS, map(claim, ids))
    data_dir = tables(
        files={"raw-data/claims/good.csv": lines, "raw-data/claims/bad.csv": lines[1:]}
    )
    source = tmp_path / "in"
    restore_files(read_archive(spark, data_dir), str(source), CLAIMS, lines_per_part=10)
    assert len(list(source.rglob("part-*.txt"))) == 6
    assert_same_rows(
        ingest_feed(lake, str(source), CLAIMS).select("claim_id"), zip(ids)
    )


def test_missing_feed_directory_raises(lake, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        ingest_feed(lake, str(tmp_path), CLAIMS)


@pytest.mark.parametrize("is_archived", [False, True])
def test_hidden_files_and_long_paths_are_loaded(
    spark, lake, tables, tmp_path, is_archived
):
    files = {path: csv_lines(CLAIMS, [claim(path)]) for path in EDGE_CASE_PATHS}
    source = write_files(tmp_path / "in", {} if is_archived else files)
    if is_archived:
        restore_files(read_archive(spark, tables(files=files)), source, *ALL_FEEDS)
    assert_same_rows(
        ingest_feed(lake, source, CLAIMS).select("claim_id"), zip(EDGE_CASE_PATHS)
    )
    for _ in range(2):
        landed_df = land_new_files(lake, source).select("file_path", "rows_landed")
        assert_same_rows(landed_df, [(path, 1) for path in EDGE_CASE_PATHS])


def test_folder_audit_matches_archive_audit(spark, tables, tmp_path):
    valid_lines = csv_lines(CLAIMS, [claim()])
    files = {path: [*valid_lines, " ", "broken"] for path in EDGE_CASE_PATHS} | {
        "raw-data/claims/header-only.csv": valid_lines[:1],
        "raw-data/claims/late-header.csv": ["", *valid_lines],
        "raw-data/claims/_unfinished.csv.tmp": valid_lines,
        "raw-data/patients/of-another-feed.csv": valid_lines,
        "notes.csv": valid_lines,
    }
    source = write_files(tmp_path / "in", files | {"raw-data/claims/no-bytes.csv": []})
    expected = audit_files(read_archive(spark, tables(files=files))).collect()
    expected.append(("raw-data/claims/no-bytes.csv", "claims", 0, "BAD_HEADER"))
    assert_same_rows(audit_folder(spark, source), expected)
