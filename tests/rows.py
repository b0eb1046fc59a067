"""Test helpers for building small feed tables. All people, claims and procedures are synthetic."""

import csv
import io
from collections.abc import Iterable
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from carelake.sources.archive import ARCHIVE_SCHEMA, ARCHIVE_TABLE
from carelake.sources.feeds import ALL_FEEDS, Feed

# Default service date, and delivery dates before and after the jobs' default cutoff.
DAY = date(2024, 3, 4)
EARLY_DELIVERY = date(2024, 3, 6)
LATE = date(2024, 9, 2)

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "array<string>": pa.list_(pa.string()),
}


def patient(patient_id="P1", **changes) -> dict:
    identity = {"patient_id": patient_id, "first_name": "Ana", "last_name": "Velo"}
    details = {
        "age": 40,
        "gender": "F",
        "city": "Kest",
        "state": "VQ",
        "delivery_date": EARLY_DELIVERY,
    }
    return identity | details | changes


def claim(claim_id="C1", patient_id="P1", claim_amount=100.0, **changes) -> dict:
    row = {"claim_id": claim_id, "patient_id": patient_id, "claim_amount": claim_amount}
    return (
        row
        | {
            "claim_date": DAY,
            "claim_status": "APPROVED",
            "delivery_date": EARLY_DELIVERY,
        }
        | changes
    )


def procedure(
    procedure_id="R1", patient_id="P1", procedure_code="X", **changes
) -> dict:
    row = {
        "procedure_id": procedure_id,
        "patient_id": patient_id,
        "procedure_code": procedure_code,
    }
    return (
        row
        | {
            "procedure_name": "Scan",
            "procedure_date": DAY,
            "delivery_date": EARLY_DELIVERY,
        }
        | changes
    )


def exclusion_entry(patient_id="P1", **changes) -> dict:
    row = {
        "patient_id": patient_id,
        "issue_type": "DUPLICATE",
        "issue_description": "seen twice",
    }
    return row | {"delivery_date": EARLY_DELIVERY} | changes


def arrow_table(rows: Iterable[dict | tuple], schema: str) -> pa.Table:
    columns = dict(column.split() for column in schema.split(", "))
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows
    ]
    arrow_schema = pa.schema(
        {name: ARROW_TYPES[dtype] for name, dtype in columns.items()}
    )
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, rows: Iterable[dict | tuple], schema: str
) -> DataFrame:
    return spark.createDataFrame(arrow_table(rows, schema))


def write_tables(
    folder: Path, files: dict[str, list[str]] | None = None, **rows_by_feed: list
) -> str:
    """Write one Parquet table per feed and `files` as the line archive; omitted tables are empty."""
    for feed in ALL_FEEDS:
        table = arrow_table(rows_by_feed.get(feed.name, []), feed.stored_schema)
        pq.write_table(table, feed.table_path(folder), row_group_size=10_000)
    archive_rows = [
        (path, line_no, line)
        for path, lines in (files or {}).items()
        for line_no, line in enumerate(lines, start=1)
    ]
    pq.write_table(
        arrow_table(archive_rows, ARCHIVE_SCHEMA), folder / f"{ARCHIVE_TABLE}.parquet"
    )
    return str(folder)


def csv_lines(feed: Feed, rows: Iterable[dict]) -> list[str]:
    """Serialize the header and rows to lines using Python's CSV writer."""
    buffer = io.StringIO()
    writer = csv.DictWriter(
        buffer, list(feed.fields), extrasaction="ignore", lineterminator="\n"
    )
    writer.writeheader()
    writer.writerows(rows)
    return buffer.getvalue().split("\n")[:-1]


def write_files(folder: Path, files: dict[str, list[str]], line_end: str = "\n") -> str:
    """Write text files to a landing directory, creating a subdirectory for every feed."""
    for feed in ALL_FEEDS:
        (folder / feed.folder).mkdir(parents=True, exist_ok=True)
    for path, lines in files.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes("".join(line + line_end for line in lines).encode())
    return str(folder)


def list_data_files(folder: str | Path) -> set[str]:
    """Return the relative paths of all Parquet files under `folder`."""
    return {str(path.relative_to(folder)) for path in Path(folder).rglob("*.parquet")}


def partitions(folder: str | Path) -> set[str]:
    """Return the partition directories that contain Parquet files."""
    return {str(Path(path).parent) for path in list_data_files(folder)}
