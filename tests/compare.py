"""Helpers for comparing results with each other and with the SQL specifications."""

import io
import math
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from carelake.sources.archive import ARCHIVE_TABLE
from carelake.sources.feeds import ALL_FEEDS

# Maps the DuckDB types returned by the SQL specifications to Spark type names.
SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "DATE": "date",
    "BOOLEAN": "boolean",
    "VARCHAR[]": "array<string>",
}


def query(data_dir: str, sql: str):
    """Return a DuckDB relation for `sql` over the feed tables in `data_dir`."""
    connection = duckdb.connect()
    for table in (ARCHIVE_TABLE, *(feed.table for feed in ALL_FEEDS)):
        path = Path(data_dir, f"{table}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection.sql(sql)


def explain_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that column names, types and rows match the SQL output, ignoring row order."""
    expected = query(data_dir, sql)
    types = [SPARK_TYPES[str(duckdb_type)] for duckdb_type in expected.types]
    assert result.dtypes == list(zip(expected.columns, types))
    assert_same_rows(result, expected.fetchall())


def assert_same_rows(actual, expected) -> None:
    """Assert multiset equality, tolerating floating-point error from summation order."""
    actual = _sorted_rows(actual)
    expected = _sorted_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _sorted_rows(rows) -> list[tuple]:
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(map(tuple, rows), key=_row_sort_key)


def _row_sort_key(row: tuple) -> tuple:
    non_float_key = repr([value for value in row if not isinstance(value, float)])
    float_key = [
        (math.isnan(value), value) for value in row if isinstance(value, float)
    ]
    return non_float_key, float_key


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
