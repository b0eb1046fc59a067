"""Tests for compaction: output file counts, skipped partitions and retries."""

import math
from pathlib import Path

import pytest

from carelake.marts.tables import CLAIMS_ENRICHED
from carelake.plans.upkeep import lake_compaction
from carelake.specs import spec_sql
from carelake.storage.compaction import compact
from carelake.storage.lake import CLEARED_MARKER, Lake, Table
from tests.compare import assert_matches_sql, assert_same_rows
from tests.faults import crash_after
from tests.rows import EARLY_DELIVERY, LATE, claim, list_data_files, patient


def test_compacts_monthly_files_into_one_per_partition(spark, lake, tables):
    states = ["01", "1", "N/A %2F", None, "", "X" * 300]
    data_dir = tables(
        patients=[patient(f"P{n}", state=state) for n, state in enumerate(states)],
        claims=[
            claim("C", f"P{n}", delivery_date=day)
            for n in range(6)
            for day in (EARLY_DELIVERY, LATE)
        ],
    )
    expected = [("ADULT", state, 2, 200.0, 0.2, 2, 1) for state in states if state]
    assert_same_rows(
        lake_compaction(spark, data_dir, lake.root).drop("bytes_after"),
        [*expected, ("ADULT", None, 4, 400.0, 0.4, 2, 1)],
    )
    assert_matches_sql(
        lake.read(CLAIMS_ENRICHED), data_dir, spec_sql("claims_enriched")
    )


@pytest.mark.parametrize("partition_by", [("part",), ()])
def test_compaction_retry_meets_target_file_size_and_preserves_rows(
    spark, lake, partition_by
):
    table = Table("noise", "noise", {"value": "bigint", "part": "int"}, partition_by)
    table_dir, target_bytes = lake.path(table), 20_000
    for part, (num_rows, num_tasks) in enumerate([(10, 1), (5_000, 40), (30_000, 1)]):
        values_df = spark.range(num_rows, numPartitions=num_tasks).selectExpr(
            "xxhash64(id) AS value"
        )
        lake.append(table, values_df.selectExpr("value", f"{part} AS part"))
    rows_before = lake.read(table).collect()
    already_compact_files = list_data_files(f"{table_dir}/part=0")

    crash_point = (
        ("write_partitions",)
        if partition_by
        else ("mark", lambda _, marker: marker == CLEARED_MARKER)
    )
    with crash_after(Lake, *crash_point):
        compact(spark, table_dir, target_bytes)
    compact(spark, table_dir, target_bytes)
    assert sorted(lake.read(table).collect()) == sorted(rows_before)
    assert list_data_files(f"{table_dir}/part=0") == already_compact_files
    for leaf_dir in (
        Path(table_dir).glob("part=*") if partition_by else [Path(table_dir)]
    ):
        sizes = [path.stat().st_size for path in leaf_dir.glob("*.parquet")]
        assert (
            len(sizes) <= math.ceil(2 * sum(sizes) / target_bytes)
            and max(sizes) <= 2 * target_bytes
        )

    compacted_files = list_data_files(table_dir)
    compact(spark, table_dir, target_bytes)
    assert list_data_files(table_dir) == compacted_files
