"""Tests for Spark session configuration and scratch storage."""

from types import SimpleNamespace

import pytest

from carelake.session import run_concurrently, with_defaults
from carelake.storage import files
from carelake.storage.scratch import materialize, scratch_scope, get_checkpoint_dir


def test_explicit_config_overrides_default(spark, configure):
    key = "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold"
    configure(key, "0")
    assert with_defaults(spark).conf.get(key) == "0"


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3), "numbers")
    assert materialized_df.count() == 3
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


def test_scratch_scope_deletes_intermediate_tables_and_keeps_result(spark):
    with scratch_scope() as scope:
        (intermediate_df,) = run_concurrently(
            spark, lambda num_rows: materialize(spark.range(num_rows), "step"), [3]
        )
        result_df = scope.keep(intermediate_df.filter("id > 0"), "result")
    assert result_df.count() == 2
    assert not any(files.exists(spark, path) for path in intermediate_df.inputFiles())


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_run_concurrently_raises_after_other_actions_finish(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda divisor: results.append(6 // divisor), [0, 2, 3])
    assert sorted(results) == [2, 3]
