"""Shared fixtures for the Spark session and feed table directories."""

import os
import sys
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from carelake.session import start_session
from carelake.sources.feeds import read_feeds
from carelake.storage.lake import Lake
from tests.odd_rows import edge_case_tables
from tests.rows import write_tables

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    os.environ.setdefault("PYSPARK_PYTHON", sys.executable)
    session = start_session(
        {
            "spark.master": "local[4]",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.shuffle.partitions": "2",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "3g",
            # Compilation dominates small jobs, so use the fast JIT tier and avoid recompiling.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.artifact.isolation.enabled": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Yield a function that overrides a Spark SQL setting for the duration of a test."""
    original_conf = {}

    def set_conf(key: str, value) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure):
    """Disable automatic broadcast joins so Spark and the library plan as for large tables."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.shuffle.partitions", 8)


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory of sample tables at scale factors sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def dirty_dir(samples, tmp_path_factory) -> str:
    """Return a directory of the smallest sample tables with edge-case rows appended."""
    data_dir = tmp_path_factory.mktemp("dirty")
    write_tables(data_dir, **edge_case_tables())
    for path in data_dir.iterdir():
        edge_cases = pq.read_table(path)
        sample = pq.read_table(
            samples / "sf0.001" / path.name, schema=edge_cases.schema
        )
        pq.write_table(pa.concat_tables([sample, edge_cases]), path)
    return str(data_dir)


@pytest.fixture(scope="session")
def tables(tmp_path_factory):
    """Return a factory that writes rows by feed name to a new directory and returns its path."""
    return lambda **rows: write_tables(tmp_path_factory.mktemp("feeds"), **rows)


@pytest.fixture(scope="session")
def feeds_of(spark, tables):
    """Return a factory that writes rows by feed name and reads them back as feeds."""
    return lambda **rows: read_feeds(spark, tables(**rows))


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))
