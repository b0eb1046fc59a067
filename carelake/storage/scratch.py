"""Temporary storage in the cluster's shared checkpoint directory."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from carelake.storage.files import ManagedFolder


class Scope:
    """Tracks the scratch tables created within one `scratch_scope`."""

    def __init__(self, outer: "Scope | None"):
        self.outer = outer
        self.folders: list[ManagedFolder] = []

    def keep(self, rows: DataFrame, purpose: str) -> DataFrame:
        """Materialize `rows` in the outer scope so that the result outlives this one."""
        return _write_to_scratch(rows, purpose, rows.schema, self.outer)


_current_scope: ContextVar[Scope | None] = ContextVar("scratch_scope", default=None)
_folders: WeakKeyDictionary[DataFrame, ManagedFolder] = WeakKeyDictionary()


@contextmanager
def scratch_scope() -> Iterator[Scope]:
    """Open a scope that deletes its materialized tables on exit."""
    scope = Scope(_current_scope.get())
    token = _current_scope.set(scope)
    try:
        yield scope
    finally:
        _current_scope.reset(token)
        for folder in scope.folders:
            folder.remove()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="carelake-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder that is deleted on application exit, and return its path."""
    folder = ManagedFolder(spark, get_checkpoint_dir(spark), f"carelake-{purpose}")
    folder.remove_at_exit()
    return folder.path


def materialize(
    rows: DataFrame, purpose: str, schema: StructType | None = None
) -> DataFrame:
    """Write `rows` to a scratch table and read it back, using `schema` if given.

    Unlike caching, this survives executor loss, truncates the lineage and gives the planner
    accurate size statistics, so that only small results are broadcast. The table is deleted when
    the enclosing `scratch_scope` exits, or on application exit if there is no scope.
    """
    return _write_to_scratch(rows, purpose, schema or rows.schema, _current_scope.get())


def release(materialized_df: DataFrame) -> None:
    """Delete a materialized table. It must not be read afterwards."""
    _folders.pop(materialized_df).remove()


def _write_to_scratch(
    rows: DataFrame, purpose: str, schema: StructType, scope: Scope | None
) -> DataFrame:
    spark = rows.sparkSession
    folder = ManagedFolder(spark, get_checkpoint_dir(spark), f"carelake-{purpose}")
    if scope is None:
        folder.remove_at_exit()
    else:
        scope.folders.append(folder)
    rows.write.parquet(folder.path, mode="append")
    materialized_df = spark.read.schema(schema).parquet(folder.path)
    _folders[materialized_df] = folder
    return materialized_df
