"""Persist run state in the lake so that a retry resumes with the same inputs."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from carelake.storage import files
from carelake.storage.lake import Lake


class RunRecord:
    """Metadata for a run. Each value is written once, by the first attempt that computes it."""

    def __init__(self, lake: Lake, run_id: str):
        self._spark = lake.spark
        self._folder = f"{lake.root}/runs/{run_id}"

    def has(self, name: str) -> bool:
        return files.exists(self._spark, f"{self._folder}/{name}")

    def first(self, name: str, compute_value: Callable[[], str]) -> str:
        """Return the stored value, computing and persisting it first if it is missing."""
        path = f"{self._folder}/{name}"
        if not self.has(name):
            files.write_text(self._spark, f"{path}.part", compute_value())
            files.move(self._spark, f"{path}.part", path)
        return files.read_text(self._spark, path)

    @contextmanager
    def working_tables(self) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
        """Yield a function like `materialize` that reuses tables from failed attempts by name.

        If the block succeeds, the tables written by this attempt are deleted.
        """
        current_attempt = files.ManagedFolder(self._spark, self._folder, "attempt")
        names = files.list_folder(self._spark, self._folder)
        attempt_paths = [
            f"{self._folder}/{name}" for name in names if name.startswith("attempt")
        ]

        def get_or_materialize(df: DataFrame, name: str) -> DataFrame:
            completed_paths = (
                path
                for path in attempt_paths
                if files.exists(self._spark, f"{path}/{name}.done")
            )
            attempt_path = next(completed_paths, current_attempt.path)
            if attempt_path == current_attempt.path:
                df.write.parquet(f"{attempt_path}/{name}")
                files.write_text(self._spark, f"{attempt_path}/{name}.done")
            return self._spark.read.schema(df.schema).parquet(f"{attempt_path}/{name}")

        yield get_or_materialize
        current_attempt.remove()
