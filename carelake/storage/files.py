"""Utilities for marker files and folders on any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualified_path(spark: SparkSession, path: str) -> str:
    """Return the path with its scheme and host, independent of the working directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path without its scheme and host."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath()


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def make_folder(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def list_file_sizes(spark: SparkSession, folder: str) -> dict[str, int]:
    """Recursively map each file's relative path to its size in bytes, including hidden files."""
    fs, root = _get_fs_and_path(spark, folder)
    sizes, stack = {}, [("", root)]
    while stack:
        prefix, current_folder = stack.pop()
        for status in fs.listStatus(current_folder):
            path = status.getPath()
            if status.isDirectory():
                stack.append((f"{prefix}{path.getName()}/", path))
            else:
                sizes[prefix + path.getName()] = status.getLen()
    return sizes


def is_hidden(path: str) -> bool:
    """Return whether any path segment starts with `_` or `.`, as markers and temp files do."""
    return any(segment.startswith(("_", ".")) for segment in path.split("/"))


def copy(spark: SparkSession, source: str, target: str) -> None:
    """Copy a file to a new path via a temp file, so a partial copy is never visible."""
    folder, _, name = target.rpartition("/")
    temp_path = f"{folder}/.{name}.part"
    hadoop_conf = spark._jsc.hadoopConfiguration()
    file_util = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil")
    file_util.copy(
        *_get_fs_and_path(spark, source),
        *_get_fs_and_path(spark, temp_path),
        False,
        hadoop_conf,
    )
    move(spark, temp_path, target)


def change_suffix(
    spark: SparkSession, folder: str, old_suffix: str, new_suffix: str
) -> None:
    """Rename the files in a folder that end in `old_suffix` to end in `new_suffix`."""
    for name in list_folder(spark, folder):
        if name.endswith(old_suffix):
            move(
                spark,
                f"{folder}/{name}",
                f"{folder}/{name.removesuffix(old_suffix)}{new_suffix}",
            )


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder to `target`, which must not already exist."""
    fs, source_path = _get_fs_and_path(spark, source)
    _, target_path = _get_fs_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"Cannot move {source} to {target}.")


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small text file. An empty file serves as an atomic marker."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


class ManagedFolder:
    """A new, uniquely named folder. This is the only kind of path the library deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        self._file_system, self._location = _get_fs_and_path(spark, self.path)
        self._file_system.mkdirs(self._location)

    def remove(self) -> None:
        self._file_system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        self._file_system.deleteOnExit(self._location)
