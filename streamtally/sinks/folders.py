"""Directory utilities for Hadoop-compatible file systems.

Output is staged in a hidden directory and then renamed, so writes are atomic for readers. Like
Spark's own streaming checkpoints, this requires a file system with atomic renames.
"""

import uuid
from functools import lru_cache
from typing import Any, Self

from pyspark import SparkContext
from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    path_class, hadoop_conf = _get_hadoop_handles(spark.sparkContext)
    hadoop_path = path_class(path)
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


@lru_cache(maxsize=1)
def _get_hadoop_handles(context: SparkContext) -> tuple[Any, Any]:
    """Return the Hadoop `Path` class and configuration.

    Cached because resolving each segment of a qualified name costs a call to the JVM.
    """
    return context._jvm.org.apache.hadoop.fs.Path, context._jsc.hadoopConfiguration()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def make_directory(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_visible_names(spark: SparkSession, directory: str) -> list[str]:
    """Return a directory's sorted entry names, excluding those that Spark treats as hidden."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def list_partition_numbers(
    spark: SparkSession, directory: str, column: str
) -> list[int]:
    """Return the sorted partition values of a directory's `<column>=<number>` entries."""
    fs, pattern = _resolve_hadoop_path(spark, f"{directory}/{column}=*")
    names = (status.getPath().getName() for status in fs.globStatus(pattern))
    return sorted(int(name.removeprefix(f"{column}=")) for name in names)


def get_directory_size(spark: SparkSession, directory: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    return fs.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


class ManagedDirectory:
    """A new, uniquely named directory. This library never deletes any other kind of path.

    When used as a context manager, the directory is deleted on exit unless it was published.
    """

    def __init__(self, spark: SparkSession, parent: str, prefix: str = "_staging"):
        self._spark = spark
        self._path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        self._is_published = False
        make_directory(spark, self._path)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        if not self._is_published:
            self.remove()

    @property
    def path(self) -> str:
        """The current path of the directory."""
        return self._path

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file to the directory."""
        fs, hadoop_path = _resolve_hadoop_path(self._spark, f"{self._path}/{name}")
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def set_modified(self, name: str, mtime_ms: int) -> None:
        """Set the modification time of a file in the directory."""
        fs, hadoop_path = _resolve_hadoop_path(self._spark, f"{self._path}/{name}")
        fs.setTimes(hadoop_path, mtime_ms, -1)
        if fs.getFileStatus(hadoop_path).getModificationTime() != mtime_ms:
            raise OSError(
                f"the file system of {self._path} cannot set modification times"
            )

    def publish(self, target: str) -> bool:
        """Rename the directory to `target`, unless an earlier attempt already created it.

        Returns whether the directory was renamed.
        """
        if self._rename(self._path, target):
            self._path, self._is_published = target, True
        return self._is_published

    def publish_child(self, name: str, target: str) -> None:
        """Rename a child entry to `target`, unless an earlier attempt already created it."""
        self._rename(f"{self._path}/{name}", target)

    def remove(self) -> None:
        """Delete the directory recursively."""
        fs, hadoop_path = _resolve_hadoop_path(self._spark, self._path)
        fs.delete(hadoop_path, True)

    def remove_child(self, name: str) -> None:
        """Delete a subdirectory recursively."""
        fs, hadoop_path = _resolve_hadoop_path(self._spark, f"{self._path}/{name}")
        fs.delete(hadoop_path, True)

    def remove_on_exit(self) -> None:
        """Mark the directory for deletion when the Spark application exits."""
        fs, hadoop_path = _resolve_hadoop_path(self._spark, self._path)
        fs.deleteOnExit(hadoop_path)

    def _rename(self, source: str, target: str) -> bool:
        fs, target_path = _resolve_hadoop_path(self._spark, target)
        if fs.exists(target_path):
            return False
        fs.mkdirs(target_path.getParent())
        if not fs.rename(_resolve_hadoop_path(self._spark, source)[1], target_path):
            raise OSError(f"could not rename {source} to {target}")
        return True
