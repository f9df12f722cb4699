"""Temporary storage for the intermediate tables of multi-pass operators."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from streamtally.sinks.scratch import materialize, create_scratch_directory

_SHUFFLE_CLEANUP_CONFIG_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Workspace:
    """A folder under `spark.checkpoint.dir` whose tables last until the end of a `with` block.

    Each table cuts the lineage, so a lost executor costs one pass at most. Both sides of a join
    between such tables are plain shuffles of known size, which lets Spark split a hot key's
    partition, or broadcast a side after checking its size.
    """

    def __init__(self, spark: SparkSession, label: str):
        self._spark = spark
        self._folder = create_scratch_directory(spark, label)
        self._table_count = 0

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self._folder.remove()

    def table(
        self, df: DataFrame, options: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Materialize a DataFrame as a Parquet table in this workspace and read it back."""
        self._table_count += 1
        path = f"{self._folder.path}/{self._table_count}"
        with _eager_shuffle_cleanup(self._spark):
            df.write.options(**(options or {})).parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def result(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame outside the workspace, keeping it until the application ends."""
        with _eager_shuffle_cleanup(self._spark):
            return materialize(df)


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files when each pass ends, rather than on garbage collection."""
    previous = spark.conf.get(_SHUFFLE_CLEANUP_CONFIG_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_CONFIG_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONFIG_KEY, previous)
