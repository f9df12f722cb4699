"""Replay of a stored table through a streaming job, for backfills and result validation."""

import math
import time
from collections.abc import Callable, Sequence
from typing import Any, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from streamtally.functions.times import SECOND
from streamtally.session import get_shuffle_partitions
from streamtally.sinks.folders import ManagedDirectory, list_visible_names
from streamtally.sinks.scratch import create_scratch_directory
from streamtally.sources.files import stream_parquet_directory
from streamtally.streaming.runs import StreamRun, Until

BATCHES_CONF = "spark.streamtally.replay.batches"

_DEFAULT_BATCHES = 3
_MIN_ROWS_PER_FILE = 2_000
_MAX_ROWS_PER_FILE = 5_000_000


class JobOutput(Protocol):
    """A job's main output."""

    def read(self) -> DataFrame:
        """Return the rows published so far."""


def replay(
    df: DataFrame, order: Sequence[str], job: Callable[..., JobOutput], **options: Any
) -> DataFrame:
    """Stream a whole table through `job(stream, run, **options)` in order and return the output.

    `spark.streamtally.replay.batches` sets the minimum number of micro-batches; large tables use
    more. If `order` is empty, rows are distributed round-robin.
    """
    spark = df.sparkSession
    file_count, files_per_batch = _plan_file_layout(spark, df.count())
    with write_ordered_files(df, order, file_count) as input_dir:
        stream = stream_parquet_directory(
            spark, input_dir.path, df.schema, files_per_batch
        )
        return run_to_completion(stream, job, **options)


def run_to_completion(
    stream: DataFrame, job: Callable[..., JobOutput], **options: Any
) -> DataFrame:
    """Run `job(stream, run, **options)` over a bounded stream and return the job's output."""
    spark = stream.sparkSession
    with create_scratch_directory(spark, "checkpoint") as checkpoint_dir:
        run = StreamRun(
            spark,
            create_scratch_directory(spark, "output").path,
            checkpoint_dir.path,
            Until.END,
        )
        return job(stream, run, **options).read()


def write_ordered_files(
    df: DataFrame, order: Sequence[str], file_count: int
) -> ManagedDirectory:
    """Write a table as range-partitioned files that a file stream will read in order."""
    spark = df.sparkSession
    input_dir = create_scratch_directory(spark, "input")
    # Break ties by source partition ID so that duplicate rows do not skew a single partition.
    salted_df = df.withColumn("_split", spark_partition_id())
    partitioned_df = salted_df.repartitionByRange(file_count, *order, "_split").drop(
        "_split"
    )
    partitioned_df = partitioned_df if order else df.repartition(file_count)
    partitioned_df.write.mode("append").option("maxRecordsPerFile", 0).parquet(
        input_dir.path
    )
    # Files are named `part-<partition number>-...`, but are streamed in modification time order.
    file_names = sorted(
        list_visible_names(spark, input_dir.path),
        key=lambda name: int(name.split("-")[1]),
    )
    for mtime_sec, name in enumerate(
        file_names, start=int(time.time()) - len(file_names)
    ):
        input_dir.set_modified(name, mtime_sec * SECOND)
    return input_dir


def _plan_file_layout(spark: SparkSession, row_count: int) -> tuple[int, int]:
    """Return the total file count and the files per batch (at most one per shuffle partition)."""
    min_batches = int(spark.conf.get(BATCHES_CONF, str(_DEFAULT_BATCHES)))
    max_files_per_batch = max(row_count // (min_batches * _MIN_ROWS_PER_FILE), 1)
    files_per_batch = min(max_files_per_batch, get_shuffle_partitions(spark))
    file_count = max(
        min_batches * files_per_batch, math.ceil(row_count / _MAX_ROWS_PER_FILE)
    )
    return file_count, files_per_batch
