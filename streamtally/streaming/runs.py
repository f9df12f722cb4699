"""Streaming query lifecycle: startup, output tables and termination."""

import json
import logging
import threading
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from enum import StrEnum

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from streamtally.functions.times import format_interval
from streamtally.operators.skew import MIN_ROWS_CONF
from streamtally.session import is_local
from streamtally.sinks.append_table import AppendTable, RoutedTables
from streamtally.sinks.folders import (
    ManagedDirectory,
    exists,
    list_visible_names,
    make_directory,
)
from streamtally.sinks.versioned_table import VersionedTable

END_OF_INPUT = "_end_of_input"
DROPPED_ROWS = "dropped_rows"

_STREAM_DEFAULTS = {
    # Use RocksDB to keep state off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Merge a hot key's sessions locally before the shuffle.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    # Allow coalescing partitions so that small cached results are written as fewer files.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # A batch is cached only briefly, so compressing it costs more than it saves.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    # No job reads bucketed tables. If enabled, Spark clones the session for each cached DataFrame.
    "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false",
    # Batch directories are committed by renaming, so they need no _SUCCESS files.
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    # For a batch of only a few slices this size, splitting takes longer than scanning.
    MIN_ROWS_CONF: "10000",
}

# On the local file system, Hadoop spawns several shell commands per checkpoint file and maintains
# its own checksums. These settings avoid most of those commands.
_LOCAL_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}

_POLL_INTERVAL_SECONDS = 1
_QUERY_START_LOCK = threading.Lock()

_log = logging.getLogger(__name__)


class Until(StrEnum):
    """The termination condition of a streaming job.

    Attributes:
        CAUGHT_UP: Stop once all available input is processed. Open windows resume in the next run.
        END: Like `CAUGHT_UP`, but treat the input as complete and finalize all windows.
        STOPPED: Run until the application is stopped.
    """

    CAUGHT_UP = "caught-up"
    END = "end"
    STOPPED = "stopped"


@dataclass(frozen=True)
class StreamRun:
    """A single run of a streaming job. A later run with the same paths resumes from its checkpoint.

    Attributes:
        spark: The Spark session.
        output: The root directory of the job's output tables.
        checkpoint: The checkpoint directory for the job's progress and state.
        until: The termination condition.
        interval: The trigger interval, i.e. the minimum wall-clock time between micro-batches.
        diverts: Whether to route out-of-order rows to a side table instead of failing the job.
    """

    spark: SparkSession
    output: str
    checkpoint: str
    until: Until = Until.CAUGHT_UP
    interval: int = 0
    diverts: bool = False

    def table(
        self, name: str, schema: StructType | str, file_format: str = "parquet"
    ) -> AppendTable:
        """Return an append-only output table."""
        return AppendTable(self.spark, self._claim(name), schema, file_format)

    def routed_tables(
        self, routes: Sequence[str], schema: StructType | str
    ) -> RoutedTables:
        """Return one append-only output table per route."""
        for route in routes:
            self._claim(route)
        return RoutedTables(self.spark, self.output, routes, schema)

    def versioned_table(
        self, name: str, schema: StructType | str, partition: Column | None = None
    ) -> VersionedTable:
        """Return a versioned output table that supports upserts."""
        return VersionedTable(self.spark, self._claim(name), schema, partition)

    def append(
        self, stream: DataFrame, name: str, file_format: str = "parquet"
    ) -> AppendTable:
        """Write a stream to an output table using Spark's exactly-once file sink."""
        table = self.table(name, stream.schema, file_format)
        self.execute(stream.writeStream.format(file_format).option("path", table.path))
        return table

    def with_end_marker(self, stream: DataFrame) -> DataFrame:
        """Add the `END_OF_INPUT` flag, and emit a flagged all-null marker row when the input ends.

        Spark has no end-of-stream signal. The marker is read from a directory in the checkpoint, so
        the input can be read-only and the final batch can be replayed like any other.
        """
        make_directory(self.spark, self._marker_folder)
        marker_stream = self.spark.readStream.text(self._marker_folder)
        return stream.withColumn(END_OF_INPUT, lit(False)).unionByName(
            marker_stream.select(col("value").isNotNull().alias(END_OF_INPUT)),
            allowMissingColumns=True,
        )

    def split_end_marker(self, batch_df: DataFrame) -> tuple[DataFrame, bool]:
        """Return a micro-batch's data rows and whether it contains the end-of-input marker."""
        data_df = batch_df.filter(~col(END_OF_INPUT)).drop(END_OF_INPUT)
        if not exists(self.spark, f"{self._marker_folder}/marker"):
            return data_df, False
        if batch_df.select(END_OF_INPUT).take(2) == [(True,)]:
            return data_df.limit(0), True
        return data_df, not batch_df.filter(END_OF_INPUT).isEmpty()

    def record_dropped(self, batch_id: int, row_count: int) -> None:
        """Record a batch's late-row count in the `dropped_rows` JSON table and log a warning."""
        with ManagedDirectory(
            self.spark, f"{self.output}/{DROPPED_ROWS}"
        ) as staging_dir:
            staging_dir.write_text("count.json", json.dumps({"row_count": row_count}))
            if staging_dir.publish(f"{self.output}/{DROPPED_ROWS}/batch={batch_id}"):
                _log.warning(
                    "batch %d dropped rows of closed windows: %d", batch_id, row_count
                )

    def execute(self, writer: DataStreamWriter, keeps_looking: bool = False) -> None:
        """Start a streaming query and block until the run ends.

        In `CAUGHT_UP` mode, the query uses the available-now trigger to process the files present
        at startup. With `keeps_looking`, it instead polls for new files at the trigger interval and
        stops when it finds none.
        """
        use_available_now = self.until == Until.CAUGHT_UP and not keeps_looking
        if use_available_now:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=format_interval(self.interval))
        with _QUERY_START_LOCK, _apply_stream_defaults(self.spark):
            query = writer.option("checkpointLocation", self._query_folder).start()
        with _monitor_query(query, self.record_dropped):
            if use_available_now or self.until == Until.STOPPED:
                query.awaitTermination()
            else:
                query.processAllAvailable()
            if self.until == Until.END:
                self._mark_end()
                query.processAllAvailable()

    @property
    def _marker_folder(self) -> str:
        return f"{self.checkpoint}/end_of_input"

    @property
    def _query_folder(self) -> str:
        return f"{self.checkpoint}/query"

    def _claim(self, name: str) -> str:
        """Return an output table's path, raising if it has data but the job has no checkpoint.

        A new job would otherwise treat the existing batches as its own committed output.
        """
        path = f"{self.output}/{name}"
        if not exists(self.spark, self._query_folder) and list_visible_names(
            self.spark, path
        ):
            raise ValueError(
                f"{path} holds results that {self.checkpoint} does not know"
            )
        return path

    def _mark_end(self) -> None:
        with ManagedDirectory(self.spark, self.checkpoint) as staging_dir:
            staging_dir.write_text("marker", "end of input\n")
            staging_dir.publish_child("marker", f"{self._marker_folder}/marker")


@contextmanager
def _monitor_query(
    query: StreamingQuery, report: Callable[[int, int], None]
) -> Iterator[None]:
    """Report the number of rows dropped by the watermark per batch, and stop the query on exit.

    Spark drops late rows after aggregation, so rows with the same key and window count as one.
    """
    stop_event = threading.Event()

    def poll_progress() -> None:
        next_batch_id, is_final_poll = 0, False
        while not is_final_poll:
            is_final_poll = stop_event.wait(_POLL_INTERVAL_SECONDS)
            min_batch_id = next_batch_id
            # Fetching a progress entry as JSON takes one JVM call instead of about a hundred.
            for java_progress in reversed(query._jsq.recentProgress()):
                progress = json.loads(java_progress.json())
                if progress["batchId"] < min_batch_id:
                    break
                counts = (
                    op["numRowsDroppedByWatermark"] for op in progress["stateOperators"]
                )
                if dropped_count := sum(counts):
                    report(progress["batchId"], dropped_count)
                # An idle query reports progress under the ID of the upcoming batch.
                next_batch_id = max(
                    next_batch_id, progress["batchId"] + bool(dropped_count)
                )

    with ThreadPoolExecutor(1) as pool:
        poll_future = pool.submit(poll_progress)
        try:
            yield
        finally:
            try:
                query.stop()
            finally:
                stop_event.set()
    poll_future.result()


@contextmanager
def _apply_stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs, which a query copies at startup."""
    defaults = dict(_STREAM_DEFAULTS)
    if is_local(spark):
        defaults |= _LOCAL_DEFAULTS
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    applied_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in applied_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)
