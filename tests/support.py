"""Shared test helpers."""

import os
import time
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from streamtally.sources.files import stream_parquet_directory
from streamtally.streaming.runs import StreamRun, Until


def bag(rows: DataFrame | pa.Table | Iterable[tuple]) -> Counter:
    """Return the rows as a multiset for order-insensitive comparison."""
    if isinstance(rows, DataFrame):
        rows = rows.collect()
    elif isinstance(rows, pa.Table):
        rows = (row.values() for row in rows.to_pylist())
    return Counter(
        tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in rows
    )


def create_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def write_table(directory: Path, name: str, rows: Iterable[tuple], schema: str) -> None:
    pq.write_table(create_arrow_table(rows, schema), directory / f"{name}.parquet")


def open_database(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(table_path)).create_view(table_path.stem)
    return connection


def get_physical_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    previous = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


@contextmanager
def work_done(spark: SparkSession) -> Iterator[Counter]:
    """Collect the `read`, `shuffled` and `wrote` row counts of all tasks run inside the block."""
    sc = spark.sparkContext._jsc.sc()
    metrics = Counter()
    tracker = spark.sparkContext.statusTracker()
    first_job_id = sc.dagScheduler().numTotalJobs()
    yield metrics
    sc.listenerBus().waitUntilEmpty()
    jobs = map(
        tracker.getJobInfo, range(first_job_id, sc.dagScheduler().numTotalJobs())
    )
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        stage = sc.statusStore().lastStageAttempt(stage_id)
        metrics["read"] += stage.inputRecords()
        metrics["shuffled"] += stage.shuffleWriteRecords()
        metrics["wrote"] += stage.outputRecords()


def compute_reference_page_rank(
    edges: list[tuple[int, int, int]], iterations: int
) -> dict[int, float]:
    nodes = {node for source, target, _ in edges for node in (source, target)}
    out_weights = Counter()
    for source, _, weight in edges:
        out_weights[source] += weight
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        dangling_mass = sum(scores[node] for node in nodes if node not in out_weights)
        contributions = dict.fromkeys(nodes, dangling_mass / len(nodes))
        for source, target, weight in edges:
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    return scores


def delete_last_commit(checkpoint: Path) -> None:
    """Simulate a crash after the last batch's output was written but before it was committed."""
    commits_dir = checkpoint / "query" / "commits"
    batch_ids = [
        int(file.name) for file in commits_dir.glob("*") if file.name.isdigit()
    ]
    for file in commits_dir.glob("*"):
        if file.name.lstrip(".").split(".")[0] == str(max(batch_ids)):
            file.unlink()


class Deployment:
    """Test harness that runs a streaming job in its own directories, one input batch at a time."""

    def __init__(
        self,
        spark: SparkSession,
        root: Path,
        job: Callable,
        schema: str,
        **options: Any,
    ):
        self.spark = spark
        self.job = job
        self.schema = schema
        self.options = options
        self.input = root / "in"
        self.output = root / "out"
        self.checkpoint = root / "checkpoint"
        self.input.mkdir(parents=True)
        self._clock = int(time.time()) - 3600

    def deliver(self, *batches: Iterable[tuple], days_old: int = 0) -> "Deployment":
        for rows in batches:
            self._clock += 1
            write_table(self.input, str(self._clock), rows, self.schema)
            os.utime(
                self.input / f"{self._clock}.parquet",
                (self._clock - 86_400 * days_old,) * 2,
            )
        return self

    def run(self, until: Until = Until.CAUGHT_UP, **settings: Any) -> Counter:
        """Restart the job from its checkpoint and return all rows published so far."""
        return bag(self.start(until, **settings).read())

    def start(self, until: Until = Until.CAUGHT_UP, **settings: Any) -> Any:
        """Restart the job from its checkpoint and return its output handle without reading it."""
        stream = stream_parquet_directory(
            self.spark, str(self.input), self.schema, files_per_batch=1
        )
        run = StreamRun(
            self.spark, str(self.output), str(self.checkpoint), until, **settings
        )
        return self.job(stream, run, **self.options)

    def finish(self) -> Counter:
        return self.run(Until.END)

    def table(self, name: str) -> DataFrame:
        """Read an output table as plain Parquet, as a downstream Spark job would."""
        return self.spark.read.parquet(str(self.output / name)).drop("batch")

    def carried(self, name: str) -> DataFrame:
        """Read the state rows that the latest micro-batch saved for the next one."""
        state_dirs = (self.checkpoint / "carried").glob(f"batch=*/{name}")
        latest_dir = max(
            state_dirs, key=lambda path: int(path.parent.name.partition("=")[2])
        )
        return self.spark.read.parquet(str(latest_dir))
