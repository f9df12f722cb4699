"""Fixtures that run the named queries concurrently against the sample and edge-case datasets."""

import shutil
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module
from itertools import batched
from pathlib import Path
from typing import Any

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from streamtally.operators.skew import MIN_ROWS_CONF
from streamtally.plans.catalog import discover_queries
from streamtally.sinks.scratch import create_scratch_directory
from streamtally.sources.files import stream_parquet_directory
from streamtally.streaming.replay import write_ordered_files
from streamtally.streaming.runs import StreamRun, Until
from tests.queries.odd_tables import write_edge_case_tables
from tests.support import delete_last_commit, open_database

QUERIES = discover_queries()


def replay_with_crashes(
    table: DataFrame, order: Sequence[str], job: Callable, **options: Any
) -> DataFrame:
    """Replay a table like `replay`, but restart the job for each batch of input files.

    One run has its last checkpoint commit deleted to simulate a crash before the commit.
    """
    spark = table.sparkSession
    files = sorted(Path(write_ordered_files(table, order, 5).path).glob("part-*"))
    root = Path(create_scratch_directory(spark, "crashes").path)
    (root / "in").mkdir()
    for file_batch in batched(files, 2):
        for file in file_batch:
            shutil.copy2(file, root / "in")
        run_mode = Until.END if files[-1] in file_batch else Until.CAUGHT_UP
        run = StreamRun(spark, str(root / "out"), str(root / "checkpoint"), run_mode)
        output = job(
            stream_parquet_directory(spark, str(root / "in"), table.schema),
            run,
            **options
        )
        if run_mode != Until.END and files[0] not in file_batch:
            delete_last_commit(root / "checkpoint")
    return output.read()


class QueryResults:
    """Cached query results for one data directory, with a reference database to validate them."""

    def __init__(self, spark: SparkSession, data_dir: str, pool: ThreadPoolExecutor):
        self.database = open_database(data_dir)
        self._spark = spark
        self._data_dir = data_dir
        self._pool = pool
        self._futures: dict[str, Future] = {}

    def start(self, name: str) -> Future:
        if name not in self._futures:
            self._futures[name] = self._pool.submit(self._run, name)
        return self._futures[name]

    def table(self, name: str) -> pa.Table:
        return self.start(name).result()

    def rows(self, name: str) -> list[tuple]:
        return [tuple(row.values()) for row in self.table(name).to_pylist()]

    def _run(self, name: str) -> pa.Table:
        return QUERIES[name](self._spark, self._data_dir).toArrow()


@pytest.fixture(scope="package", params=["sample tables", "odd tables with crashes"])
def results(request, spark, data_root, tmp_path_factory) -> Iterator[QueryResults]:
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(7) as pool:
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", "3")
        if request.param == "sample tables":
            data_dir = Path(data_root, "sf0.001")
            session.conf.unset(MIN_ROWS_CONF)
        else:
            data_dir = tmp_path_factory.mktemp("odd")
            write_edge_case_tables(data_dir)
            for module in {
                import_module(query.__module__) for query in QUERIES.values()
            }:
                patch.setattr(module, "replay", replay_with_crashes, raising=False)

        results = QueryResults(session, str(data_dir), pool)
        for test in request.session.items:
            parameters = test.callspec.params if hasattr(test, "callspec") else {}
            if parameters.get("results") == request.param and "name" in parameters:
                results.start(parameters["name"])
        yield results
        pool.shutdown(cancel_futures=True)
