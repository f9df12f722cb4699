"""Stateful micro-batch processing with ordinary DataFrame code.

Batch `n` reads the state of earlier batches from `<checkpoint>/carried` and writes its own state
to a new directory there. If Spark retries a batch after a failure, the batch sees the same input
and state, and sinks that already committed it skip the write. This gives exactly-once output.
"""

import json
import logging
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack
from dataclasses import asdict, dataclass, field
from functools import partial
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit
from pyspark.sql.types import StructType

from streamtally.functions.columns import ColumnLike, as_column
from streamtally.operators.measures import Measures, accumulate, aggregate
from streamtally.operators.skew import HotKeySlices
from streamtally.sinks.append_table import AppendTable, RoutedTables, is_known_empty
from streamtally.sinks.folders import ManagedDirectory, read_text
from streamtally.sinks.versioned_table import VersionedTable
from streamtally.streaming.order import OrderValidator
from streamtally.streaming.runs import StreamRun
from streamtally.streaming.state import TotalsSpec, TotalsStore

# Number of earlier batches whose state directories are retained in case Spark retries one.
RETAINED_BATCHES = 2
# After this many batches that only appended a delta layer to a state, the next one compacts it.
MOST_LAYERS = 30

_log = logging.getLogger(__name__)


@dataclass
class Progress:
    """The scalar state of a job after a batch.

    Attributes:
        position: The high-water mark of the order columns.
        clock: The maximum event time seen so far.
        ended: Whether the end of the input was reached.
        counters: Job-defined running counters.
        schemas: The schemas of the state DataFrames, by state name.
        carried_by: The ID of the batch whose directory stores those DataFrames.
        layers: The IDs of earlier batches that store additional layers, by state name.
    """

    position: list[int] | None = None
    clock: int | None = None
    ended: bool = False
    counters: dict[str, int] = field(default_factory=dict)
    schemas: dict[str, dict] = field(default_factory=dict)
    carried_by: int = -1
    layers: dict[str, list[int]] = field(default_factory=dict)

    def holders(self, name: str) -> list[int]:
        """Return the IDs of the batches that store the named state, oldest first."""
        return [*self.layers.get(name, ()), self.carried_by]


@dataclass
class MicroBatch:
    """One micro-batch, with the job's progress `before` and `after` it.

    The batch function registers outputs with `publish` and state with `carry`. These are written
    concurrently once it returns. `oldest` is the minimum event time in `rows`, and `behind` holds
    the out-of-order rows that an `OrderValidator` filtered out, if any.
    """

    id: int
    rows: DataFrame
    row_count: int
    oldest: int | None
    behind: DataFrame | None
    before: Progress
    after: Progress
    _state_root: str
    _cleanup: ExitStack
    _found: dict[TotalsSpec, DataFrame]
    _added: dict[TotalsSpec, DataFrame] = field(default_factory=dict)
    _carried: dict[str, DataFrame] = field(default_factory=dict)
    _counts: dict[DataFrame, int] = field(default_factory=dict)
    _writes: list[Callable[[], None]] = field(default_factory=list)

    def passed(self, timestamp: ColumnLike) -> Column:
        """Check whether event time has reached `timestamp`; always true at the end of the input."""
        return _reached(self.after, timestamp)

    def just_passed(self, timestamp: ColumnLike) -> Column:
        """Check whether event time first reached `timestamp` in this batch."""
        return self.passed(timestamp) & ~_reached(self.before, timestamp)

    def crossed(self, interval: int, origin: int = 0) -> bool:
        """Check whether `just_passed` holds for `origin` plus any multiple of `interval`."""
        start_time = self.oldest if self.before.clock is None else self.before.clock
        if self.after.ended or start_time is None:
            return self.after.ended
        return (self.after.clock - origin) // interval > (
            start_time - origin
        ) // interval

    def cache(self, df: DataFrame) -> DataFrame:
        """Persist a DataFrame until the end of this batch."""
        self._cleanup.callback(df.persist().unpersist)
        return df

    def count(self, df: DataFrame) -> int:
        """Return a DataFrame's row count, memoized for this batch."""
        if df not in self._counts:
            self._counts[df] = self.row_count if df is self.rows else df.count()
        return self._counts[df]

    def slices(
        self, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> HotKeySlices:
        """Return the hot-key slices of a DataFrame."""
        return HotKeySlices(df, keys, order, self.count(df))

    def publish(self, table: AppendTable | RoutedTables, df: DataFrame) -> None:
        """Queue an append of this batch's results to an output table."""
        self._writes.append(partial(table.append, df, self.id))

    def upsert(self, table: VersionedTable, df: DataFrame, keys: Sequence[str]) -> None:
        """Queue an upsert into an output table, matching on `keys`."""
        self._writes.append(partial(table.upsert, df, keys, self.id))

    def totals_before(self, totals: TotalsSpec) -> DataFrame:
        """Return earlier batches' totals for a superset of the keys this batch looked up."""
        return self._found[totals]

    def add_to(self, totals: TotalsSpec, df: DataFrame) -> None:
        """Register rows to aggregate into the totals that later batches will read."""
        self._added[totals] = df

    def carry(self, name: str, df: DataFrame) -> None:
        """Register a DataFrame as named state for later batches to load with `recall`."""
        self.after.schemas[name] = df.schema.jsonValue()
        self._carried[name] = df

    def carried(self, name: str) -> DataFrame:
        """Return the state that the current batch registered under `name`."""
        return self._carried[name]

    def recall(self, name: str) -> DataFrame | None:
        """Load the named state saved by the previous batch, or return None if there is none."""
        if name not in self.before.schemas or self.before.ended:
            return None
        paths = (
            f"{self._state_root}/batch={batch_id}/{name}"
            for batch_id in self.before.holders(name)
        )
        schema = StructType.fromJson(self.before.schemas[name])
        return self.rows.sparkSession.read.schema(schema).parquet(*paths)

    def hold(self, name: str, df: DataFrame, until: ColumnLike) -> DataFrame:
        """Return buffered and new rows, keeping each in state until event time reaches `until`."""
        buffered_df = self.recall(name)
        df = df if buffered_df is None else buffered_df.unionByName(df)
        self.carry(name, df.filter(~self.passed(until)))
        return df

    def accumulate(
        self,
        name: str,
        df: DataFrame,
        keys: Sequence[str],
        measures: Measures,
        until: ColumnLike,
    ) -> DataFrame:
        """Return the stored totals updated with `df`, evicting each from state at `until`."""
        totals = self.cache(accumulate(self.recall(name), df, keys, measures))
        self.carry(name, totals.filter(~self.passed(until)))
        return totals

    def can_defer(self, name: str) -> bool:
        """Check whether the named state exists and has few enough layers for `defer` to add one."""
        has_state = name in self.before.schemas and not self.after.ended
        return has_state and len(self.before.holders(name)) <= MOST_LAYERS

    def defer(
        self, name: str, df: DataFrame, keys: Sequence[str], measures: Measures
    ) -> DataFrame:
        """Return the totals of `df` and append them as a delta layer, without reading the state.

        `recall` then returns multiple partial aggregates per key, which the caller must merge.
        """
        delta_df = aggregate(df, keys, measures)
        self.carry(
            name,
            delta_df.to(StructType.fromJson(self.before.schemas[name]).toNullable()),
        )
        self.after.layers[name] = self.before.holders(name)
        return delta_df

    def advance(self, counter: str, amount: int) -> int:
        """Increment a counter and return its value before this batch."""
        previous_value = self.before.counters.get(counter, 0)
        self.after.counters[counter] = previous_value + amount
        return previous_value

    def write(
        self, state_dir: ManagedDirectory, validator: OrderValidator, store: TotalsStore
    ) -> list[ManagedDirectory]:
        """Write the outputs, save state to `state_dir`, and return any other state directories."""
        writes = [
            *self._writes,
            partial(validator.record, self.rows, self.behind, self.id),
        ]
        if not self.after.ended:
            for name, df in self._carried.items():
                writes.append(partial(df.write.parquet, f"{state_dir.path}/{name}"))
        if self.row_count or self.behind is not None:
            for totals, df in self._added.items():
                writes.append(
                    partial(store.add, totals, df, self.id, self._found[totals])
                )
        with_query_context = inheritable_thread_target(self.rows.sparkSession)
        with ThreadPoolExecutor() as pool:
            futures = [pool.submit(with_query_context(write)) for write in writes]
        return [directory for future in futures if (directory := future.result())]


def process_batches(
    stream: DataFrame,
    run: StreamRun,
    batch_fn: Callable[[MicroBatch], None],
    *,
    order: Sequence[str] = (),
    is_identity: bool = False,
    clock: str | None = None,
    prepare: Callable[[DataFrame, Progress], DataFrame] | None = None,
    totals: Sequence[TotalsSpec] = (),
) -> None:
    """Run `batch_fn` on each non-empty micro-batch of a stream.

    Args:
        stream: The input streaming DataFrame.
        run: Defines where the job stores its state and when it stops.
        batch_fn: The function that processes one batch.
        order: Integer columns that must not decrease from one batch to the next; `OrderValidator`
            handles rows that violate this. Within a batch, rows may arrive in any order.
        is_identity: Whether rows with equal `order` values are duplicates, skipped on redelivery.
        clock: The event time column of a job that buffers results until event time advances. Such
            a job gets one final `batch_fn` call, with no rows, at the end of the input.
        prepare: A transformation applied to a batch's rows before any other processing.
        totals: The all-time totals that `batch_fn` reads and updates.
    """
    store = TotalsStore(run, totals)
    runner = _BatchRunner(
        run, batch_fn, clock, prepare, OrderValidator(run, order, is_identity), store
    )
    stream = run.with_end_marker(stream) if clock else stream
    writer = (
        store.attach(stream).writeStream.outputMode("update")
        if totals
        else stream.writeStream
    )
    run.execute(writer.foreachBatch(runner.process), keeps_looking=bool(totals))


class _BatchStats(NamedTuple):
    """A batch's row count and its minimum and maximum position and event time."""

    row_count: int = 0
    first: list[int] | None = None
    last: list[int] | None = None
    oldest: int | None = None
    newest: int | None = None


@dataclass
class _BatchRunner:
    """Processes the micro-batches of one job run and manages the state between them."""

    run: StreamRun
    step: Callable[[MicroBatch], None]
    clock: str | None
    prepare: Callable[[DataFrame, Progress], DataFrame] | None
    guard: OrderValidator
    store: TotalsStore
    _own_folders: dict[int, list[ManagedDirectory]] = field(default_factory=dict)

    def process(self, df: DataFrame, batch_id: int) -> None:
        with ExitStack() as cleanup, ManagedDirectory(
            self.run.spark, self._state_root
        ) as state_dir:
            batch = self._open(df, batch_id, cleanup)
            is_last = batch.after.ended and not batch.before.ended
            if batch.row_count or batch.behind is not None or is_last:
                self.step(batch)
                after, directories = batch.after, batch.write(
                    state_dir, self.guard, self.store
                )
                _log.info(
                    "batch %d took %d rows up to %s",
                    batch_id,
                    batch.row_count,
                    after.clock,
                )
            else:
                after, directories = batch.before, []
            state_dir.write_text("progress.json", json.dumps(asdict(after)))
            if state_dir.publish(f"{self._state_root}/batch={batch_id}"):
                directories.append(state_dir)
        self._own_folders[batch_id] = directories
        oldest_referenced_id = min(
            [batch.before.carried_by, *map(min, batch.before.layers.values())]
        )
        self._remove_folders(up_to=oldest_referenced_id - RETAINED_BATCHES)

    @property
    def _state_root(self) -> str:
        return f"{self.run.checkpoint}/carried"

    def _remove_folders(self, up_to: int) -> None:
        for batch_id in [
            batch_id for batch_id in self._own_folders if batch_id <= up_to
        ]:
            for directory in self._own_folders.pop(batch_id):
                directory.remove()

    def _open(self, df: DataFrame, batch_id: int, cleanup: ExitStack) -> MicroBatch:
        def cache_for_batch(target_df: DataFrame) -> DataFrame:
            cleanup.callback(target_df.persist().unpersist)
            return target_df

        before = self._progress_before(batch_id)
        df, prior_totals = (
            self.store.split(cache_for_batch(df)) if self.store.declared else (df, {})
        )
        df, ended = self.run.split_end_marker(df) if self.clock else (df, False)
        is_empty = is_known_empty(df)
        df = self.prepare(df, before) if self.prepare else df
        if is_empty:
            df = df.limit(0)
        elif self.prepare or not self.store.declared:
            df = cache_for_batch(df)

        stats, out_of_order_df = self._take_stock(df), None
        if stats.row_count:
            df, out_of_order_df = self.guard.split(
                df, batch_id, stats.first, before.position, before.ended
            )
        if out_of_order_df is not None:
            stats, out_of_order_df = self._take_stock(df), cache_for_batch(
                out_of_order_df
            )
        event_times = [
            time for time in (before.clock, stats.newest) if time is not None
        ]
        position = stats.last or before.position
        clock = max(event_times, default=None)
        after = Progress(position, clock, ended or before.ended, carried_by=batch_id)
        # Spark launches no jobs for a DataFrame that it knows is empty.
        df = df if stats.row_count else df.limit(0)
        batch_args = stats.row_count, stats.oldest, out_of_order_df, before, after
        return MicroBatch(
            batch_id, df, *batch_args, self._state_root, cleanup, prior_totals
        )

    def _progress_before(self, batch_id: int) -> Progress:
        if batch_id == 0:
            return Progress()
        progress_json = read_text(
            self.run.spark, f"{self._state_root}/batch={batch_id - 1}/progress.json"
        )
        return Progress(**json.loads(progress_json))

    def _take_stock(self, df: DataFrame) -> _BatchStats:
        if is_known_empty(df):
            return _BatchStats()
        position = array(*self.guard.order) if self.guard.order else lit(None)
        event_time = self.clock or lit(None)
        min_max_exprs = (
            F.min(position),
            F.max(position),
            F.min(event_time),
            F.max(event_time),
        )
        return _BatchStats(*df.agg(F.count("*"), *min_max_exprs).first())


def _reached(progress: Progress, timestamp: ColumnLike) -> Column:
    if progress.ended or progress.clock is None:
        return lit(progress.ended)
    return as_column(timestamp) <= progress.clock
