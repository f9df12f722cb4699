"""User-defined Python functions over the windows and keys of a stream.

Only active state is retained between batches: the accumulators and rows of open windows, and keys
with buffered rows or pending timers.
"""

import heapq
from collections import namedtuple
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field
from itertools import groupby
from math import inf

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from streamtally.operators.user_functions import (
    STATE,
    Accumulator,
    Rows,
    WindowFunction,
    apply_to_cells,
    finalize_states,
    build_partial_states,
    map_rows,
    merge_partial_states,
    build_schema,
)
from streamtally.operators.windows import WINDOW_END
from streamtally.streaming.batches import MicroBatch
from streamtally.streaming.firing import emit_closed_windows


def emit_closed_accumulations(
    batch: MicroBatch,
    df: DataFrame,
    pane_keys: Sequence[str],
    fields: Sequence[str],
    accumulator: Accumulator,
) -> DataFrame:
    """Return a user-defined aggregate for each pane that closed in this batch.

    Each task pre-aggregates its rows, so a hot pane shuffles only about one state per task.
    """
    states_df = batch.cache(build_partial_states(df, pane_keys, fields, accumulator))
    if (previous_df := batch.recall("states")) is not None:
        states_df = states_df.unionByName(previous_df)
    is_closed = batch.passed(WINDOW_END)
    batch.carry(
        "states",
        merge_partial_states(states_df.filter(~is_closed), pane_keys, accumulator),
    )
    return finalize_states(states_df.filter(is_closed), pane_keys, accumulator)


def emit_closed_window_results(
    batch: MicroBatch,
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    window_fn: WindowFunction,
) -> DataFrame:
    """Apply a user-defined window function to each key's windows that closed in this batch."""
    cell_keys = [*keys, WINDOW_END, time_col, *window_fn.fields]
    cells_df = emit_closed_windows(batch, df, cell_keys, window_fn.cell_measures())
    return apply_to_cells(cells_df, keys, time_col, window_fn)


@dataclass
class KeyState:
    """Per-key state for a `RowLogic`. A key with no buffered rows or timers is evicted.

    Attributes:
        key: The values of the key columns.
        rows: The key's buffered rows, which the callbacks may modify freely.
    """

    key: tuple
    rows: list[tuple] = field(default_factory=list)
    _queue: list[int] = field(default_factory=list)
    _pending: set[int] = field(default_factory=set)

    def set_timer(self, timestamp: int) -> None:
        """Register a timer that fires once event time passes `timestamp`, ignoring duplicates."""
        if timestamp not in self._pending:
            self._pending.add(timestamp)
            heapq.heappush(self._queue, timestamp)

    def cancel_timer(self, timestamp: int) -> None:
        """Cancel the timer at `timestamp`, if one exists."""
        self._pending.discard(timestamp)

    def timers(self) -> list[int]:
        """Return the timestamps of all pending timers in ascending order."""
        return sorted(self._pending)

    def next_timer(self) -> int | None:
        """Return the timestamp of the earliest pending timer, or None if there is none."""
        while self._queue and self._queue[0] not in self._pending:
            heapq.heappop(self._queue)
        return self._queue[0] if self._queue else None


@dataclass(frozen=True)
class RowLogic:
    """User-defined per-row callbacks, with a row buffer and any number of timers per key.

    Attributes:
        fields: The columns included in each row's named tuple, in addition to the sort columns.
        on_row: Called with the key's state and its next row. Returns the tuples to emit.
        on_timer: Called with the key's state and a timer's timestamp, after all rows up to that
            time are processed. Returns the tuples to emit. All timers fire at end of input, so it
            must not set new ones indefinitely.
        schema: The schema of the emitted tuples, as a DDL string.
    """

    fields: Sequence[str]
    on_row: Callable[[KeyState, tuple], Iterable[tuple]]
    on_timer: Callable[[KeyState, int], Iterable[tuple]]
    schema: str


def apply_row_logic(
    batch: MicroBatch,
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    logic: RowLogic,
) -> DataFrame:
    """Apply `logic` to each key's rows and expired timers, and return the key and result columns.

    `order_by` must start with the batch's event-time column. Spark sorts the rows and streams them
    through Python one at a time. Keys with no new rows or expired timers keep their state as is.
    """
    columns = [*order_by, *logic.fields]
    input_df = df.select(*keys, lit(None).cast("binary").alias(STATE), *columns)
    previous_df, idle_df = batch.recall("keys"), None
    if previous_df is not None:
        join_key = struct(*keys)
        previous_df = previous_df.join(
            df.select(join_key.alias("_busy")).distinct(),
            join_key == col("_busy"),
            "left",
        )
        has_expired_timer = col("_timer").isNotNull() & batch.passed(col("_timer") + 1)
        previous_df = batch.cache(
            previous_df.withColumn(
                "_busy", col("_busy").isNotNull() | has_expired_timer
            )
        )
        idle_df = previous_df.filter(~col("_busy")).drop("_busy")
        # State rows have null sort columns, so they sort before their key's input rows.
        active_df = previous_df.filter("_busy").select(*keys, STATE)
        input_df = input_df.unionByName(active_df, allowMissingColumns=True)

    process_partition = _build_partition_processor(
        logic, len(keys), columns, inf if batch.after.ended else batch.after.clock
    )
    sorted_df = input_df.repartition(*keys).sortWithinPartitions(*keys, *order_by)
    schema = build_schema(
        df, keys, f"{STATE} binary, _timer bigint, _result struct<{logic.schema}>"
    )
    output_df = batch.cache(map_rows(sorted_df, process_partition, schema))
    states_df = output_df.filter(col(STATE).isNotNull()).drop("_result")
    batch.carry(
        "keys", states_df if idle_df is None else states_df.unionByName(idle_df)
    )
    return output_df.filter(col(STATE).isNull()).select(*keys, "_result.*")


def _build_partition_processor(
    logic: RowLogic, num_key_cols: int, columns: list[str], watermark: float
) -> Callable[[Rows], Rows]:
    """Build a function that maps sorted state and input rows to results and updated states."""
    row_type = namedtuple("KeyedRow", columns)

    def fire_timers(state: KeyState, cutoff: float) -> Rows:
        while (timestamp := state.next_timer()) is not None and timestamp < cutoff:
            state.cancel_timer(timestamp)
            yield from logic.on_timer(state, timestamp)

    def process_key(state: KeyState, records: Rows) -> Rows:
        for serialized_state, *values in (record[num_key_cols:] for record in records):
            if serialized_state is None:
                yield from fire_timers(state, values[0])
                yield from logic.on_row(state, row_type(*values))
            else:
                rows, timers = cloudpickle.loads(serialized_state)
                state.rows.extend(map(row_type._make, rows))
                for timestamp in timers:
                    state.set_timer(timestamp)
        yield from fire_timers(state, watermark)

    def process_partition(partition: Rows) -> Rows:
        for key, records in groupby(
            partition, key=lambda record: record[:num_key_cols]
        ):
            state = KeyState(key)
            for result in process_key(state, records):
                yield *key, None, None, result
            if state.rows or state.next_timer() is not None:
                serialized_state = cloudpickle.dumps(
                    ([tuple(row) for row in state.rows], state.timers())
                )
                yield *key, serialized_state, state.next_timer(), None

    return process_partition
