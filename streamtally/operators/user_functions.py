"""Operators that apply user-defined Python functions to DataFrames.

Prefer column expressions where possible, as they are faster. These operators cover logic that
expressions cannot: Spark partitions, sorts and pre-aggregates the rows, and Python receives them as
plain values via Arrow batches. Functions must be deterministic, as a task may run more than once.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce
from itertools import batched, chain, groupby
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import streamtally
from streamtally.operators.measures import Measures, aggregate, count, merge_over_window
from streamtally.operators.windows import WINDOW_END, with_tumbling_window

# Serialize the required functions with each task, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(streamtally)

STATE = "_state"

_ROWS_PER_BATCH = 10_000
_MAX_OPEN_ACCUMULATORS = 100_000

Rows = Iterator[tuple]


def build_schema(rows: DataFrame, kept: Sequence[str], added: str) -> StructType:
    """Build a schema from the existing `kept` columns followed by the `added` DDL columns."""
    return StructType(
        [*(rows.schema[name] for name in kept), *StructType.fromDDL(added)]
    )


def map_rows(
    rows: DataFrame, transform: Callable[[Rows], Rows], schema: StructType
) -> DataFrame:
    """Stream each partition through `transform` as tuples, with one batch in memory at a time."""
    schema = schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        input_rows = (
            row
            for batch in batches
            for row in zip(
                *(column.to_pylist() for column in batch.columns), strict=True
            )
        )
        for output_rows in batched(transform(input_rows), _ROWS_PER_BATCH):
            yield pa.record_batch(
                list(zip(*output_rows, strict=True)), schema=arrow_schema
            )

    return rows.mapInArrow(transform_batches, schema)


def flat_map(
    rows: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Call `func` with each row's fields and flatten the returned tuples into output rows."""

    def flat_map_partition(input_rows: Rows) -> Rows:
        return (result for row in input_rows for result in func(*row))

    return map_rows(rows, flat_map_partition, StructType.fromDDL(schema))


def filter_map_count(
    rows: DataFrame,
    column: str,
    keep: Callable[[Any], bool],
    transform: Callable[[Any], Any],
    key: Callable[[Any], Any],
    schema: str,
) -> DataFrame:
    """Filter, map and key the values of a column, calling the functions once per distinct value.

    `schema` is the DDL for the key and the mapped value. Each distinct value that passes `keep`
    produces one row with its key, mapped value and `occurrences` count.
    """

    def filter_and_map(value: Any, occurrences: int) -> Rows:
        if keep(value):
            mapped = transform(value)
            yield key(mapped), mapped, occurrences

    return flat_map(
        rows.groupBy(column).count(), filter_and_map, f"{schema}, occurrences bigint"
    )


@dataclass(frozen=True)
class Accumulator:
    """A user-defined aggregate. Its result must not depend on partitioning or row order.

    Attributes:
        create: Returns an empty state.
        add: Takes a state and one row's fields, and returns the updated state.
        merge: Merges two states into one.
        result: Converts a state to a tuple of results.
        schema: The DDL schema of the results.
    """

    create: Callable[[], Any]
    add: Callable[..., Any]
    merge: Callable[[Any, Any], Any]
    result: Callable[[Any], tuple]
    schema: str


def aggregate_with_accumulator(
    rows: DataFrame,
    keys: Sequence[str],
    fields: Sequence[str],
    accumulator: Accumulator,
) -> DataFrame:
    """Aggregate `fields` per key with a user-defined accumulator.

    Each task pre-aggregates its rows, so only states are shuffled and a hot key produces about one
    state per task.
    """
    return finalize_states(
        build_partial_states(rows, keys, fields, accumulator), keys, accumulator
    )


def build_partial_states(
    rows: DataFrame,
    keys: Sequence[str],
    fields: Sequence[str],
    accumulator: Accumulator,
) -> DataFrame:
    """Pre-aggregate each partition into rows of keys and a pickled `STATE`, without a shuffle."""
    num_keys = len(keys)

    def aggregate_partition(input_rows: Rows) -> Rows:
        states: dict[tuple, Any] = {}

        def flush_states() -> Rows:
            while states:
                key, state = states.popitem()
                yield *key, cloudpickle.dumps(state)

        for row in input_rows:
            key = row[:num_keys]
            state = states[key] if key in states else accumulator.create()
            states[key] = accumulator.add(state, *row[num_keys:])
            if len(states) >= _MAX_OPEN_ACCUMULATORS:
                yield from flush_states()
        yield from flush_states()

    input_df = rows.select(*keys, *(col(name).alias(f"_{name}") for name in fields))
    return map_rows(
        input_df, aggregate_partition, build_schema(rows, keys, f"{STATE} binary")
    )


def merge_partial_states(
    states_df: DataFrame, keys: Sequence[str], accumulator: Accumulator
) -> DataFrame:
    """Merge partial states into one pickled `STATE` per key."""
    state_accumulator = replace(
        accumulator,
        result=lambda state: (cloudpickle.dumps(state),),
        schema=f"{STATE} binary",
    )
    return finalize_states(states_df, keys, state_accumulator)


def finalize_states(
    states_df: DataFrame, keys: Sequence[str], accumulator: Accumulator
) -> DataFrame:
    """Merge each key's partial states and return the accumulator's final result."""

    def merge_sorted_states(input_rows: Rows) -> Rows:
        for key, group in groupby(input_rows, key=lambda row: row[:-1]):
            state = reduce(
                accumulator.merge, (cloudpickle.loads(row[-1]) for row in group)
            )
            yield *key, *accumulator.result(state)

    sorted_df = (
        states_df.select(*keys, STATE).repartition(*keys).sortWithinPartitions(*keys)
    )
    return map_rows(
        sorted_df,
        merge_sorted_states,
        build_schema(states_df, keys, accumulator.schema),
    )


@dataclass(frozen=True, eq=False)
class WindowFunction:
    """A user-defined function applied to all rows of a key within a window.

    Attributes:
        apply: Takes the key, the window end, the results of `measures` by name, and an iterator of
            `(time, *fields, count)` tuples in ascending order, where duplicate rows appear once
            with their count. Returns zero or more tuples.
        schema: The DDL schema of the returned tuples.
        fields: The input columns that the function needs.
        measures: Aggregates over the window's rows.
    """

    apply: Callable[[tuple, int, dict[str, Any], Rows], Iterable[tuple]]
    schema: str
    fields: Sequence[str] = ()
    measures: Measures = field(default_factory=dict)

    def cell_measures(self) -> Measures:
        """Return the measures to compute for each group of rows with the same time and fields."""
        return {"_copies": count(), **self.measures}


def apply_to_windows(
    rows: DataFrame,
    keys: Sequence[str],
    time: str,
    size: int,
    window_func: WindowFunction,
) -> DataFrame:
    """Apply a function per key and tumbling window, returning keys, `window_end` and results."""
    windowed_df = with_tumbling_window(rows.where(col(time).isNotNull()), time, size)
    cells_df = aggregate(
        windowed_df,
        [*keys, WINDOW_END, time, *window_func.fields],
        window_func.cell_measures(),
    )
    return apply_to_cells(cells_df, keys, time, window_func)


def apply_to_cells(
    cells_df: DataFrame, keys: Sequence[str], time: str, window_func: WindowFunction
) -> DataFrame:
    """Apply a function per key and window to rows pre-aggregated with `cell_measures`.

    Spark sorts the rows and streams them through the function, so a hot key's rows are never all
    held in memory at once.
    """
    group_cols = [*keys, WINDOW_END]
    cell_cols = [time, *window_func.fields, "_copies"]
    sorted_df = (
        cells_df.repartition(*group_cols)
        .withColumns(
            merge_over_window(window_func.measures, Window.partitionBy(*group_cols))
        )
        .sortWithinPartitions(*group_cols, *cell_cols)
        .select(*group_cols, *window_func.measures, *cell_cols)
    )
    apply_func = window_func.apply
    measure_names = list(window_func.measures)
    num_keys = len(keys)
    cell_offset = len(group_cols) + len(measure_names)

    def apply_to_partition(input_rows: Rows) -> Rows:
        for _, group in groupby(input_rows, key=lambda row: row[: num_keys + 1]):
            first_row = next(group)
            measure_values = dict(
                zip(measure_names, first_row[num_keys + 1 : cell_offset], strict=True)
            )
            cells = (row[cell_offset:] for row in chain([first_row], group))
            for result in apply_func(
                first_row[:num_keys], first_row[num_keys], measure_values, cells
            ):
                yield *first_row[: num_keys + 1], *result

    return map_rows(
        sorted_df,
        apply_to_partition,
        build_schema(cells_df, group_cols, window_func.schema),
    )
