"""Ordered per-key folds with a user-defined reducer."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, islice
from typing import Any

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from streamtally.operators.skew import SLICE, HotKeySlices
from streamtally.operators.user_functions import Rows, map_rows, build_schema

StateTransition = Callable[[Any], Any]
Record = dict[str, Any]


@dataclass(frozen=True)
class Reducer:
    """Combines a state with the next value. A key's first value is its initial state.

    Attributes:
        step: Returns the next state, which must have the same type as the values and not be None.
        leap: Consumes a possibly empty sequence of values and returns a compact state transition
            equivalent to applying `step` to each of them. If set, the slices of a hot key are
            folded in parallel. Otherwise each state depends on the previous one, so a key's rows
            are streamed through a single task in constant memory.
    """

    step: Callable[[Any, Any], Any]
    leap: Callable[[Iterator[Any]], StateTransition] | None = None

    @classmethod
    def associative(cls, step: Callable[[Any, Any], Any]) -> "Reducer":
        """Create a reducer from an associative `step`, which lets slices be pre-aggregated."""

        def build_transition(values: Iterator[Any]) -> StateTransition:
            partial_result = [
                reduce(step, values, first) for first in islice(values, 1)
            ]
            return lambda state: reduce(step, partial_result, state)

        return cls(step, build_transition)


def running_fold(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_col: str,
    reducer: Reducer,
    initial_state: DataFrame | None = None,
) -> DataFrame:
    """Return each row's key and order columns, with the state after that row in `value_col`.

    Rows with a null value are dropped. `order` must be non-null and unique within a key.
    `initial_state` has at most one row per key: the keys and, in `value_col`, the state to resume.
    """
    values = df.filter(col(value_col).isNotNull()).select(*keys, *order, value_col)
    slices = HotKeySlices(values, keys, order) if reducer.leap else None
    if initial_state is not None:
        # A state row has null order columns, so it sorts first and acts as the key's first value.
        values = values.unionByName(initial_state, allowMissingColumns=True)

    partition_cols = list(keys)
    if slices and slices.has_hot_keys:
        partition_cols.append(SLICE)
        values = slices.assign(values)
        slice_states = _compute_slice_initial_states(
            values.filter(slices.is_hot()), keys, order, value_col, reducer
        )
        values = values.unionByName(
            slice_states.dropna(subset=SLICE), allowMissingColumns=True
        )
    sorted_df = _repartition_and_sort(values, partition_cols, order, value_col)
    num_partition_cols = len(partition_cols)

    def scan_partition(rows: Rows) -> Rows:
        for _, group in groupby(rows, key=lambda row: row[:num_partition_cols]):
            state = None
            for row in group:
                state = row[-1] if state is None else reducer.step(state, row[-1])
                if row[num_partition_cols] is not None:
                    yield *row[:-1], state

    return map_rows(sorted_df, scan_partition, sorted_df.schema).drop(SLICE)


def fold_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_col: str,
    reducer: Reducer,
) -> DataFrame:
    """Return one row per key, with the final state of `running_fold` in `value_col`.

    Per-row intermediate states are never emitted from a task.
    """
    values = df.filter(col(value_col).isNotNull()).select(*keys, *order, value_col)
    slices = HotKeySlices(values, keys, order) if reducer.leap else None
    if not (slices and slices.has_hot_keys):
        return _compute_final_states(values, keys, order, value_col, reducer.step)
    hot_values = slices.assign(values.filter(slices.is_hot()))
    hot_states = _compute_slice_initial_states(
        hot_values, keys, order, value_col, reducer
    ).filter(col(SLICE).isNull())
    other_states = _compute_final_states(
        values.filter(~slices.is_hot()), keys, order, value_col, reducer.step
    )
    return other_states.unionByName(hot_states.drop(SLICE))


def reduce_records(
    records: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    reducer: Callable[[Record, Record], Record],
) -> DataFrame:
    """Reduce each key's records in order, using an associative function of two adjacent records.

    A record is a dict of all columns except the key and order columns. The slices of a hot key are
    reduced in parallel.
    """
    record = struct(*(name for name in records.columns if name not in (*keys, *order)))
    packed = records.withColumn("_record", record)
    reduced = fold_by_key(packed, keys, order, "_record", Reducer.associative(reducer))
    return reduced.select(*keys, "_record.*")


def _compute_final_states(
    values: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_col: str,
    step: Callable,
) -> DataFrame:
    def reduce_partition(rows: Rows) -> Rows:
        for key, group in groupby(rows, key=lambda row: row[:-1]):
            yield *key, reduce(step, (row[-1] for row in group))

    sorted_df = _repartition_and_sort(values, keys, order, value_col).select(
        *keys, value_col
    )
    return map_rows(sorted_df, reduce_partition, sorted_df.schema)


def _repartition_and_sort(
    df: DataFrame, partition_cols: Sequence[str], order: Sequence[str], value_col: str
) -> DataFrame:
    return (
        df.select(*partition_cols, *order, value_col)
        .repartition(*partition_cols)
        .sortWithinPartitions(*partition_cols, *order)
    )


def _compute_slice_initial_states(
    hot_values: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_col: str,
    reducer: Reducer,
) -> DataFrame:
    """Compute the initial state of every slice of a hot key except the first.

    Each key's final state is returned as an extra row with a null slice.
    """
    partition_cols = [*keys, SLICE]
    num_partition_cols = len(partition_cols)

    def summarize_slices(rows: Rows) -> Rows:
        for slice_id, group in groupby(rows, key=lambda row: row[:num_partition_cols]):
            values = (row[-1] for row in group)
            yield *slice_id, cloudpickle.dumps((next(values), reducer.leap(values)))

    def propagate_states(rows: Rows) -> Rows:
        for key, group in groupby(rows, key=lambda row: row[: num_partition_cols - 1]):
            state = None
            for *slice_id, summary in group:
                first_value, transition = cloudpickle.loads(summary)
                if state is not None:
                    yield *slice_id, state
                state = transition(
                    first_value if state is None else reducer.step(state, first_value)
                )
            yield *key, None, state

    summaries = map_rows(
        _repartition_and_sort(hot_values, partition_cols, order, value_col),
        summarize_slices,
        build_schema(hot_values, partition_cols, "_summary binary"),
    )
    return map_rows(
        _repartition_and_sort(summaries, keys, [SLICE], "_summary"),
        propagate_states,
        hot_values.select(*partition_cols, value_col).schema,
    )
