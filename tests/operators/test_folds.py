import operator
from functools import reduce

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from streamtally.functions.numbers import INT64_MAX, INT64_MIN
from streamtally.jobs.pairs import SMOOTHING
from streamtally.operators.folds import (
    Reducer,
    fold_by_key,
    reduce_records,
    running_fold,
)
from tests.support import bag, create_df, get_physical_plan

REDUCERS = {
    "serial": Reducer(lambda state, value: (31 * state + value) % 1_000_003),
    "associative": Reducer.associative(operator.add),
    "smoothing": SMOOTHING,
}
INT64_STRATEGY = st.integers(INT64_MIN, INT64_MAX)


def fold_sequentially(readings, step, states):
    for seq, key, _, value in readings:
        if value is not None:
            states[key] = step(states[key], value) if key in states else value
            yield key, seq, states[key]


@pytest.mark.parametrize("states", [{}, {1: 1000, None: -1000, 2: 7, 99: 0}])
@pytest.mark.parametrize("name", REDUCERS)
def test_running_fold_matches_sequential_fold(spark, table, readings, name, states):
    initial_state_df = (
        create_df(spark, states.items(), "key bigint, value bigint") if states else None
    )
    actual_df = running_fold(
        table, ["key"], ["seq"], "value", REDUCERS[name], initial_state_df
    )
    assert bag(actual_df) == bag(
        fold_sequentially(readings, REDUCERS[name].step, dict(states))
    )


@pytest.mark.parametrize("reducer", REDUCERS.values(), ids=REDUCERS)
def test_fold_by_key_returns_final_state_per_key(table, readings, reducer):
    final_states = {
        key: state for key, _, state in fold_sequentially(readings, reducer.step, {})
    }
    assert bag(fold_by_key(table, ["key"], ["seq"], "value", reducer)) == bag(
        final_states.items()
    )


def test_reduce_records_merges_adjacent_records_in_order(table, readings):
    def concat_seqs(left, right):
        return {"seqs": left["seqs"] + right["seqs"]}

    records_df = table.selectExpr("key", "seq", "array(seq) AS seqs")
    actual = dict(reduce_records(records_df, ["key"], ["seq"], concat_seqs).collect())
    keys = {row.key for row in readings}
    assert actual == {
        key: [row.seq for row in readings if row.key == key] for key in keys
    }


def test_splits_hot_keys_when_reducer_defines_leap(table):
    plan = get_physical_plan(running_fold(table, ["key"], ["seq"], "value", SMOOTHING))
    assert "_slice" in next(line for line in plan.splitlines() if "Exchange" in line)


@settings(database=None, deadline=None)
@given(
    state=INT64_STRATEGY,
    values=st.lists(INT64_STRATEGY | st.integers(-2, 2)),
    repeats=st.integers(1, 70),
)
@example(state=4, values=[5], repeats=70)
@example(state=6, values=[5], repeats=70)
@example(state=INT64_MAX, values=[INT64_MIN], repeats=64)
def test_smoothing_leap_matches_stepwise_reduce(state, values, repeats):
    repeated_values = values * repeats
    assert SMOOTHING.leap(iter(repeated_values))(state) == reduce(
        SMOOTHING.step, repeated_values, state
    )
