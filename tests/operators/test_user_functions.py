from collections import Counter, defaultdict

import pytest

from streamtally.functions.numbers import INT64_MAX
from streamtally.operators import user_functions
from streamtally.operators.measures import count
from streamtally.operators.user_functions import (
    Accumulator,
    WindowFunction,
    aggregate_with_accumulator,
    apply_to_windows,
    filter_map_count,
    flat_map,
)
from tests.support import bag, create_df


def test_flat_map_preserves_int64_precision_with_nulls(spark):
    df = create_df(
        spark, [(INT64_MAX, 2), (None, 1), (5, 0), (7, 25_000)], "value bigint, n int"
    )
    actual_df = flat_map(
        df.coalesce(1), lambda value, n: [(value,)] * n, "value bigint"
    )
    assert bag(actual_df) == {(INT64_MAX,): 2, (None,): 1, (7,): 25_000}


def test_filter_map_count_applies_filter_map_and_key_functions_in_order(
    table, readings
):
    actual_df = filter_map_count(
        table,
        "value",
        bool,
        abs,
        lambda size: size > 2,
        "is_large boolean, size bigint",
    )
    counts = Counter(row.value for row in readings if row.value)
    assert bag(actual_df) == bag(
        (abs(value) > 2, abs(value), n) for value, n in counts.items()
    )


@pytest.mark.parametrize("most_open", [100_000, 3])
def test_accumulator_result_is_independent_of_partial_aggregation(
    table, readings, monkeypatch, most_open
):
    monkeypatch.setattr(user_functions, "_MAX_OPEN_ACCUMULATORS", most_open)
    count_distinct = Accumulator(
        create=set,
        add=lambda seen, value: seen | {value},
        merge=set.union,
        result=lambda seen: (len(seen),),
        schema="distinct_times int",
    )
    expected = Counter(key for key, _ in {(row.key, row.time) for row in readings})
    assert bag(
        aggregate_with_accumulator(table, ["key"], ["time"], count_distinct)
    ) == bag(expected.items())


def test_window_function_receives_aggregates_and_sorted_distinct_rows(table, readings):
    counts_by_window = defaultdict(Counter)
    for row in readings:
        counts_by_window[row.key, (row.time // 50 + 1) * 50][
            row.time, row.value or 0
        ] += 1
    expected = (
        (
            key,
            end,
            repr(((key,), end, {"n": row_counts.total()}, sorted(row_counts.items()))),
        )
        for (key, end), row_counts in counts_by_window.items()
    )

    def format_window(key, end, totals, rows):
        yield (repr((key, end, totals, [(row[:-1], row[-1]) for row in rows])),)

    window_function = WindowFunction(
        format_window, "s string", fields=["value"], measures={"n": count()}
    )
    actual_df = apply_to_windows(
        table.fillna(0, "value"), ["key"], "time", 50, window_function
    )
    assert bag(actual_df) == bag(expected)
