from collections import Counter

import pytest

from streamtally.operators.measures import count
from streamtally.operators.windows import (
    aggregate_sliding_windows,
    trailing_sum,
    aggregate_tumbling_windows,
)
from tests.support import bag, create_df


def compute_expected_window_counts(readings, size, slide):
    return Counter(
        (row.key, start + size)
        for row in readings
        for start in range(row.time - size + 1, row.time + 1)
        if start % slide == 0
    )


def test_window_start_is_inclusive_and_end_is_exclusive(spark):
    df = create_df(
        spark, [(-11,), (-10,), (-1,), (0,), (9,), (10,), (None,)], "time bigint"
    )
    counts_df = aggregate_tumbling_windows(df, [], "time", 10, {"n": count()})
    assert bag(counts_df) == bag([(-10, 1), (0, 2), (10, 2), (20, 1)])


@pytest.mark.parametrize(("size", "slide"), [(60, 5), (50, 20), (30, 30)])
def test_sliding_windows_count_each_row_in_all_overlapping_windows(
    table, readings, size, slide
):
    expected = (
        (*window_key, n)
        for window_key, n in compute_expected_window_counts(
            readings, size, slide
        ).items()
    )
    assert bag(
        aggregate_sliding_windows(table, ["key"], "time", size, slide, {"n": count()})
    ) == bag(expected)


def test_sliding_windows_reject_slide_larger_than_size(table):
    with pytest.raises(ValueError, match="slide"):
        aggregate_sliding_windows(table, ["key"], "time", 10, 11, {"n": count()})


def test_trailing_sum_uses_time_range_instead_of_row_count(table, readings):
    counts = compute_expected_window_counts(readings, 10, 10)
    expected = [
        (key, end, n, sum(counts[key, end - offset] for offset in (10, 20, 30)))
        for (key, end), n in counts.items()
    ]
    windows_df = aggregate_tumbling_windows(table, ["key"], "time", 10, {"n": count()})
    assert bag(windows_df.select("*", trailing_sum("n", ["key"], 30))) == bag(expected)
