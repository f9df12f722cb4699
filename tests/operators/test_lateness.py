import pytest

from streamtally.operators import lateness
from streamtally.operators.lateness import (
    get_first_arrivals,
    flag_late,
    with_max_event_time,
    with_max_event_time_from_arrivals,
)
from tests.support import bag, create_df, get_physical_plan


def with_prior_max_event_time(readings, max_time):
    for row in readings:
        yield row, max_time
        max_time = row.time if max_time is None else max(max_time, row.time)


@pytest.mark.parametrize("clock", [None, 100])
def test_max_event_time_includes_only_preceding_rows(table, readings, clock):
    expected = (
        (*row, max_time) for row, max_time in with_prior_max_event_time(readings, clock)
    )
    assert bag(with_max_event_time(table, "seq", "time", clock)) == bag(expected)


def test_derives_max_event_time_for_subset_from_first_arrivals(table, readings):
    first_arrivals = get_first_arrivals(table, "seq", "time")
    actual_df = with_max_event_time_from_arrivals(
        table.filter("value = 0"), first_arrivals, "seq", "time", clock=-200
    )
    expected = (
        (*row, max_time)
        for row, max_time in with_prior_max_event_time(readings, -200)
        if row.value == 0
    )
    assert bag(actual_df) == bag(expected)


@pytest.mark.parametrize("most_boundaries", [100_000, 5])
@pytest.mark.parametrize(("delay", "clock"), [(0, None), (3, None), (45, 100)])
def test_flags_rows_arriving_after_window_closes(
    table, readings, monkeypatch, most_boundaries, delay, clock
):
    monkeypatch.setattr(lateness, "MAX_BOUNDARIES", most_boundaries)
    expected = (
        (*row, max_time is not None and max_time >= (row.time // 20 + 1) * 20 + delay)
        for row, max_time in with_prior_max_event_time(readings, clock)
    )
    assert bag(flag_late(table, "seq", "time", 20, delay=delay, clock=clock)) == bag(
        expected
    )


def test_out_of_order_rows_in_open_window_and_null_times_are_not_late(spark):
    rows = [(1, 9), (2, 1), (3, 10), (4, None), (5, 9)]
    flagged_df = flag_late(
        create_df(spark, rows, "seq bigint, time bigint"), "seq", "time", 10
    )
    assert [row.seq for row in flagged_df.collect() if row.is_late] == [5]


def test_flag_late_does_not_shuffle(table):
    assert "Exchange" not in get_physical_plan(flag_late(table, "seq", "time", 20))
