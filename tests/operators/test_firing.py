from collections import Counter, defaultdict
from itertools import batched

import pytest

from streamtally.operators import firing
from streamtally.operators.measures import count, greatest
from streamtally.operators.windows import with_tumbling_window
from tests.support import bag

WINDOW_SIZE = 500
WINDOW_KEY_COLUMNS = ["key", "window_end"]


def get_window_key(row):
    return row.key, (row.time // WINDOW_SIZE + 1) * WINDOW_SIZE


@pytest.fixture(scope="module")
def windowed(table):
    return with_tumbling_window(table, "time", WINDOW_SIZE)


@pytest.fixture(scope="module")
def panes(readings):
    rows_by_window = defaultdict(list)
    for row in readings:
        rows_by_window[get_window_key(row)].append(row)
    return rows_by_window


def test_fires_on_every_nth_row_per_window(windowed, panes):
    fired_df = firing.fire_when(
        windowed, WINDOW_KEY_COLUMNS, ["seq"], {"n": count()}, firing.every_nth("n", 6)
    )
    expected = (
        (row.seq, n)
        for rows in panes.values()
        for n, row in enumerate(rows, 1)
        if n % 6 == 0
    )
    assert bag(fired_df.select("seq", "n")) == bag(expected)


def test_fires_each_time_count_doubles(spark):
    fired_df = spark.range(1, 100).filter(firing.on_doubling("id", first=6))
    assert [row.id for row in fired_df.collect()] == [6, 12, 24, 48, 96]


def test_chunks_cover_every_row_once(windowed, panes):
    actual_df = firing.chunks(
        windowed,
        WINDOW_KEY_COLUMNS,
        ["seq"],
        32,
        {"n": count(), "last": greatest("seq")},
    )
    expected = (
        (*window_key, chunk_number, len(chunk), chunk[-1].seq)
        for window_key, rows in panes.items()
        for chunk_number, chunk in enumerate(batched(rows, 32), 1)
    )
    assert bag(actual_df) == bag(expected)


def test_global_count_fires_only_window_of_triggering_row(windowed, readings):
    counts, expected = Counter(), []
    for row_number, row in enumerate(readings, 1):
        counts[get_window_key(row)] += 1
        if row_number % 6 == 0:
            expected.append(
                (row.seq, *get_window_key(row), counts[get_window_key(row)])
            )
    fired_df = firing.fire_on_global_count(
        windowed, WINDOW_KEY_COLUMNS, ["seq"], 6, {"n": count()}
    )
    assert bag(fired_df.select("seq", *WINDOW_KEY_COLUMNS, "n")) == bag(expected)


def test_global_count_resets_only_window_of_triggering_row(windowed, readings):
    counts, expected = Counter(), []
    for row_number, row in enumerate(readings, 1):
        counts[get_window_key(row)] += 1
        if row_number % 6 == 0:
            expected.append(
                (*get_window_key(row), (row.seq,), counts.pop(get_window_key(row)))
            )
    expected += [
        (*window_key, None, pending_count)
        for window_key, pending_count in counts.items()
    ]
    actual_df = firing.fire_on_global_count_with_reset(
        windowed, WINDOW_KEY_COLUMNS, ["seq"], 6, {"n": count()}
    )
    assert bag(actual_df) == bag(expected)


@pytest.mark.parametrize("interval", [50, 70, 900])
def test_interval_trigger_fires_until_window_end(windowed, panes, interval):
    expected = (
        (key, end, fire_at, fire_at == end, sum(row.time < fire_at for row in rows))
        for (key, end), rows in panes.items()
        for fire_at in range(min(row.time for row in rows) + 1, end + 1)
        if fire_at % interval == 0 or fire_at == end
    )
    snapshots_df = firing.fire_on_interval(
        windowed, WINDOW_KEY_COLUMNS, "time", interval, {"n": count()}
    )
    assert bag(snapshots_df) == bag(expected)


@pytest.mark.parametrize(("n", "delay"), [(6, 20), (1, 0), (2, 3)])
def test_delayed_firings_are_deduplicated_and_stop_at_window_end(
    windowed, panes, n, delay
):
    expected = set()
    for (key, end), rows in panes.items():
        times = sorted(row.time for row in rows)
        for fire_at in (
            time + delay for time in times[n - 1 :: n] if time + delay < end
        ):
            expected.add((key, end, fire_at, sum(time <= fire_at for time in times)))
    fired_df = firing.fire_on_count_with_delay(
        windowed,
        WINDOW_KEY_COLUMNS,
        "time",
        {"n": count()},
        counter="n",
        n=n,
        delay=delay,
    )
    assert bag(fired_df) == bag(expected)
