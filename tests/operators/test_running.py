from collections import defaultdict

import pytest

from streamtally.operators.measures import (
    accumulate,
    aggregate,
    count,
    greatest,
    least,
    total,
)
from streamtally.operators.running import running, with_previous
from tests.support import bag


@pytest.fixture
def measures(spark):
    return {
        "n": count(),
        "sum": total("value"),
        "low": least("value"),
        "high": greatest("value"),
    }


def scan_sequentially(readings, keyed, inclusive):
    values_by_key = defaultdict(list)
    for row in readings:
        values = values_by_key[row.key if keyed else 0]
        values.append(row.value)
        frame_values = values if inclusive else values[:-1]
        non_null = [value for value in frame_values if value is not None]
        aggregates = (
            (sum(non_null), min(non_null), max(non_null))
            if non_null
            else (None, None, None)
        )
        yield *row, len(frame_values) or None, *aggregates


@pytest.mark.parametrize("inclusive", [True, False])
@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates_match_sequential_scan(
    table, measures, readings, keys, inclusive
):
    actual_df = running(table, keys, ["seq"], measures, inclusive=inclusive)
    assert bag(actual_df) == bag(scan_sequentially(readings, bool(keys), inclusive))


@pytest.mark.parametrize("inclusive", [True, False])
def test_running_aggregates_resume_from_initial_state(
    table, measures, readings, inclusive
):
    initial_state_df = aggregate(table.filter("seq < 900"), ["key"], measures)
    new_rows_df = table.filter("seq >= 900")
    actual_df = running(
        new_rows_df,
        ["key"],
        ["seq"],
        measures,
        inclusive=inclusive,
        start=initial_state_df,
    )
    expected = (
        row for row in scan_sequentially(readings, True, inclusive) if row[0] >= 900
    )
    assert bag(actual_df) == bag(expected)


def test_running_aggregates_handle_empty_input(table, measures):
    assert running(table.limit(0), [], ["seq"], measures).isEmpty()


def test_incremental_aggregation_matches_full_aggregation(table, measures):
    initial_state_df = accumulate(None, table.filter("seq < 900"), ["key"], measures)
    totals_df = accumulate(
        initial_state_df, table.filter("seq >= 900"), ["key"], measures
    )
    assert bag(totals_df) == bag(aggregate(table, ["key"], measures))


def test_previous_row_is_found_across_slices(table, readings):
    latest_by_key, expected = {}, []
    for row in readings:
        expected.append((row.seq, latest_by_key.get(row.key)))
        latest_by_key[row.key] = (row.seq, row.value)
    actual_df = with_previous(table, ["key"], ["seq"], ["value"]).select(
        "seq", "previous"
    )
    assert bag(actual_df) == bag(expected)
