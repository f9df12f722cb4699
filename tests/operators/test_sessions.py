import pytest
from pyspark.sql.functions import count_distinct

from streamtally.operators.measures import count, to_merge_measures
from streamtally.operators.sessions import (
    with_session_bounds,
    assign_sessions,
    merge_sessions,
    summarize_sessions,
)
from tests.support import bag, create_df, get_physical_plan


def compute_expected_sessions(readings, gap):
    open_sessions, sessions = {}, []
    for row in sorted(readings, key=lambda row: row.time):
        if (
            row.key not in open_sessions
            or row.time - open_sessions[row.key][-1].time > gap
        ):
            open_sessions[row.key] = []
            sessions.append(open_sessions[row.key])
        open_sessions[row.key].append(row)
    return sessions


def sessionize(df, gap):
    return merge_sessions(
        with_session_bounds(df, "time", gap), ["key"], gap, {"n": count()}
    )


@pytest.mark.parametrize("gap", [1, 4, 40])
def test_sessions_match_sequential_reference(table, readings, gap):
    expected = (
        (session[0].key, session[0].time, session[-1].time + gap, len(session))
        for session in compute_expected_sessions(readings, gap)
    )
    assert bag(sessionize(table, gap)) == bag(expected)


@pytest.mark.parametrize("gap", [4, 1000])
def test_count_distinct_per_session_for_hot_and_regular_keys(table, readings, gap):
    df = with_session_bounds(table, "time", gap)
    summaries_df = summarize_sessions(
        df, ["key"], gap, ["seq"], [count_distinct("value")]
    )
    assert "Union" in get_physical_plan(summaries_df)
    assert bag(summaries_df) == bag(
        (
            session[0].key,
            session[0].time,
            session[-1].time + gap,
            len({row.value for row in session} - {None}),
        )
        for session in compute_expected_sessions(readings, gap)
        if session[0].key is not None
    )


def test_event_exactly_at_gap_boundary_extends_session(spark):
    df = create_df(
        spark, [(1, -10), (1, 0), (1, 11), (1, None)], "key int, time bigint"
    )
    assert bag(sessionize(df, 10)) == bag([(1, -10, 10, 2), (1, 11, 21, 1)])


def test_merging_interleaved_partial_sessions_matches_full_sessionization(table):
    partial_sessions_df = sessionize(table.filter("value > 2"), 8).union(
        sessionize(table.filter("value <= 2 OR value IS NULL"), 8)
    )
    merged_df = merge_sessions(
        partial_sessions_df, ["key"], 8, to_merge_measures({"n": count()})
    )
    assert bag(merged_df) == bag(sessionize(table, 8))


@pytest.mark.parametrize("gap", [4, 1000])
def test_assigns_each_row_to_its_session(table, readings, gap):
    actual_df = assign_sessions(
        with_session_bounds(table, "time", gap), ["key"], gap, ["seq"]
    )
    expected = (
        (row.seq, session[0].time, session[-1].time + gap)
        for session in compute_expected_sessions(readings, gap)
        for row in session
        if row.key is not None
    )
    assert bag(actual_df.select("seq", "session_start", "session_end")) == bag(expected)
