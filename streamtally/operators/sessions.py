"""Session windows: group each key's events until inactivity exceeds the session gap.

Rows are first pre-aggregated into cells (time buckets) no wider than the gap. A cell cannot span
two sessions, so sessions can be derived from the cells alone, and each key has at most one cell
per time step.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from streamtally.functions.numbers import floor_to
from streamtally.operators.measures import (
    Measures,
    aggregate,
    greatest,
    least,
    to_merge_measures,
)
from streamtally.operators.skew import HotKeySlices, salted_join

SESSION_START = "session_start"
SESSION_END = "session_end"
CELL_START = "cell_start"


def with_session_bounds(df: DataFrame, time_col: str, gap: int) -> DataFrame:
    """Give each row its own session of length `gap` from its event time, dropping null times."""
    return df.filter(col(time_col).isNotNull()).withColumns(
        {SESSION_START: col(time_col), SESSION_END: col(time_col) + gap}
    )


def aggregate_session_cells(
    sessions_df: DataFrame, keys: Sequence[str], cell_width: int, measures: Measures
) -> DataFrame:
    """Aggregate sessions into cells by start time and add each cell's merged session bounds.

    Overlapping or adjacent sessions of a key are merged. `cell_width` must not exceed the duration
    of the shortest session.
    """
    bound_measures = {"_from": least(SESSION_START), "_until": greatest(SESSION_END)}
    cell_start = floor_to(SESSION_START, cell_width).alias(CELL_START)
    cells_df = aggregate(
        sessions_df, [*keys, cell_start], {**bound_measures, **measures}
    )
    return (
        _with_merged_session_start(cells_df, keys, "_from", "_until")
        .withColumn(
            SESSION_END, F.max("_until").over(Window.partitionBy(*keys, SESSION_START))
        )
        .drop("_from", "_until")
    )


def merge_sessions(
    sessions_df: DataFrame, keys: Sequence[str], gap: int, measures: Measures
) -> DataFrame:
    """Merge each key's overlapping or adjacent sessions and compute the measures per session."""
    cells_df = aggregate_session_cells(sessions_df, keys, gap, measures)
    return aggregate(
        cells_df,
        [*keys, SESSION_START],
        {SESSION_END: greatest(SESSION_END), **to_merge_measures(measures)},
    )


def assign_sessions(
    sessions_df: DataFrame,
    keys: Sequence[str],
    gap: int,
    split_cols: Sequence[str],
    prior_sessions_df: DataFrame | None = None,
) -> DataFrame:
    """Replace each row's session bounds with those of its merged session, without aggregating.

    Args:
        sessions_df: The output of `with_session_bounds`. Rows with a null key are dropped.
        keys: The columns to sessionize by.
        gap: The session gap that was passed to `with_session_bounds`.
        split_cols: Columns that distinguish rows with the same key and event time, used to split
            hot keys.
        prior_sessions_df: Keys and bounds of existing sessions that the rows may extend.
    """
    intervals_df = sessions_df.select(*keys, SESSION_START, SESSION_END)
    if prior_sessions_df is not None:
        intervals_df = intervals_df.unionByName(
            prior_sessions_df.select(*intervals_df.columns)
        )
    events_df = sessions_df.withColumn(CELL_START, floor_to(SESSION_START, gap))
    return salted_join(
        events_df.drop(SESSION_START, SESSION_END),
        aggregate_session_cells(intervals_df, keys, gap, {}),
        [*keys, CELL_START],
        split_cols,
    ).drop(CELL_START)


def summarize_sessions(
    sessions_df: DataFrame,
    keys: Sequence[str],
    gap: int,
    split_cols: Sequence[str],
    agg_exprs: Sequence[Column],
) -> DataFrame:
    """Compute aggregates that need the raw rows, such as distinct counts, per merged session.

    Rows of non-hot keys are shuffled once. Only hot keys go through `assign_sessions`, which
    documents the shared arguments.
    """

    def aggregate_by_session(sessionized_df: DataFrame) -> DataFrame:
        session_end = F.max(SESSION_END).alias(SESSION_END)
        return sessionized_df.groupBy(*keys, SESSION_START).agg(session_end, *agg_exprs)

    sessions_df = sessions_df.dropna(subset=list(keys))
    slices = HotKeySlices(sessions_df, keys, split_cols)
    hot_df = sessions_df.filter(slices.is_hot())
    non_hot_df = sessions_df.filter(~slices.is_hot())
    summaries_df = aggregate_by_session(
        _with_merged_session_start(non_hot_df, keys, SESSION_START, SESSION_END)
    )
    if not slices.has_hot_keys:
        return summaries_df
    return summaries_df.union(
        aggregate_by_session(assign_sessions(hot_df, keys, gap, split_cols))
    )


def _with_merged_session_start(
    intervals_df: DataFrame, keys: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Set `SESSION_START` to the start of each row's group of overlapping or adjacent intervals."""
    window_spec = Window.partitionBy(*keys).orderBy(start_col)
    max_previous_end = F.max(end_col).over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_session_start = when(col(start_col) <= max_previous_end, None).otherwise(
        col(start_col)
    )
    return (
        intervals_df.withColumn("_opening", new_session_start)
        .withColumn(SESSION_START, F.max("_opening").over(window_spec))
        .drop("_opening")
    )
