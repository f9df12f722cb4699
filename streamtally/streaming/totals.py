"""Per-key running aggregates maintained across micro-batches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from streamtally.operators.folds import Reducer, running_fold
from streamtally.operators.measures import Measures, accumulate, greatest
from streamtally.operators.running import running
from streamtally.operators.sessions import (
    SESSION_END,
    SESSION_START,
    with_session_bounds,
    assign_sessions,
)
from streamtally.streaming.batches import MicroBatch
from streamtally.streaming.state import TotalsSpec


def with_running_totals(
    batch: MicroBatch,
    df: DataFrame,
    spec: TotalsSpec,
    order_by: Sequence[str],
    inclusive: bool = True,
) -> DataFrame:
    """Add a column with each measure's running value per key, including earlier batches."""
    batch.add_to(spec, df)
    initial_df = batch.totals_before(spec)
    slices = batch.slices(df, spec.keys, order_by)
    return running(
        df,
        spec.keys,
        order_by,
        spec.measures,
        inclusive=inclusive,
        start=initial_df,
        slices=slices,
    )


def with_running_totals_until_idle(
    batch: MicroBatch,
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    measures: Measures,
    *,
    time: str,
    timeout: int,
) -> DataFrame:
    """Like `with_running_totals`, but expire a key's state once it is idle longer than `timeout`.

    `order_by` must be consistent with event-time order. Rows with a null key are dropped.
    """
    active_df = batch.recall("active_keys")
    sessionized_df = batch.cache(
        assign_sessions(
            with_session_bounds(df, time, timeout), keys, timeout, order_by, active_df
        )
    )
    session_keys = [*keys, SESSION_START]
    updated_df = accumulate(
        active_df,
        sessionized_df,
        session_keys,
        {SESSION_END: greatest(SESSION_END), **measures},
    )
    batch.carry("active_keys", updated_df.filter(~batch.passed(col(SESSION_END) + 1)))
    return running(
        sessionized_df, session_keys, order_by, measures, start=active_df
    ).drop(SESSION_START, SESSION_END)


def declare_latest_states(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value_col: str
) -> TotalsSpec:
    """Build the spec that `fold_running_states` uses to store each key's latest state."""
    return TotalsSpec(
        "states", df, keys, {"latest": greatest(struct(*order_by, value_col))}
    )


def fold_running_states(
    batch: MicroBatch,
    df: DataFrame,
    spec: TotalsSpec,
    order_by: Sequence[str],
    value_col: str,
    reducer: Reducer,
) -> DataFrame:
    """Apply `running_fold` to each key's values, resuming from the state of earlier batches."""
    initial_df = batch.totals_before(spec).select(*spec.keys, f"latest.{value_col}")
    states_df = batch.cache(
        running_fold(df, spec.keys, order_by, value_col, reducer, initial_df)
    )
    batch.add_to(spec, states_df)
    return states_df
