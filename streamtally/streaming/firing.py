"""Window triggers for micro-batches: emit results on window close, on an interval or by row count.

Each function keeps partial aggregates for open windows only, and evicts them when event time
passes the window end. Input rows must not belong to a window that closed in an earlier batch.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import gcd

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit

from streamtally.functions.numbers import floor_to
from streamtally.operators import firing
from streamtally.operators.firing import CHUNK_NO, CLOSING, FIRE_AT, FIRED_BY, FIRES
from streamtally.operators.measures import (
    Measures,
    accumulate,
    count,
    to_merge_measures,
)
from streamtally.operators.running import running
from streamtally.operators.skew import HotKeySlices
from streamtally.operators.windows import WINDOW_END, aggregate_sliding_windows
from streamtally.session import get_shuffle_partitions
from streamtally.streaming.batches import MicroBatch


@dataclass(frozen=True, eq=False)
class FiringRule:
    """Two predicates (Columns or SQL) on a pane's running measures that decide when it fires.

    Attributes:
        on_row: Evaluated after each row.
        on_close: Evaluated when the window closes.
    """

    on_row: Column | str
    on_close: Column | str


def emit_closed_windows(
    batch: MicroBatch,
    df: DataFrame,
    pane_keys: Sequence[str],
    measures: Measures,
    delay: int = 0,
) -> DataFrame:
    """Return the final measures of panes that closed in this batch, `delay` after their end."""
    close_time = col(WINDOW_END) + delay
    totals_df = batch.accumulate(
        "open_panes", df, pane_keys, measures, until=close_time
    )
    return totals_df.filter(batch.passed(close_time))


def emit_closed_sliding_windows(
    batch: MicroBatch,
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    size: int,
    slide: int,
    measures: Measures,
) -> DataFrame:
    """Return the final measures per key of the sliding windows that closed in this batch.

    Overlapping windows share their state, which is one row per key and time bucket. A batch that
    closes no window only appends a delta layer to it.
    """
    bucketed_df = df.withColumn("_step", floor_to(time, gcd(size, slide)))
    is_due = batch.crossed(slide, origin=size)
    bucket_keys = [*keys, "_step"]
    if not is_due and batch.can_defer("open_steps"):
        partials_df = batch.defer("open_steps", bucketed_df, bucket_keys, measures)
    else:
        partials_df = batch.accumulate(
            "open_steps", bucketed_df, bucket_keys, measures, col("_step") + size
        )
    time_bounds = {"after": batch.before.clock, "until": _get_firing_cutoff(batch)}
    windows_df = aggregate_sliding_windows(
        partials_df,
        keys,
        "_step",
        size,
        slide,
        to_merge_measures(measures),
        **time_bounds,
    )
    return windows_df if is_due else windows_df.limit(0)


def emit_interval_firings(
    batch: MicroBatch,
    df: DataFrame,
    pane_keys: Sequence[str],
    time: str,
    size: int,
    interval: int,
    measures: Measures,
) -> DataFrame:
    """Return the `firing.fire_on_interval` results that are due for windows of the given size.

    Time buckets that were already emitted are compacted, so a pane stores about one row. A late
    row for such a bucket is included from the next firing onward. A batch with no firings only
    appends a delta layer to the state.
    """
    bucket = floor_to(greatest(time, lit(batch.before.clock)), interval)
    bucketed_df = df.withColumn(time, bucket)
    is_due = batch.crossed(interval) or batch.crossed(size)
    if not is_due and batch.can_defer("open_steps"):
        partials_df = batch.defer(
            "open_steps", bucketed_df, [*pane_keys, time], measures
        )
    else:
        state_df = batch.recall("open_steps")
        state_df = None if state_df is None else state_df.withColumn(time, bucket)
        partials_df = batch.cache(
            accumulate(state_df, bucketed_df, [*pane_keys, time], measures)
        )
        batch.carry("open_steps", partials_df.filter(~batch.passed(WINDOW_END)))
    # An explicit partition count stops Spark from coalescing partitions before their rows explode.
    partials_df = partials_df.repartition(
        get_shuffle_partitions(df.sparkSession), *pane_keys
    )
    snapshots_df = firing.fire_on_interval(
        partials_df,
        pane_keys,
        time,
        interval,
        to_merge_measures(measures),
        until=_get_firing_cutoff(batch),
    )
    return snapshots_df if is_due else snapshots_df.limit(0)


def emit_delayed_firings(
    batch: MicroBatch,
    df: DataFrame,
    pane_keys: Sequence[str],
    time: str,
    measures: Measures,
    *,
    counter: str,
    n: int,
    delay: int,
) -> DataFrame:
    """Return the `firing.fire_on_count_with_delay` results that are due, for time-ordered input.

    Timestamps whose results were already emitted are compacted, so a pane stores separate rows
    only for those within the last `delay`.
    """
    state_df = batch.recall("open_instants")
    if state_df is not None and batch.before.clock is not None:
        state_df = state_df.withColumn(
            time, greatest(time, lit(batch.before.clock - delay - 1))
        )
    partials_df = batch.cache(accumulate(state_df, df, [*pane_keys, time], measures))
    batch.carry("open_instants", partials_df.filter(~batch.passed(WINDOW_END)))
    firings_df = firing.fire_on_count_with_delay(
        partials_df,
        pane_keys,
        time,
        to_merge_measures(measures),
        counter=counter,
        n=n,
        delay=delay,
    )
    # A result includes the rows at its fire time, so wait until event time is strictly past it.
    firings_df = firings_df.filter(batch.just_passed(col(FIRE_AT) + 1))
    return firings_df if batch.crossed(1) else firings_df.limit(0)


def emit_rule_firings(
    batch: MicroBatch,
    df: DataFrame,
    pane_keys: Sequence[str],
    order: Sequence[str],
    measures: Measures,
    rule: FiringRule,
) -> DataFrame:
    """Return a pane's measures each time the rule fires; `closing` marks `on_close` firings."""
    state_df = batch.recall("open_panes")
    slices = batch.slices(df, pane_keys, order)
    running_df = running(df, pane_keys, order, measures, start=state_df, slices=slices)
    early_df = running_df.filter(rule.on_row).select(
        *pane_keys, *measures, lit(False).alias(CLOSING)
    )
    final_df = emit_closed_windows(batch, df, pane_keys, measures).filter(rule.on_close)
    return early_df.unionByName(final_df.withColumn(CLOSING, lit(True)))


def emit_global_count_firings(
    batch: MicroBatch,
    df: DataFrame,
    pane_keys: Sequence[str],
    order: Sequence[str],
    n: int,
    measures: Measures,
) -> DataFrame:
    """Return every `n`th row, counted across all batches, with its pane's running measures."""
    flagged_df, slices = _flag_firing_rows(batch, df, pane_keys, order, n)
    state_df = _update_open_panes(batch, flagged_df, pane_keys, measures)
    return running(
        flagged_df, pane_keys, order, measures, start=state_df, slices=slices
    ).filter(FIRES)


def emit_global_count_firings_with_reset(
    batch: MicroBatch,
    df: DataFrame,
    pane_keys: Sequence[str],
    order: Sequence[str],
    n: int,
    measures: Measures,
) -> DataFrame:
    """Return `firing.fire_on_global_count_with_reset` firings and closed windows' remainders."""
    flagged_df, slices = _flag_firing_rows(batch, df, pane_keys, order, n)
    segments_df = batch.cache(
        firing.aggregate_since_last_firing(
            flagged_df, pane_keys, order, measures, batch.recall("leftovers"), slices
        )
    )
    is_finished = col(FIRED_BY).isNotNull() | batch.passed(WINDOW_END)
    batch.carry("leftovers", segments_df.filter(~is_finished))
    return segments_df.filter(is_finished)


def emit_completed_chunks(
    batch: MicroBatch,
    df: DataFrame,
    pane_keys: Sequence[str],
    order: Sequence[str],
    size: int,
    measures: Measures,
) -> DataFrame:
    """Return the chunks of `firing.chunks` that filled up or whose window closed in this batch."""
    row_counter = {"_number": count()}
    state_df = _update_open_panes(batch, df, pane_keys, row_counter)
    slices = batch.slices(df, pane_keys, order)
    numbered_df = running(
        df, pane_keys, order, row_counter, start=state_df, slices=slices
    )
    chunks_df = batch.cache(
        accumulate(
            batch.recall("open_chunks"),
            numbered_df.withColumn(CHUNK_NO, firing.chunk_number("_number", size)),
            [*pane_keys, CHUNK_NO],
            {"_rows": count(), **measures},
        )
    )
    is_finished = (col("_rows") == size) | batch.passed(WINDOW_END)
    batch.carry("open_chunks", chunks_df.filter(~is_finished))
    return chunks_df.filter(is_finished).drop("_rows")


def _get_firing_cutoff(batch: MicroBatch) -> int | None:
    """Return the event time up to which results are due, or None if all are due."""
    return None if batch.after.ended else batch.after.clock


def _flag_firing_rows(
    batch: MicroBatch,
    df: DataFrame,
    pane_keys: Sequence[str],
    order: Sequence[str],
    n: int,
) -> tuple[DataFrame, HotKeySlices]:
    """Return the rows with `fires`, cached to number them only once, and the per-pane slices."""
    row_count = batch.count(df)
    global_slices, pane_slices = HotKeySlices.of_each(
        df, [[], pane_keys], order, row_count
    )
    flagged_df = firing.flag_every_nth_row(
        df, order, n, batch.advance("rows", row_count), global_slices
    )
    return (batch.cache(flagged_df) if row_count else flagged_df), pane_slices


def _update_open_panes(
    batch: MicroBatch, df: DataFrame, pane_keys: Sequence[str], measures: Measures
) -> DataFrame | None:
    """Merge `df` into the state of the open panes and return their totals before this batch."""
    state_df = batch.recall("open_panes")
    totals_df = accumulate(state_df, df, pane_keys, measures)
    batch.carry("open_panes", totals_df.filter(~batch.passed(WINDOW_END)))
    return state_df
