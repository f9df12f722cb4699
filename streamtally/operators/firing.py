"""Window triggers: compute the early results a window would emit before it closes.

`pane_cols` lists the columns that identify a key's window, including the window end.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    explode,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from streamtally.functions.numbers import floor_div
from streamtally.functions.times import tumbling_window_end
from streamtally.operators.measures import (
    Measures,
    accumulate,
    aggregate,
    count,
    greatest,
    merge_over_window,
)
from streamtally.operators.running import running
from streamtally.operators.skew import HotKeySlices
from streamtally.operators.windows import WINDOW_END
from streamtally.sinks.scratch import materialize

FIRE_AT = "fire_at"
FIRES = "fires"
FIRED_BY = "fired_by"
CLOSING = "closing"
CHUNK_NO = "chunk_no"


def every_nth(counter: str, n: int) -> Column:
    """Return a trigger that fires when a running count reaches a multiple of `n`."""
    return col(counter) % n == 0


def on_doubling(counter: str, first: int) -> Column:
    """Return a trigger that fires when a running count reaches `first` and each time it doubles."""
    return every_nth(counter, first) & (bit_count(floor_div(counter, first)) == 1)


def chunk_number(counter: str, chunk_size: int) -> Column:
    """Return a row's 1-based chunk number from its running count."""
    return floor_div(col(counter) - 1, chunk_size) + 1


def fire_when(
    df: DataFrame,
    pane_cols: Sequence[str],
    order: Sequence[str],
    measures: Measures,
    trigger: Column,
) -> DataFrame:
    """Return the rows where `trigger` is true, each with its pane's running aggregates.

    The trigger may reference both the input columns and the measures.
    """
    return running(df, pane_cols, order, measures).filter(trigger)


def chunks(
    df: DataFrame,
    pane_cols: Sequence[str],
    order: Sequence[str],
    chunk_size: int,
    measures: Measures,
) -> DataFrame:
    """Aggregate each pane in consecutive chunks of `chunk_size` rows; the last may be smaller."""
    numbered = running(df, pane_cols, order, {"_number": count()})
    return aggregate(
        numbered,
        [*pane_cols, chunk_number("_number", chunk_size).alias(CHUNK_NO)],
        measures,
    )


def flag_every_nth_row(
    df: DataFrame,
    order: Sequence[str],
    n: int,
    row_offset: int = 0,
    slices: HotKeySlices | None = None,
) -> DataFrame:
    """Add `fires`, true for every `n`th row globally, with the count offset by `row_offset`.

    Downstream scans read the result more than once, so materialize it first.
    """
    numbered = running(df, [], order, {"_number": count()}, slices=slices)
    return numbered.withColumn(FIRES, (col("_number") + row_offset) % n == 0).drop(
        "_number"
    )


def aggregate_since_last_firing(
    flagged: DataFrame,
    pane_cols: Sequence[str],
    order: Sequence[str],
    measures: Measures,
    initial_state: DataFrame | None = None,
    slices: HotKeySlices | None = None,
) -> DataFrame:
    """For each row where `fires` is true, aggregate its pane's rows since the pane last fired.

    `fired_by` is a struct of the firing row's `order` columns. Rows after a pane's last firing
    produce one extra result with a null `fired_by`. Pass these pending results as `initial_state`
    to resume from an earlier batch.
    """
    firing_count = {"_resets": count(col(FIRES))}
    segmented = running(
        flagged, pane_cols, order, firing_count, inclusive=False, slices=slices
    )
    segmented = segmented.fillna(0, "_resets")
    if initial_state is not None:
        initial_state = initial_state.withColumn("_resets", lit(0))
    fired_by = {FIRED_BY: greatest(when(col(FIRES), struct(*order)))}
    segments = accumulate(
        initial_state, segmented, [*pane_cols, "_resets"], {**fired_by, **measures}
    )
    return segments.drop("_resets")


def fire_on_global_count(
    df: DataFrame,
    pane_cols: Sequence[str],
    order: Sequence[str],
    n: int,
    measures: Measures,
) -> DataFrame:
    """Return every `n`th row of the whole input, each with its pane's running aggregates."""
    return (
        running_aggregate_with_fire_flags(df, pane_cols, order, n, measures)
        .filter(FIRES)
        .drop(FIRES)
    )


def running_aggregate_with_fire_flags(
    df: DataFrame,
    pane_cols: Sequence[str],
    order: Sequence[str],
    n: int,
    measures: Measures,
) -> DataFrame:
    """Add per-pane running aggregates and the `fires` flag from `flag_every_nth_row`."""
    global_slices, pane_slices = HotKeySlices.of_each(df, [[], pane_cols], order)
    flagged = materialize(flag_every_nth_row(df, order, n, slices=global_slices))
    return running(flagged, pane_cols, order, measures, slices=pane_slices)


def fire_on_global_count_with_reset(
    df: DataFrame,
    pane_cols: Sequence[str],
    order: Sequence[str],
    n: int,
    measures: Measures,
) -> DataFrame:
    """Apply `aggregate_since_last_firing`, firing on every `n`th row of the whole input."""
    global_slices, pane_slices = HotKeySlices.of_each(df, [[], pane_cols], order)
    flagged = materialize(flag_every_nth_row(df, order, n, slices=global_slices))
    return aggregate_since_last_firing(
        flagged, pane_cols, order, measures, slices=pane_slices
    )


def fire_on_interval(
    df: DataFrame,
    pane_cols: Sequence[str],
    time_col: str,
    interval: int,
    measures: Measures,
    end: str = WINDOW_END,
    until: int | None = None,
) -> DataFrame:
    """Emit a pane's aggregates at each multiple of `interval` after its first row, and at its end.

    Each result covers the rows strictly before its `fire_at` and is emitted even if unchanged.
    `closing` flags the result at the pane's end time, which is read from the `end` column. Results
    that would fire after `until` are not generated.
    """
    ticks = aggregate(
        df,
        [*pane_cols, tumbling_window_end(time_col, interval).alias("_tick")],
        measures,
    )
    pane_window = Window.partitionBy(*pane_cols).orderBy("_tick")
    final_tick = tumbling_window_end(col(end) - 1, interval)
    if until is not None:
        final_tick = when(col(end) <= until, final_tick).otherwise(
            until - until % interval
        )
        ticks = ticks.filter(col("_tick") <= final_tick)
    fill_until = coalesce(lead("_tick").over(pane_window) - interval, final_tick)
    return (
        ticks.withColumns(
            {**merge_over_window(measures, pane_window), "_until": fill_until}
        )
        .withColumn("_tick", explode(sequence("_tick", "_until", lit(interval))))
        .select(
            *pane_cols,
            least("_tick", end).alias(FIRE_AT),
            (col("_tick") >= col(end)).alias(CLOSING),
            *measures,
        )
    )


def fire_on_count_with_delay(
    df: DataFrame,
    pane_cols: Sequence[str],
    time_col: str,
    measures: Measures,
    *,
    counter: str,
    n: int,
    delay: int,
) -> DataFrame:
    """Emit a pane's aggregates `delay` ms after every `n`th row of the pane, in time order.

    Each result covers the rows at or before its `fire_at`. Fire times are deduplicated, and those
    at or after the window end are dropped. `counter` is the name of the row count measure.
    """
    per_timestamp = aggregate(df, [*pane_cols, time_col], measures)
    pane_window = Window.partitionBy(*pane_cols).orderBy(time_col)
    reaches_multiple = F.sum(counter).over(pane_window) % n < col(counter)
    firing_frame = pane_window.rangeBetween(Window.unboundedPreceding, delay)
    return (
        per_timestamp.withColumns(
            {"_fires": reaches_multiple, **merge_over_window(measures, firing_frame)}
        )
        .withColumn(FIRE_AT, col(time_col) + delay)
        .filter(col("_fires") & (col(FIRE_AT) < col(WINDOW_END)))
        .select(*pane_cols, FIRE_AT, *measures)
    )
