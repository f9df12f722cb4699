"""Late and out-of-order data handling with a watermark that advances per row.

Batches must arrive ordered by the `order` column and use `time` as their event time column.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col

from streamtally.operators.lateness import (
    IS_LATE,
    MAX_EVENT_TIME,
    flag_late,
    with_max_event_time,
)
from streamtally.operators.measures import Measures, accumulate, count
from streamtally.operators.running import running
from streamtally.operators.windows import WINDOW_END, with_tumbling_window
from streamtally.streaming.batches import MicroBatch
from streamtally.streaming.runs import StreamRun

REVISION = "revision"
BUFFERED_ROWS = "waiting_rows"


def with_window_and_late_flag(
    batch: MicroBatch, order: str, time: str, size: int, delay: int = 0
) -> DataFrame:
    """Add `window_end` and `is_late` to the batch's rows, using the stream-wide watermark."""
    flagged_df = flag_late(
        batch.rows, order, time, size, delay=delay, clock=batch.before.clock
    )
    return with_tumbling_window(flagged_df, time, size)


def filter_open_windows(
    batch: MicroBatch, run: StreamRun, df: DataFrame, time: str, size: int
) -> DataFrame:
    """Add `window_end` and drop the rows whose window closed in an earlier batch.

    The run records the dropped row count. This watermark advances per batch and needs no `order`.
    """
    df = with_tumbling_window(df, time, size)
    watermark = batch.before.clock
    if (
        watermark is None
        or batch.oldest is None
        or batch.oldest >= watermark - watermark % size
    ):
        return df
    if dropped_count := df.filter(col(WINDOW_END) <= watermark).count():
        run.record_dropped(batch.id, dropped_count)
    return df.filter(col(WINDOW_END) > watermark)


def emit_window_revisions(
    batch: MicroBatch,
    predicate: Column,
    keys: Sequence[str],
    measures: Measures,
    *,
    order: str,
    time: str,
    size: int,
    allowed_lateness: int,
) -> DataFrame:
    """Return a pane's measures when its window closes, and again after each late row.

    All rows advance the watermark, but only those matching `predicate` are aggregated. The result
    at window close is `revision` 0 and has a null `order`. Once `allowed_lateness` has elapsed,
    the pane's state is evicted and further late rows are dropped.
    """
    df = flag_late(
        with_window_and_late_flag(batch, order, time, size),
        order,
        time,
        size,
        delay=allowed_lateness,
        clock=batch.before.clock,
        name="_is_too_late",
    ).filter(predicate & ~col("_is_too_late"))
    late_df = batch.cache(df.filter(IS_LATE))
    pane_keys = [*keys, WINDOW_END]
    measures = {REVISION: count(col(IS_LATE)), **measures}

    # A window's on-time rows all arrive before its late rows, so they can be aggregated first.
    on_time_df = batch.cache(
        accumulate(
            batch.recall("open_panes"), df.filter(~col(IS_LATE)), pane_keys, measures
        )
    )
    is_expired = batch.passed(col(WINDOW_END) + allowed_lateness)
    batch.carry(
        "open_panes",
        accumulate(on_time_df, late_df, pane_keys, measures).filter(~is_expired),
    )

    revisions_df = running(late_df, pane_keys, [order], measures, start=on_time_df)
    return revisions_df.select(*pane_keys, *measures, order).unionByName(
        on_time_df.filter(batch.just_passed(WINDOW_END)), allowMissingColumns=True
    )


def reorder_by_event_time(
    batch: MicroBatch, predicate: Column, order: str, time: str, delay: int
) -> tuple[DataFrame, DataFrame]:
    """Buffer rows for `delay` so that successive output batches are in event time order.

    All rows advance the watermark, but only those matching `predicate` are kept. Returns the rows
    emitted by this batch and the rejected rows, which have a null time or are over `delay` late.
    """
    annotated_df = with_max_event_time(batch.rows, order, time, batch.before.clock)
    annotated_df = batch.cache(annotated_df.filter(predicate))
    emit_time = col(time) + delay
    is_rejected = coalesce(emit_time < col(MAX_EVENT_TIME), emit_time.isNull())
    buffered_df = batch.hold(
        BUFFERED_ROWS,
        annotated_df.filter(~is_rejected).drop(MAX_EVENT_TIME),
        until=emit_time,
    )
    return buffered_df.filter(batch.passed(emit_time)), annotated_df.filter(
        is_rejected
    ).drop(MAX_EVENT_TIME)
