"""Streaming jobs for shop events that arrive in `seq` order but out of event-time order.

The watermark is the maximum event time of all preceding events, regardless of their other fields.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from streamtally.functions.times import HOUR, MINUTE
from streamtally.jobs.hot_items import VIEW_COUNT_SCHEMA
from streamtally.operators.lateness import (
    IS_LATE,
    MAX_EVENT_TIME,
    get_first_arrivals,
    with_max_event_time_from_arrivals,
)
from streamtally.operators.measures import accumulate, aggregate, count, greatest
from streamtally.operators.running import running
from streamtally.operators.windows import WINDOW_END
from streamtally.sinks.append_table import AppendTable
from streamtally.sources.shop import (
    ARRIVAL_ORDER,
    EVENT_MS,
    EVENT_SCHEMA,
    ITEM_PANE,
    TIME_ORDER,
    is_view,
    select_item_events,
    timed_events,
    with_event_time,
)
from streamtally.streaming.batches import MicroBatch, process_batches
from streamtally.streaming.firing import emit_closed_windows
from streamtally.streaming.lateness import (
    BUFFERED_ROWS,
    reorder_by_event_time,
    emit_window_revisions,
    with_window_and_late_flag,
)
from streamtally.streaming.runs import StreamRun
from streamtally.streaming.state import TotalsSpec


def split_late_events(
    events: DataFrame, run: StreamRun, *, size: int = HOUR
) -> AppendTable:
    """Route events that arrive after their window has closed to `late`, and the rest to `main`.

    Late events also include `window_end` and `watermark_ms`, the latest timestamp considered
    complete when the event arrived.
    """
    main_output = run.table("main", EVENT_SCHEMA)
    side_output = run.table(
        "late", f"{EVENT_SCHEMA}, window_end bigint, watermark_ms bigint"
    )

    def process_batch(batch: MicroBatch) -> None:
        flagged_events = with_window_and_late_flag(batch, "seq", EVENT_MS, size)
        batch.publish(main_output, flagged_events.filter(~col(IS_LATE)))
        first_arrivals = batch.cache(get_first_arrivals(batch.rows, "seq", EVENT_MS))
        late_events = with_max_event_time_from_arrivals(
            batch.cache(flagged_events.filter(IS_LATE)),
            first_arrivals,
            "seq",
            EVENT_MS,
            batch.before.clock,
        )
        batch.publish(
            side_output, late_events.withColumn("watermark_ms", col(MAX_EVENT_TIME) - 1)
        )

    process_batches(
        with_event_time(events), run, process_batch, order=ARRIVAL_ORDER, clock=EVENT_MS
    )
    return side_output


def delayed_item_views(
    events: DataFrame, run: StreamRun, *, size: int = HOUR, delay: int = 5 * MINUTE
) -> AppendTable:
    """Emit view counts per item and window, using a watermark delay to include out-of-order views.

    Views that arrive too late are counted per batch and window in the `dropped_views` table.
    """
    output = run.table("item_views", VIEW_COUNT_SCHEMA)
    dropped_output = run.table("dropped_views", "window_end bigint, view_count bigint")
    measures = {"view_count": count()}

    def process_batch(batch: MicroBatch) -> None:
        views = with_window_and_late_flag(batch, "seq", EVENT_MS, size, delay).filter(
            is_view()
        )
        on_time_views = views.filter(~col(IS_LATE))
        batch.publish(
            output,
            emit_closed_windows(batch, on_time_views, ITEM_PANE, measures, delay),
        )
        batch.publish(
            dropped_output, aggregate(views.filter(IS_LATE), [WINDOW_END], measures)
        )

    process_batches(
        select_item_events(events),
        run,
        process_batch,
        order=ARRIVAL_ORDER,
        clock=EVENT_MS,
    )
    return output


def revised_item_views(
    events: DataFrame, run: StreamRun, *, size: int = HOUR, lateness: int = HOUR
) -> AppendTable:
    """Emit view counts per item when a window closes, then a revised count for each late view.

    Revisions are numbered by `revision`, and `late_seq` identifies the view that triggered each
    one. They stop once the watermark is `lateness` past the end of the window.
    """
    output = run.table(
        "revisions",
        "item_id bigint, window_end bigint, revision bigint, view_count bigint, late_seq bigint",
    )

    def process_batch(batch: MicroBatch) -> None:
        revisions = emit_window_revisions(
            batch,
            is_view(),
            ["item_id"],
            {"view_count": count()},
            order="seq",
            time=EVENT_MS,
            size=size,
            allowed_lateness=lateness,
        )
        batch.publish(output, revisions.withColumnRenamed("seq", "late_seq"))

    process_batches(
        select_item_events(events),
        run,
        process_batch,
        order=ARRIVAL_ORDER,
        clock=EVENT_MS,
    )
    return output


def order_events(
    events: DataFrame, run: StreamRun, *, delay: int = 5 * MINUTE
) -> AppendTable:
    """Buffer events and emit them in event-time order for jobs that require ordered input.

    Events that have no timestamp or are more than `delay` late are written to `unplaced`.
    """
    output = run.table("events", EVENT_SCHEMA)
    rejected_output = run.table("unplaced", EVENT_SCHEMA)

    def process_batch(batch: MicroBatch) -> None:
        ready_events, rejected_events = reorder_by_event_time(
            batch, lit(True), "seq", EVENT_MS, delay
        )
        batch.publish(output, ready_events)
        batch.publish(rejected_output, rejected_events)

    process_batches(
        with_event_time(events), run, process_batch, order=ARRIVAL_ORDER, clock=EVENT_MS
    )
    return output


def reorder_user_events(
    events: DataFrame, run: StreamRun, *, delay: int = 5 * MINUTE
) -> AppendTable:
    """Buffer each user's events and emit them in event-time order with a step number and time gap.

    Events that are more than `delay` late are written to `too_late`.
    """
    base_schema = "seq bigint, user_id bigint, event_sec bigint"
    output = run.table("steps", f"{base_schema}, step_no bigint, gap_sec bigint")
    late_output = run.table("too_late", base_schema)
    keys = ["user_id"]
    measures = {"earlier_steps": count(), "previous_sec": greatest("event_sec")}
    input_df = timed_events(events).select("seq", "user_id", "event_sec", EVENT_MS)
    totals_spec = TotalsSpec("history", input_df, keys, measures)

    def process_batch(batch: MicroBatch) -> None:
        ready_events, late_events = reorder_by_event_time(
            batch, col("user_id").isNotNull(), "seq", EVENT_MS, delay
        )
        # Buffered events may be emitted by a batch that does not look up their user's state.
        previous_totals = batch.totals_before(totals_spec)
        if (buffered_user_totals := batch.recall("waiting_users")) is not None:
            previous_totals = previous_totals.unionByName(
                buffered_user_totals
            ).distinct()
        updated_totals = accumulate(previous_totals, ready_events, keys, measures)
        buffered_users = batch.carried(BUFFERED_ROWS).select(*keys).distinct()
        batch.carry("waiting_users", updated_totals.join(buffered_users, keys))
        batch.add_to(totals_spec, ready_events)

        steps = running(
            ready_events,
            keys,
            TIME_ORDER,
            measures,
            inclusive=False,
            start=previous_totals,
        )
        step_cols = {
            "step_no": coalesce("earlier_steps", lit(0)) + 1,
            "gap_sec": col("event_sec") - col("previous_sec"),
        }
        batch.publish(output, steps.withColumns(step_cols))
        batch.publish(late_output, late_events)

    process_batches(
        input_df,
        run,
        process_batch,
        order=ARRIVAL_ORDER,
        clock=EVENT_MS,
        totals=[totals_spec],
    )
    return output
