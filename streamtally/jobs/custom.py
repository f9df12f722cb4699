"""Streaming jobs that run user-defined Python functions, each defaulting to an example.

Input must arrive in time order, and shop events within the same second must be in `seq` order.
"""

from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Sequence
from operator import attrgetter

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from streamtally.functions.numbers import INT64_MAX
from streamtally.functions.times import HOUR, MINUTE, SECOND
from streamtally.operators.measures import count
from streamtally.operators.user_functions import Accumulator, Rows, WindowFunction
from streamtally.operators.windows import with_tumbling_window
from streamtally.sinks.append_table import AppendTable
from streamtally.sources.lines import (
    ARRIVED_MS,
    WORD_PANE,
    explode_words,
    with_arrival_time,
)
from streamtally.sources.shop import BUY, EVENT_MS, VIEW, is_view, timed_events
from streamtally.streaming.batches import MicroBatch, process_batches
from streamtally.streaming.runs import StreamRun
from streamtally.streaming.user_functions import (
    KeyState,
    RowLogic,
    emit_closed_accumulations,
    emit_closed_window_results,
    apply_row_logic,
)

# Accumulator state for a word: (count per connection, earliest timestamp).
_DistributionState = tuple[Counter, int]


def _add_occurrence(
    spread: _DistributionState, connection: int, time: int
) -> _DistributionState:
    spread[0][connection] += 1
    return spread[0], min(spread[1], time)


def _merge_distributions(
    one: _DistributionState, other: _DistributionState
) -> _DistributionState:
    one[0].update(other[0])
    return one[0], min(one[1], other[1])


def _summarize_distribution(spread: _DistributionState) -> tuple:
    counts, first_seen = spread
    top_connection = min(
        counts, key=lambda connection: (-counts[connection], connection)
    )
    return (
        counts.total(),
        len(counts),
        top_connection,
        counts[top_connection],
        first_seen,
    )


# Aggregates a word's distribution across connections from each occurrence's connection and time.
WORD_DISTRIBUTION = Accumulator(
    create=lambda: (Counter(), INT64_MAX),
    add=_add_occurrence,
    merge=_merge_distributions,
    result=_summarize_distribution,
    schema="word_count bigint, conn_count bigint, top_conn_id bigint, top_conn_count bigint, "
    "first_seen bigint",
)


def accumulate_words(
    lines: DataFrame,
    run: StreamRun,
    accumulator: Accumulator = WORD_DISTRIBUTION,
    fields: Sequence[str] = ("conn_id", ARRIVED_MS),
    *,
    size: int = MINUTE,
) -> AppendTable:
    """Emit an accumulator's result for each word when its window closes.

    The accumulator receives the `fields` of each occurrence. The default accumulator summarizes the
    word's distribution across connections.
    """
    output_table = run.table(
        "words", f"word string, window_end bigint, {accumulator.schema}"
    )

    def process_batch(batch: MicroBatch) -> None:
        words_df = with_tumbling_window(explode_words(batch.rows), ARRIVED_MS, size)
        closed_windows_df = emit_closed_accumulations(
            batch, words_df, WORD_PANE, fields, accumulator
        )
        if batch.crossed(size):
            batch.publish(output_table, closed_windows_df)

    process_batches(
        with_arrival_time(lines),
        run,
        process_batch,
        order=[ARRIVED_MS],
        clock=ARRIVED_MS,
    )
    return output_table


def repeat_viewers() -> WindowFunction:
    """Build a window function listing an item's repeat viewers and their time to second view."""

    def find_repeat_viewers(
        _key: tuple, _window_end: int, totals: dict[str, int], views: Rows
    ) -> Rows:
        view_counts, first_view_times = Counter(), {}
        for event_ms, user_id, copy_count in views:
            if user_id is not None:
                view_counts[user_id] += copy_count
                first_view_times[user_id] = (
                    *first_view_times.get(user_id, ()),
                    *[event_ms] * min(copy_count, 2),
                )[:2]
        for viewer_number, (user_id, view_times) in enumerate(
            first_view_times.items(), start=1
        ):
            if view_counts[user_id] > 1:
                gap_seconds = (view_times[1] - view_times[0]) // SECOND
                yield user_id, view_counts[user_id], gap_seconds, viewer_number, totals[
                    "window_views"
                ]

    columns = ("user_id", "user_views", "return_sec", "viewer_no", "window_views")
    schema = ", ".join(f"{name} bigint" for name in columns)
    return WindowFunction(
        find_repeat_viewers,
        schema,
        fields=["user_id"],
        measures={"window_views": count()},
    )


def apply_to_item_windows(
    events: DataFrame,
    run: StreamRun,
    function: WindowFunction | None = None,
    *,
    size: int = HOUR,
) -> AppendTable:
    """Apply a function to each item's views when their window closes, and emit the results.

    The default function lists the item's repeat viewers.
    """
    function = function or repeat_viewers()
    output_table = run.table(
        "items", f"item_id bigint, window_end bigint, {function.schema}"
    )

    def process_batch(batch: MicroBatch) -> None:
        views_df = with_tumbling_window(batch.rows.filter(is_view()), EVENT_MS, size)
        closed_windows_df = emit_closed_window_results(
            batch, views_df, ["item_id"], EVENT_MS, function
        )
        if batch.crossed(size):
            batch.publish(output_table, closed_windows_df)

    process_batches(
        timed_events(events), run, process_batch, order=[EVENT_MS], clock=EVENT_MS
    )
    return output_table


def views_around_purchases(max_gap_ms: int = 30 * MINUTE) -> RowLogic:
    """Build row logic listing the items a user viewed within `max_gap_ms` of each purchase."""
    get_event_time = attrgetter(EVENT_MS)

    def find_index_range(rows: list, start_ms: int, end_ms: int) -> range:
        return range(
            bisect_left(rows, start_ms, key=get_event_time),
            bisect_right(rows, end_ms, key=get_event_time),
        )

    def get_viewed_items(rows: list) -> list[int]:
        return [row.item_id for row in rows if row.behavior == VIEW]

    def on_event(state: KeyState, event: tuple) -> Rows:
        if event.item_id is not None and event.behavior in (VIEW, BUY):
            state.rows.append(event)
            # Eviction timer: by then, every purchase window containing this event has been emitted.
            state.set_timer(event.event_ms + 2 * max_gap_ms)
            if event.behavior == BUY:
                state.set_timer(event.event_ms + max_gap_ms)
        return iter(())

    def on_timer(state: KeyState, timer_ms: int) -> Rows:
        rows = state.rows
        window_range = find_index_range(state.rows, timer_ms - 2 * max_gap_ms, timer_ms)
        for index in find_index_range(
            rows, timer_ms - max_gap_ms, timer_ms - max_gap_ms
        ):
            if rows[index].behavior == BUY:
                before = rows[window_range.start : index]
                after = rows[index + 1 : window_range.stop]
                yield rows[index].seq, rows[index].item_id, timer_ms, get_viewed_items(
                    before
                ), get_viewed_items(after)
        del rows[: bisect_right(rows, timer_ms - 2 * max_gap_ms, key=get_event_time)]

    schema = (
        "seq bigint, item_id bigint, fire_at bigint, "
        "items_before array<bigint>, items_after array<bigint>"
    )
    return RowLogic(["item_id", "behavior"], on_event, on_timer, schema)


def follow_users(
    events: DataFrame, run: StreamRun, logic: RowLogic | None = None
) -> AppendTable:
    """Apply stateful logic with buffered rows and timers per user; any event advances event time.

    The default logic emits the items a user viewed in the 30 minutes before and after a purchase.
    """
    logic, order_columns = logic or views_around_purchases(), [EVENT_MS, "seq"]
    output_table = run.table("users", f"user_id bigint, {logic.schema}")

    def process_batch(batch: MicroBatch) -> None:
        user_events_df = batch.rows.filter(col("user_id").isNotNull())
        batch.publish(
            output_table,
            apply_row_logic(batch, user_events_df, ["user_id"], order_columns, logic),
        )

    process_batches(
        timed_events(events), run, process_batch, order=order_columns, clock=EVENT_MS
    )
    return output_table
