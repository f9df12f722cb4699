"""Streaming jobs that emit early (partial) counts of shop events before their windows close."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit, struct, when

from streamtally.functions.formats import EARLY_COUNT_MESSAGE, render_template
from streamtally.functions.times import HOUR, SECOND
from streamtally.jobs.csv_ingest import process_csv_batches
from streamtally.jobs.hot_items import VIEW_COUNT_SCHEMA, filter_on_time_views
from streamtally.operators.firing import CLOSING, FIRE_AT, FIRED_BY, every_nth
from streamtally.operators.measures import count, greatest, least
from streamtally.operators.windows import WINDOW_END, with_tumbling_window
from streamtally.sinks.append_table import AppendTable
from streamtally.sources.shop import (
    BUY,
    EVENT_MS,
    ITEM_PANE,
    TIME_ORDER,
    is_view,
    select_item_events,
    timed_events,
)
from streamtally.streaming.batches import MicroBatch, process_batches
from streamtally.streaming.firing import (
    FiringRule,
    emit_completed_chunks,
    emit_rule_firings,
    emit_global_count_firings,
    emit_global_count_firings_with_reset,
)
from streamtally.streaming.runs import StreamRun
from streamtally.streaming.watermarks import (
    mark_rows_to_aggregate,
    aggregate_stream_windows,
)


def early_item_views(
    lines: DataFrame, run: StreamRun, *, nth: int = 6, size: int = 12 * HOUR
) -> AppendTable:
    """On every nth page view in CSV event lines, emit that item's running count for its window.

    The trigger counter is global across items and windows. Late views are dropped, and nothing is
    emitted when a window closes.
    """
    output = run.table("messages", f"seq bigint, {VIEW_COUNT_SCHEMA}, message string")

    def process_batch(batch: MicroBatch) -> None:
        firings = emit_global_count_firings(
            batch,
            filter_on_time_views(batch, size),
            ITEM_PANE,
            ["seq"],
            nth,
            {"view_count": count()},
        )
        batch.publish(
            output, firings.withColumn("message", render_template(EARLY_COUNT_MESSAGE))
        )

    process_csv_batches(lines, run, process_batch)
    return output


def item_view_increments(
    lines: DataFrame, run: StreamRun, *, nth: int = 32, size: int = 12 * HOUR
) -> AppendTable:
    """On every nth page view in CSV event lines, emit and reset that item's count for its window.

    The trigger counter is global across items and windows, and late views are dropped. When a
    window closes, remaining counts are emitted with a null `seq`, so an item's increments sum to
    its total.
    """
    output = run.table("increments", f"seq bigint, {VIEW_COUNT_SCHEMA}")

    def process_batch(batch: MicroBatch) -> None:
        increments = emit_global_count_firings_with_reset(
            batch,
            filter_on_time_views(batch, size),
            ITEM_PANE,
            ["seq"],
            nth,
            {"view_count": count()},
        )
        batch.publish(output, increments.withColumn("seq", col(FIRED_BY)["seq"]))

    process_csv_batches(lines, run, process_batch)
    return output


def user_activity(
    events: DataFrame, run: StreamRun, *, nth: int = 6, size: int = HOUR
) -> AppendTable:
    """Emit a user's running activity metrics on every nth event in a window and on window close.

    Events must arrive in event-time order, with ties within a second ordered by `seq`.
    """
    output = run.table(
        "activity",
        "user_id bigint, window_end bigint, event_count bigint, closing boolean, "
        "buy_count bigint, first_sec bigint, last_sec bigint",
    )
    measures = {
        "event_count": count(),
        "buy_count": count(col("behavior") == BUY),
        "first_sec": least("event_sec"),
        "last_sec": greatest("event_sec"),
    }
    rule = FiringRule(on_row=every_nth("event_count", nth), on_close=lit(True))
    pane_keys = ["user_id", WINDOW_END]

    def process_batch(batch: MicroBatch) -> None:
        user_events = with_tumbling_window(
            batch.rows.dropna(subset="user_id"), EVENT_MS, size
        )
        batch.publish(
            output,
            emit_rule_firings(
                batch, user_events, pane_keys, TIME_ORDER, measures, rule
            ),
        )

    input_df = timed_events(events).drop("item_id", "category_id")
    process_batches(input_df, run, process_batch, order=TIME_ORDER, clock=EVENT_MS)
    return output


def category_chunks(
    events: DataFrame, run: StreamRun, *, chunk: int = 32, size: int = 12 * HOUR
) -> AppendTable:
    """Split views per category and window into fixed-size chunks, emitting each once it is full.

    The final partial chunk is emitted when the window closes. Events must arrive in event-time
    order, with ties within a second ordered by `seq`.
    """
    output = run.table(
        "chunks",
        "category_id int, window_end bigint, chunk_no bigint, view_count bigint, "
        "first_sec bigint, last_sec bigint, last_seq bigint",
    )
    measures = {
        "view_count": count(),
        "first_sec": least("event_sec"),
        "last": greatest(struct(*TIME_ORDER)),
    }
    pane_keys = ["category_id", WINDOW_END]

    def process_batch(batch: MicroBatch) -> None:
        views = with_tumbling_window(
            batch.rows.filter(is_view()), EVENT_MS, size
        ).dropna(subset=pane_keys)
        chunks = emit_completed_chunks(
            batch, views, pane_keys, TIME_ORDER, chunk, measures
        )
        last_view_cols = {
            "last_sec": col("last.event_sec"),
            "last_seq": col("last.seq"),
        }
        batch.publish(output, chunks.withColumns(last_view_cols))

    input_df = timed_events(events).drop("user_id")
    process_batches(input_df, run, process_batch, order=TIME_ORDER, clock=EVENT_MS)
    return output


def item_views_by_rule(
    events: DataFrame, run: StreamRun, *, rule: FiringRule, size: int = 12 * HOUR
) -> AppendTable:
    """Emit an item's running view count for its window whenever `rule` fires.

    The rule can reference `view_count` and `last_view_ms`. Events must arrive in event-time order.
    """
    output = run.table(
        "item_views", f"{VIEW_COUNT_SCHEMA}, closing boolean, fire_at bigint"
    )
    measures = {"view_count": count(), "last_view_ms": greatest(EVENT_MS)}
    fire_at = when(col(CLOSING), col(WINDOW_END)).otherwise(col("last_view_ms"))

    def process_batch(batch: MicroBatch) -> None:
        views = with_tumbling_window(batch.rows.filter(is_view()), EVENT_MS, size)
        firings = emit_rule_firings(
            batch, views, ITEM_PANE, [EVENT_MS, "seq"], measures, rule
        )
        batch.publish(output, firings.withColumn(FIRE_AT, fire_at))

    process_batches(
        select_item_events(events), run, process_batch, order=[EVENT_MS], clock=EVENT_MS
    )
    return output


def refreshed_item_views(
    events: DataFrame,
    run: StreamRun,
    *,
    size: int = HOUR,
    every: int = 4 * SECOND,
    delay: int = 0,
) -> AppendTable:
    """Emit updated view counts for open windows on a processing-time trigger.

    Counts are emitted even when event time does not advance. Each row has a `refreshed_at`
    timestamp, and the latest row per item and window holds the current total. Events may be out of
    order by at most `delay`.
    """
    output = run.table("refreshes", f"{VIEW_COUNT_SCHEMA}, refreshed_at timestamp")
    aggregates = {"view_count": F.count("*")}
    views = mark_rows_to_aggregate(select_item_events(events), is_view())
    counts = aggregate_stream_windows(
        views, run, ["item_id"], EVENT_MS, size, aggregates, delay=delay
    )
    updates = counts.withColumn("refreshed_at", current_timestamp())
    writer = updates.writeStream.outputMode("update").foreachBatch(output.append)
    replace(run, interval=every).execute(writer, keeps_looking=True)
    return output
