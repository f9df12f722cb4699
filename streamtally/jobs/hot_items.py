"""Streaming jobs that count page views per item and find the most viewed items."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    inline,
    lit,
    min_by,
    struct,
)

from streamtally.functions.formats import REPORT_STYLES
from streamtally.functions.times import HOUR, MINUTE, epoch_day
from streamtally.jobs.csv_ingest import process_csv_batches
from streamtally.operators.firing import FIRE_AT
from streamtally.operators.lateness import IS_LATE
from streamtally.operators.measures import count, greatest, least
from streamtally.operators.ranking import format_ranking_reports, top_n
from streamtally.operators.windows import WINDOW_END, with_tumbling_window
from streamtally.sinks.append_table import AppendTable
from streamtally.sinks.versioned_table import VersionedTable
from streamtally.sources.shop import (
    ARRIVAL_ORDER,
    EVENT_MS,
    ITEM_PANE,
    is_view,
    select_item_events,
    page_views,
)
from streamtally.streaming.batches import MicroBatch, process_batches
from streamtally.streaming.firing import (
    emit_closed_sliding_windows,
    emit_closed_windows,
    emit_interval_firings,
)
from streamtally.streaming.lateness import with_window_and_late_flag
from streamtally.streaming.runs import StreamRun
from streamtally.streaming.state import TotalsSpec
from streamtally.streaming.totals import (
    with_running_totals,
    with_running_totals_until_idle,
)
from streamtally.streaming.upserts import upsert_totals
from streamtally.streaming.watermarks import (
    mark_rows_to_aggregate,
    aggregate_stream_windows,
)

VIEW_COUNT_SCHEMA = "item_id bigint, window_end bigint, view_count bigint"
_RANKED_ITEM_SCHEMA = "place int, item_id bigint, view_count bigint"


def hourly_item_views(lines: DataFrame, run: StreamRun) -> AppendTable:
    """Emit page view counts per item from CSV event lines when each hourly window closes.

    A window closes on the first event from a later hour. Views that arrive after that are dropped
    as late.
    """
    output = run.table("item_views", VIEW_COUNT_SCHEMA)
    process_csv_batches(
        lines,
        run,
        lambda batch: batch.publish(output, _count_views_in_closed_hours(batch)),
    )
    return output


def hot_items_report(
    lines: DataFrame, run: StreamRun, *, top: int = 3, language: str = "zh"
) -> AppendTable:
    """Emit a text report of each hour's most viewed items from CSV event lines."""
    style = REPORT_STYLES[language]
    output = run.table("reports", "window_end bigint, report string")

    def process_batch(batch: MicroBatch) -> None:
        ranked = top_n(
            _count_views_in_closed_hours(batch),
            [WINDOW_END],
            "view_count",
            "item_id",
            top,
        )
        batch.publish(output, format_ranking_reports(ranked, style))

    process_csv_batches(lines, run, process_batch)
    return output


def sliding_hot_items(
    events: DataFrame,
    run: StreamRun,
    *,
    top: int = 3,
    size: int = HOUR,
    slide: int = 5 * MINUTE,
) -> AppendTable:
    """Emit the most viewed items per sliding window. Events must arrive in event-time order."""
    output = run.table("rankings", f"window_end bigint, {_RANKED_ITEM_SCHEMA}")

    def process_batch(batch: MicroBatch) -> None:
        views = batch.rows.filter(is_view())
        measures = {"view_count": count()}
        counts = emit_closed_sliding_windows(
            batch, views, ["item_id"], EVENT_MS, size, slide, measures
        )
        batch.publish(output, top_n(counts, [WINDOW_END], "view_count", "item_id", top))

    process_batches(
        select_item_events(events), run, process_batch, order=[EVENT_MS], clock=EVENT_MS
    )
    return output


def early_leaderboard(
    events: DataFrame,
    run: StreamRun,
    *,
    top: int = 3,
    size: int = HOUR,
    every: int = 5 * MINUTE,
) -> AppendTable:
    """Emit the open window's most viewed items at fixed event-time intervals.

    Events must arrive in event-time order. The ranking emitted at the end of a window is final.
    """
    output = run.table(
        "rankings", f"window_end bigint, fire_at bigint, {_RANKED_ITEM_SCHEMA}"
    )

    def process_batch(batch: MicroBatch) -> None:
        views = with_tumbling_window(batch.rows.filter(is_view()), EVENT_MS, size)
        counts = emit_interval_firings(
            batch, views, ITEM_PANE, EVENT_MS, size, every, {"view_count": count()}
        )
        batch.publish(output, top_n(counts, [FIRE_AT], "view_count", "item_id", top))

    process_batches(
        select_item_events(events), run, process_batch, order=[EVENT_MS], clock=EVENT_MS
    )
    return output


def lead_changes(events: DataFrame, run: StreamRun, *, size: int = HOUR) -> AppendTable:
    """Emit a row for each view that changes the top-ranked item in its window.

    Events must arrive in `seq` order. Late events are still counted, and ties keep the current
    leader.
    """
    output = run.table(
        "lead_changes",
        "seq bigint, window_end bigint, item_id bigint, view_count bigint, previous_item_id bigint",
    )
    views = with_tumbling_window(page_views(events), EVENT_MS, size).select(
        "seq", *ITEM_PANE
    )
    counts_spec = TotalsSpec(
        "counts", views, ITEM_PANE, {"view_count": count()}, period=col(WINDOW_END)
    )
    leader_measures = {
        "leader": least(struct(-col("view_count"), "seq", "view_count", "item_id"))
    }
    lookup_rows = views.withColumn("view_count", lit(None).cast("bigint"))
    leaders_spec = TotalsSpec("leaders", lookup_rows, [WINDOW_END], leader_measures)

    def process_batch(batch: MicroBatch) -> None:
        running_counts = with_running_totals(
            batch, batch.rows, counts_spec, ARRIVAL_ORDER
        )
        # Only the first view to reach a given count can change the leader.
        candidates = batch.cache(
            running_counts.groupBy(WINDOW_END, "view_count").agg(
                F.min("seq").alias("seq"), min_by("item_id", "seq").alias("item_id")
            )
        )
        with_leader = with_running_totals(
            batch, candidates, leaders_spec, ARRIVAL_ORDER, inclusive=False
        )
        with_leader = with_leader.withColumn("previous_item_id", col("leader.item_id"))
        exceeds_leader = col("view_count") > coalesce("leader.view_count", lit(0))
        was_leader = col("item_id").eqNullSafe(col("previous_item_id"))
        batch.publish(output, with_leader.filter(exceeds_leader & ~was_leader))

    process_batches(
        views,
        run,
        process_batch,
        order=ARRIVAL_ORDER,
        totals=[counts_spec, leaders_spec],
    )
    return output


def heavy_items(
    events: DataFrame,
    run: StreamRun,
    *,
    size: int = 12 * HOUR,
    share: float = 0.01,
    delay: int = 0,
) -> AppendTable:
    """Emit heavy hitters, items with at least `share` of a window's views, using bounded state.

    Events may be out of order by at most `delay`. Each window keeps one frequent-items sketch,
    regardless of item cardinality. An item's share is overestimated by at most a quarter of
    `share`, so items just below the threshold may also be included.
    """
    # The sketch's error is below 2.7 * total count / number of items tracked.
    top_k = ceil(2 / share)
    max_items_tracked = ceil(12 / share)
    sketch = call_function(
        "approx_top_k", col("item_id"), lit(top_k), lit(max_items_tracked)
    )
    aggregates = {"window_views": F.count("*"), "items": sketch}
    views = mark_rows_to_aggregate(select_item_events(events), is_view())
    windows = aggregate_stream_windows(
        views, run, [], EVENT_MS, size, aggregates, delay=delay
    )
    items = windows.select(
        WINDOW_END, inline("items").alias("item_id", "approx_views"), "window_views"
    )
    return run.append(
        items.filter(col("approx_views") >= share * col("window_views")), "items"
    )


def item_view_totals(
    events: DataFrame, run: StreamRun, *, size: int = HOUR
) -> VersionedTable:
    """Upsert view counts per item and window into a table, with no limit on lateness."""
    table = run.versioned_table(
        "item_views",
        f"{VIEW_COUNT_SCHEMA}, last_seq bigint",
        partition=epoch_day(col(WINDOW_END) - 1),
    )
    views = with_tumbling_window(page_views(events), EVENT_MS, size).select(
        "seq", *ITEM_PANE
    )
    measures = {"view_count": count(), "last_seq": greatest("seq")}
    return upsert_totals(views, run, table, ITEM_PANE, measures)


def running_item_views(
    events: DataFrame, run: StreamRun, *, timeout: int = HOUR
) -> AppendTable:
    """Emit a running view count per item, expiring an item's state after an idle `timeout`.

    Events must arrive in event-time order, with ties within a second ordered by `seq`.
    """
    output = run.table(
        "running_views", "seq bigint, item_id bigint, running_views bigint"
    )
    order_cols = [EVENT_MS, "seq"]
    measures = {"running_views": count()}

    def process_batch(batch: MicroBatch) -> None:
        views = batch.rows.filter(is_view()).select("item_id", *order_cols)
        running_counts = with_running_totals_until_idle(
            batch,
            views,
            ["item_id"],
            order_cols,
            measures,
            time=EVENT_MS,
            timeout=timeout,
        )
        batch.publish(output, running_counts)

    process_batches(
        select_item_events(events), run, process_batch, order=order_cols, clock=EVENT_MS
    )
    return output


def filter_on_time_views(batch: MicroBatch, size: int) -> DataFrame:
    """Return the `seq`, item and window of a batch's views that arrived before window close."""
    views = page_views(with_window_and_late_flag(batch, "seq", EVENT_MS, size))
    return views.filter(~col(IS_LATE)).select("seq", *ITEM_PANE)


def _count_views_in_closed_hours(batch: MicroBatch) -> DataFrame:
    return emit_closed_windows(
        batch, filter_on_time_views(batch, HOUR), ITEM_PANE, {"view_count": count()}
    )
