"""Queries that count shop events per window. Only `hourly_item_views_job` drops late views."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, max_by, struct

from streamtally.functions.formats import VIEW_COUNT_LABEL, render_template
from streamtally.functions.times import DAY, HOUR, MINUTE, SECOND, tumbling_window_end
from streamtally.jobs import custom, hot_items, viewers
from streamtally.jobs.shop_events import behavior_counts, behavior_payload
from streamtally.operators.measures import count
from streamtally.operators.periods import build_value_periods
from streamtally.operators.user_functions import Rows, WindowFunction, apply_to_windows
from streamtally.operators.windows import (
    WINDOW_END,
    aggregate_sliding_windows,
    trailing_sum,
    aggregate_tumbling_windows,
)
from streamtally.plans.view_counts import count_hourly_views
from streamtally.sinks.scratch import create_scratch_directory
from streamtally.sources.shop import (
    ARRIVAL_ORDER,
    BEHAVIORS,
    EVENT_MS,
    TIME_ORDER,
    read_events,
    read_item_log,
    read_views,
    timed_events,
)
from streamtally.sources.shop_csv import read_recorded_lines
from streamtally.streaming.replay import replay


def item_views_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page views per item and hour, and add a text label."""
    return count_hourly_views(read_views(spark, data_dir)).withColumn(
        "label", render_template(VIEW_COUNT_LABEL)
    )


def hourly_item_views_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page views per item and hour from the CSV stream, dropping late views."""
    return replay(
        read_recorded_lines(spark, data_dir), ARRIVAL_ORDER, hot_items.hourly_item_views
    )


def item_views_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each event batch into a table of hourly item views and return the final table."""
    return replay(
        read_item_log(spark, data_dir), ARRIVAL_ORDER, hot_items.item_view_totals
    )


def item_running_views_timeout_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an item's running count on each view, resetting after an hour of inactivity."""
    return replay(
        read_item_log(spark, data_dir), TIME_ORDER, hot_items.running_item_views
    )


def item_views_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page views per item in a one-hour window that slides every five minutes."""
    views = read_views(spark, data_dir)
    return aggregate_sliding_windows(
        views, ["item_id"], EVENT_MS, HOUR, 5 * MINUTE, {"view_count": count()}
    )


def item_views_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up hourly item counts into 12-hour and daily totals, with each item's peak hour."""

    def build_rollup_window(hours: int) -> Column:
        window_end = tumbling_window_end(col("hour_end") - 1, hours * HOUR)
        return struct(lit(hours).alias("window_hours"), window_end.alias(WINDOW_END))

    peak_sort_key = struct("view_count", -col("hour_end"))
    return (
        count_hourly_views(read_views(spark, data_dir))
        .withColumnRenamed(WINDOW_END, "hour_end")
        .select("*", inline(array(build_rollup_window(12), build_rollup_window(24))))
        .groupBy("item_id", "window_hours", WINDOW_END)
        .agg(
            F.sum("view_count").alias("view_count"),
            F.count("*").cast("int").alias("active_hours"),
            F.max("view_count").alias("peak_views"),
            max_by("hour_end", peak_sort_key).alias("peak_hour_end"),
        )
    )


def item_view_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours where an item has at least 10 views and at least 5x its trailing 24-hour mean."""
    view_count = col("view_count")
    trailing_views = col("earlier_views")
    return (
        count_hourly_views(read_views(spark, data_dir))
        .withColumn("earlier_views", trailing_sum("view_count", ["item_id"], DAY))
        .filter((view_count >= 10) & (24 * view_count >= 5 * trailing_views))
    )


def category_behavior_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a JSON histogram of views, carts, favourites and purchases per category and hour."""
    events = timed_events(read_events(spark, data_dir)).filter(
        col("category_id").isNotNull() & col("behavior").isin(*BEHAVIORS)
    )
    measures = {"event_count": count(), **behavior_counts()}
    return aggregate_tumbling_windows(
        events, ["category_id"], EVENT_MS, HOUR, measures
    ).select(
        "category_id", WINDOW_END, "event_count", behavior_payload().alias("payload")
    )


def approx_unique_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each category's hourly and daily distinct viewers from stored sketches."""
    output_dir = create_scratch_directory(spark, "viewers").path
    return viewers.unique_viewers(read_events(spark, data_dir), output_dir).read()


def custom_window_view_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median and maximum gap between views per item and hour with a Python function."""
    schema = "view_count bigint, median_gap_sec bigint, max_gap_sec bigint"
    window_function = WindowFunction(
        _compute_view_gaps, schema, measures={"view_count": count()}
    )
    return apply_to_windows(
        read_views(spark, data_dir), ["item_id"], EVENT_MS, HOUR, window_function
    )


def custom_window_repeat_viewers_stream(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Find repeat viewers per item and hour by applying a Python window function to the stream."""
    return replay(
        read_events(spark, data_dir), TIME_ORDER, custom.apply_to_item_windows
    )


def item_category_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's category history, with one row per period of unchanged category."""
    events = timed_events(read_events(spark, data_dir)).dropna(
        subset=["item_id", "category_id"]
    )
    periods = build_value_periods(events, ["item_id"], EVENT_MS, "seq", "category_id")
    return periods.withColumnRenamed("row_count", "event_count")


def _compute_view_gaps(
    _item: tuple, _window_end: int, totals: dict[str, int], timeline: Rows
) -> Rows:
    view_count = totals["view_count"]
    if view_count < 2:
        return
    gaps = sorted(
        (current_ms - previous_ms) // SECOND
        for (previous_ms, _), (current_ms, _) in pairwise(timeline)
    )
    # Views in the same second add zero-length gaps, which are not in `gaps` and would sort first.
    median_index = (view_count - 2) // 2 - (view_count - 1 - len(gaps))
    yield view_count, gaps[median_index] if median_index >= 0 else 0, max(
        gaps, default=0
    )
