"""Queries that emit window counts early, using count-based, time-based or custom triggers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from streamtally.functions.times import HOUR, SECOND
from streamtally.jobs import early_counts
from streamtally.operators import firing
from streamtally.operators.lateness import IS_LATE, flag_late
from streamtally.operators.measures import aggregate, count, greatest, least
from streamtally.operators.windows import with_tumbling_window
from streamtally.sources.shop import (
    ARRIVAL_ORDER,
    EVENT_MS,
    ITEM_PANE,
    TIME_ORDER,
    page_views,
    read_events,
    read_item_log,
    timed_events,
)
from streamtally.sources.shop_csv import read_recorded_lines
from streamtally.streaming.firing import FiringRule
from streamtally.streaming.replay import replay

_HALF_DAY = 12 * HOUR


def early_item_views_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """On every sixth page view in the CSV stream, emit that item's running 12-hour window count."""
    lines = read_recorded_lines(spark, data_dir)
    return replay(lines, ARRIVAL_ORDER, early_counts.early_item_views)


def item_views_every_6_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an item's running count on every sixth view of that item in a 12-hour window."""
    return firing.fire_when(
        _get_half_day_views(read_events(spark, data_dir)).drop(EVENT_MS),
        ITEM_PANE,
        ARRIVAL_ORDER,
        {"view_count": count()},
        firing.every_nth("view_count", 6),
    )


def item_views_every_32_shared_reset(spark: SparkSession, data_dir: str) -> DataFrame:
    """On every 32nd view overall, emit and reset that item's count for its 12-hour window."""
    views = _get_half_day_views(read_events(spark, data_dir)).drop(EVENT_MS)
    increments = firing.fire_on_global_count_with_reset(
        views, ITEM_PANE, ARRIVAL_ORDER, 32, {"view_count": count()}
    )
    fired = increments.filter(col(firing.FIRED_BY).isNotNull())
    return fired.select(f"{firing.FIRED_BY}.seq", *ITEM_PANE, "view_count")


def item_view_increments_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `item_views_every_32_shared_reset` logic on the CSV stream, flushing at window close."""
    lines = read_recorded_lines(spark, data_dir)
    return replay(lines, ARRIVAL_ORDER, early_counts.item_view_increments)


def item_views_every_32_reset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return full 32-view chunks per item and 12-hour window, by arrival, with their time spans."""
    measures = {
        "seq": greatest("seq"),
        "view_count": count(),
        "first_ms": least(EVENT_MS),
        "last_ms": greatest(EVENT_MS),
    }
    views = _get_half_day_views(read_events(spark, data_dir))
    chunks = firing.chunks(views, ITEM_PANE, ARRIVAL_ORDER, 32, measures)
    return chunks.filter(col("view_count") == 32)


def item_views_after_rows_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an item's running count two seconds after every sixth view in its 12-hour window."""
    return firing.fire_on_count_with_delay(
        _get_half_day_views(read_events(spark, data_dir)),
        ITEM_PANE,
        EVENT_MS,
        {"view_count": count()},
        counter="view_count",
        n=6,
        delay=2 * SECOND,
    )


def item_views_every_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an hourly snapshot of each item's running view count in its 12-hour window."""
    views = _get_half_day_views(read_events(spark, data_dir))
    snapshots = firing.fire_on_interval(
        views, ITEM_PANE, EVENT_MS, HOUR, {"view_count": count()}
    )
    return snapshots.drop(firing.CLOSING)


def user_activity_every_6_rows_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit a user's cumulative hourly activity on every sixth event and at window close."""
    return replay(read_events(spark, data_dir), TIME_ORDER, early_counts.user_activity)


def category_views_every_32_reset_stream(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Emit 32-view chunks per category and 12-hour window, flushing the remainder at close."""
    return replay(
        read_events(spark, data_dir), TIME_ORDER, early_counts.category_chunks
    )


def custom_firing_rule_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an item's 12-hour count at 8 views, at each doubling, and at close if it has changed."""
    has_doubled = firing.on_doubling("view_count", first=8)
    rule = FiringRule(on_row=has_doubled, on_close=~has_doubled)
    events = read_item_log(spark, data_dir)
    return replay(events, TIME_ORDER, early_counts.item_views_by_rule, rule=rule)


def processing_time_early_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit updated hourly view counts on a one-second processing-time timer."""
    events = read_item_log(spark, data_dir)
    return replay(events, TIME_ORDER, early_counts.refreshed_item_views, every=SECOND)


def early_count_shortfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unreported views per item and 12-hour window when every sixth view overall fires."""
    events = flag_late(
        timed_events(read_events(spark, data_dir)), "seq", EVENT_MS, _HALF_DAY
    )
    views = _get_half_day_views(events.filter(~col(IS_LATE))).drop(EVENT_MS)
    running_counts = firing.running_aggregate_with_fire_flags(
        views, ITEM_PANE, ARRIVAL_ORDER, 6, {"so_far": count()}
    )
    reported_views = greatest(when(col(firing.FIRES), col("so_far")).otherwise(0))
    return (
        aggregate(
            running_counts,
            ITEM_PANE,
            {"reported_views": reported_views, "final_views": count()},
        )
        .withColumn("missing_views", col("final_views") - col("reported_views"))
        .filter(col("missing_views") > 0)
    )


def _get_half_day_views(events: DataFrame) -> DataFrame:
    return with_tumbling_window(page_views(events), EVENT_MS, _HALF_DAY).select(
        "seq", *ITEM_PANE, EVENT_MS
    )
