"""Queries on out-of-order events.

A row's *max event time* is the greatest event time among the rows with a smaller `seq`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    min_by,
    percentile_approx,
    struct,
)

from streamtally.functions.numbers import floor_div
from streamtally.functions.times import HOUR, SECOND
from streamtally.jobs import late_events, ranking_repair
from streamtally.operators.lateness import (
    IS_LATE,
    MAX_EVENT_TIME,
    get_first_arrivals,
    flag_late,
    with_max_event_time,
    with_max_event_time_from_arrivals,
)
from streamtally.operators.measures import count, least
from streamtally.operators.running import running
from streamtally.operators.windows import (
    WINDOW_END,
    aggregate_tumbling_windows,
    with_tumbling_window,
)
from streamtally.sinks.scratch import materialize, create_scratch_directory
from streamtally.sources.shop import (
    ARRIVAL_ORDER,
    EVENT_MS,
    is_view,
    read_events,
    read_item_log,
    timed_events,
)
from streamtally.streaming.replay import replay

_CANDIDATE_DELAYS_SEC = (0, 10, 60, 300, 3600, 43200)
_PERCENTILES = (50, 75, 90, 95, 99)


def ascending_time_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each out-of-order event with its lag behind the max event time, in seconds."""
    events = timed_events(read_events(spark, data_dir))
    return (
        with_max_event_time(events, "seq", EVENT_MS)
        .select(
            "seq", "event_sec", floor_div(MAX_EVENT_TIME, SECOND).alias("newest_sec")
        )
        .withColumn("lag_sec", col("newest_sec") - col("event_sec"))
        .filter(col("lag_sec") > 0)
    )


def approx_lateness_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate lag quantiles for out-of-order events to help choose a watermark delay."""
    probabilities = [percentile / 100 for percentile in _PERCENTILES]
    summary = ascending_time_violations(spark, data_dir).agg(
        lit(list(_PERCENTILES)).alias("percent_level"),
        percentile_approx("lag_sec", probabilities, 10_000).alias("lag_sec"),
        F.count("*").alias("lag_count"),
    )
    return summary.select(inline(arrays_zip("percent_level", "lag_sec")), "lag_count")


def watermark_window_closings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hourly window's closing event, watermark at close, and on-time and late counts."""
    events = flag_late(
        timed_events(read_events(spark, data_dir)), "seq", EVENT_MS, HOUR
    )
    hourly_stats = materialize(
        with_tumbling_window(events, EVENT_MS, HOUR)
        .groupBy(WINDOW_END)
        .agg(
            F.min("seq").alias("seq"),
            min_by(EVENT_MS, "seq").alias(EVENT_MS),
            count_if(~col(IS_LATE)).alias("on_time_rows"),
            count_if(IS_LATE).alias("late_rows"),
        )
        .withColumn("latest_first", -col(WINDOW_END))
    )
    # A window is closed by the first event to arrive for any later window.
    measures = {"closer": least(struct("seq", EVENT_MS))}
    return running(
        hourly_stats, [], ["latest_first"], measures, inclusive=False
    ).select(
        WINDOW_END,
        col("closer.seq").alias("closed_by_seq"),
        (col("closer")[EVENT_MS] - 1).alias("watermark_ms"),
        "on_time_rows",
        "late_rows",
    )


def late_loss_by_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the dropped views and affected hourly counts for each candidate watermark delay."""
    events = timed_events(read_events(spark, data_dir))
    views = flag_late(events, "seq", EVENT_MS, HOUR).filter(is_view())
    # Only views that are late with a zero watermark delay can be dropped.
    late_views = with_max_event_time_from_arrivals(
        materialize(views.filter(IS_LATE).select("seq", "item_id", EVENT_MS)),
        materialize(get_first_arrivals(events, "seq", EVENT_MS)),
        "seq",
        EVENT_MS,
    )
    lateness_ms = col(MAX_EVENT_TIME) - col(WINDOW_END)
    loss_measures = {
        f"lost_{delay_sec}": count(lateness_ms >= delay_sec * SECOND)
        for delay_sec in _CANDIDATE_DELAYS_SEC
    }
    window_losses = aggregate_tumbling_windows(
        late_views, ["item_id"], EVENT_MS, HOUR, loss_measures
    )
    total_views = lit(events.filter(is_view()).count()).cast("bigint")

    def summarize_loss(delay_sec: int) -> Column:
        lost_views = col(f"lost_{delay_sec}")
        return struct(
            lit(delay_sec).alias("delay_sec"),
            total_views.alias("total_views"),
            coalesce(F.sum(lost_views), lit(0)).alias("lost_views"),
            count_if(lost_views > 0).alias("affected_counts"),
        )

    summary = window_losses.agg(
        array(*map(summarize_loss, _CANDIDATE_DELAYS_SEC)).alias("outcomes")
    )
    return summary.select(inline("outcomes"))


def hot_items_late_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranks in the published hourly top three that change when late views are counted."""
    events = read_events(spark, data_dir)
    output_dir = create_scratch_directory(spark, "repair").path
    ranking_repair.publish_on_time_ranking(events, output_dir)
    return ranking_repair.repair_ranking(events, output_dir).read()


def late_rows_side_output_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit events that arrive after their hourly window closes, with the watermark on arrival."""
    return replay(
        read_events(spark, data_dir), ARRIVAL_ORDER, late_events.split_late_events
    )


def item_views_bounded_delay_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hourly views per item with a five-minute watermark delay."""
    return replay(
        read_item_log(spark, data_dir), ARRIVAL_ORDER, late_events.delayed_item_views
    )


def item_views_late_refire_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit hourly item views at window close, then an update for each view up to an hour late."""
    return replay(
        read_item_log(spark, data_dir), ARRIVAL_ORDER, late_events.revised_item_views
    )


def events_in_time_order_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit the full events that a five-minute buffer can sort by event time for downstream jobs."""
    return replay(read_events(spark, data_dir), ARRIVAL_ORDER, late_events.order_events)


def user_events_reorder_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each user's events in event-time order after buffering the stream for five minutes."""
    return replay(
        read_events(spark, data_dir), ARRIVAL_ORDER, late_events.reorder_user_events
    )
