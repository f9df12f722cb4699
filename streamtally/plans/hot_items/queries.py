"""Queries that rank items by page views. Ties are always broken by the smaller item ID."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, coalesce, col, lit, struct

from streamtally.functions.formats import REPORT_STYLES
from streamtally.functions.times import HOUR
from streamtally.jobs import hot_items
from streamtally.operators.measures import aggregate, count
from streamtally.operators.ranking import RANK, top_n
from streamtally.operators.skew import salted_join
from streamtally.operators.windows import (
    WINDOW_END,
    aggregate_tumbling_windows,
    with_tumbling_window,
)
from streamtally.plans.view_counts import count_hourly_views, get_top_three_items
from streamtally.sinks.scratch import materialize
from streamtally.sources.shop import (
    ARRIVAL_ORDER,
    EVENT_MS,
    ITEM_PANE,
    TIME_ORDER,
    read_item_log,
    read_tracked_views,
    read_views,
)
from streamtally.sources.shop_csv import read_recorded_lines
from streamtally.streaming.replay import replay

_HEAVY_USER_VIEW_THRESHOLD = 100


def hot_items_top3(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most viewed items per hour."""
    return get_top_three_items(count_hourly_views(read_views(spark, data_dir)))


def hot_items_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit a text report of each hour's top three items from the CSV stream."""
    return replay(
        read_recorded_lines(spark, data_dir), ARRIVAL_ORDER, hot_items.hot_items_report
    )


def events_hot_items_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly top three from the general tracking table, with English report lines."""
    style = REPORT_STYLES["en"]
    ranked = get_top_three_items(
        count_hourly_views(read_tracked_views(spark, data_dir))
    )
    return ranked.withColumns(
        {"heading": style.heading(WINDOW_END), "report_line": style.line(RANK)}
    )


def hot_items_sliding_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit the three most viewed items in a one-hour window that slides every five minutes."""
    return replay(
        read_item_log(spark, data_dir), TIME_ORDER, hot_items.sliding_hot_items
    )


def hot_items_early_leaderboard_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit the current hour's provisional top three items every five minutes."""
    return replay(
        read_item_log(spark, data_dir), TIME_ORDER, hot_items.early_leaderboard
    )


def hot_item_lead_changes_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each view that changes the top-ranked item in its hourly window."""
    return replay(read_item_log(spark, data_dir), ARRIVAL_ORDER, hot_items.lead_changes)


def approx_hot_items_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters (items with over 1% of a 12-hour window's views) using bounded state."""
    return replay(read_item_log(spark, data_dir), TIME_ORDER, hot_items.heavy_items)


def hot_items_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three items per category and 12-hour window, with their share of its views."""
    views = read_views(spark, data_dir).filter(col("category_id").isNotNull())
    measures = {"view_count": count()}
    counts = aggregate_tumbling_windows(
        views, ["category_id", "item_id"], EVENT_MS, 12 * HOUR, measures
    )
    group_keys = ["category_id", WINDOW_END]
    totals = counts.groupBy(*group_keys).agg(
        F.sum("view_count").alias("category_views")
    )
    return (
        top_n(counts, group_keys, "view_count", "item_id", 3)
        .join(totals, group_keys)
        .withColumn("view_share", col("view_count") / col("category_views"))
        .drop("category_views")
    )


def hot_items_without_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly top three items, excluding users with more than 100 views in that hour."""
    views = with_tumbling_window(read_views(spark, data_dir), EVENT_MS, HOUR)
    user_hour_keys = ["user_id", WINDOW_END]
    # Materialize so that Spark knows the table's actual size and can broadcast it if it is small.
    heavy_users = materialize(
        views.filter(col("user_id").isNotNull())
        .groupBy(*user_hour_keys)
        .agg(F.count("*").alias("crawled"))
        .filter(col("crawled") > _HEAVY_USER_VIEW_THRESHOLD)
    )
    is_heavy_user = col("crawled").isNotNull()
    counts = aggregate(
        salted_join(views, heavy_users, user_hour_keys, ["seq"], "left"),
        ITEM_PANE,
        {"view_count": count(~is_heavy_user), "removed_views": count(is_heavy_user)},
    )
    return get_top_three_items(counts.filter(col("view_count") > 0))


def hot_item_rank_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly top three items with their rank and view count in the previous hour."""
    counts = materialize(count_hourly_views(read_views(spark, data_dir)))
    previous_counts = counts.select(
        "item_id",
        (col(WINDOW_END) + HOUR).alias(WINDOW_END),
        col("view_count").alias("previous_views"),
    )
    top_items = materialize(
        get_top_three_items(counts).join(previous_counts, list(ITEM_PANE), "left")
    )

    # Compute rank by counting items with an equal or greater sort key, which avoids a per-hour
    # sort. Bitwise NOT reverses the ID order and, unlike negation, cannot overflow.
    sort_key = struct("previous_views", bitwise_not("item_id").alias("tie_break"))
    previously_viewed = top_items.filter(col("previous_views").isNotNull())
    top_item_sort_keys = previously_viewed.select(
        WINDOW_END, RANK, sort_key.alias("standing")
    )
    previous_ranks = (
        salted_join(previous_counts, top_item_sort_keys, [WINDOW_END], ["item_id"])
        .filter(sort_key >= col("standing"))
        .groupBy(WINDOW_END, RANK)
        .agg(F.count("*").alias("previous_place"))
    )
    return top_items.join(previous_ranks, [WINDOW_END, RANK], "left").select(
        WINDOW_END,
        RANK,
        "item_id",
        "view_count",
        "previous_place",
        coalesce("previous_views", lit(0)).alias("previous_views"),
    )


def hot_item_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each streak of consecutive hours in which an item ranks in the top three."""
    # Gaps and islands: with at most one row per item and hour, hour - row number is fixed per streak.
    row_number = F.row_number().over(Window.partitionBy("item_id").orderBy(WINDOW_END))
    return (
        hot_items_top3(spark, data_dir)
        .withColumn("streak", col(WINDOW_END) - row_number.cast("bigint") * HOUR)
        .groupBy("item_id", "streak")
        .agg(
            F.min(WINDOW_END).alias("first_window_end"),
            F.max(WINDOW_END).alias("last_window_end"),
            F.count("*").alias("hour_count"),
            F.min(RANK).alias("best_place"),
            F.sum("view_count").alias("view_count"),
        )
        .drop("streak")
    )
