"""User session and browsing queries. A session ends after 30 minutes of inactivity."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    collect_set,
    count_distinct,
    count_if,
    date_diff,
    explode,
    greatest,
    inline,
    least,
    struct,
    when,
)

from streamtally.functions.times import MINUTE, utc_date
from streamtally.jobs import custom, shop_events
from streamtally.jobs.shop_events import SESSION_GAP
from streamtally.operators.firing import fire_on_interval
from streamtally.operators.graphs import connected_components, page_rank
from streamtally.operators.measures import count, to_merge_measures
from streamtally.operators.ranking import top_n
from streamtally.operators.running import with_previous
from streamtally.operators.sessions import (
    CELL_START,
    SESSION_END,
    SESSION_START,
    with_session_bounds,
    aggregate_session_cells,
    summarize_sessions,
)
from streamtally.operators.skew import salted_join
from streamtally.sinks.scratch import materialize
from streamtally.sources.shop import (
    ARRIVAL_ORDER,
    BEHAVIORS,
    BUY,
    CART,
    EVENT_MS,
    FAVORITE,
    TIME_ORDER,
    VIEW,
    read_events,
    read_views,
    filter_user_events,
    filter_user_item_events,
)
from streamtally.streaming.replay import replay

# Two items are linked if they have at least _MIN_LINK_TRANSITIONS transitions between them, and
# these make up at least 1 / _MIN_LINK_SHARE of each item's total transitions.
_MIN_LINK_TRANSITIONS = 2
_MIN_LINK_SHARE = 20


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's sessions with their event, page view and distinct item counts."""
    events = with_session_bounds(
        filter_user_events(read_events(spark, data_dir)), EVENT_MS, SESSION_GAP
    )
    aggregations = [
        F.count("*").alias("event_count"),
        count_if(col("behavior") == VIEW).alias("view_count"),
        count_distinct("item_id").alias("item_count"),
    ]
    return summarize_sessions(events, ["user_id"], SESSION_GAP, ["seq"], aggregations)


def user_sessions_merge_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the table of sessions and their behavior histograms after merging in all events."""
    sessions = replay(
        read_events(spark, data_dir), ARRIVAL_ORDER, shop_events.user_visits
    )
    return sessions.drop(*BEHAVIORS)


def session_progress_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each session's running event count every ten minutes and once at session end."""
    interval = 10 * MINUTE
    measures = {"event_count": count()}
    events = with_session_bounds(
        filter_user_events(read_events(spark, data_dir)), EVENT_MS, SESSION_GAP
    )
    return fire_on_interval(
        aggregate_session_cells(events, ["user_id"], interval, measures),
        ["user_id", SESSION_START, SESSION_END],
        CELL_START,
        interval,
        to_merge_measures(measures),
        end=SESSION_END,
    ).drop(SESSION_END)


def cart_timeouts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each item that a user adds to the cart but does not buy within an hour."""
    return replay(read_events(spark, data_dir), TIME_ORDER, shop_events.abandoned_carts)


def custom_timers_purchase_trails_stream(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Find each buyer's views within 30 minutes of a purchase, using Python logic with timers."""
    trails = replay(read_events(spark, data_dir), TIME_ORDER, custom.follow_users)
    return trails.select(
        "seq", "user_id", "item_id", "fire_at", "items_before", "items_after"
    )


def user_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily retention for cohorts of users grouped by their first active day."""
    # Each user's set is bounded by the number of days in the log, and a cohort has one row per day.
    active_days = collect_set(utc_date(EVENT_MS))
    cohort_users = F.max("active_users").over(Window.partitionBy("cohort_day"))
    return (
        filter_user_events(read_events(spark, data_dir))
        .groupBy("user_id")
        .agg(active_days.alias("days"))
        .select(array_min("days").alias("cohort_day"), explode("days").alias("day"))
        .groupBy("cohort_day", date_diff("day", "cohort_day").alias("day_offset"))
        .agg(F.count("*").alias("active_users"))
        .withColumn("cohort_users", cohort_users)
        .withColumn("retention", col("active_users") / col("cohort_users"))
    )


def item_purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users at each funnel stage per item and day: view, cart or favorite, then buy."""
    behavior = col("behavior")
    event_sec = col("event_sec")
    journeys = (
        filter_user_item_events(read_events(spark, data_dir))
        .filter(behavior.isin(*BEHAVIORS))
        .groupBy("item_id", utc_date(EVENT_MS).alias("event_day"), "user_id")
        .agg(
            F.min(when(behavior == VIEW, event_sec)).alias("first_view"),
            # The size of this set is bounded by the number of seconds in a day.
            collect_set(when(behavior.isin(CART, FAVORITE), event_sec)).alias(
                "interests"
            ),
            F.max(when(behavior == BUY, event_sec)).alias("last_buy"),
        )
        .filter(col("first_view").isNotNull())
    )
    first_interest = array_min(
        F.filter("interests", lambda ts: ts >= col("first_view"))
    )
    return (
        journeys.withColumn("first_interest", first_interest)
        .groupBy("item_id", "event_day")
        .agg(
            F.count("*").alias("viewers"),
            F.count("first_interest").alias("interested"),
            count_if(col("last_buy") >= col("first_interest")).alias("buyers"),
        )
    )


def items_viewed_next(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three items that users view immediately after each item."""
    transitions = _moves(read_views(spark, data_dir)).toDF(
        "item_id", "next_item_id", "move_count"
    )
    return top_n(transitions, ["item_id"], "move_count", "next_item_id", 3)


def item_browse_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score item popularity by running PageRank on the item-to-item transition graph."""
    scores = page_rank(_moves(read_views(spark, data_dir)), iterations=20)
    return scores.withColumnRenamed("node", "item_id")


def item_browse_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each viewed item to a group of co-browsed items, with the group's size and views."""
    views = read_views(spark, data_dir)
    components = connected_components(_filter_strong_links(_moves(views)))
    items = materialize(
        views.groupBy("item_id")
        .agg(F.count("*").alias("view_count"))
        .join(components.withColumnRenamed("node", "item_id"), "item_id", "left")
        .withColumn("component", coalesce("component", "item_id"))
    )
    groups = items.groupBy("component").agg(
        F.min("item_id").alias("group_id"),
        F.count("*").alias("group_size"),
        F.sum("view_count").alias("group_views"),
    )
    return salted_join(items, groups, ["component"], ["item_id"]).drop(
        "component", "view_count"
    )


def _moves(views: DataFrame) -> DataFrame:
    """Count direct in-session view transitions from `source` to `target` items, as `weight`."""
    user_views = views.filter(col("user_id").isNotNull()).select(
        "user_id", EVENT_MS, "seq", "item_id"
    )
    previous = col("previous")
    return (
        with_previous(user_views, ["user_id"], [EVENT_MS, "seq"], ["item_id"])
        .filter(previous["item_id"] != col("item_id"))
        .filter(col(EVENT_MS) - previous[EVENT_MS] <= SESSION_GAP)
        .groupBy(previous["item_id"].alias("source"), col("item_id").alias("target"))
        .agg(F.count("*").alias("weight"))
    )


def _filter_strong_links(transitions: DataFrame) -> DataFrame:
    """Return item pairs whose undirected transition count meets the thresholds for both items."""
    both_directions = array(
        struct(col("source").alias("item"), col("target").alias("other")),
        struct(col("target").alias("item"), col("source").alias("other")),
    )
    pair_counts = materialize(
        transitions.select(inline(both_directions), "weight")
        .groupBy("item", "other")
        .agg(F.sum("weight").alias("moves"))
    )
    item_totals = pair_counts.groupBy("item").agg(F.sum("moves").alias("item_moves"))
    frequent_pairs = pair_counts.filter(col("moves") >= _MIN_LINK_TRANSITIONS)
    return (
        salted_join(frequent_pairs, item_totals, ["item"], ["other"])
        .filter(col("moves") * _MIN_LINK_SHARE >= col("item_moves"))
        .withColumns(
            {"source": least("item", "other"), "target": greatest("item", "other")}
        )
        .groupBy("source", "target")
        .agg(F.count("*").alias("ends_that_agree"))
        .filter(col("ends_that_agree") == 2)
    )
