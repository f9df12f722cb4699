"""Schemas, readers and filters for the shop's user behavior event log."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, expr, from_json, get, lit, size, when

from streamtally.functions.columns import evaluate_once
from streamtally.functions.times import HOUR, SECOND, utc_millis
from streamtally.sources.files import read_table, stream_table

# `seq` is the arrival sequence number; `event_sec` is the producer's timestamp in epoch seconds.
EVENT_SCHEMA = "seq bigint, user_id bigint, item_id bigint, category_id int, behavior string, event_sec bigint"
EVENT_FIELDS = ("user_id", "item_id", "category_id", "behavior", "event_sec")
TRACKING_SCHEMA = "ts timestamp_ntz, event_type string, props string"

# Known behavior values. Matching is exact, so case and whitespace matter.
VIEW = "pv"
CART = "cart"
FAVORITE = "fav"
BUY = "buy"
BEHAVIORS = (VIEW, CART, FAVORITE, BUY)

EVENT_MS = "event_ms"
ARRIVAL_ORDER = ("seq",)
TIME_ORDER = ("event_sec", "seq")
ITEM_PANE = ("item_id", "window_end")

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the event log from the `user_behaviors` table."""
    return read_table(spark, data_dir, "user_behaviors", EVENT_SCHEMA)


def read_item_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the event log without user and category IDs, which view count replays need not copy."""
    return read_events(spark, data_dir).drop("user_id", "category_id")


def stream_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored event log with no ordering guarantee."""
    return stream_table(spark, data_dir, "user_behaviors", EVENT_SCHEMA)


def read_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the page views from the stored event log."""
    return page_views(read_events(spark, data_dir))


def with_event_time(events: DataFrame) -> DataFrame:
    """Add `event_ms`, the event time in the epoch milliseconds that operators expect."""
    return events.withColumn(EVENT_MS, col("event_sec") * SECOND)


def event_hour() -> Column:
    """Return the event time in whole hours since the epoch. Unlike `event_ms`, cannot overflow."""
    return expr(f"event_sec div {HOUR // SECOND}")


def timed_events(events: DataFrame) -> DataFrame:
    """Filter to events with a non-null timestamp and add `event_ms`."""
    return with_event_time(events.filter(col("event_sec").isNotNull()))


def filter_user_events(events: DataFrame) -> DataFrame:
    """Filter to timestamped events with a non-null `user_id`, regardless of behavior."""
    return timed_events(events).filter(col("user_id").isNotNull())


def filter_user_item_events(events: DataFrame) -> DataFrame:
    """Filter to timestamped events with a non-null `user_id` and `item_id`."""
    return filter_user_events(events).filter(col("item_id").isNotNull())


def is_view() -> Column:
    """Return a predicate that matches page views with a non-null `item_id`."""
    return (col("behavior") == VIEW) & col("item_id").isNotNull()


def page_views(events: DataFrame) -> DataFrame:
    """Filter to timestamped views with a non-null `item_id`. Resent events are not deduplicated."""
    return timed_events(events).filter(is_view())


def select_item_events(events: DataFrame) -> DataFrame:
    """Project timestamped events to the columns needed to advance time and count item views."""
    return timed_events(events).select("seq", "item_id", "behavior", EVENT_MS)


def read_tracked_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `item_id` and `event_ms` of views from the general tracking table, `events`.

    The item ID is the integer field `k` of the JSON object in `props`. Rows without it are dropped.
    """
    tracking_events = read_table(spark, data_dir, "events", TRACKING_SCHEMA)
    # Spark ignores trailing text after a JSON value. Wrapping it in an array makes that an error.
    wrapped_props = concat(lit("["), "props", lit(",null]"))
    parsed = from_json(wrapped_props, "array<struct<k: bigint>>", _STRICT_JSON_OPTIONS)
    item_id = when(size("parsed") == 2, get("parsed", 0)["k"])
    return (
        tracking_events.filter((col("event_type") == "view") & col("ts").isNotNull())
        .withColumn("parsed", evaluate_once(parsed))
        .select(item_id.alias("item_id"), utc_millis("ts").alias(EVENT_MS))
        .filter(col("item_id").isNotNull())
    )
