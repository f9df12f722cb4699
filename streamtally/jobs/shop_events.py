"""Streaming jobs that clean, route, sessionize and alert on shop events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, every

from streamtally.functions.formats import histogram_json
from streamtally.functions.times import HOUR, MINUTE, format_utc_timestamp
from streamtally.operators.histograms import histogram_of_columns
from streamtally.operators.measures import Measures, count
from streamtally.operators.routing import Router
from streamtally.sinks.append_table import AppendTable, RoutedTables
from streamtally.sinks.versioned_table import VersionedTable
from streamtally.sources.shop import (
    BEHAVIORS,
    EVENT_FIELDS,
    EVENT_MS,
    EVENT_SCHEMA,
    VIEW,
    event_hour,
    timed_events,
    filter_user_events,
    with_event_time,
)
from streamtally.streaming.batches import MicroBatch, process_batches
from streamtally.streaming.deadlines import (
    DEADLINE,
    DeadlineRule,
    find_missed_deadlines,
)
from streamtally.streaming.runs import StreamRun
from streamtally.streaming.state import TotalsSpec
from streamtally.streaming.upserts import upsert_sessions

SESSION_GAP = 30 * MINUTE

PURCHASE_FOLLOWS_CART = DeadlineRule(
    ["user_id", "item_id"],
    request="behavior = 'cart'",
    response="behavior = 'buy'",
    limit=HOUR,
)

BEHAVIOR_ROUTER = Router(
    rules=[
        ("incomplete", "item_id IS NULL OR event_sec IS NULL"),
        ("views", "behavior = 'pv'"),
        ("purchases", "behavior = 'buy'"),
        ("interest", "behavior IN ('cart', 'fav')"),
    ],
    default="other",
)


def extract_page_views(events: DataFrame, run: StreamRun) -> AppendTable:
    """Append page views to a table, with the event time in milliseconds and as a UTC string."""
    views = with_event_time(events.filter(col("behavior") == VIEW))
    utc_time = format_utc_timestamp(EVENT_MS).alias("event_text")
    return run.append(
        views.select("seq", "user_id", "item_id", EVENT_MS, utc_time), "page_views"
    )


def drop_resent_events(events: DataFrame, run: StreamRun) -> AppendTable:
    """Deduplicate events, keeping the first occurrence no matter how late duplicates arrive.

    Within a micro-batch, the lowest `seq` is kept. Spark's state store retains every event.
    """
    output = run.table("events", EVENT_SCHEMA)
    seen = TotalsSpec(
        "events", events, EVENT_FIELDS, {"copies": count()}, period=event_hour()
    )

    def process_batch(batch: MicroBatch) -> None:
        batch.add_to(seen, batch.rows)
        batch.publish(
            output, deduplicate_new_events(batch.rows, batch.totals_before(seen))
        )

    process_batches(events, run, process_batch, totals=[seen])
    return output


def deduplicate_new_events(events: DataFrame, seen_events: DataFrame) -> DataFrame:
    """Return the fields and minimum `seq` of each distinct event that is not in `seen_events`."""
    combined = events.select("seq", *EVENT_FIELDS).unionByName(
        seen_events.select(*EVENT_FIELDS), allowMissingColumns=True
    )
    deduplicated = combined.groupBy(*EVENT_FIELDS).agg(
        F.min("seq").alias("seq"), every(col("seq").isNotNull()).alias("is_new")
    )
    return deduplicated.filter("is_new").drop("is_new")


def route_events(
    events: DataFrame, run: StreamRun, *, router: Router = BEHAVIOR_ROUTER
) -> RoutedTables:
    """Write each event, with all its columns, to the directory of the first matching route."""
    outputs = run.routed_tables(router.routes, events.schema)
    run.execute(router.assign(events).writeStream.foreachBatch(outputs.append))
    return outputs


def user_visits(
    events: DataFrame, run: StreamRun, *, gap: int = SESSION_GAP
) -> VersionedTable:
    """Sessionize events by user and upsert the sessions with their behavior histograms.

    Late events are never dropped: they may extend an existing session or merge two sessions.
    """
    return upsert_sessions(
        filter_user_events(events).select("user_id", "behavior", EVENT_MS),
        run,
        "visits",
        ["user_id"],
        EVENT_MS,
        gap,
        {"event_count": count(), **behavior_counts()},
        finish=lambda sessions: sessions.withColumn("payload", behavior_payload()),
    )


def abandoned_carts(
    events: DataFrame,
    run: StreamRun,
    *,
    expectation: DeadlineRule = PURCHASE_FOLLOWS_CART
) -> AppendTable:
    """Emit an alert for each item that a user adds to their cart but does not buy within an hour.

    Events must arrive in event-time order. One purchase resolves all of the user's pending cart
    events for that item. Pass a different `expectation` to monitor another pair of events.
    """
    output = run.table(
        "alerts", "seq bigint, user_id bigint, item_id bigint, alert_at bigint"
    )

    def process_batch(batch: MicroBatch) -> None:
        missed = find_missed_deadlines(batch, expectation, EVENT_MS, "seq")
        batch.publish(output, missed.withColumnRenamed(DEADLINE, "alert_at"))

    process_batches(
        timed_events(events), run, process_batch, order=[EVENT_MS], clock=EVENT_MS
    )
    return output


def behavior_counts() -> Measures:
    """Return an event count measure for each known behavior, keyed by behavior name."""
    return {behavior: count(col("behavior") == behavior) for behavior in BEHAVIORS}


def behavior_payload() -> Column:
    """Serialize the `behavior_counts` columns as a JSON histogram."""
    return histogram_json(histogram_of_columns(BEHAVIORS))
