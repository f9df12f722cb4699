"""Batch jobs that publish hourly top items from on-time views, then backfill late views."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from streamtally.functions.times import HOUR, epoch_day
from streamtally.operators.lateness import IS_LATE, flag_late
from streamtally.operators.measures import count
from streamtally.operators.ranking import RANK, top_n
from streamtally.operators.windows import WINDOW_END, aggregate_tumbling_windows
from streamtally.sinks.versioned_table import VersionedTable, publish_table
from streamtally.sources.shop import EVENT_MS, page_views, timed_events

_RANKING_KEY = [WINDOW_END, RANK]


def ranking_table(spark: SparkSession, output: str) -> VersionedTable:
    """Return the rankings table under the `output` directory, partitioned by day."""
    return VersionedTable(
        spark,
        f"{output}/rankings",
        "window_end bigint, place int, item_id bigint, view_count bigint",
        partition=epoch_day(col(WINDOW_END) - 1),
    )


def publish_on_time_ranking(
    events: DataFrame, output: str, *, top: int = 3
) -> VersionedTable:
    """Publish each hour's most viewed items, excluding views that arrived after window close."""
    flagged_events = flag_late(timed_events(events), "seq", EVENT_MS, HOUR)
    table = ranking_table(events.sparkSession, output)
    table.replace(_rank_items(flagged_events.filter(~col(IS_LATE)), top))
    return table


def repair_ranking(events: DataFrame, output: str, *, top: int = 3) -> VersionedTable:
    """Recompute the published rankings including late views, and write the diff to `changes`.

    Only changed daily partitions are overwritten, so a rerun leaves the rankings untouched.
    """
    table = ranking_table(events.sparkSession, output)
    new_aliases = {"item_id": "new_item_id", "view_count": "new_views"}
    old_aliases = {"item_id": "old_item_id", "view_count": "old_views"}
    joined = (
        table.read()
        .withColumnsRenamed(old_aliases)
        .join(
            _rank_items(events, top).withColumnsRenamed(new_aliases),
            _RANKING_KEY,
            "right",
        )
    )
    has_changed = struct(*old_aliases.values()) != struct(*new_aliases.values())
    changes = publish_table(joined.filter(has_changed), f"{output}/changes")

    corrections = (
        changes.read()
        .select(*_RANKING_KEY, *new_aliases.values())
        .toDF(*_RANKING_KEY, *new_aliases)
    )
    if changed_partitions := table.partitions_of(corrections):
        unchanged = table.read(changed_partitions).join(
            corrections, _RANKING_KEY, "anti"
        )
        table.replace(unchanged.unionByName(corrections), changed_partitions)
    return changes


def _rank_items(events: DataFrame, top: int) -> DataFrame:
    counts = aggregate_tumbling_windows(
        page_views(events), ["item_id"], EVENT_MS, HOUR, {"view_count": count()}
    )
    return top_n(counts, [WINDOW_END], "view_count", "item_id", top)
