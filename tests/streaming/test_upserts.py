"""Tests for the cost of upserting a small batch into a large table."""

from datetime import UTC, datetime

import pytest

from streamtally.jobs import feed, pairs, shop_events
from streamtally.sinks.versioned_table import MAX_LAYERS, VersionedTable
from streamtally.sources.lines import FEED_SCHEMA
from streamtally.sources.pairs import PAIR_SCHEMA
from streamtally.sources.shop import EVENT_SCHEMA
from tests.support import Deployment, bag, delete_last_commit, work_done

NUM_KEYS = 20_000
NOON = datetime(2024, 1, 1, 12, tzinfo=UTC)

# Each entry is (job, input schema, function that builds an input row for a key, count column).
JOBS = {
    "words": (
        feed.word_totals,
        FEED_SCHEMA,
        lambda key: (key, NOON, 1, f"w{key}"),
        "word_count",
    ),
    "pairs": (pairs.pair_totals, PAIR_SCHEMA, lambda key: (key, key, 1), "pair_count"),
    "visits": (
        shop_events.user_visits,
        EVENT_SCHEMA,
        lambda key: (key, key, 10, 100, "pv", key and 86_400 * (1 + key % 5)),
        "event_count",
    ),
}


@pytest.mark.parametrize("name", JOBS)
def test_small_upsert_avoids_full_scan_and_rewrite_and_is_idempotent(
    spark, tmp_path, name
):
    upsert_job, schema, make_row, count_col = JOBS[name]
    job = Deployment(spark, tmp_path, upsert_job, schema)
    job.deliver(map(make_row, range(NUM_KEYS))).start()
    with work_done(spark) as row_counts:
        job.deliver([make_row(0)]).start()
    assert 0 < row_counts.total() < 50

    delete_last_commit(job.checkpoint)
    table = VersionedTable(spark, job.deliver([make_row(0)]).start().path)
    assert bag(table.read().groupBy(count_col).count()) == bag(
        [(1, NUM_KEYS - 1), (3, 1)]
    )


def test_compaction_does_not_rewrite_much_larger_layer(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.upsert(spark.range(NUM_KEYS).selectExpr("id", "0 AS version"), ["id"], 0)
    versions = range(1, 2 * MAX_LAYERS + 1)
    for version in versions:
        updates_df = spark.range(1, numPartitions=1).selectExpr(
            f"id + {version % 5} AS id"
        )
        table.upsert(
            updates_df.selectExpr("id", f"{version} AS version"), ["id"], version
        )
    current_df = table.read()
    assert current_df.count() == NUM_KEYS
    assert bag(current_df.filter("version > 0")) == bag(
        (v % 5, v) for v in versions[-5:]
    )
    assert any("/version=0/" in file for file in current_df.inputFiles())
    assert (
        len({file.rpartition("/")[0] for file in current_df.inputFiles()}) <= MAX_LAYERS
    )
