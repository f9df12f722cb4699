"""Test output timing, side outputs and state eviction in the shop streaming jobs."""

import pytest

from streamtally.functions.times import HOUR, MINUTE, SECOND
from streamtally.jobs import (
    csv_ingest,
    early_counts,
    hot_items,
    late_events,
    ledger,
    shop_events,
)
from streamtally.sinks.versioned_table import VersionedTable
from streamtally.sources.shop import EVENT_SCHEMA
from streamtally.sources.shop_csv import RECORDED_SCHEMA
from streamtally.streaming.deadlines import DeadlineRule
from streamtally.streaming.firing import FiringRule
from tests.support import Deployment, bag, delete_last_commit, work_done


def make_event(seq, event_sec, behavior="pv", *, user=1, item=10):
    return seq, user, item, 100, behavior, event_sec


def test_hourly_window_is_published_when_any_valid_event_closes_it(spark, tmp_path):
    job = Deployment(spark, tmp_path, hot_items.hourly_item_views, RECORDED_SCHEMA)
    # The malformed line is synthetic test data.
    first_file = [
        (1, "a", "1,10,100,pv,5"),
        (2, "a", "1,10,100,pv,5"),
        (3, "a", "?,10,1,pv,9999"),
    ]
    assert not job.deliver(first_file).run()

    second_file = [(4, "b", "1,10,100,buy,3600"), (5, "b", "1,10,100,pv,7")]
    assert job.deliver(first_file + second_file).run() == bag([(10, HOUR, 2)])
    assert job.carried("open_panes").isEmpty()
    assert bag(job.table("quarantine")) == bag([(*first_file[2], "bad_user")])


def test_files_are_processed_regardless_of_age(spark, tmp_path):
    job = Deployment(spark, tmp_path, hot_items.item_view_totals, EVENT_SCHEMA)
    job.deliver([make_event(1, 0)]).run()
    assert job.deliver([make_event(2, 1)], days_old=30).run() == bag([(10, HOUR, 2, 2)])


def test_skips_only_previously_seen_lines(spark, tmp_path):
    def make_lines(*seqs):
        return [(seq, "a", f"1,10,100,pv,{seq}") for seq in seqs]

    job = Deployment(spark, tmp_path, csv_ingest.ingest_events, RECORDED_SCHEMA)
    job.deliver(make_lines(1, 9), make_lines(1, 9), make_lines(5, 6, 9, 10)).run()
    delete_last_commit(job.checkpoint)
    assert job.deliver(make_lines(5, 6)).run() == bag(
        make_event(seq, seq) for seq in (1, 9, 10)
    )
    assert bag(job.table("out_of_order").select("seq", "file_name", "line")) == bag(
        make_lines(5, 6)
    )


def test_ledger_accounts_for_every_delivered_line(spark, tmp_path):
    job = Deployment(spark, tmp_path, ledger.ingest_with_ledger, RECORDED_SCHEMA)
    # The malformed line is synthetic test data.
    first_file = [
        (1, "a", "1,10,100,pv,5"),
        (3, "a", "?"),
        (4, "a", "1,10,100,buy,3600"),
    ]
    assert job.deliver(first_file).run() == bag([("a", 3, 0, 1, 0, 0, 2, 0)])

    second_file = [
        (2, "b", "2,10,100,pv,9"),
        (5, "b", "01,10,100,pv,5"),
        (6, "b", "1,10,100,pv,6"),
    ]
    counts = job.deliver(second_file + second_file[-1:], first_file).run()
    assert counts == bag([("a", 6, 3, 1, 0, 0, 2, 0), ("b", 4, 1, 0, 1, 1, 0, 1)])
    assert bag(job.table("events").select("seq")) == bag([(1,), (4,)])
    quarantine_reasons = bag(job.table("quarantine").select("seq", "fate"))
    assert quarantine_reasons == bag([(3, "invalid"), (5, "resent"), (6, "late")])
    assert bag(job.table("out_of_order").select("seq")) == bag([(2,)])


@pytest.mark.parametrize(
    ("view_job", "options"),
    [
        (hot_items.sliding_hot_items, {}),
        (hot_items.early_leaderboard, {}),
        (hot_items.heavy_items, {}),
        (early_counts.category_chunks, {}),
        (early_counts.item_views_by_rule, {"rule": FiringRule("false", "true")}),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_non_view_event_closes_windows(spark, tmp_path, view_job, options):
    job = Deployment(spark, tmp_path, view_job, EVENT_SCHEMA, **options)
    published = job.deliver([make_event(1, 0)], [make_event(2, 25 * 3600, "buy")]).run()
    assert published
    assert job.finish() == published


def test_non_view_event_evicts_idle_items(spark, tmp_path):
    job = Deployment(spark, tmp_path, hot_items.running_item_views, EVENT_SCHEMA)
    job.deliver([make_event(1, 0)], [make_event(2, 3601, "buy")]).run()
    assert job.carried("active_keys").isEmpty()


@pytest.mark.parametrize(
    "ranking_job", [hot_items.sliding_hot_items, hot_items.early_leaderboard]
)
def test_windows_are_not_computed_until_batch_crosses_boundary(
    spark, tmp_path, ranking_job
):
    job = Deployment(spark, tmp_path, ranking_job, EVENT_SCHEMA)
    job.deliver(make_event(item, 1, item=item) for item in range(1000)).start()
    with work_done(spark) as row_counts:
        job.deliver([make_event(1000, 299)]).start()
    assert row_counts["shuffled"] < 1010
    assert not (job.output / "rankings").exists()
    assert job.deliver([make_event(1001, 300)]).run().total() == 3


def test_shared_counter_survives_restart_and_window_close_publishes_nothing(
    spark, tmp_path
):
    job = Deployment(spark, tmp_path, early_counts.early_item_views, RECORDED_SCHEMA)
    lines = [
        (seq, "a", f"1,{item},100,pv,0")
        for seq, item in enumerate([1, 2, 1, 3, 3, 1, 2])
    ]
    assert not job.deliver(lines[:4]).run()
    expected = bag([(5, 1, 12 * HOUR, 3, "item:1, count:3,43200000")])
    assert job.deliver(lines[4:]).run() == expected
    assert job.finish() == expected


def test_routes_late_events_to_side_output_and_others_to_main_output(spark, tmp_path):
    job = Deployment(spark, tmp_path, late_events.split_late_events, EVENT_SCHEMA)
    job.deliver([make_event(1, 3700)]).run()
    late_rows = job.deliver(
        [make_event(2, 3600), make_event(3, 3599), make_event(4, None)]
    ).run()
    assert late_rows == bag([(*make_event(3, 3599), HOUR, 3_699_999)])
    assert bag(job.table("main").select("seq")) == bag([(1,), (2,), (4,)])


def test_late_views_are_counted_within_watermark_delay_then_reported_as_dropped(
    spark, tmp_path
):
    job = Deployment(spark, tmp_path, late_events.delayed_item_views, EVENT_SCHEMA)
    assert not job.deliver(
        [make_event(1, 0), make_event(2, 3899, "buy"), make_event(3, 1)]
    ).run()
    assert job.deliver([make_event(4, 3900, None), make_event(5, 2)]).run() == bag(
        [(10, HOUR, 2)]
    )
    assert bag(job.table("dropped_views")) == bag([(HOUR, 1)])


def test_revisions_stop_and_state_is_evicted_after_allowed_lateness(spark, tmp_path):
    job = Deployment(spark, tmp_path, late_events.revised_item_views, EVENT_SCHEMA)
    expected = bag([(10, HOUR, 0, 1, None), (10, HOUR, 1, 2, 3), (20, HOUR, 1, 1, 4)])
    first_batch = [
        make_event(1, 0),
        make_event(2, 7199, "fav"),
        make_event(3, 5),
        make_event(4, 5, item=20),
    ]
    assert job.deliver(first_batch).run() == expected
    assert job.deliver([make_event(5, 7200, "fav"), make_event(6, 5)]).run() == expected
    assert job.carried("open_panes").isEmpty()


def test_buffered_event_is_published_once_watermark_passes_it(spark, tmp_path):
    job = Deployment(spark, tmp_path, late_events.reorder_user_events, EVENT_SCHEMA)
    assert not job.deliver([make_event(1, 20), make_event(2, 309, user=None)]).run()
    published = job.deliver(
        [make_event(3, 9), make_event(4, 8), make_event(5, 320)]
    ).run()
    assert published == bag([(3, 1, 9, 1, None), (1, 1, 20, 2, 11)])
    assert bag(job.table("too_late")) == bag([(4, 1, 8)])
    assert bag(job.carried("waiting_rows").select("seq")) == bag([(5,)])


def test_activity_is_published_early_and_on_window_close(spark, tmp_path):
    job = Deployment(spark, tmp_path, early_counts.user_activity, EVENT_SCHEMA, nth=2)
    early_row = (1, HOUR, 2, False, 1, 5, 6)
    final_row = (1, HOUR, 2, True, 1, 5, 6)
    assert job.deliver([make_event(1, 5)], [make_event(2, 6, "buy")]).run() == bag(
        [early_row]
    )
    assert job.deliver([make_event(3, 3600, user=2)]).run() == bag(
        [early_row, final_row]
    )
    assert bag(job.carried("open_panes").select("user_id")) == bag([(2,)])


def test_chunk_is_published_as_soon_as_it_is_full(spark, tmp_path):
    job = Deployment(
        spark, tmp_path, early_counts.category_chunks, EVENT_SCHEMA, chunk=2
    )
    full_chunk = (100, 12 * HOUR, 1, 2, 5, 6, 1)
    partial_chunk = (100, 12 * HOUR, 2, 1, 7, 7, 3)
    assert job.deliver(
        [make_event(2, 5)], [make_event(1, 6), make_event(3, 7)]
    ).run() == bag([full_chunk])
    assert job.finish() == bag([full_chunk, partial_chunk])


def test_leaderboard_is_published_periodically_while_window_is_open(spark, tmp_path):
    job = Deployment(spark, tmp_path, hot_items.early_leaderboard, EVENT_SCHEMA)
    published = job.deliver([make_event(1, 0), make_event(2, 600, item=5)]).run()
    assert published == bag(
        [(HOUR, 5 * MINUTE, 1, 10, 1), (HOUR, 10 * MINUTE, 1, 10, 1)]
    )


def test_counts_are_refreshed_when_event_time_does_not_advance(spark, tmp_path):
    job = Deployment(spark, tmp_path, early_counts.refreshed_item_views, EVENT_SCHEMA)
    published = job.deliver([make_event(1, 5)], [make_event(2, 5)]).run()
    assert sorted(row[:3] for row in published) == [(10, HOUR, 1), (10, HOUR, 2)]


def test_refreshes_respect_trigger_interval_while_processing_backlog(spark, tmp_path):
    interval_ms = 3 * SECOND
    job = Deployment(
        spark,
        tmp_path,
        early_counts.refreshed_item_views,
        EVENT_SCHEMA,
        every=interval_ms,
    )
    published = job.deliver(*([make_event(seq, 5)] for seq in range(4))).run()
    assert (
        len({int(row[-1].timestamp() * SECOND) // interval_ms for row in published})
        == 4
    )


def test_item_state_expires_only_after_timeout_is_exceeded(spark, tmp_path):
    job = Deployment(spark, tmp_path, hot_items.running_item_views, EVENT_SCHEMA)
    job.deliver(
        [make_event(1, 0), make_event(2, 3600, item=20)],
        [make_event(3, 3600), make_event(4, 7201, item=20)],
    )
    assert job.run() == bag([(1, 10, 1), (2, 20, 1), (3, 10, 2), (4, 20, 1)])
    assert bag(job.carried("active_keys").select("item_id")) == bag([(20,)])


def test_abandoned_cart_alert_is_published_only_after_deadline(spark, tmp_path):
    job = Deployment(spark, tmp_path, shop_events.abandoned_carts, EVENT_SCHEMA)
    cart_events = [make_event(1, 0, "cart"), make_event(2, 0, "cart", item=20)]
    assert not job.deliver([*cart_events, make_event(3, 3600)]).run()
    assert job.deliver([make_event(4, 3600, "buy"), make_event(5, 3601)]).run() == bag(
        [(2, 1, 20, HOUR)]
    )
    assert bag(job.carried("recent_rows").select("seq")) == bag([(4,)])


def test_abandoned_carts_accepts_custom_deadline_rule(spark, tmp_path):
    cart_after_fav_rule = DeadlineRule(
        ["user_id"], "behavior = 'fav'", "behavior = 'cart'", MINUTE
    )
    options = {"expectation": cart_after_fav_rule}
    job = Deployment(
        spark, tmp_path, shop_events.abandoned_carts, EVENT_SCHEMA, **options
    )
    job.deliver(
        [
            make_event(1, 0, "fav"),
            make_event(2, 0, "fav", user=2),
            make_event(3, 60, "cart", item=20),
        ]
    )
    assert job.deliver([make_event(4, 61, user=None)]).run() == bag(
        [(2, 2, 10, MINUTE)]
    )


def test_late_event_merges_sessions_across_days_without_rewriting_other_partitions(
    spark, tmp_path
):
    job = Deployment(spark, tmp_path, shop_events.user_visits, EVENT_SCHEMA)
    assert (
        job.deliver(
            [make_event(1, 84_000), make_event(2, 87_600), make_event(3, 900_000)]
        )
        .run()
        .total()
        == 3
    )
    sessions = job.deliver([make_event(4, 85_800, "buy")]).run()
    assert sorted((*row[1:4], row[-1]) for row in sessions.elements()) == [
        (84_000 * SECOND, 89_400 * SECOND, 3, '{"count":{"buy":1,"pv":2}}'),
        (900_000 * SECOND, 901_800 * SECOND, 1, '{"count":{"pv":1}}'),
    ]
    assert spark.read.parquet(str(job.output / "visits" / "version=1")).count() == 1


def test_upsert_rewrites_only_affected_day_partitions(spark, tmp_path):
    job = Deployment(spark, tmp_path, hot_items.item_view_totals, EVENT_SCHEMA)
    totals = job.deliver(
        [make_event(1, 0), make_event(2, 90_000)], [make_event(3, 1)]
    ).run()
    assert totals == bag([(10, HOUR, 2, 3), (10, 26 * HOUR, 1, 2)])
    table = VersionedTable(spark, str(job.output / "item_views"))
    assert table.superseded() == [f"{table.path}/version=0/part=0"]


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    items = [-1 if n % 90 == 0 else -2 if n % 210 == 1 else n for n in range(60_000)]
    views = [make_event(n, n // 10, item=item) for n, item in enumerate(items)]
    job = Deployment(spark, tmp_path, hot_items.heavy_items, EVENT_SCHEMA)
    ((_, item, estimate, total),) = job.deliver(views[:25_000], views[25_000:]).finish()
    assert (item, total) == (-1, 60_000)
    assert 0 <= estimate - items.count(-1) <= 0.0025 * total
