"""Test output timing and state eviction in jobs that run user-defined functions."""

from datetime import UTC, datetime

from streamtally.functions.times import HOUR, MINUTE, SECOND
from streamtally.jobs import custom
from streamtally.operators.user_functions import Accumulator
from streamtally.sources.lines import FEED_SCHEMA
from streamtally.sources.shop import EVENT_SCHEMA
from streamtally.streaming.user_functions import RowLogic
from tests.support import Deployment, bag


def make_event(seq, event_sec, behavior="pv", *, user=1, item=10):
    return seq, user, item, 100, behavior, event_sec


def test_accumulator_survives_restart_and_is_evicted_on_window_close(spark, tmp_path):
    def make_line(seq, event_sec, text):
        return seq, datetime.fromtimestamp(event_sec, UTC), 1, text

    seq_accumulator = Accumulator(
        create=set,
        add=lambda acc, seq: acc | {seq},
        merge=set.union,
        result=lambda acc: (sorted(acc),),
        schema="seqs array<bigint>",
    )
    options = {"accumulator": seq_accumulator, "fields": ["seq"]}
    job = Deployment(spark, tmp_path, custom.accumulate_words, FEED_SCHEMA, **options)
    assert not job.deliver([make_line(1, 0, "to be to")]).run()
    published = job.deliver([make_line(2, 59, "to"), make_line(3, 60, "sleep")]).run()
    assert published == bag([("to", MINUTE, [1, 2]), ("be", MINUTE, [1])])
    assert bag(job.carried("states").select("word")) == bag([("sleep",)])


def test_window_function_runs_when_any_event_closes_window(spark, tmp_path):
    job = Deployment(spark, tmp_path, custom.apply_to_item_windows, EVENT_SCHEMA)
    assert not job.deliver(
        [
            make_event(1, 5, user=7),
            make_event(2, 5, user=3),
            make_event(3, 5, user=None),
        ]
    ).run()
    published = job.deliver(
        [make_event(4, 65, user=7), make_event(5, 3600, None, user=None)]
    ).run()
    assert published == bag([(10, HOUR, 7, 2, 60, 2, 4)])
    assert job.carried("open_panes").isEmpty()


def test_pending_timers_share_buffered_views_until_state_is_evicted(spark, tmp_path):
    job = Deployment(spark, tmp_path, custom.follow_users, EVENT_SCHEMA)
    job.deliver(
        [
            make_event(1, 0),
            make_event(2, 1800, "buy"),
            make_event(3, 1801, "buy", item=20),
        ]
    )
    assert not job.deliver([make_event(4, 3600, item=30)]).run()

    first_result = (1, 2, 10, 3600 * SECOND, [10], [30])
    second_result = (1, 3, 20, 3601 * SECOND, [], [30, 40])
    assert job.deliver([make_event(5, 3601, "fav", user=2)]).run() == bag(
        [first_result]
    )
    job.deliver([make_event(6, 3601, item=40), make_event(7, 7202, None, user=None)])
    assert job.run() == bag([first_result, second_result])
    assert job.carried("keys").isEmpty()


def test_timers_can_be_cancelled_and_set_by_other_timers(spark, tmp_path):
    def on_row(state, row):
        update_timer = state.cancel_timer if row.behavior == "buy" else state.set_timer
        update_timer(row.item_id * SECOND)
        return []

    def on_timer(state, timestamp):
        if timestamp == 10 * SECOND:
            state.set_timer(timestamp + 1)
        return [(timestamp,)]

    logic = RowLogic(["item_id", "behavior"], on_row, on_timer, "fired_at bigint")
    job = Deployment(spark, tmp_path, custom.follow_users, EVENT_SCHEMA, logic=logic)
    job.deliver(
        [
            make_event(1, 0),
            make_event(2, 0),
            make_event(3, 0, item=20),
            make_event(4, 0, item=30),
        ]
    )
    fired_timers = job.deliver([make_event(5, 20, "buy", item=20)]).finish()
    assert fired_timers == bag([(1, 10_000), (1, 10_001), (1, 30_000)])
