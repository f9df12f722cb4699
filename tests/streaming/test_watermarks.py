"""Tests for the operators backed by Spark's state store, called from user-defined jobs."""

from pyspark.sql.functions import count

from streamtally.streaming.timers import KeyedLogic, KeyedResult, process_keyed
from streamtally.streaming.watermarks import aggregate_stream_windows
from tests.support import Deployment, bag

SCHEMA = "key string, time bigint"


def test_sliding_windows_honour_watermark_delay_and_close_with_downstream_filter(
    spark, tmp_path
):
    def count_rows(stream, run):
        aggregates = {"n": count("*")}
        windows = aggregate_stream_windows(
            stream, run, ["key"], "time", 14, aggregates, slide=7, delay=5
        )
        return run.append(windows.filter("key = 'a'"), "windows")

    job = Deployment(spark, tmp_path, count_rows, SCHEMA)
    assert job.deliver([("a", -1), ("b", 11), ("a", None)]).run() == bag([("a", 0, 1)])
    assert job.deliver([("a", 6)]).finish() == bag(
        [("a", 0, 1), ("a", 7, 2), ("a", 14, 1)]
    )


def test_timers_fire_between_rows_and_can_register_new_timers(spark, tmp_path):
    def emit_two_reminders(stream, run):
        def on_timer(state, time):
            sent_count = state[0] + 1
            return KeyedResult(
                (sent_count,) if sent_count < 2 else None,
                time + 25,
                [(sent_count, time)],
            )

        logic = KeyedLogic(
            on_tick=lambda _, tick: KeyedResult((0,), tick.first_ms + 25),
            on_timer=on_timer,
            state_schema="sent int",
            result_schema="number int, time bigint",
        )
        return run.append(
            process_keyed(stream, run, ["key"], "time", 10, {}, logic), "reminders"
        )

    job = Deployment(spark, tmp_path, emit_two_reminders, SCHEMA)
    # The row at 24 cancels a timer even though its tick is still open when event time passes 25.
    assert not job.deliver([("a", 0), ("b", 0), ("a", 24), ("c", 27)]).run()
    assert job.deliver([("b", 30)]).run() == bag([("b", 1, 25)])
    remaining = [
        ("a", 1, 49),
        ("a", 2, 74),
        ("b", 1, 55),
        ("b", 2, 80),
        ("c", 1, 52),
        ("c", 2, 77),
    ]
    assert job.finish() == bag([("b", 1, 25), *remaining])
