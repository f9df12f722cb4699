"""Tests for when the text streaming jobs emit their results."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime

import pytest

from streamtally.functions.times import MINUTE, SECOND
from streamtally.jobs import corpus, feed
from streamtally.sources.lines import CORPUS_SCHEMA, FEED_SCHEMA
from streamtally.streaming.runs import Until
from tests.support import Deployment, bag, delete_last_commit, write_table


def line(second, text, connection=1):
    return 0, datetime.fromtimestamp(second, UTC), connection, text


def check_condition_while_running(job, condition):
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(job.run, Until.STOPPED)
        deadline = time.monotonic() + 120
        while (
            not ((is_met := condition()) or future.done())
            and time.monotonic() < deadline
        ):
            time.sleep(0.2)
        for query in job.spark.streams.active:
            query.stop()
    return is_met


def test_word_counts_are_emitted_before_window_closes(spark, tmp_path):
    def extract_counts(rows):
        return sorted(
            (word, fire_at // SECOND, n) for word, _, fire_at, n, _ in rows.elements()
        )

    job = Deployment(spark, tmp_path, feed.live_word_count, FEED_SCHEMA)
    early_results = job.deliver([line(1, "To be"), line(5, "to sleep")]).run()
    assert extract_counts(early_results) == [("be", 4, 1), ("to", 4, 1)]
    assert extract_counts(job.deliver([line(58, "be")]).finish()) == [
        *(("be", second, 1 + (second == 60)) for second in range(4, 61, 4)),
        *(("sleep", second, 1) for second in range(8, 61, 4)),
        *(("to", second, 1 + (second > 4)) for second in range(4, 61, 4)),
    ]


def test_processing_time_counts_are_emitted_while_source_is_idle(spark, tmp_path):
    options = {"size": 2 * SECOND, "every": SECOND}
    job = Deployment(spark, tmp_path, feed.live_word_count, "line string", **options)
    job.deliver([("to be to",)])

    def has_published():
        files = (job.output / "word_counts").glob("batch=*/*.json")
        return any('"word_count":2' in file.read_text() for file in files)

    assert check_condition_while_running(job, has_published)


def test_word_at_gap_boundary_extends_session_across_batches(spark, tmp_path):
    job = Deployment(spark, tmp_path, feed.word_bursts, FEED_SCHEMA, at_least=2)
    assert not job.deliver([line(0, "a a"), line(4, "b")]).run()
    assert job.deliver([line(4, "a"), line(8.5, "c")]).run() == bag(
        [("a", 0, 4 * SECOND, 3)]
    )


def test_delayed_count_includes_all_words_at_fire_time(spark, tmp_path):
    job = Deployment(spark, tmp_path, feed.delayed_word_counts, FEED_SCHEMA)
    assert not job.deliver([line(1, "a a a a a a"), line(3, "b")]).run()
    assert job.deliver([line(3, "a"), line(4, "a")]).run() == bag(
        [("a", MINUTE, 3 * SECOND, 7)]
    )


def test_histogram_is_emitted_once_on_window_close(spark, tmp_path):
    job = Deployment(spark, tmp_path, feed.connection_histograms, FEED_SCHEMA)
    assert not job.deliver([line(1, "to be")]).run()
    published = job.deliver([line(59, "to"), line(60, "next")]).run()
    assert published == bag([(1, MINUTE, 3, '{"count":{"be":1,"to":2}}')])


def test_late_line_is_dropped_with_warning(spark, tmp_path, caplog):
    job = Deployment(spark, tmp_path, feed.top_long_words, FEED_SCHEMA)
    published = job.deliver([line(1, "perchance"), line(60, "perchance")]).run()
    assert job.deliver([line(2, "perchance")]).run() == published
    assert "dropped rows" in caplog.text


@pytest.mark.parametrize("word_job", [feed.top_long_words, feed.live_word_count])
def test_keeps_rows_within_watermark_and_reports_drops_while_running(
    spark, tmp_path, word_job
):
    job = Deployment(spark, tmp_path, word_job, FEED_SCHEMA, delay=10 * SECOND)
    job.deliver([line(69, "a")], [line(1, "perchance"), line(70, "a")], [line(71, "a")])
    job.deliver([line(2, "perchance slumber")])
    assert check_condition_while_running(
        job, lambda: any(job.output.glob("dropped_rows/batch=*"))
    )
    assert bag(
        spark.read.json(str(job.output / "dropped_rows")).select("row_count")
    ) == {(2,): 1}
    published = {value for row in job.run() for value in row}
    assert "perchance" in published
    assert "slumber" not in published


def test_historical_data_is_counted_once(spark, tmp_path):
    write_table(tmp_path, "history", [(1, "To be or not to be")], CORPUS_SCHEMA)
    options = {"history": str(tmp_path / "history.parquet")}
    job = Deployment(
        spark, tmp_path, feed.handed_over_word_counts, FEED_SCHEMA, **options
    )
    assert not job.deliver([line(1, "to sleep")]).run()
    first_minute = [("to", MINUTE, 1, 3), ("sleep", MINUTE, 1, 1)]
    assert job.deliver([line(60, None)]).run() == bag(first_minute)
    assert job.deliver([line(61, "to")]).finish() == bag(
        [*first_minute, ("to", 2 * MINUTE, 1, 4)]
    )


def test_long_words_are_routed_to_side_outputs_exactly_once(spark, tmp_path):
    job = Deployment(spark, tmp_path, corpus.short_word_counts, CORPUS_SCHEMA)
    job.deliver([(1, "To sleep, perchance")]).run()
    delete_last_commit(job.checkpoint)
    published = job.deliver([(2, " to dream")]).run()
    assert published == bag([(1, 0, "to", 1), (2, 0, "", 1), (2, 1, "to", 2)])
    assert bag(job.table("equalFive")) == bag([(1, 1, "sleep"), (2, 2, "dream")])
    assert bag(job.table("overFive")) == bag([(1, 2, "perchance")])


def test_stored_lines_keep_timestamps_after_restart(spark, tmp_path):
    job = Deployment(spark, tmp_path, corpus.stamp_lines, CORPUS_SCHEMA)
    stored = job.deliver([(1, None)]).run()
    delete_last_commit(job.checkpoint)
    assert [row[:2] for row in job.deliver([(2, "")]).run() - stored] == [(2, "")]
