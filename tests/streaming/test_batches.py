"""Test the state, recovery and ordering guarantees shared by all micro-batch jobs."""

import os
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from streamtally.jobs import hot_items, pairs
from streamtally.sinks.folders import ManagedDirectory
from streamtally.sources.pairs import PAIR_SCHEMA
from streamtally.sources.shop import EVENT_SCHEMA
from streamtally.streaming.batches import RETAINED_BATCHES
from streamtally.streaming.replay import BATCHES_CONF, replay, write_ordered_files
from streamtally.streaming.runs import Until
from tests.support import Deployment, bag, create_df, setting, work_done


def test_totals_survive_cleanup_of_old_batch_directories(spark, tmp_path):
    job = Deployment(spark, tmp_path, pairs.running_pair_sums, PAIR_SCHEMA)
    filler_batches = [[(seq, 9, 1)] for seq in range(2, RETAINED_BATCHES + 5)]
    published = job.deliver([(1, 4, 10)], *filler_batches, [(99, 4, -3)]).run()
    assert published == bag(
        [
            (1, 4, 4, 10),
            (99, 4, 8, 7),
            *((n + 1, 9, 9 * n, n) for n in range(1, len(filler_batches) + 1)),
        ]
    )
    assert len(list((job.checkpoint / "carried").iterdir())) == RETAINED_BATCHES + 1
    assert (
        len(list((job.checkpoint / "additions" / "totals").iterdir()))
        == RETAINED_BATCHES
    )


@pytest.mark.parametrize(
    ("running_job", "expected"),
    [(pairs.running_best_pairs, (7, 7)), (pairs.reduce_pairs, (8,))],
    ids=["measures", "reducer"],
)
def test_small_batch_does_not_scan_all_state_keys(
    spark, tmp_path, running_job, expected
):
    job = Deployment(spark, tmp_path, running_job, PAIR_SCHEMA)
    job.deliver((key, key, key) for key in range(200_000)).start()
    with work_done(spark) as row_counts:
        output = job.deliver([(200_000, 7, 9)]).start()
    assert 0 < row_counts.total() < 50
    assert bag(output.read().filter("seq = 200000")) == bag([(200_000, 7, *expected)])


def test_batch_closing_no_windows_does_not_rewrite_window_state(spark, tmp_path):
    job = Deployment(
        spark, tmp_path, hot_items.sliding_hot_items, EVENT_SCHEMA, slide=3_600_000
    )
    job.deliver((item, 1, item, 1, "pv", 1) for item in range(5000)).start()
    with work_done(spark) as row_counts:
        job.deliver([(5000, 1, 77, 1, "pv", 2)]).start()
    assert 0 < row_counts.total() < 50
    assert job.finish() == bag(
        [(3_600_000, 1, 77, 2), (3_600_000, 2, 0, 1), (3_600_000, 3, 1, 1)]
    )


def test_window_state_layers_survive_cleanup_and_are_compacted(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "streamtally.streaming.batches.MOST_LAYERS", RETAINED_BATCHES + 2
    )
    job = Deployment(
        spark, tmp_path, hot_items.sliding_hot_items, EVENT_SCHEMA, slide=3_600_000
    )
    view_batches = [[(seq, 1, 10, 1, "pv", seq)] for seq in range(RETAINED_BATCHES + 5)]
    assert job.deliver(*view_batches).finish() == bag(
        [(3_600_000, 1, 10, len(view_batches))]
    )
    assert not (job.checkpoint / "carried" / "batch=0").exists()


def test_totals_survive_empty_batch_with_auto_broadcast_disabled(spark, tmp_path):
    job = Deployment(spark, tmp_path, pairs.running_key_sums, PAIR_SCHEMA)
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        published = job.deliver([(1, 4, 10)], [], [(2, 4, -3)]).run()
    assert published == bag([(1, 4, 4, 10), (2, 4, 8, 10)])


@pytest.mark.parametrize(
    "failing_write", ["running/batch=1", "totals/batch=1", "carried/batch=1"]
)
def test_failure_between_output_and_state_writes_causes_no_duplicates(
    spark, tmp_path, failing_write
):
    original_publish = ManagedDirectory.publish

    def publish_or_fail(directory, target):
        if target.endswith(failing_write):
            raise OSError("storage is unavailable")
        return original_publish(directory, target)

    job = Deployment(spark, tmp_path, pairs.running_pair_sums, PAIR_SCHEMA)
    job.deliver([(1, 1, 5)], [(2, 1, 7)], [(3, 1, 2)])
    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(ManagedDirectory, "publish", publish_or_fail)
        job.run()
    assert job.run() == bag([(1, 1, 1, 5), (2, 1, 2, 12), (3, 1, 3, 14)])


def test_out_of_order_input_fails_job(spark, tmp_path):
    job = Deployment(spark, tmp_path, pairs.running_pair_sums, PAIR_SCHEMA)
    with pytest.raises(StreamingQueryException, match="went back"):
        job.deliver([(5, 1, 1)], [(4, 1, 1)]).run()


def test_failed_job_resumes_with_out_of_order_rows_diverted(spark, tmp_path):
    job = Deployment(
        spark, tmp_path, hot_items.sliding_hot_items, EVENT_SCHEMA, slide=3_600_000
    )
    job.deliver(
        [(1, 1, 10, 1, "pv", 5)], [(2, 1, 20, 1, "pv", 4), (3, 1, 10, 1, "pv", 5)]
    )
    with pytest.raises(StreamingQueryException, match="--divert"):
        job.run()
    assert job.run(Until.END, diverts=True) == bag([(3_600_000, 1, 10, 2)])
    job.deliver([(4, 1, 30, 1, "pv", 9000)]).run(diverts=True)
    assert bag(job.table("out_of_order")) == bag(
        [(2, 20, "pv", 4000), (4, 30, "pv", 9_000_000)]
    )


def test_diverted_rows_are_excluded_from_totals(spark, tmp_path):
    job = Deployment(spark, tmp_path, pairs.running_pair_sums, PAIR_SCHEMA)
    job.deliver([(5, 1, 1)], [(4, 1, 100)], [(6, 1, 2)])
    assert job.run(diverts=True) == bag([(5, 1, 1, 1), (6, 1, 2, 3)])


def test_input_after_end_of_stream_fails_job(spark, tmp_path):
    job = Deployment(spark, tmp_path, hot_items.sliding_hot_items, EVENT_SCHEMA)
    published = job.deliver([(1, 1, 10, 1, "pv", 0)]).finish()
    assert job.finish() == published
    with pytest.raises(StreamingQueryException, match="after the end"):
        job.deliver([(2, 1, 10, 1, "pv", 9000)]).run()


def test_new_checkpoint_cannot_reuse_existing_output(spark, tmp_path):
    job = Deployment(spark, tmp_path, pairs.label_pairs, PAIR_SCHEMA)
    job.deliver([(1, 2, 6)]).run()
    job.checkpoint = tmp_path / "another"
    with pytest.raises(ValueError, match="does not know"):
        job.run()


def test_job_without_input_publishes_nothing(spark, tmp_path):
    assert not Deployment(
        spark, tmp_path, hot_items.sliding_hot_items, EVENT_SCHEMA
    ).finish()


def test_replay_files_are_ordered_and_balanced_despite_key_skew(spark):
    skewed_df = spark.range(0, 60_000, 1, 20).selectExpr(
        "IF(id % 3 = 0, 7, -id) AS seq"
    )
    files = Path(write_ordered_files(skewed_df, ["seq"], 12).path).glob("part-*")
    seqs_by_file = [
        pq.read_table(file)["seq"].to_pylist()
        for file in sorted(files, key=os.path.getmtime)
    ]
    assert sum(map(len, seqs_by_file)) == 60_000
    assert max(map(len, seqs_by_file)) < 10_000
    assert all(max(earlier) <= min(later) for earlier, later in pairwise(seqs_by_file))


def test_replay_uses_configured_batch_count_and_restores_session(spark):
    pairs_df = create_df(spark, [(seq, 1, 1) for seq in range(200)], PAIR_SCHEMA)
    original_conf = spark.conf.getAll
    with setting(spark, BATCHES_CONF, "2"):
        sums_df = replay(pairs_df, ["seq"], pairs.running_pair_sums)
    assert {Path(file).parent.name for file in sums_df.inputFiles()} == {
        "batch=0",
        "batch=1",
    }
    assert spark.conf.getAll == original_conf
    assert not spark.streams.active
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()
