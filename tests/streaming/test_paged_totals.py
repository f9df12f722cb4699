"""Test paged state, which packs many keys into each state store entry for high-cardinality jobs."""

import pytest

from streamtally.functions.numbers import INT64_MIN
from streamtally.functions.times import HOUR
from streamtally.jobs import hot_items, ledger, shop_events
from streamtally.sources.shop import EVENT_SCHEMA
from streamtally.sources.shop_csv import RECORDED_SCHEMA
from tests.support import Deployment, bag, delete_last_commit, work_done

NUM_ITEMS = 20_000


def view(seq, item, second=5):
    return seq, 1, item, 100, "pv", second


def view_line(seq, item):
    return seq, "a", f"1,{item},100,pv,5"


@pytest.fixture
def one_page(monkeypatch):
    monkeypatch.setattr("streamtally.streaming.state.PAGES_PER_PERIOD", 1)


@pytest.mark.parametrize(
    ("dense_job", "schema", "row", "totals"),
    [
        (hot_items.lead_changes, EVENT_SCHEMA, view, "counts"),
        (shop_events.drop_resent_events, EVENT_SCHEMA, view, "events"),
        (ledger.ingest_with_ledger, RECORDED_SCHEMA, view_line, "events"),
    ],
    ids=["leads", "resends", "ledger"],
)
def test_high_cardinality_hour_uses_few_state_entries(
    spark, tmp_path, dense_job, schema, row, totals
):
    job = Deployment(spark, tmp_path, dense_job, schema)
    job.deliver(row(item, item) for item in range(NUM_ITEMS)).start()
    assert (
        0
        < spark.read.parquet(str(job.checkpoint / "additions" / totals)).count()
        < NUM_ITEMS / 10
    )


def test_single_view_does_not_scan_all_counts_for_its_hour(spark, tmp_path):
    job = Deployment(spark, tmp_path, hot_items.lead_changes, EVENT_SCHEMA)
    job.deliver(view(item, item) for item in range(NUM_ITEMS)).start()
    with work_done(spark) as row_counts:
        output = job.deliver([view(NUM_ITEMS, 77)]).start()
    assert 0 < row_counts.total() < NUM_ITEMS / 100
    assert bag(output.read()) == bag(
        [(0, HOUR, 0, 1, None), (NUM_ITEMS, HOUR, 77, 2, 0)]
    )


def test_counts_survive_page_rewrite_and_crash(spark, tmp_path, one_page):
    job = Deployment(spark, tmp_path, hot_items.lead_changes, EVENT_SCHEMA)
    job.deliver([view(1, 10), view(2, 20)], [view(3, 20), view(4, 10, 3600)]).start()
    delete_last_commit(job.checkpoint)
    assert job.deliver([view(5, 10), view(6, 10)]).run() == bag(
        [
            (1, HOUR, 10, 1, None),
            (3, HOUR, 20, 2, 10),
            (4, 2 * HOUR, 10, 1, None),
            (6, HOUR, 10, 3, 20),
        ]
    )


def test_deduplicates_events_with_null_or_extreme_fields(spark, tmp_path, one_page):
    job = Deployment(spark, tmp_path, shop_events.drop_resent_events, EVENT_SCHEMA)
    first_batch = [
        view(1, None),
        view(2, 10, INT64_MIN),
        (3, None, None, None, None, None),
    ]
    second_batch = [view(4, 10), view(5, 10, None)]
    duplicates = [(seq + 10, *fields) for seq, *fields in first_batch + second_batch]
    assert job.deliver(first_batch, second_batch, duplicates).run() == bag(
        first_batch + second_batch
    )
