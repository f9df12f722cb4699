"""Tests on small inputs with hand-computed expected results."""

import pytest

from streamtally.functions.times import HOUR, MINUTE
from streamtally.jobs import pairs
from streamtally.operators import firing
from streamtally.operators.measures import count
from streamtally.operators.windows import with_tumbling_window
from streamtally.plans.view_counts import count_hourly_views, get_top_three_items
from streamtally.sources.literals import create_literal_stream
from streamtally.sources.pairs import PAIR_SCHEMA
from streamtally.sources.shop import EVENT_MS, ITEM_PANE, page_views
from streamtally.sources.shop_csv import parse_lines
from streamtally.streaming.replay import run_to_completion
from tests.support import bag, create_df

MIDNIGHT_MS = 1_704_067_200_000

# Synthetic data with a tie at the top-N cutoff and events on both sides of an hour boundary.
CSV_LINES = """
1,10,100,pv,1704067200
2,10,100,pv,1704067260
3,20,200,pv,1704067320
1,20,200,buy,1704067380
4,30,100,pv,1704067440
5,40,200,pv,1704067500
2,10,100,pv,1704070799
3,10,100,pv,1704070800
4,20,200,cart,1704070860
5,20,200,pv,1704070920
1,20,200,pv,1704070980
2,30,100,fav,1704074400
""".split()


@pytest.fixture
def views(spark):
    lines = create_df(spark, enumerate(CSV_LINES), "seq bigint, line string")
    return with_tumbling_window(page_views(parse_lines(lines)), EVENT_MS, 12 * HOUR)


def test_hourly_top_three(views):
    one_am = MIDNIGHT_MS + HOUR
    two_am = MIDNIGHT_MS + 2 * HOUR
    assert bag(get_top_three_items(count_hourly_views(views))) == bag(
        [
            (one_am, 1, 10, 3),
            (one_am, 2, 20, 1),
            (one_am, 3, 30, 1),
            (two_am, 1, 20, 2),
            (two_am, 2, 10, 1),
        ]
    )


def test_global_count_trigger_fires_on_sixth_view(views):
    fired = firing.fire_on_global_count(views, ITEM_PANE, ["seq"], 6, {"n": count()})
    assert bag(fired.select("item_id", "n", "window_end")) == bag(
        [(10, 3, MIDNIGHT_MS + 12 * HOUR)]
    )


def test_count_trigger_fires_on_every_second_view_per_item(views):
    fired = firing.fire_when(
        views, ITEM_PANE, ["seq"], {"n": count()}, firing.every_nth("n", 2)
    )
    assert bag(fired.select("item_id", "n")) == bag([(10, 2), (10, 4), (20, 2)])


def test_delayed_trigger_fires_one_hour_after_every_second_view(views):
    fired = firing.fire_on_count_with_delay(
        views, ITEM_PANE, EVENT_MS, {"n": count()}, counter="n", n=2, delay=HOUR
    )
    expected = [(10, 4, 61), (10, 4, 120), (20, 3, 122)]
    assert bag(fired.select("item_id", "n", "fire_at")) == bag(
        (item, n, MIDNIGHT_MS + minute * MINUTE) for item, n, minute in expected
    )


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (pairs.running_pair_sums, [(4, 10), (7, 1), (8, -5), (12, 3)]),
        (pairs.running_key_sums, [(4, 10), (7, 1), (8, 10), (12, 10)]),
        (pairs.running_best_pairs, [(1, 10), (2, 1), (3, -15), (3, -15)]),
        (pairs.reduce_pairs, [(10,), (1,), (-3,), (2,)]),
    ],
)
def test_running_pair_aggregates(spark, tmp_path, job, expected):
    rows = [(4, 10), (7, 1), (4, -15), (4, None), (4, 8)]
    results = run_to_completion(
        create_literal_stream(spark, rows, PAIR_SCHEMA, str(tmp_path)), job
    )
    assert [row[2:] for row in sorted(results.collect())] == expected
