"""Check approximate and processing-time query results against exact reference results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta
from math import ceil

import pytest

from streamtally.plans.catalog import with_shared_relations
from tests.support import bag


def run_reference_query(results, statement):
    return results.database.sql(with_shared_relations(statement)).fetchall()


@pytest.mark.parametrize("name", ["approx_hot_items_stream"])
def test_includes_all_heavy_hitters_and_excludes_infrequent_items(results, name):
    counts = Counter(
        run_reference_query(results, "SELECT half_day_end, item_id FROM page_views")
    )
    totals = Counter(end for end, _ in counts.elements())
    rows = results.rows(name)
    heavy_hitters = {
        (end, item)
        for (end, item), views in counts.items()
        if views > 0.01 * totals[end]
    }
    assert heavy_hitters <= {row[:2] for row in rows}
    assert len(rows) == len({row[:2] for row in rows})
    for end, item, estimate, window_views in rows:
        assert window_views == totals[end]
        assert counts[end, item] >= 0.005 * window_views
        assert abs(estimate - counts[end, item]) <= 0.005 * window_views


@pytest.mark.parametrize("name", ["approx_unique_viewers"])
def test_unique_viewer_estimates_are_within_tolerance(results, name):
    exact_counts = {
        row[:4]: row[4]
        for row in run_reference_query(
            results,
            """
            SELECT category_id, hours,
                (floor(event_sec / (hours * 3600))::BIGINT + 1) * hours * 3600000,
                count(*), count(DISTINCT user_id)
            FROM (SELECT *, unnest([1, 24]) AS hours FROM page_views)
            WHERE user_id IS NOT NULL AND category_id IS NOT NULL
            GROUP BY ALL
            """,
        )
    }
    rows = results.rows(name)
    assert bag(row[:4] for row in rows) == bag(exact_counts)
    assert all(
        row[4] == pytest.approx(exact_counts[row[:4]], rel=0.05, abs=2) for row in rows
    )


@pytest.mark.parametrize("name", ["approx_word_frequencies"])
def test_word_frequencies_never_underestimate_and_rarely_exceed_error_bound(
    results, name
):
    corpus_counts = Counter(
        word
        for (word,) in run_reference_query(results, "SELECT word FROM corpus_words")
    )
    rows = results.rows(name)
    queried_words = run_reference_query(results, "SELECT DISTINCT word FROM feed_words")
    assert bag(row[:1] for row in rows) == bag(queried_words)
    assert {total for _, _, total in rows} == {corpus_counts.total()}
    errors = [estimate - corpus_counts[word] for word, estimate, _ in rows]
    assert min(errors) >= 0
    assert sum(e > ceil(0.00001 * corpus_counts.total()) for e in errors) <= 0.01 * len(
        rows
    )


@pytest.mark.parametrize("name", ["approx_lateness_quantiles"])
def test_lateness_quantiles_are_within_rank_tolerance(results, name):
    statement = "SELECT newest_ms // 1000 - event_sec FROM timed_events WHERE newest_ms > event_ms"
    lags = sorted(lag for (lag,) in run_reference_query(results, statement))
    rows = sorted(results.rows(name))
    assert [row[0] for row in rows] == [50, 75, 90, 95, 99]
    for percentile, lag, lag_count in rows:
        assert lag in lags
        assert lag_count == len(lags)
        rank = len(lags) * percentile / 100
        tolerance = 0.001 * len(lags) + 1
        assert (
            bisect_left(lags, lag) + 1 - tolerance
            <= rank
            <= bisect_right(lags, lag) + tolerance
        )


@pytest.mark.parametrize("name", ["ingestion_time_stamping"])
def test_ingestion_timestamps_follow_input_order(results, name):
    rows = sorted(results.rows(name))
    timestamps = [timestamp for _, _, timestamp in rows]
    assert bag(row[:2] for row in rows) == bag(
        run_reference_query(results, "FROM text_lines")
    )
    assert timestamps == sorted(timestamps)
    assert (
        datetime.now(UTC) - timedelta(hours=1)
        < timestamps[0]
        < timestamps[-1]
        < datetime.now(UTC)
    )


@pytest.mark.parametrize("name", ["socket_word_count_wall_clock"])
def test_processing_time_window_counts_sum_to_feed_totals(results, name):
    totals = Counter()
    for word, window_end, fire_at, word_count, payload in results.rows(name):
        assert fire_at % 4000 == 0
        assert payload == f'{{"count":{{"{word}":{word_count}}}}}'
        if fire_at == window_end:
            totals[(word,)] += word_count
    assert totals == bag(run_reference_query(results, "SELECT word FROM feed_words"))


@pytest.mark.parametrize("name", ["processing_time_early_counts"])
def test_processing_time_early_counts_increase_to_final_counts(results, name):
    counts_by_pane = defaultdict(list)
    for item, end, views, _ in sorted(results.rows(name), key=lambda row: row[3]):
        counts_by_pane[item, end].append(views)
    assert all(counts == sorted(set(counts)) for counts in counts_by_pane.values())
    final_counts = {pane: counts[-1] for pane, counts in counts_by_pane.items()}
    assert final_counts == bag(
        run_reference_query(results, "SELECT item_id, hour_end FROM page_views")
    )


@pytest.mark.parametrize("name", ["next_hour_views_forecast"])
def test_forecasts_cover_the_hours_after_the_cutoff(results, name):
    counts = Counter(
        run_reference_query(results, "SELECT item_id, hour_end FROM page_views")
    )
    window_ends = sorted(end for _, end in counts.elements())
    cutoff = window_ends[(4 * len(window_ends) + 4) // 5 - 1]
    expected = (
        (item, end, views, counts[item, end + 3_600_000])
        for (item, end), views in counts.items()
        if end > cutoff
    )
    rows = results.rows(name)
    assert bag(row[:4] for row in rows) == bag(expected)
    assert all(0 <= row[4] < float("inf") for row in rows)


@pytest.mark.parametrize("name", ["cart_conversion_model"])
def test_scores_latest_20_percent_of_cart_events(results, name):
    carts = run_reference_query(
        results,
        """
        SELECT event_sec, seq, count(*) FILTER (behavior = 'buy') OVER (
            PARTITION BY user_id, item_id ORDER BY event_sec
            RANGE BETWEEN CURRENT ROW AND 3600 FOLLOWING
        ) > 0
        FROM timed_events
        WHERE user_id IS NOT NULL AND item_id IS NOT NULL
        QUALIFY behavior = 'cart'
        """,
    )
    rows = results.rows(name)
    holdout = sorted(carts)[len(carts) * 4 // 5 :]
    assert bag(row[:2] for row in rows) == bag(cart[1:] for cart in holdout)
    assert all(0 <= row[2] <= 1 for row in rows)


@pytest.mark.parametrize("name", ["item_rhythm_clusters"])
def test_assigns_cluster_to_every_item_with_enough_views(results, name):
    statement = (
        "SELECT item_id, count(*) FROM page_views GROUP BY ALL HAVING count(*) >= 24"
    )
    rows = results.rows(name)
    assert bag(row[:2] for row in rows) == bag(run_reference_query(results, statement))
    assert {row[2] for row in rows} <= {0, 1, 2, 3}
