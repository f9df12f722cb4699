"""Check the physical plan properties that let queries scale to large inputs."""

import re

import pytest

from streamtally.plans.catalog import discover_queries
from streamtally.sources.shop import EVENT_SCHEMA
from tests.support import get_physical_plan, work_done, write_table

# Maximum shuffle count for each query that runs as a single plan of built-in operators.
EXPECTED_SHUFFLE_COUNTS = {
    "item_views_hourly": 1,
    "category_behavior_histogram": 1,
    "document_word_histograms": 1,
    "user_sessions": 1,
    "hot_items_top3": 2,
    "events_hot_items_report": 2,
    "item_views_sliding": 2,
    "item_views_rollup": 2,
    "item_view_surges": 2,
    "item_views_every_interval": 2,
    "item_views_after_rows_delay": 2,
    "session_progress_snapshots": 2,
    "behavior_quality_report": 2,
    "item_purchase_funnel": 2,
    "long_word_branch_counts": 2,
    "unicode_word_count": 2,
    "hot_item_streaks": 3,
    "trending_words": 3,
    "user_retention_cohorts": 3,
    # Two of these shuffles move only one row per slice.
    "item_views_every_6_rows": 3,
    "pair_running_stats": 3,
    "ascending_time_violations": 3,
    "item_views_every_32_shared_reset": 4,
    "early_count_shortfall": 4,
    "items_viewed_next": 5,
}


@pytest.fixture
def plan_of(spark, data_root):
    return lambda query: get_physical_plan(
        discover_queries()[query](spark, f"{data_root}/sf0.001")
    )


@pytest.mark.parametrize("query", EXPECTED_SHUFFLE_COUNTS)
def test_built_in_queries_run_in_jvm_within_shuffle_limit(plan_of, query):
    plan = plan_of(query)
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|SinglePartition", plan)
    assert plan.count("Exchange hashpartitioning") <= EXPECTED_SHUFFLE_COUNTS[query]


@pytest.mark.parametrize(
    "query", ["item_views_every_32_shared_reset", "early_count_shortfall"]
)
def test_shared_counter_is_computed_once_with_hot_key(spark, tmp_path, query):
    views = [(seq, 1, seq % 3 and seq, 1, "pv", 0) for seq in range(30_000)]
    write_table(tmp_path, "user_behaviors", views, EVENT_SCHEMA)
    with work_done(spark) as row_counts:
        result_df = discover_queries()[query](spark, str(tmp_path))
    # Building the query shuffles the rows once to number them; the margin allows for sampling.
    assert row_counts["shuffled"] < 1.2 * len(views)
    plan = get_physical_plan(result_df)
    assert "_offset" in plan
    assert plan.count("FileScan") == plan.count("Window [") == 2
    assert plan.count("Exchange hashpartitioning") <= EXPECTED_SHUFFLE_COUNTS[query]


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    scan = plan_of("hot_items_top3").partition("FileScan")[2]
    assert "EqualTo(behavior,pv)" in scan
    assert "struct<item_id:bigint,behavior:string,event_sec:bigint>" in scan


@pytest.mark.parametrize("query", ["item_views_sliding", "item_views_every_interval"])
def test_rows_are_exploded_only_after_last_shuffle(plan_of, query):
    assert "Generate" not in plan_of(query).partition("Exchange")[2]
