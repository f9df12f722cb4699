from collections import defaultdict

import pytest

from streamtally.functions.formats import REPORT_STYLES
from streamtally.operators.ranking import format_ranking_reports, top_n
from tests.support import bag, create_df, get_physical_plan, setting


@pytest.mark.parametrize("limit_threshold", ["1000", "2"])
@pytest.mark.parametrize("group", [["key"], []])
def test_top_n_breaks_ties_without_exceeding_limit(
    spark, table, readings, group, limit_threshold
):
    groups = defaultdict(list)
    for row in readings:
        if row.value is not None:
            groups[row.key if group else 0].append((-row.value, row.seq))
    expected = (
        (rank, seq)
        for rows in groups.values()
        for rank, (_, seq) in enumerate(sorted(rows)[:25], 1)
    )
    with setting(
        spark, "spark.sql.optimizer.windowGroupLimitThreshold", limit_threshold
    ):
        actual_df = top_n(table.filter("value IS NOT NULL"), group, "value", "seq", 25)
        assert bag(actual_df.select("place", "seq")) == bag(expected)


def test_top_n_applies_partial_limit_before_shuffle(table):
    plan = get_physical_plan(top_n(table, ["key"], "value", "seq", 3))
    assert "3, Partial" in plan.partition("Exchange")[2]


@pytest.mark.parametrize(
    ("language", "body"),
    [
        (
            "en",
            "time: 2024-01-01 02:00:00.0\nNo1:  item=20  views=2\nNo2:  item=10  views=1",
        ),
        (
            "zh",
            "时间: 2024-01-01 02:00:00.0\nNo0:  商品ID=20  浏览量=2\nNo1:  商品ID=10  浏览量=1",
        ),
    ],
)
def test_formats_report_for_window_with_two_items(spark, language, body):
    rows = [(1704074400000, 10, 1), (1704074400000, 20, 2)]
    counts_df = create_df(
        spark, rows, "window_end bigint, item_id bigint, view_count bigint"
    )
    ranked_df = top_n(counts_df, ["window_end"], "view_count", "item_id", 3)
    report = format_ranking_reports(ranked_df, REPORT_STYLES[language]).first().report
    assert report == f"{'=' * 36}\n{body}\n{'=' * 36}\n\n"
