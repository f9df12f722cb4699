import pytest
from pyspark.sql.functions import col, lit

from streamtally.operators.deadlines import flag_answered
from tests.support import bag


@pytest.mark.parametrize("limit", [1, 7, 400])
def test_flag_answered_matches_brute_force_reference(table, readings, limit):
    responses = [row for row in readings if row.value == 0]
    expected = (
        (
            *row,
            any(
                r.key == row.key and 0 <= r.time - row.time <= limit for r in responses
            ),
        )
        for row in readings
        if row.key is not None
    )
    requests_df = table.filter("key IS NOT NULL")
    actual_df = flag_answered(
        requests_df, table.filter("value = 0"), ["key"], "time", limit, ["seq"]
    )
    assert bag(actual_df) == bag(expected)


def test_duplicate_keys_on_both_sides_do_not_cause_join_fanout(spark):
    duplicates_df = spark.range(300_000).withColumns(
        {"key": lit(1), "time": col("id") % 2}
    )
    actual_df = flag_answered(duplicates_df, duplicates_df, ["key"], "time", 10, ["id"])
    assert bag(actual_df.groupBy("answered").count()) == bag([(True, 300_000)])
