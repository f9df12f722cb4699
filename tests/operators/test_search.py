from bisect import bisect_left

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import LongType

from streamtally.operators.search import with_bisect_index
from tests.support import get_physical_plan


def count_below(df, values):
    literals = [str(value) for value in values]
    return with_bisect_index(
        df, "below", literals, LongType(), lambda value: value < col("id")
    )


@pytest.mark.parametrize("length", [0, 1, 2, 7, 8, 9, 300])
def test_index_matches_bisect_left(spark, length):
    values = range(0, 2 * length, 2)
    for target, index in count_below(spark.range(-1, 2 * length + 1), values).collect():
        assert index == bisect_left(values, target)


def test_filter_on_index_does_not_duplicate_search_expressions(spark):
    actual_df = count_below(spark.range(100_000), range(100_000)).filter(
        "below = 77777"
    )
    assert get_physical_plan(actual_df).count("CASE") <= 18
    assert actual_df.collect() == [(77777, 77777)]
