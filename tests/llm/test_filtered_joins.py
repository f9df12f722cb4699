import pytest

from streamtally.llm.common.bloom import filtered_anti_join, filtered_join
from tests.support import bag, create_df, work_done


@pytest.mark.parametrize("keys", [[], [None, 3, 3, 8, 5000]])
def test_bloom_filtered_joins_match_regular_joins(spark, keys):
    df = create_df(
        spark,
        [(str(key), key) for key in [None, 3, *range(300)]],
        "text string, id int",
    )
    lookup_df = create_df(spark, [(key,) for key in keys], "id bigint")
    assert bag(filtered_join(df, lookup_df, "id")) == bag(df.join(lookup_df, "id"))
    unmatched_df = df.join(lookup_df, "id", "anti").select(*df.columns)
    assert bag(filtered_anti_join(df, lookup_df, "id")) == bag(unmatched_df)


@pytest.mark.parametrize(
    ("join", "size"), [(filtered_join, 100), (filtered_anti_join, 9900)]
)
def test_unmatched_rows_are_not_shuffled(spark, join, size):
    joined_df = join(spark.range(10_000), spark.range(100).hint("merge"), "id")
    with work_done(spark) as metrics:
        assert len(joined_df.collect()) == size
    assert 0 < metrics["shuffled"] < 300
