import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from streamtally.operators import skew
from streamtally.operators.skew import SLICE, HotKeySlices, salted_join
from tests.support import bag, create_df, setting

NUM_ROWS = 90_000


@pytest.fixture(scope="module")
def lopsided(spark):
    """Return a skewed DataFrame in which a third of the rows share one key and timestamp.

    The hot rows are contiguous in `seq`, whose values are very unevenly distributed.
    """
    is_hot = col("id") < NUM_ROWS // 3
    return spark.range(NUM_ROWS).select(
        when(is_hot, -1).otherwise(col("id") % 1000).alias("key"),
        when(is_hot, 0).otherwise(col("id")).alias("time"),
        (col("id") * col("id") * col("id")).alias("seq"),
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_slices_are_smaller_than_a_partition(lopsided, keys):
    sliced_df = HotKeySlices(lopsided, keys, ["time", "seq"]).assign(lopsided)
    max_slice_size = (
        sliced_df.groupBy(*keys, SLICE).count().agg(F.max("count")).first()[0]
    )
    assert max_slice_size < NUM_ROWS / 16


def test_uniformly_distributed_keys_are_not_split(lopsided):
    assert not HotKeySlices(lopsided.filter("key >= 0"), ["key"], ["seq"]).has_hot_keys


def test_slice_ids_follow_sort_order(table):
    sliced_df = (
        HotKeySlices(table, ["key"], ["time", "seq"]).assign(table).filter("key = 1")
    )
    slice_ids = [row[SLICE] for row in sliced_df.orderBy("time", "seq").collect()]
    assert slice_ids == sorted(slice_ids)
    assert len(set(slice_ids)) > 4


def test_slice_count_is_capped(spark, lopsided, monkeypatch):
    monkeypatch.setattr(skew, "MAX_SLICES", 200)
    with setting(spark, "spark.sql.shuffle.partitions", "5000"):
        sliced_df = HotKeySlices(lopsided, [], ["seq"]).assign(lopsided)
    assert 180 < sliced_df.select(SLICE).distinct().count() < 220


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_regular_join(spark, table, how):
    lookup_df = create_df(
        spark, [(1, "a"), (1, "b"), (2, "c"), (None, "d")], "key int, name string"
    )
    actual_df = salted_join(table, lookup_df, ["key"], ["value", "seq"], how)
    expected_df = table.join(lookup_df, "key", how)
    assert actual_df.columns == expected_df.columns
    assert bag(actual_df) == bag(expected_df)
