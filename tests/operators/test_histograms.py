from collections import Counter

from pyspark.sql.functions import col, lit, map_entries, map_keys, sequence, transform

from streamtally.operators.histograms import (
    collect_histograms,
    histogram_of_columns,
    histogram_total,
    merge_histograms,
    with_array_histogram,
)
from tests.support import bag, create_df


def test_array_histograms_are_sorted_by_value(spark):
    arrays = [None, [], ["a"], ["b", "_", "b", "10", "9", "b", "_"]]
    df = create_df(spark, [(array,) for array in arrays], "values array<string>")
    actual_df = with_array_histogram(df, col("values")).select(
        "values", map_entries("histogram"), histogram_total("histogram")
    )
    expected = (
        (array, sorted(Counter(array).items()), len(array or [])) for array in arrays
    )
    assert bag(actual_df) == bag(expected)


def test_array_histogram_counts_all_elements_of_large_array(spark):
    values = transform(sequence("id", lit(299_999)), lambda n: n % 100_000)
    actual = with_array_histogram(spark.range(1), values).first().histogram
    assert actual == dict.fromkeys(range(100_000), 3)


def test_merging_collected_histograms_sums_counts(spark):
    rows = [(1, "to", 2), (1, "be", 1), (2, "to", 5)]
    counts_df = create_df(spark, rows, "part int, word string, n bigint")
    histograms_df = collect_histograms(counts_df, ["part"], "word", "n")
    assert bag(histograms_df.select("part", "total", map_keys("histogram"))) == bag(
        [(1, 3, ["be", "to"]), (2, 5, ["to"])]
    )
    assert bag(merge_histograms(histograms_df, [], "histogram")) == bag(
        [("to", 7, 2), ("be", 1, 1)]
    )


def test_histogram_of_columns_omits_zero_counts(spark):
    counts_df = create_df(spark, [(3, 0, 1)], "pv bigint, cart bigint, buy bigint")
    entries = counts_df.select(
        map_entries(histogram_of_columns(counts_df.columns))
    ).first()[0]
    assert entries == [("buy", 1), ("pv", 3)]
