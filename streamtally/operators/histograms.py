"""Histograms represented as value-to-count maps, sorted by value in ascending order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    lit,
    map_filter,
    map_from_arrays,
    map_from_entries,
    map_values,
    sort_array,
    struct,
    transform,
    when,
)

from streamtally.functions.columns import ColumnLike, evaluate_once

HISTOGRAM = "histogram"


def collect_histograms(
    counts: DataFrame, keys: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Collect counts (one row per key and value) into a `histogram` and its `total` per key.

    The input is pre-aggregated, so a task holds no more data than the histogram it returns.
    """
    entries = sort_array(collect_list(struct(value_col, count_col)))
    return counts.groupBy(*keys).agg(
        F.sum(count_col).alias("total"), map_from_entries(entries).alias(HISTOGRAM)
    )


def with_array_histogram(df: DataFrame, values: Column) -> DataFrame:
    """Add a `histogram` of each row's array without a shuffle. Null arrays are treated as empty."""
    sorted_values = col("_ordered")
    run_ends = col("_run_ends")

    def index_if_run_end(value: Column, index: Column) -> Column:
        return when(~value.eqNullSafe(get(sorted_values, index + 1)), index)

    def build_entry(end_index: Column, run_index: Column) -> Column:
        run_length = end_index - coalesce(get(run_ends, run_index - 1), lit(-1))
        return struct(get(sorted_values, end_index), run_length.cast("bigint"))

    run_ends_expr = array_compact(transform(sorted_values, index_if_run_end))
    return (
        df.withColumn("_ordered", evaluate_once(sort_array(coalesce(values, array()))))
        .withColumn("_run_ends", evaluate_once(run_ends_expr))
        .withColumn(HISTOGRAM, map_from_entries(transform(run_ends, build_entry)))
        .drop("_ordered", "_run_ends")
    )


def histogram_of_columns(count_cols: Sequence[str]) -> Column:
    """Build a histogram from count columns, keyed by column name and omitting zero counts."""
    names = sorted(count_cols)
    return map_filter(map_from_arrays(lit(names), array(*names)), lambda _, n: n > 0)


def histogram_total(histogram: ColumnLike) -> Column:
    """Return the sum of a histogram's counts."""
    return aggregate(
        map_values(histogram), lit(0).cast("bigint"), lambda acc, x: acc + x
    )


def merge_histograms(
    df: DataFrame, keys: Sequence[ColumnLike], histogram_col: str
) -> DataFrame:
    """Merge each key's histograms into one row per key and `value`.

    `occurrences` is the value's total count and `histogram_count` is how many histograms have it.
    """
    entries = df.select("*", explode(histogram_col).alias("value", "occurrences"))
    return entries.groupBy(*keys, "value").agg(
        F.sum("occurrences").alias("occurrences"), count("*").alias("histogram_count")
    )
