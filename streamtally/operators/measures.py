"""Mergeable aggregates.

A row's input value has the same type as a partial aggregate, so one definition works for grouped
aggregates, running aggregates, early window results and streaming state.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from streamtally.functions.columns import ColumnLike, as_column


@dataclass(frozen=True, eq=False)
class Measure:
    """A commutative, associative aggregate with null as its identity element.

    Attributes:
        value: The input expression evaluated for each row.
        merge: The Spark aggregate function that merges a column of inputs or partial aggregates.
        combine: The equivalent binary operation on two values in the same row.
    """

    value: Column
    merge: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


Measures = Mapping[str, Measure]


def _add(left: Column, right: Column) -> Column:
    return coalesce(left + right, left, right)


def total(value: ColumnLike) -> Measure:
    """Return a measure that sums the non-null values."""
    return Measure(as_column(value), F.sum, _add)


def count(condition: Column | None = None) -> Measure:
    """Return a measure that counts all rows, or only those matching `condition`."""
    increment = lit(1) if condition is None else when(condition, 1).otherwise(0)
    return total(increment.cast("bigint"))


def least(value: ColumnLike) -> Measure:
    """Return a measure for the minimum non-null value. Structs are compared field by field."""
    return Measure(as_column(value), F.min, F.least)


def greatest(value: ColumnLike) -> Measure:
    """Return a measure for the maximum non-null value. Structs are compared field by field."""
    return Measure(as_column(value), F.max, F.greatest)


def to_merge_measures(measures: Measures) -> Measures:
    """Return measures that read partial aggregates from the columns named after them."""
    return {
        name: replace(measure, value=col(name)) for name, measure in measures.items()
    }


def measure_input_columns(measures: Measures) -> dict[str, Column]:
    """Return each measure's input expression, for use with `withColumns`."""
    return {name: measure.value for name, measure in measures.items()}


def merge_over_window(measures: Measures, window_spec: WindowSpec) -> dict[str, Column]:
    """Return expressions that merge partial aggregates over a window, for `withColumns`."""
    return {
        name: measure.merge(col(name)).over(window_spec)
        for name, measure in measures.items()
    }


def aggregate(
    df: DataFrame, keys: Sequence[ColumnLike], measures: Measures
) -> DataFrame:
    """Compute the measures per key. Spark applies map-side aggregation before the shuffle."""
    agg_exprs = [
        measure.merge(measure.value).alias(name) for name, measure in measures.items()
    ]
    return df.groupBy(*keys).agg(*agg_exprs)


def merge(
    partials_df: DataFrame, keys: Sequence[ColumnLike], measures: Measures
) -> DataFrame:
    """Merge partial aggregates into one row per key."""
    return aggregate(partials_df, keys, to_merge_measures(measures))


def accumulate(
    state_df: DataFrame | None, df: DataFrame, keys: Sequence[str], measures: Measures
) -> DataFrame:
    """Merge new rows into the existing partial aggregates, if any, in a single shuffle."""
    if state_df is None:
        return aggregate(df, keys, measures)
    new_partials_df = df.withColumns(measure_input_columns(measures)).select(
        *keys, *measures
    )
    return merge(state_df.unionByName(new_partials_df), keys, measures)
