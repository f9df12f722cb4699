"""Running (cumulative) aggregates per key, with one result per input row."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, struct

from streamtally.functions.columns import ColumnLike
from streamtally.operators.measures import (
    Measures,
    measure_input_columns,
    greatest,
    merge,
    merge_over_window,
)
from streamtally.operators.skew import SLICE, HotKeySlices


def running(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    measures: Measures,
    *,
    inclusive: bool = True,
    start: DataFrame | None = None,
    slices: HotKeySlices | None = None,
) -> DataFrame:
    """Add a column with the running value of each measure per key.

    A plain window function would sort all rows of a key in one task. Instead, the slices of a hot
    key are scanned in parallel, and each is then offset by the merged totals of the preceding
    slices. The input rows are shuffled only once.

    Args:
        df: The input DataFrame. All of its columns are preserved.
        keys: The grouping columns. Null is a valid key. If empty, all rows form one group.
        order_cols: Non-null columns that uniquely order the rows within a key.
        measures: The aggregates to compute, keyed by output column name.
        inclusive: Whether to include the current row in its own result.
        start: Initial state: partial aggregates (keys and measures) of rows preceding `df`.
        slices: Precomputed slices for the same keys and ordering, e.g. from a cheaper DataFrame.
    """
    slices = slices or HotKeySlices(df, keys, order_cols)
    partials_df = df.withColumns(
        {**measure_input_columns(measures), "_is_input": lit(True)}
    )
    if start is not None:
        # The initial state rows have null order columns, so they sort first.
        partials_df = partials_df.unionByName(start, allowMissingColumns=True)
    partials_df = slices.assign(partials_df)

    running_window = (
        Window.partitionBy(*_window_partition_columns(keys, order_cols[0]), SLICE)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    )
    running_df = partials_df.withColumns(merge_over_window(measures, running_window))
    if slices.has_hot_keys:
        running_df = _add_slice_offsets(
            running_df, partials_df.filter(slices.is_hot()), keys, measures
        )
    return running_df.filter("_is_input").drop("_is_input", SLICE)


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    value_cols: Sequence[str] = (),
) -> DataFrame:
    """Add `previous`, a struct of the key's preceding row's order and value columns, or null."""
    lag_measures = {"previous": greatest(struct(*order_cols, *value_cols))}
    return running(df, keys, order_cols, lag_measures, inclusive=False)


def _window_partition_columns(
    keys: Sequence[str], fallback_col: str
) -> Sequence[ColumnLike]:
    """Return the keys or, if there are none, a zero expression that is not constant-folded.

    An unkeyed window here only spans one slice or the per-slice totals. Without this dummy
    partition column, Spark would warn in every micro-batch about moving all data to one partition.
    """
    return keys or [F.hash(fallback_col) % 1]


def _add_slice_offsets(
    running_df: DataFrame,
    hot_partials_df: DataFrame,
    keys: Sequence[str],
    measures: Measures,
) -> DataFrame:
    # This window runs over one row per slice.
    preceding_slices_window = (
        Window.partitionBy(*_window_partition_columns(keys, SLICE))
        .orderBy(SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # A struct join key makes the join null-safe.
    join_key = struct(*keys, SLICE)
    offsets_df = (
        merge(hot_partials_df, [*keys, SLICE], measures)
        .withColumns(merge_over_window(measures, preceding_slices_window))
        .select(join_key.alias("_piece"), struct(*measures).alias("_offset"))
    )
    adjusted_cols = {
        name: measure.combine(col("_offset")[name], col(name))
        for name, measure in measures.items()
    }
    # Safe to broadcast: there is one row per slice, and `MAX_SLICES` caps the slice boundaries
    # regardless of input size.
    return (
        running_df.withColumn("_piece", join_key)
        .join(broadcast(offsets_df), "_piece", "left")
        .withColumns(adjusted_cols)
        .drop("_piece", "_offset")
    )
