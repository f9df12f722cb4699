"""Aggregates over tumbling and sliding event-time windows.

The window functions here run over pre-aggregated rows, at most one per key and time step. Their
input size therefore scales with the time range of the data, not with the row count of a hot key.
"""

from collections.abc import Sequence
from math import gcd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, greatest, least, lit, sequence

from streamtally.functions.numbers import floor_to
from streamtally.functions.times import tumbling_window_end
from streamtally.operators.measures import Measures, aggregate, merge
from streamtally.session import get_shuffle_partitions

WINDOW_END = "window_end"


def with_tumbling_window(rows: DataFrame, time: str, size: int) -> DataFrame:
    """Add `window_end`, the end of each row's tumbling window, or null if its time is null."""
    return rows.withColumn(WINDOW_END, tumbling_window_end(time, size))


def aggregate_tumbling_windows(
    rows: DataFrame, keys: Sequence[str], time: str, size: int, measures: Measures
) -> DataFrame:
    """Aggregate per key and tumbling window. Rows with a null event time are dropped."""
    windowed_df = with_tumbling_window(rows.filter(col(time).isNotNull()), time, size)
    return aggregate(windowed_df, [*keys, WINDOW_END], measures)


def aggregate_sliding_windows(
    rows: DataFrame,
    keys: Sequence[str],
    time: str,
    size: int,
    slide: int,
    measures: Measures,
    *,
    after: int | None = None,
    until: int | None = None,
) -> DataFrame:
    """Aggregate per key over sliding windows of `size`, starting at every multiple of `slide`.

    Rows are pre-aggregated into cells (time buckets) that never cross a window boundary. Cells are
    exploded into their windows only after the last shuffle, so window overlap does not multiply
    network traffic. `after` (exclusive) and `until` (inclusive) limit the windows by end time.
    """
    if not 0 < slide <= size:
        raise ValueError("slide must be positive and at most the window size")
    cell_start = floor_to(time, gcd(size, slide)).alias("_cell")
    cells_df = aggregate(
        rows.filter(col(time).isNotNull()), [*keys, cell_start], measures
    )
    if keys:
        # An explicit partition count stops AQE from coalescing partitions before the explode.
        cells_df = cells_df.repartition(
            get_shuffle_partitions(rows.sparkSession), *keys
        )
    first_start = tumbling_window_end(greatest("_cell", lit(after)) - size, slide)
    last_start = floor_to(least("_cell", lit(until).cast("bigint") - size), slide)
    cells_df = cells_df.filter(first_start <= last_start)
    window_ends = sequence(first_start + size, last_start + size, lit(slide))
    return merge(
        cells_df.withColumn(WINDOW_END, explode(window_ends)),
        [*keys, WINDOW_END],
        measures,
    )


def trailing_sum(value_col: str, keys: Sequence[str], lookback: int) -> Column:
    """Sum each key's window totals over the preceding `lookback`, excluding the current window."""
    trailing_window = (
        Window.partitionBy(*keys).orderBy(WINDOW_END).rangeBetween(-lookback, -1)
    )
    return coalesce(F.sum(value_col).over(trailing_window), lit(0))
