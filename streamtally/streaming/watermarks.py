"""Windowed aggregations using Spark's built-in watermark and state store.

These are intended for input that arrives in event-time order, within a tolerance of `delay`. Tasks
pre-aggregate rows before the shuffle, so hot keys add no extra cost, and Spark evicts a window's
state when it closes. All windows close at end of input. For out-of-order input, use
`streamtally.streaming.lateness`, whose results do not depend on batch boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    lit,
    session_window,
    spark_partition_id,
    timestamp_millis,
    unix_millis,
    when,
)

from streamtally.functions.times import format_interval
from streamtally.operators.sessions import SESSION_END, SESSION_START
from streamtally.operators.windows import WINDOW_END
from streamtally.streaming.runs import END_OF_INPUT, StreamRun

EVENT_TIME = "_event_time"

_WATERMARK_ONLY = "_only_moves_time"
_MIN_TIME_SHIFT = 10**14
_END_OF_TIME = 10**15


def time_shift(alignment_ms: int) -> int:
    """Return the offset that `with_shifted_watermark` adds to all event times.

    The offset is a multiple of `alignment_ms`, roughly 3,000 years. It is needed because Spark's
    watermark starts at the Unix epoch and would drop all pre-1970 rows as late.
    """
    return _MIN_TIME_SHIFT - _MIN_TIME_SHIFT % alignment_ms


def with_processing_time(df: DataFrame, name: str = "arrived_at") -> DataFrame:
    """Add a processing-time timestamp column.

    On a stream, this is the micro-batch start time. Spark records it in the checkpoint, so a
    replayed batch gets the same timestamp.
    """
    return df.withColumn(name, current_timestamp())


def with_heartbeat(stream: DataFrame, time_col: str) -> DataFrame:
    """Advance event time with the wall clock, so that windows close while the input is idle.

    Adds one heartbeat row per second, with only `time_col` set. Intended for streams timestamped
    with processing time, in jobs that run until stopped.
    """
    rate_stream = (
        stream.sparkSession.readStream.format("rate").option("numPartitions", 1).load()
    )
    heartbeats_df = rate_stream.select(unix_millis("timestamp").alias(time_col))
    return stream.unionByName(heartbeats_df, allowMissingColumns=True)


def mark_rows_to_aggregate(stream: DataFrame, condition: Column) -> DataFrame:
    """Limit this module's aggregations to matching rows. Other rows still advance the watermark."""
    return stream.withColumn(_WATERMARK_ONLY, ~coalesce(condition, lit(False)))


def with_shifted_watermark(
    stream: DataFrame, run: StreamRun, time_col: str, alignment_ms: int, delay: int
) -> DataFrame:
    """Drop rows with a null event time and set a watermark on the shifted time, `EVENT_TIME`."""
    shifted_ms = when(col(END_OF_INPUT), _END_OF_TIME).otherwise(
        col(time_col) + time_shift(alignment_ms)
    )
    is_watermark_only = col(END_OF_INPUT)
    if _WATERMARK_ONLY in stream.columns:
        is_watermark_only |= col(_WATERMARK_ONLY)
    # This always-false, non-deterministic predicate blocks filter pushdown. Without it, this filter
    # or a downstream one would remove the watermark-only rows before they advance the watermark.
    pushdown_barrier = spark_partition_id() < 0
    return (
        run.with_end_marker(stream.filter(col(time_col).isNotNull()))
        .withColumn(EVENT_TIME, timestamp_millis(shifted_ms))
        .withWatermark(EVENT_TIME, format_interval(delay))
        .filter(~is_watermark_only | pushdown_barrier)
    )


def aggregate_stream_windows(
    stream: DataFrame,
    run: StreamRun,
    keys: Sequence[str],
    time_col: str,
    size_ms: int,
    aggregates: dict[str, Column],
    *,
    slide: int | None = None,
    delay: int = 0,
) -> DataFrame:
    """Aggregate by key over tumbling or sliding windows.

    In append mode, all keys of a window are emitted together in the batch that closes it.
    """
    slide = slide or size_ms
    window = F.window(EVENT_TIME, format_interval(size_ms), format_interval(slide))
    return (
        with_shifted_watermark(stream, run, time_col, slide, delay)
        .groupBy(window, *keys)
        .agg(*_alias_aggregates(aggregates))
        .select(
            *keys,
            _to_unshifted_millis("window.end", slide).alias(WINDOW_END),
            *aggregates,
        )
    )


def aggregate_stream_sessions(
    stream: DataFrame,
    run: StreamRun,
    keys: Sequence[str],
    time_col: str,
    gap_ms: int,
    aggregates: dict[str, Column],
    *,
    delay: int = 0,
) -> DataFrame:
    """Aggregate by key over session windows, emitted after more than `gap_ms` of inactivity."""
    # A row exactly at a session's end still extends it, so delay the watermark by an extra 1 ms.
    return (
        with_shifted_watermark(stream, run, time_col, 1, delay + 1)
        .groupBy(session_window(EVENT_TIME, format_interval(gap_ms)), *keys)
        .agg(*_alias_aggregates(aggregates))
        .select(
            *keys,
            _to_unshifted_millis("session_window.start", 1).alias(SESSION_START),
            _to_unshifted_millis("session_window.end", 1).alias(SESSION_END),
            *aggregates,
        )
    )


def _alias_aggregates(aggregates: dict[str, Column]) -> list[Column]:
    return [aggregate.alias(name) for name, aggregate in aggregates.items()]


def _to_unshifted_millis(timestamp_col: str, alignment_ms: int) -> Column:
    return unix_millis(timestamp_col) - time_shift(alignment_ms)
