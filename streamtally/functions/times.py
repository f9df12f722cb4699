"""Helpers for timestamps and durations, both represented as integer milliseconds.

Timestamps are relative to the Unix epoch (1970-01-01 UTC) and may be negative. Windows are
epoch-aligned, half-open intervals `[start, end)`, identified by their end time.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    expr,
    floor,
    lit,
    pmod,
    timestamp_add,
)

from streamtally.functions.columns import ColumnLike, as_column
from streamtally.functions.numbers import floor_div, floor_to

SECOND = 1_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH_SQL = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def tumbling_window_end(epoch_ms: ColumnLike, size_ms: int) -> Column:
    """Return the tumbling window end: the first multiple of `size_ms` strictly after `epoch_ms`."""
    return floor_to(epoch_ms, size_ms) + size_ms


def epoch_day(epoch_ms: ColumnLike) -> Column:
    """Return the UTC day of a timestamp, as days since the epoch."""
    return floor_div(epoch_ms, DAY)


def hour_of_day(epoch_ms: ColumnLike) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return pmod(floor_div(epoch_ms, HOUR), lit(24)).cast("int")


def utc_date(epoch_ms: ColumnLike) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(epoch_day(epoch_ms).cast("int"))


def format_utc_timestamp(epoch_ms: ColumnLike) -> Column:
    """Format a timestamp as `yyyy-MM-dd HH:mm:ss` in UTC."""
    return timestamp_add("SECOND", floor_div(epoch_ms, SECOND), expr(_EPOCH_SQL)).cast(
        "string"
    )


def utc_millis(timestamp_ntz: ColumnLike) -> Column:
    """Convert a timestamp without time zone to epoch milliseconds, interpreting it as UTC."""
    seconds = (as_column(timestamp_ntz) - expr(_EPOCH_SQL)).cast("decimal(20,6)")
    return floor(seconds * SECOND).cast("bigint")


def format_interval(duration_ms: int) -> str:
    """Format a duration as an interval string for Spark windows, watermarks and triggers."""
    return f"{duration_ms} milliseconds"
