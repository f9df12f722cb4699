"""Late data detection based on the maximum event time seen before each row.

Spark's built-in watermark advances once per micro-batch, so the rows it drops depend on batch
boundaries. These operators advance the watermark per row, so lateness depends only on the data.
`order` names a unique, non-null integer column that defines the arrival order.
"""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, get, lit
from pyspark.sql.types import LongType

from streamtally.functions.columns import constant_array
from streamtally.functions.numbers import floor_to
from streamtally.functions.times import tumbling_window_end
from streamtally.operators.measures import greatest
from streamtally.operators.running import running
from streamtally.operators.search import with_bisect_index

MAX_EVENT_TIME = "newest_ms"
IS_LATE = "is_late"

# Maximum number of window boundaries in the constant lookup array; 100,000 hours is eleven years.
MAX_BOUNDARIES = 100_000


def with_max_event_time(
    rows: DataFrame, order: str, time: str, clock: int | None = None
) -> DataFrame:
    """Add `newest_ms`, the maximum event time of all earlier rows, or null if there is none.

    `clock` is the maximum event time of any input that preceded `rows`.
    """
    running_df = running(
        rows, [], [order], {MAX_EVENT_TIME: greatest(time)}, inclusive=False
    )
    return _clamp_max_event_time(running_df, clock)


def get_first_arrivals(rows: DataFrame, order: str, time: str) -> DataFrame:
    """Return the first arrival position of each event time. Only these can advance the watermark."""
    return (
        rows.filter(col(time).isNotNull()).groupBy(time).agg(F.min(order).alias(order))
    )


def with_max_event_time_from_arrivals(
    subset_df: DataFrame,
    arrivals_df: DataFrame,
    order: str,
    time: str,
    clock: int | None = None,
) -> DataFrame:
    """Add `newest_ms` to a small subset of a large input, using its `get_first_arrivals` result."""
    combined_df = subset_df.withColumn("_is_copy", lit(False)).unionByName(
        arrivals_df.withColumn("_is_copy", lit(True)), allowMissingColumns=True
    )
    running_df = running(
        combined_df,
        [],
        [order, "_is_copy"],
        {MAX_EVENT_TIME: greatest(time)},
        inclusive=False,
    )
    return _clamp_max_event_time(
        running_df.filter(~col("_is_copy")).drop("_is_copy"), clock
    )


def flag_late(
    rows: DataFrame,
    order: str,
    time: str,
    size: int,
    *,
    delay: int = 0,
    clock: int | None = None,
    name: str = IS_LATE,
) -> DataFrame:
    """Flag rows that arrive after their tumbling window has closed.

    A window closes at the first row whose event time is at least `delay` past the window end. Rows
    with a null event time are never late. `clock` is the maximum event time of any input that
    preceded `rows`.

    Only the first row past each window boundary matters. Up to `MAX_BOUNDARIES` such crossings are
    looked up in a constant array to avoid shuffling the rows. Above that limit, this falls back to
    a running maximum in arrival order.
    """
    floored_df = rows.withColumn(time, floor_to(col(time) - delay, size) + delay)
    crossings = (
        get_first_arrivals(floored_df, order, time)
        .orderBy(order)
        .take(MAX_BOUNDARIES + 1)
    )
    if len(crossings) <= MAX_BOUNDARIES:
        max_time_df = _with_max_boundary_crossed(rows, order, crossings)
    else:
        max_time_df = running(
            rows, [], [order], {"_reached": greatest(time)}, inclusive=False
        )
    max_time = F.greatest("_reached", lit(clock).cast("bigint"))
    is_late = max_time >= tumbling_window_end(time, size) + delay
    return max_time_df.withColumn(name, coalesce(is_late, lit(False))).drop("_reached")


def _clamp_max_event_time(rows: DataFrame, clock: int | None) -> DataFrame:
    return rows.withColumn(
        MAX_EVENT_TIME, F.greatest(MAX_EVENT_TIME, lit(clock).cast("bigint"))
    )


def _with_max_boundary_crossed(
    rows: DataFrame, order: str, crossings: list[Row]
) -> DataFrame:
    """Add `_reached`, the maximum boundary crossed before each row, given sorted `crossings`."""
    positions, boundaries = [], []
    for boundary, position in crossings:
        if not boundaries or boundary > boundaries[-1]:
            positions.append(str(position))
            boundaries.append(boundary)
    indexed_df = with_bisect_index(
        rows, "_crossed", positions, LongType(), lambda pos: pos < col(order)
    )
    max_boundary = get(
        constant_array(map(str, boundaries), LongType()), col("_crossed") - 1
    )
    return indexed_df.withColumn("_reached", max_boundary).drop("_crossed")
