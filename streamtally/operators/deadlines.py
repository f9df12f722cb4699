"""Match requests with responses that arrive within a timeout."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, when

from streamtally.functions.numbers import floor_div
from streamtally.operators.skew import salted_join

ANSWERED = "answered"


def flag_answered(
    requests: DataFrame,
    responses: DataFrame,
    keys: Sequence[str],
    time_col: str,
    timeout_ms: int,
    salt_cols: Sequence[str],
) -> DataFrame:
    """Add `answered`: whether a response with the same keys follows within 0 to `timeout_ms`.

    Time is split into buckets of width `timeout_ms`. A request is answered if the last response in
    its bucket is at or after it, or the first response in the next bucket is within the timeout.
    Each request therefore joins to at most one aggregated row, which avoids join fan-out.
    `salt_cols` distinguishes requests with the same key and is used to salt the join.
    """
    event_time = col(time_col)
    bucket = floor_div(time_col, timeout_ms)
    bucket_offset = col("_cells_back")
    response_bounds = (
        responses.withColumn("_cells_back", explode(lit([0, 1])))
        .groupBy(*keys, (bucket - bucket_offset).alias("_cell"))
        .agg(
            F.max(when(bucket_offset == 0, event_time)).alias("_last_here"),
            F.min(when(bucket_offset == 1, event_time)).alias("_first_next"),
        )
    )
    joined = salted_join(
        requests.withColumn("_cell", bucket),
        response_bounds,
        [*keys, "_cell"],
        salt_cols,
        "left",
    )
    is_answered = (col("_last_here") >= event_time) | (
        col("_first_next") <= event_time + timeout_ms
    )
    return joined.select(
        *requests.columns, coalesce(is_answered, lit(False)).alias(ANSWERED)
    )
