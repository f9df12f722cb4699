"""Attribute history (SCD Type 2): the periods during which a key's value was unchanged."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from streamtally.operators.measures import count, greatest
from streamtally.operators.running import running
from streamtally.sinks.scratch import materialize


def build_value_periods(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tie_break_col: str,
    value_col: str,
) -> DataFrame:
    """Collapse each key's consecutive rows with the same value, in time order, into one period.

    The output has the keys, a 1-based `period_no`, the value, `row_count`, `valid_from` and
    `valid_to`, which is the start of the next period or null for the last one. Hot keys are
    processed in slices, regardless of how often their value changes. `time_col` and
    `tie_break_col` must be non-null.
    """
    order_cols = [time_col, tie_break_col]
    row_measures = {
        "_before": count(),
        "_last": greatest(struct(*order_cols, value_col)),
    }
    running_df = running(
        df.select(*keys, *order_cols, value_col),
        keys,
        order_cols,
        row_measures,
        inclusive=False,
    )
    is_start = col("_last").isNull() | ~col("_last")[value_col].eqNullSafe(
        col(value_col)
    )
    starts_df = (
        running_df.filter(is_start).drop("_last", tie_break_col).fillna(0, "_before")
    )

    # Each period start closes the previous period; a sentinel row per key closes the last one.
    sentinels_df = df.groupBy(*keys).agg(F.count("*").alias("_before"))
    boundaries_df = materialize(
        starts_df.unionByName(sentinels_df, allowMissingColumns=True)
    )
    period_measures = {
        "period_no": count(),
        "_start": greatest(struct("_before", time_col, value_col)),
    }
    period_start = col("_start")
    return (
        running(boundaries_df, keys, ["_before"], period_measures, inclusive=False)
        .filter(period_start.isNotNull())
        .select(
            *keys,
            "period_no",
            period_start[value_col].alias(value_col),
            (col("_before") - period_start["_before"]).alias("row_count"),
            period_start[time_col].alias("valid_from"),
            col(time_col).alias("valid_to"),
        )
    )
