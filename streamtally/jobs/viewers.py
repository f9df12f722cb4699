"""A batch job that estimates distinct viewers using mergeable HyperLogLog sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
)

from streamtally.functions.times import HOUR, tumbling_window_end
from streamtally.operators.windows import WINDOW_END, with_tumbling_window
from streamtally.sinks.versioned_table import VersionedTable, publish_table
from streamtally.sources.shop import EVENT_MS, page_views

# HyperLogLog sketches of 2^14 buckets take at most 8 KB and have a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def unique_viewers(events: DataFrame, output: str) -> VersionedTable:
    """Write hourly viewer sketches per category, and estimate hourly and daily distinct viewers.

    Sketches are written to `hourly_sketches`, so `estimate_viewers` can roll them up to other
    window sizes without rescanning the events. Estimates are written to `viewers`.
    """
    views = page_views(events).dropna(subset=["user_id", "category_id"])
    sketches = publish_table(
        with_tumbling_window(views, EVENT_MS, HOUR)
        .groupBy("category_id", WINDOW_END)
        .agg(
            count("*").alias("view_count"),
            hll_sketch_agg("user_id", _HLL_LG_CONFIG_K).alias("viewers"),
        ),
        f"{output}/hourly_sketches",
    ).read()
    estimates = estimate_viewers(sketches, 1).unionByName(
        estimate_viewers(sketches, 24)
    )
    return publish_table(estimates, f"{output}/viewers")


def estimate_viewers(hourly_sketches: DataFrame, hours: int) -> DataFrame:
    """Roll up hourly sketches into view counts and estimated viewers per category and window."""
    return hourly_sketches.groupBy(
        "category_id",
        lit(hours).alias("window_hours"),
        tumbling_window_end(col(WINDOW_END) - 1, hours * HOUR).alias(WINDOW_END),
    ).agg(
        F.sum("view_count").alias("view_count"),
        hll_sketch_estimate(hll_union_agg("viewers")).alias("approx_viewers"),
    )
