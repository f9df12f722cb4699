"""Batch jobs that write word histograms as JSON files and merge them into totals."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from streamtally.functions.times import HOUR, MINUTE, tumbling_window_end
from streamtally.operators.histograms import (
    HISTOGRAM,
    collect_histograms,
    merge_histograms,
)
from streamtally.operators.measures import count
from streamtally.operators.windows import WINDOW_END, aggregate_tumbling_windows
from streamtally.sinks.versioned_table import VersionedTable, publish_table
from streamtally.sources.lines import ARRIVED_MS, feed_words


def write_histograms(feed: DataFrame, output: str, *, size: int = MINUTE) -> None:
    """Write one JSON record of word counts per connection and window to a new directory."""
    counts = aggregate_tumbling_windows(
        feed_words(feed), ["conn_id", "word"], ARRIVED_MS, size, {"n": count()}
    )
    histograms = collect_histograms(counts, ["conn_id", WINDOW_END], "word", "n")
    histograms.select("conn_id", WINDOW_END, col(HISTOGRAM).alias("count")).write.json(
        output
    )


def add_up_histograms(
    records: DataFrame, output: str, *, size: int = HOUR
) -> VersionedTable:
    """Roll up word histograms into larger windows and write per-word counts to `word_totals`."""
    rewindowed = records.withColumn(
        WINDOW_END, tumbling_window_end(col(WINDOW_END) - 1, size)
    )
    merged = merge_histograms(rewindowed, [WINDOW_END], "count")
    totals = merged.withColumnsRenamed({"value": "word", "occurrences": "word_count"})
    return publish_table(totals, f"{output}/word_totals")
