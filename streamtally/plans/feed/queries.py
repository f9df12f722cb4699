"""Queries on the line feed. A word is a run of a-z, 0-9 and underscore in the lower-cased line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from streamtally.functions.numbers import floor_div
from streamtally.functions.times import MINUTE, SECOND
from streamtally.jobs import custom, feed, histogram_files
from streamtally.operators.measures import count, greatest, least
from streamtally.operators.ranking import top_n
from streamtally.operators.running import running
from streamtally.operators.windows import (
    WINDOW_END,
    trailing_sum,
    aggregate_tumbling_windows,
)
from streamtally.sinks.scratch import materialize, create_scratch_directory
from streamtally.sources.histograms import read_histogram_files
from streamtally.sources.lines import (
    ARRIVED_MS,
    FEED_ORDER,
    feed_words,
    read_feed,
    with_arrival_time,
)
from streamtally.streaming.replay import replay

_REFRESH_INTERVAL = 4 * SECOND

# Added to a word's baseline count so that one occurrence of a rare word does not score as a trend.
_TREND_DAMPING = 10


def live_word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit running per-minute word counts as JSON every four seconds of recorded time."""
    return replay(read_feed(spark, data_dir), FEED_ORDER, feed.live_word_count)


def socket_word_count_wall_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the live word count in processing time for lines without timestamps, as from a socket."""
    return replay(
        read_feed(spark, data_dir).select("seq", "line"), ["seq"], feed.live_word_count
    )


def word_counts_after_rows_delay_stream(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Emit a word's count in its one-minute window two seconds after every sixth occurrence."""
    return replay(read_feed(spark, data_dir), FEED_ORDER, feed.delayed_word_counts)


def minute_word_histogram_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one complete JSON word histogram per connection and minute."""
    return replay(read_feed(spark, data_dir), FEED_ORDER, feed.connection_histograms)


def top_long_words_per_minute_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each minute's three most frequent words longer than five characters."""
    return replay(read_feed(spark, data_dir), FEED_ORDER, feed.top_long_words)


def new_words_per_minute_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit the number of new words per minute and the cumulative vocabulary size."""
    return replay(read_feed(spark, data_dir), FEED_ORDER, feed.vocabulary_growth)


def word_bursts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of at least six occurrences of a word with no gap longer than four seconds."""
    return replay(read_feed(spark, data_dir), FEED_ORDER, feed.word_bursts)


def silent_connections_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert whenever a connection has been idle for five minutes."""
    return replay(read_feed(spark, data_dir), FEED_ORDER, feed.silent_connections)


def word_totals_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each feed batch into a table of all-time word totals and return the final table."""
    return replay(read_feed(spark, data_dir), ["seq"], feed.word_totals)


def word_count_handover_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each minute's words with their running totals across the stored corpus and the feed."""
    lines = read_feed(spark, data_dir)
    history_path = f"{data_dir}/text_lines.parquet"
    return replay(lines, FEED_ORDER, feed.handed_over_word_counts, history=history_path)


def custom_aggregate_word_spread_stream(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Compute each word's per-minute distribution across connections with a Python accumulator."""
    return replay(read_feed(spark, data_dir), FEED_ORDER, custom.accumulate_words)


def word_histogram_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write per-minute histograms as JSON files, then merge them into hourly word totals."""
    scratch_dir = create_scratch_directory(spark, "histograms").path
    histogram_files.write_histograms(
        read_feed(spark, data_dir), f"{scratch_dir}/minutes"
    )
    records = read_histogram_files(spark, f"{scratch_dir}/minutes")
    return histogram_files.add_up_histograms(records, scratch_dir).read()


def trending_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each minute's top three trending words relative to the preceding ten minutes."""
    words = feed_words(read_feed(spark, data_dir))
    scored = (
        aggregate_tumbling_windows(
            words, ["word"], ARRIVED_MS, MINUTE, {"word_count": count()}
        )
        .withColumn("earlier_count", trailing_sum("word_count", ["word"], 10 * MINUTE))
        .withColumn(
            "trend_score", col("word_count") / (col("earlier_count") + _TREND_DAMPING)
        )
    )
    return top_n(scored, [WINDOW_END], "trend_score", "word", 3)


def feed_idle_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return idle periods longer than four seconds and the number of refreshes each one delays."""
    # Such a gap cannot fit in one refresh interval, so only its first and last arrivals are needed.
    bounds = {"first_ms": least(ARRIVED_MS), "last_ms": greatest(ARRIVED_MS)}
    arrivals = with_arrival_time(read_feed(spark, data_dir))
    intervals = materialize(
        aggregate_tumbling_windows(arrivals, [], ARRIVED_MS, _REFRESH_INTERVAL, bounds)
    )
    idle_start = col("idle_from")
    idle_end = col("first_ms")
    delayed_refreshes = floor_div(idle_end - 1, _REFRESH_INTERVAL) - floor_div(
        idle_start, _REFRESH_INTERVAL
    )
    return (
        running(
            intervals,
            [],
            [WINDOW_END],
            {"idle_from": greatest("last_ms")},
            inclusive=False,
        )
        .filter(idle_end - idle_start > _REFRESH_INTERVAL)
        .select(
            idle_start,
            idle_end.alias("idle_until"),
            delayed_refreshes.alias("held_refreshes"),
        )
    )
