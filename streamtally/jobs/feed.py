"""Streaming jobs that process a feed of text lines.

Unless noted otherwise, lines must arrive in time order. Watermarked jobs accept data up to `delay`
late; anything later is dropped and counted in the `dropped_rows` table.
"""

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, lag, lit

from streamtally.functions.formats import histogram_json
from streamtally.functions.times import MINUTE, SECOND
from streamtally.jobs.corpus import LENGTH_ROUTER
from streamtally.operators.histograms import HISTOGRAM, collect_histograms
from streamtally.operators.measures import aggregate, count, greatest, least, total
from streamtally.operators.ranking import top_n
from streamtally.operators.routing import ROUTE
from streamtally.operators.running import running
from streamtally.operators.sessions import SESSION_START
from streamtally.operators.windows import (
    WINDOW_END,
    aggregate_tumbling_windows,
    with_tumbling_window,
)
from streamtally.operators.words import count_words
from streamtally.sinks.append_table import AppendTable
from streamtally.sinks.versioned_table import VersionedTable
from streamtally.sources.lines import (
    ARRIVED_MS,
    CORPUS_SCHEMA,
    WORD_PANE,
    feed_words,
    explode_words,
    with_arrival_time,
)
from streamtally.streaming.batches import MicroBatch, process_batches
from streamtally.streaming.firing import (
    emit_closed_windows,
    emit_delayed_firings,
    emit_interval_firings,
)
from streamtally.streaming.lateness import filter_open_windows
from streamtally.streaming.runs import StreamRun, Until
from streamtally.streaming.state import TotalsSpec
from streamtally.streaming.timers import KeyedLogic, KeyedResult, process_keyed
from streamtally.streaming.totals import with_running_totals
from streamtally.streaming.upserts import upsert_by_key
from streamtally.streaming.watermarks import (
    mark_rows_to_aggregate,
    aggregate_stream_sessions,
    with_processing_time,
    aggregate_stream_windows,
    with_heartbeat,
)

_EARLY_COUNT_SCHEMA = (
    "word string, window_end bigint, fire_at bigint, word_count bigint"
)


def live_word_count(
    lines: DataFrame,
    run: StreamRun,
    *,
    size: int = MINUTE,
    every: int = 4 * SECOND,
    delay: int = 0,
) -> AppendTable:
    """Count words per window and emit the running counts as JSON at a fixed interval.

    Recorded lines use `arrived_at` as their event time and may be out of order by up to `delay`.
    Lines without that column, such as those from a socket, use processing time, and their counts
    are still emitted while the source is idle.
    """
    if size % every:
        raise ValueError("the window size must be a multiple of the interval")
    output = run.table("word_counts", f"{_EARLY_COUNT_SCHEMA}, payload string", "json")
    payload = histogram_json(create_map("word", "word_count"))

    def process_batch(batch: MicroBatch) -> None:
        words = filter_open_windows(
            batch, run, explode_words(batch.rows), ARRIVED_MS, size
        )
        counts = emit_interval_firings(
            batch, words, WORD_PANE, ARRIVED_MS, size, every, {"word_count": count()}
        )
        batch.publish(output, counts.withColumn("payload", payload))

    is_live = "arrived_at" not in lines.columns
    lines = with_arrival_time(with_processing_time(lines) if is_live else lines).select(
        "line", ARRIVED_MS
    )
    if is_live and run.until == Until.STOPPED:
        lines = with_heartbeat(lines, ARRIVED_MS)
    watermarked_lines = lines.withColumn("watermark_ms", col(ARRIVED_MS) - delay)
    process_batches(watermarked_lines, run, process_batch, clock="watermark_ms")
    return output


def delayed_word_counts(
    lines: DataFrame,
    run: StreamRun,
    *,
    nth: int = 6,
    delay: int = 2 * SECOND,
    size: int = MINUTE,
) -> AppendTable:
    """Emit a word's count for its window `delay` after every nth occurrence."""
    output = run.table("word_counts", _EARLY_COUNT_SCHEMA)

    def process_batch(batch: MicroBatch) -> None:
        firings = emit_delayed_firings(
            batch,
            with_tumbling_window(explode_words(batch.rows), ARRIVED_MS, size),
            WORD_PANE,
            ARRIVED_MS,
            {"word_count": count()},
            counter="word_count",
            n=nth,
            delay=delay,
        )
        batch.publish(output, firings)

    process_batches(
        with_arrival_time(lines),
        run,
        process_batch,
        order=[ARRIVED_MS],
        clock=ARRIVED_MS,
    )
    return output


def handed_over_word_counts(
    lines: DataFrame, run: StreamRun, *, history: str, size: int = MINUTE
) -> AppendTable:
    """Bootstrap state from a stored corpus, then emit windowed word counts with all-time totals."""
    output = run.table(
        "word_totals",
        "word string, window_end bigint, word_count bigint, total_count bigint",
    )
    corpus = run.spark.read.schema(CORPUS_SCHEMA).parquet(history)
    cumulative_measures = {"total_count": total("word_count")}
    lookup_rows = explode_words(lines).withColumn("word_count", lit(1).cast("bigint"))
    totals_spec = TotalsSpec(
        "totals",
        lookup_rows,
        ["word"],
        cumulative_measures,
        seed=count_words(corpus, "line"),
    )

    def process_batch(batch: MicroBatch) -> None:
        words = explode_words(batch.rows)
        counts = batch.cache(
            aggregate_tumbling_windows(
                words, ["word"], ARRIVED_MS, size, {"word_count": count()}
            )
        )
        running_totals = with_running_totals(batch, counts, totals_spec, [WINDOW_END])
        measures = {
            "word_count": total("word_count"),
            "total_count": greatest("total_count"),
        }
        batch.publish(
            output, emit_closed_windows(batch, running_totals, WORD_PANE, measures)
        )

    timestamped_lines = with_arrival_time(lines)
    process_batches(
        timestamped_lines,
        run,
        process_batch,
        order=[ARRIVED_MS],
        clock=ARRIVED_MS,
        totals=[totals_spec],
    )
    return output


def connection_histograms(
    lines: DataFrame, run: StreamRun, *, size: int = MINUTE, delay: int = 0
) -> AppendTable:
    """Emit one JSON word histogram per connection when each window closes."""
    output = run.table(
        "histograms",
        "conn_id bigint, window_end bigint, total_words bigint, payload string",
    )

    def write_batch(counts: DataFrame, batch_id: int) -> None:
        histograms = collect_histograms(
            counts, ["conn_id", WINDOW_END], "word", "word_count"
        )
        output_cols = {
            "total_words": col("total"),
            "payload": histogram_json(HISTOGRAM),
        }
        output.append(histograms.withColumns(output_cols), batch_id)

    counts = _count_words_in_closed_windows(
        feed_words(lines), run, size, delay, "conn_id"
    )
    run.execute(counts.writeStream.foreachBatch(write_batch))
    return output


def top_long_words(
    lines: DataFrame,
    run: StreamRun,
    *,
    top: int = 3,
    size: int = MINUTE,
    delay: int = 0,
) -> AppendTable:
    """Emit the most frequent words longer than five characters when each window closes."""
    output = run.table(
        "rankings", "window_end bigint, place int, word string, word_count bigint"
    )

    def write_batch(counts: DataFrame, batch_id: int) -> None:
        output.append(top_n(counts, [WINDOW_END], "word_count", "word", top), batch_id)

    long_words = mark_rows_to_aggregate(
        LENGTH_ROUTER.assign(feed_words(lines)), col(ROUTE) == "overFive"
    )
    run.execute(
        _count_words_in_closed_windows(
            long_words, run, size, delay
        ).writeStream.foreachBatch(write_batch)
    )
    return output


def vocabulary_growth(
    lines: DataFrame, run: StreamRun, *, size: int = MINUTE, delay: int = 0
) -> AppendTable:
    """Emit each window's distinct and new word counts, and the cumulative vocabulary size."""
    output = run.table(
        "vocabulary_growth",
        "window_end bigint, distinct_words bigint, new_words bigint, vocabulary_size bigint",
    )

    def process_batch(batch: MicroBatch) -> None:
        # A new word has a marker row with a null window, which sorts just before its first window.
        has_window = col(WINDOW_END).isNotNull()
        is_new_word = ~lag(has_window, 1, True).over(
            Window.partitionBy("word").orderBy(WINDOW_END)
        )
        windowed_words = batch.rows.withColumn("is_debut", is_new_word).filter(
            has_window
        )
        measures = {"distinct_words": count(), "new_words": count(col("is_debut"))}
        window_counts = batch.cache(aggregate(windowed_words, [WINDOW_END], measures))
        previous_vocab_size = batch.advance(
            "words", window_counts.agg(F.sum("new_words")).first()[0] or 0
        )
        running_totals = running(
            window_counts, [], [WINDOW_END], {"added": total("new_words")}
        )
        batch.publish(
            output,
            running_totals.withColumn(
                "vocabulary_size", col("added") + previous_vocab_size
            ),
        )

    word_counts = _count_words_in_closed_windows(feed_words(lines), run, size, delay)
    # Streaming deduplication keeps the vocabulary in Spark's state store and emits each word once.
    new_words = word_counts.select("word").dropDuplicates()
    process_batches(
        word_counts.unionByName(new_words, allowMissingColumns=True), run, process_batch
    )
    return output


def word_bursts(
    lines: DataFrame,
    run: StreamRun,
    *,
    gap: int = 4 * SECOND,
    at_least: int = 6,
    delay: int = 0,
) -> AppendTable:
    """Emit word bursts (session windows with `at_least` or more occurrences) as they close."""
    aggregates = {"burst_last": F.max(ARRIVED_MS), "word_count": F.count("*")}
    words = feed_words(lines)
    sessions = aggregate_stream_sessions(
        words, run, ["word"], ARRIVED_MS, gap, aggregates, delay=delay
    )
    bursts = sessions.filter(col("word_count") >= at_least)
    burst_start = col(SESSION_START).alias("burst_start")
    return run.append(bursts.select("word", burst_start, *aggregates), "bursts")


def word_totals(lines: DataFrame, run: StreamRun) -> VersionedTable:
    """Upsert all-time word totals into a table. Lines may arrive in any order."""
    measures = {
        "word_count": count(),
        "first_seen": least(ARRIVED_MS),
        "last_seen": greatest(ARRIVED_MS),
    }
    totals = aggregate(feed_words(lines), ["word"], measures)
    return upsert_by_key(totals, run, "word_totals", ["word"])


def silent_connections(
    lines: DataFrame, run: StreamRun, *, limit: int = 5 * MINUTE, delay: int = 0
) -> AppendTable:
    """Emit an alert when a connection has been idle for `limit`.

    The alert includes the start time and line count of the preceding active period.
    """

    def on_lines(state: tuple | None, tick: Row) -> KeyedResult:
        active_since, line_count = state or (tick.first_ms, 0)
        return KeyedResult(
            (active_since, line_count + tick.line_count), tick.last_ms + limit
        )

    def on_timeout(state: tuple, timeout_ms: int) -> KeyedResult:
        return KeyedResult(None, results=[(timeout_ms, *state)])

    state_schema = "active_since bigint, line_count bigint"
    logic = KeyedLogic(
        on_lines, on_timeout, state_schema, f"alert_at bigint, {state_schema}"
    )
    aggregates = {"last_ms": F.max(ARRIVED_MS), "line_count": F.count("*")}
    # Pre-aggregating into ticks of length `limit` is safe: a full timeout cannot fit inside one.
    timestamped_lines = with_arrival_time(lines)
    keys = ["conn_id"]
    alerts = process_keyed(
        timestamped_lines, run, keys, ARRIVED_MS, limit, aggregates, logic, delay=delay
    )
    return run.append(alerts, "alerts")


def _count_words_in_closed_windows(
    words: DataFrame, run: StreamRun, size: int, delay: int, *keys: str
) -> DataFrame:
    aggregates = {"word_count": F.count("*")}
    return aggregate_stream_windows(
        words, run, [*keys, "word"], ARRIVED_MS, size, aggregates, delay=delay
    )
