"""Queries that ingest, validate, clean and route raw input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from streamtally.functions.times import utc_date
from streamtally.jobs import corpus, csv_ingest, ledger, shop_events
from streamtally.operators.routing import ROUTE
from streamtally.sinks.scratch import create_scratch_directory
from streamtally.sources.lines import read_corpus
from streamtally.sources.shop import (
    ARRIVAL_ORDER,
    BEHAVIORS,
    EVENT_FIELDS,
    EVENT_MS,
    read_events,
    stream_events,
    with_event_time,
)
from streamtally.sources.shop_csv import read_csv_files, read_recorded_lines
from streamtally.streaming.order import OUT_OF_ORDER
from streamtally.streaming.replay import replay, run_to_completion


def behavior_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the recorded lines as CSV files and load them back as typed events."""
    scratch_dir = create_scratch_directory(spark, "csv-load").path
    lines = read_recorded_lines(spark, data_dir).select("seq", "line").distinct()
    # A file round trip would drop a leading BOM or split on CRLF, so load those lines directly.
    needs_direct_load = col("line").startswith("\N{BYTE ORDER MARK}") | col(
        "line"
    ).contains("\r\n")
    lines.filter(~needs_direct_load).select("line").write.text(
        f"{scratch_dir}/files", lineSep="\r\n"
    )
    file_lines = read_csv_files(spark, f"{scratch_dir}/files", line_end="\r\n")
    all_lines = file_lines.unionByName(
        lines.filter(needs_direct_load).select("line"), allowMissingColumns=True
    )
    return csv_ingest.load_events(all_lines, f"{scratch_dir}/tables").read()


def behavior_csv_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the stream of recorded CSV lines into typed events with arrival sequence numbers."""
    return replay(
        read_recorded_lines(spark, data_dir), ARRIVAL_ORDER, csv_ingest.ingest_events
    )


def shop_ingest_ledger_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the delivered lines per CSV file, broken down by ingestion outcome."""
    counts = replay(
        read_recorded_lines(spark, data_dir), ARRIVAL_ORDER, ledger.ingest_with_ledger
    )
    return counts.drop(OUT_OF_ORDER)


def behavior_csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each malformed CSV line with its rejection reason."""
    output_dir = create_scratch_directory(spark, "csv-rejects").path
    return csv_ingest.quarantine_lines(
        read_recorded_lines(spark, data_dir), output_dir
    ).read()


def behavior_csv_strict_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each CSV file's validation result, where any malformed line fails the whole file."""
    output_dir = create_scratch_directory(spark, "csv-strict").path
    return csv_ingest.load_clean_files(
        read_recorded_lines(spark, data_dir), output_dir
    ).read()


def behavior_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of events with null fields, unknown behaviors and duplicates."""
    distinct_events = read_events(spark, data_dir).groupBy(*EVENT_FIELDS).count()
    occurrences = col("count")
    violations = {
        "null_users": col("user_id").isNull(),
        "null_items": col("item_id").isNull(),
        "null_categories": col("category_id").isNull(),
        "odd_behaviors": col("behavior").isNull() | ~col("behavior").isin(*BEHAVIORS),
    }
    return (
        with_event_time(distinct_events)
        .groupBy(utc_date(EVENT_MS).alias("event_day"))
        .agg(
            F.sum(occurrences).alias("row_count"),
            *(
                F.sum(when(condition, occurrences).otherwise(0)).alias(name)
                for name, condition in violations.items()
            ),
            F.sum(occurrences - 1).alias("resent_rows"),
        )
    )


def page_view_extract_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract page views with their event time in milliseconds and as a formatted string."""
    return run_to_completion(
        stream_events(spark, data_dir), shop_events.extract_page_views
    )


def behavior_resend_filter_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate events, keeping the first arrival so that resent events are counted once."""
    return replay(
        read_events(spark, data_dir), ARRIVAL_ORDER, shop_events.drop_resent_events
    )


def behavior_route_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's output route: incomplete, views, purchases, interest or other."""
    routed = run_to_completion(stream_events(spark, data_dir), shop_events.route_events)
    return routed.select("seq", ROUTE)


def ingestion_time_stamping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add an ingestion timestamp to each corpus line."""
    return replay(read_corpus(spark, data_dir), ["seq"], corpus.stamp_lines)
