"""Ingest the shop's CSV event files into typed tables and streams, quarantining invalid lines."""

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from streamtally.operators.routing import ROUTE
from streamtally.operators.skew import salted_join
from streamtally.sinks.append_table import AppendTable
from streamtally.sinks.scratch import materialize
from streamtally.sinks.versioned_table import (
    VersionedTable,
    publish_routes,
    publish_table,
)
from streamtally.sources.line_numbers import number_batch_lines, number_stored_lines
from streamtally.sources.shop import (
    ARRIVAL_ORDER,
    EVENT_FIELDS,
    EVENT_MS,
    EVENT_SCHEMA,
    with_event_time,
)
from streamtally.sources.shop_csv import (
    REASON,
    RECORDED_SCHEMA,
    parse_lines,
    filter_rejected_lines,
    filter_valid_events,
)
from streamtally.streaming.batches import MicroBatch, Progress, process_batches
from streamtally.streaming.runs import StreamRun
from streamtally.streaming.state import TotalsSpec

COPY_COUNT = "copies"


def load_events(lines: DataFrame, output: str) -> VersionedTable:
    """Load valid lines into `events` and invalid lines into `quarantine`, in a single pass.

    Reruns are idempotent because both tables are overwritten.
    """
    parsed_df = parse_lines(_deduplicate_recorded_lines(lines))
    schemas = {
        "quarantine": filter_rejected_lines(parsed_df).schema,
        "events": filter_valid_events(parsed_df).schema,
    }
    is_invalid = col(REASON).isNotNull()
    routed_df = parsed_df.select(
        *EVENT_FIELDS,
        *(
            when(is_invalid, col(name)).alias(name)
            for name in schemas["quarantine"].names
        ),
        when(is_invalid, "quarantine").otherwise("events").alias(ROUTE),
    )
    return publish_routes(routed_df, output, schemas)["events"]


def quarantine_lines(lines: DataFrame, output: str) -> VersionedTable:
    """Write invalid lines to `quarantine`, each with its rejection reason."""
    return publish_table(
        _deduplicate_recorded_lines(filter_rejected_lines(parse_lines(lines))),
        f"{output}/quarantine",
    )


def load_clean_files(lines: DataFrame, output: str) -> VersionedTable:
    """Write per-file validation results to `verdicts`, and load only valid files into `events`."""
    lines = lines.distinct() if "seq" in lines.columns else number_stored_lines(lines)
    parsed_df = materialize(parse_lines(lines).drop("line"))
    invalid_seq = when(col(REASON).isNotNull(), col("seq"))
    validation_table = publish_table(
        parsed_df.groupBy("file_name").agg(
            count("*").alias("line_count"),
            count(invalid_seq).alias("bad_lines"),
            F.min(invalid_seq).alias("first_bad_seq"),
            (count(invalid_seq) == 0).alias("accepted"),
        ),
        f"{output}/verdicts",
    )
    accepted_files_df = validation_table.read().filter("accepted").select("file_name")
    accepted_lines_df = salted_join(
        parsed_df, accepted_files_df, ["file_name"], ["seq"], "semi"
    )
    publish_table(filter_valid_events(accepted_lines_df), f"{output}/events")
    return validation_table


def ingest_events(lines: DataFrame, run: StreamRun) -> AppendTable:
    """Parse streaming CSV lines into the typed `events` table, with `seq`, for downstream jobs."""
    output_table = run.table("events", EVENT_SCHEMA)
    is_valid = col(REASON).isNull()
    process_csv_batches(
        lines,
        run,
        lambda batch: batch.publish(output_table, batch.rows.filter(is_valid)),
    )
    return output_table


def process_csv_batches(
    lines: DataFrame, run: StreamRun, batch_fn: Callable[[MicroBatch], None]
) -> None:
    """Run `batch_fn` through `process_lines`, appending invalid lines to `quarantine`."""
    quarantine_table = run.table("quarantine", f"{RECORDED_SCHEMA}, {REASON} string")

    def quarantine_and_process(batch: MicroBatch) -> None:
        batch.publish(quarantine_table, filter_rejected_lines(batch.rows))
        batch_fn(batch)

    process_lines(lines, run, quarantine_and_process, keeps_text=False)


def process_lines(
    lines: DataFrame,
    run: StreamRun,
    batch_fn: Callable[[MicroBatch], None],
    keeps_text: bool,
    totals: Sequence[TotalsSpec] = (),
) -> None:
    """Run `batch_fn` on each micro-batch's parsed, deduplicated lines, with a `copies` count.

    Lines from CSV files are assigned a `seq` on arrival. Recorded lines already have one: those seen
    before are skipped, and new ones whose `seq` an earlier batch has already passed go to the
    `out_of_order` table. Event fields are null for invalid lines. Unless `keeps_text` is set, the
    raw text of valid lines is nulled out to reduce shuffle and cache size.
    """
    is_recorded = "seq" in lines.columns
    # Parse at the stream level to avoid rebuilding the expressions for every micro-batch.
    stream_df = with_event_time(parse_lines(lines)) if is_recorded else lines

    def prepare_batch(df: DataFrame, previous_progress: Progress) -> DataFrame:
        (last_seq,) = previous_progress.position or (None,)
        if not is_recorded:
            df = with_event_time(parse_lines(number_batch_lines(df, last_seq or 0)))
        if not (keeps_text or previous_progress.ended):
            is_invalid_or_late = col(REASON).isNotNull() | (col("seq") <= last_seq)
            text_columns = {
                name: when(is_invalid_or_late, col(name))
                for name in ("file_name", "line")
            }
            df = df.withColumns(text_columns)
        if is_recorded:
            return df.groupBy(*df.columns).agg(count("*").alias(COPY_COUNT))
        return df.withColumn(COPY_COUNT, lit(1).cast("bigint"))

    process_batches(
        stream_df,
        replace(run, diverts=run.diverts or is_recorded),
        batch_fn,
        order=ARRIVAL_ORDER,
        is_identity=is_recorded,
        clock=EVENT_MS,
        prepare=prepare_batch,
        totals=totals,
    )


def _deduplicate_recorded_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate recorded lines. Identical lines in CSV files are separate events and are kept."""
    return lines.distinct() if "seq" in lines.columns else lines
