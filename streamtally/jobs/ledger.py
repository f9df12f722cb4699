"""Ingestion of the shop's CSV event files, with an audit ledger covering every delivered line."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from streamtally.functions.times import HOUR
from streamtally.jobs.csv_ingest import COPY_COUNT, process_lines
from streamtally.jobs.shop_events import deduplicate_new_events
from streamtally.operators.lateness import IS_LATE
from streamtally.operators.measures import accumulate, count, total
from streamtally.sinks.versioned_table import VersionedTable
from streamtally.sources.shop import EVENT_FIELDS, EVENT_MS, EVENT_SCHEMA, event_hour
from streamtally.sources.shop_csv import (
    REASON,
    RECORDED_SCHEMA,
    parse_lines,
    filter_valid_events,
)
from streamtally.streaming.batches import MicroBatch
from streamtally.streaming.lateness import with_window_and_late_flag
from streamtally.streaming.order import IS_DUPLICATE, OUT_OF_ORDER
from streamtally.streaming.runs import StreamRun
from streamtally.streaming.state import TotalsSpec

DISPOSITION = "fate"
REDELIVERED, ACCEPTED = "redelivered", "accepted"
FIRST_OCCURRENCE_DISPOSITIONS = ("invalid", "resent", "late", ACCEPTED, OUT_OF_ORDER)


def ingest_with_ledger(
    lines: DataFrame, run: StreamRun, *, size: int = HOUR
) -> VersionedTable:
    """Ingest CSV lines into `events` and upsert per-file line counts by disposition into `ledger`.

    A line is redelivered if its `seq` was seen before. Otherwise it goes to `quarantine` if it is
    invalid, resent (duplicates an earlier line's five fields) or late (its window had closed). A
    new line with a lower `seq` than those already processed goes to `out_of_order`. All others are
    accepted, so a file's disposition counts sum to its `delivered` count.
    """
    events = run.table("events", EVENT_SCHEMA)
    quarantine = run.table(
        "quarantine", f"{RECORDED_SCHEMA}, {DISPOSITION} string, {REASON} string"
    )
    measures = {
        "delivered": total(COPY_COUNT),
        REDELIVERED: total(
            col(COPY_COUNT) - (col(DISPOSITION) != REDELIVERED).cast("bigint")
        ),
        **{
            disposition: count(col(DISPOSITION) == disposition)
            for disposition in FIRST_OCCURRENCE_DISPOSITIONS
        },
    }
    counts_schema = ", ".join(f"{name} bigint" for name in measures)
    ledger = run.versioned_table("ledger", f"file_name string, {counts_schema}")
    valid_events = filter_valid_events(parse_lines(lines))
    dedup_spec = TotalsSpec(
        "events", valid_events, EVENT_FIELDS, {"lines": count()}, period=event_hour()
    )
    lookup_rows = lines.withColumns(
        {COPY_COUNT: lit(1).cast("bigint"), DISPOSITION: lit(ACCEPTED)}
    )
    files_spec = TotalsSpec("files", lookup_rows, ["file_name"], measures)

    def process_batch(batch: MicroBatch) -> None:
        classified = batch.cache(_with_dispositions(batch, dedup_spec, size))
        batch.publish(events, classified.filter(col(DISPOSITION) == ACCEPTED))
        batch.publish(quarantine, classified.filter(col(DISPOSITION) != ACCEPTED))
        if batch.behind is not None:
            disposition = when(col(IS_DUPLICATE), REDELIVERED).otherwise(OUT_OF_ORDER)
            stale_lines = batch.behind.withColumn(DISPOSITION, disposition)
            classified = classified.unionByName(stale_lines, allowMissingColumns=True)
        batch.add_to(files_spec, classified)
        updated_totals = accumulate(
            batch.totals_before(files_spec), classified, files_spec.keys, measures
        )
        batch.upsert(ledger, updated_totals, files_spec.keys)

    process_lines(
        lines, run, process_batch, keeps_text=True, totals=[dedup_spec, files_spec]
    )
    return ledger


def _with_dispositions(
    batch: MicroBatch, dedup_spec: TotalsSpec, size: int
) -> DataFrame:
    valid_events = batch.rows.filter(col(REASON).isNull())
    batch.add_to(dedup_spec, valid_events)
    # Join on `seq` instead of the event fields to avoid skew from heavily duplicated events.
    first_occurrences = deduplicate_new_events(
        valid_events, batch.totals_before(dedup_spec)
    )
    first_occurrences = first_occurrences.select("seq", lit(True).alias("is_first"))
    disposition = (
        when(col(REASON).isNotNull(), "invalid")
        .when(col("is_first").isNull(), "resent")
        .when(col(IS_LATE), "late")
        .otherwise(ACCEPTED)
    )
    flagged_lines = with_window_and_late_flag(batch, "seq", EVENT_MS, size)
    return flagged_lines.join(first_occurrences, "seq", "left").withColumn(
        DISPOSITION, disposition
    )
