"""Streaming upserts that merge each micro-batch into a versioned table.

Batch `n` is committed as version `n` of the table, so replaying a batch is idempotent. Each batch
reads and writes only its own keys or the partitions it affects.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from streamtally.functions.times import epoch_day
from streamtally.operators.measures import Measures, aggregate, merge, to_merge_measures
from streamtally.operators.sessions import (
    SESSION_END,
    SESSION_START,
    with_session_bounds,
    merge_sessions,
)
from streamtally.sinks.versioned_table import VersionedTable
from streamtally.streaming.runs import StreamRun

# A session's partition value is end_day * _MAX_SESSION_DAYS + (end_day - start_day).
_MAX_SESSION_DAYS = 1_000_000


def upsert_by_key(
    totals_df: DataFrame, run: StreamRun, name: str, keys: Sequence[str]
) -> VersionedTable:
    """Upsert a streaming aggregation grouped by `keys` into the output table `name`.

    The totals are held in Spark's state store, and each batch writes only the rows that changed.
    """
    table = run.versioned_table(name, totals_df.schema)

    def upsert_batch(changes_df: DataFrame, batch_id: int) -> None:
        if batch_id < table.next_version():
            # A replayed batch must still be evaluated so that the state store is updated.
            changes_df.write.format("noop").mode("append").save()
        table.upsert(changes_df, keys, batch_id)

    run.execute(totals_df.writeStream.outputMode("update").foreachBatch(upsert_batch))
    return table


def upsert_totals(
    stream: DataFrame,
    run: StreamRun,
    table: VersionedTable,
    keys: Sequence[str],
    measures: Measures,
) -> VersionedTable:
    """Upsert one row of measures per key. The table's partition must be derived from the keys."""
    return upsert_partitions(
        stream,
        run,
        table,
        summarize=lambda df: aggregate(df, keys, measures),
        combine=lambda partials_df: merge(partials_df, keys, measures),
    )


def upsert_sessions(
    stream: DataFrame,
    run: StreamRun,
    name: str,
    keys: Sequence[str],
    time_col: str,
    gap_ms: int,
    measures: Measures,
    finish: Callable[[DataFrame], DataFrame] = lambda sessions_df: sessions_df,
) -> VersionedTable:
    """Upsert one row of measures per session into the output table `name`.

    Rows may arrive arbitrarily late, and can extend a stored session or merge several into one.
    `finish` adds columns derived from the measures.
    """

    def sessionize(df: DataFrame) -> DataFrame:
        return finish(
            merge_sessions(
                with_session_bounds(df, time_col, gap_ms), keys, gap_ms, measures
            )
        )

    def combine_sessions(sessions_df: DataFrame) -> DataFrame:
        return finish(
            merge_sessions(sessions_df, keys, gap_ms, to_merge_measures(measures))
        )

    # Partition sessions by the days they span, so a batch can prune partitions by directory name.
    end_day = epoch_day(SESSION_END)
    partition_expr = end_day * _MAX_SESSION_DAYS + end_day - epoch_day(SESSION_START)
    schema = sessionize(run.spark.createDataFrame([], stream.schema)).schema
    table = run.versioned_table(name, schema, partition_expr)

    def get_affected_partitions(changes_df: DataFrame) -> set[int]:
        batch_partitions = table.partitions_of(changes_df)
        days = {
            day
            for partition in batch_partitions
            for day in _get_partition_days(partition)
        }
        return batch_partitions | {
            p
            for p in table.stored_partitions()
            if not days.isdisjoint(_get_partition_days(p))
        }

    return upsert_partitions(
        stream, run, table, sessionize, combine_sessions, get_affected_partitions
    )


def upsert_partitions(
    stream: DataFrame,
    run: StreamRun,
    table: VersionedTable,
    summarize: Callable[[DataFrame], DataFrame],
    combine: Callable[[DataFrame], DataFrame],
    get_affected_partitions: Callable[[DataFrame], set[int]] | None = None,
) -> VersionedTable:
    """Merge each micro-batch into the table partitions it affects.

    Args:
        stream: The input stream, in any order.
        run: The run that provides the checkpoint location and termination condition.
        table: The target table.
        summarize: Aggregates a batch into rows with the table's schema.
        combine: Merges the aggregated rows with existing rows to produce the updated rows.
        get_affected_partitions: Returns the partitions that the aggregated rows may change.
            Defaults to the partitions those rows belong to.
    """

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id < table.next_version():
            return
        # Persist the changes because they are read twice: to find the partitions and to merge.
        changes_df = summarize(batch_df).persist()
        try:
            partitions = (get_affected_partitions or table.partitions_of)(changes_df)
            merged_df = combine(changes_df.unionByName(table.read(partitions)))
            table.replace(merged_df, partitions)
        finally:
            changes_df.unpersist()

    run.execute(stream.writeStream.foreachBatch(merge_batch))
    return table


def _get_partition_days(partition: int) -> range:
    end_day, span_days = divmod(partition, _MAX_SESSION_DAYS)
    return range(end_day - span_days, end_day + 1)
