"""Jobs that process integer key-value pairs. Pairs with a null key or value are skipped.

Streaming jobs with running results require pairs in `seq` order and emit one result per pair. Sums
wrap around on signed 64-bit overflow.
"""

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, struct

from streamtally.functions.formats import PAIR_LABEL, render_template
from streamtally.functions.numbers import (
    INT64_MAX,
    INT64_MIN,
    widen_to_decimal,
    wrap_int64,
)
from streamtally.operators.folds import Reducer, running_fold
from streamtally.operators.measures import Measures, least, total
from streamtally.sinks.append_table import AppendTable
from streamtally.sinks.versioned_table import VersionedTable, publish_table
from streamtally.sources.pairs import complete_pairs
from streamtally.streaming.batches import MicroBatch, process_batches
from streamtally.streaming.runs import StreamRun
from streamtally.streaming.state import TotalsSpec
from streamtally.streaming.totals import (
    declare_latest_states,
    fold_running_states,
    with_running_totals,
)
from streamtally.streaming.upserts import upsert_by_key


def _smooth_step(state: int, value: int) -> int:
    return (state + value) // 2


def _compose_smooth_steps(values: Iterator[int]) -> Callable[[int], int]:
    # Each step halves the distance between two states. After 64 steps, all 64-bit initial states
    # converge to at most two, so only those need to be folded over the remaining values.
    head = list(islice(values, 64))
    low_after_head = low = reduce(_smooth_step, head, INT64_MIN)
    high = reduce(_smooth_step, head, INT64_MAX)
    if len(head) < 64:
        return lambda state: reduce(_smooth_step, head, state)
    for value in values:
        low, high = _smooth_step(low, value), _smooth_step(high, value)
    return lambda state: (
        low if reduce(_smooth_step, head, state) == low_after_head else high
    )


# Integer exponential smoothing with alpha = 0.5, rounded down at each step.
SMOOTHING = Reducer(_smooth_step, _compose_smooth_steps)

REDUCERS = {
    "smooth": SMOOTHING,
    "min": Reducer.associative(min),
    "max": Reducer.associative(max),
}


def label_pairs(pairs: DataFrame, run: StreamRun) -> AppendTable:
    """Render every pair as a text label."""
    labels = complete_pairs(pairs).select(
        "seq", render_template(PAIR_LABEL).alias("label")
    )
    return run.append(labels, "labels")


def running_pair_sums(pairs: DataFrame, run: StreamRun) -> AppendTable:
    """Emit per-key running sums of the key and value fields after every pair."""
    return _publish_running_aggregates(
        pairs,
        run,
        {
            "keys": total(widen_to_decimal("pair_key")),
            "values": total(widen_to_decimal("pair_value")),
        },
        {"key_sum": wrap_int64("keys"), "value_sum": wrap_int64("values")},
    )


def running_key_sums(pairs: DataFrame, run: StreamRun) -> AppendTable:
    """Emit a per-key running sum of the key field, along with the key's first value."""
    return _publish_running_aggregates(
        pairs,
        run,
        {
            "keys": total(widen_to_decimal("pair_key")),
            "first": least(struct("seq", "pair_value")),
        },
        {"key_sum": wrap_int64("keys"), "kept_value": col("first.pair_value")},
    )


def running_best_pairs(
    pairs: DataFrame, run: StreamRun, *, field: str = "pair_value"
) -> AppendTable:
    """After every pair, emit the key's pair with the minimum `field`; ties go to the earliest."""
    return _publish_running_aggregates(
        pairs,
        run,
        {"best": least(struct(col(field).alias("compared"), "seq", "pair_value"))},
        {"best_seq": col("best.seq"), "best_value": col("best.pair_value")},
    )


def reduce_pairs(
    pairs: DataFrame, run: StreamRun, *, reducer: Reducer = SMOOTHING
) -> AppendTable:
    """Fold each key's values with `reducer`, emitting the state after every pair."""
    output = run.table("states", "seq bigint, pair_key bigint, state bigint")
    pairs = complete_pairs(pairs)
    state_spec = declare_latest_states(pairs, ["pair_key"], ["seq"], "pair_value")

    def process_batch(batch: MicroBatch) -> None:
        states = fold_running_states(
            batch, batch.rows, state_spec, ["seq"], "pair_value", reducer
        )
        batch.publish(output, states.withColumnRenamed("pair_value", "state"))

    process_batches(pairs, run, process_batch, order=["seq"], totals=[state_spec])
    return output


def reduce_stored_pairs(
    pairs: DataFrame, output: str, *, reducer: Reducer = SMOOTHING
) -> VersionedTable:
    """Fold each key's values in a static table with `reducer`, writing every intermediate state."""
    folded = running_fold(
        complete_pairs(pairs), ["pair_key"], ["seq"], "pair_value", reducer
    )
    states = folded.select("seq", "pair_key", col("pair_value").alias("state"))
    return publish_table(states, f"{output}/states")


def pair_totals(pairs: DataFrame, run: StreamRun) -> VersionedTable:
    """Upsert each key's count, sum and latest value into a table. Pairs may arrive in any order."""
    totals = (
        complete_pairs(pairs)
        .groupBy("pair_key")
        .agg(
            count("*").alias("pair_count"),
            wrap_int64(F.sum(widen_to_decimal("pair_value"))).alias("value_sum"),
            F.max("seq").alias("latest_seq"),
            max_by("pair_value", "seq").alias("latest_value"),
        )
    )
    return upsert_by_key(totals, run, "pair_totals", ["pair_key"])


def _publish_running_aggregates(
    pairs: DataFrame, run: StreamRun, measures: Measures, output_cols: dict[str, Column]
) -> AppendTable:
    column_names = ("seq", "pair_key", *output_cols)
    output = run.table("running", ", ".join(f"{name} bigint" for name in column_names))
    totals_spec = TotalsSpec("totals", complete_pairs(pairs), ["pair_key"], measures)

    def process_batch(batch: MicroBatch) -> None:
        running_totals = with_running_totals(batch, batch.rows, totals_spec, ["seq"])
        batch.publish(output, running_totals.withColumns(output_cols))

    process_batches(
        totals_spec.rows, run, process_batch, order=["seq"], totals=[totals_spec]
    )
    return output
