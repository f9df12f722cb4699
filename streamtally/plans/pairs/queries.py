"""Queries on integer pairs. Sums are exact, but wrap around on signed 64-bit overflow."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from streamtally.functions.numbers import widen_to_decimal, wrap_int64
from streamtally.jobs import pairs
from streamtally.operators.folds import Record, reduce_records
from streamtally.operators.measures import count, greatest, least, total
from streamtally.operators.running import running
from streamtally.operators.user_functions import Accumulator, aggregate_with_accumulator
from streamtally.sinks.scratch import create_scratch_directory
from streamtally.sources.pairs import complete_pairs, read_pairs, stream_pairs
from streamtally.streaming.replay import replay, run_to_completion

_CountAndTop = tuple[int, list[int]]


def pair_label_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each complete pair as a text label."""
    return run_to_completion(stream_pairs(spark, data_dir), pairs.label_pairs)


def pair_running_reduce_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit the per-key running sums of both fields after each pair."""
    return replay(read_pairs(spark, data_dir), ["seq"], pairs.running_pair_sums)


def pair_key_sum_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit the running sum of the key field and the key's first value after each pair."""
    return replay(read_pairs(spark, data_dir), ["seq"], pairs.running_key_sums)


def pair_running_min_by_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """After each pair, emit the record with the minimum value seen so far for its key."""
    pairs_df = read_pairs(spark, data_dir)
    return replay(pairs_df, ["seq"], pairs.running_best_pairs, field="pair_value")


def custom_reducer_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit the key's smoothed value after each pair, using an order-dependent Python reducer."""
    pairs_df = read_pairs(spark, data_dir)
    states = replay(pairs_df, ["seq"], pairs.reduce_pairs, reducer=pairs.SMOOTHING)
    return states.withColumnRenamed("state", "smoothed")


def custom_reducer_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the smoothing reducer from `custom_reducer_stream` to stored pairs as a backfill."""
    pairs_df = read_pairs(spark, data_dir)
    output_dir = create_scratch_directory(spark, "reduced").path
    states = pairs.reduce_stored_pairs(
        pairs_df, output_dir, reducer=pairs.SMOOTHING
    ).read()
    return states.withColumnRenamed("state", "smoothed")


def pair_state_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each key's count, sum and latest value batch by batch and return the final table."""
    return replay(read_pairs(spark, data_dir), [], pairs.pair_totals)


def pair_running_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-key running count, sum, minimum and maximum for each stored pair."""
    measures = {
        "value_count": count(col("pair_value").isNotNull()),
        "value_sum": total(widen_to_decimal("pair_value")),
        "value_min": least("pair_value"),
        "value_max": greatest("pair_value"),
    }
    running_stats = running(
        read_pairs(spark, data_dir), ["pair_key"], ["seq"], measures
    )
    return running_stats.withColumn("value_sum", wrap_int64("value_sum")).drop(
        "pair_value"
    )


def custom_aggregate_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each key's pair count and three largest distinct values with a Python accumulator."""

    def merge(left: _CountAndTop, right: _CountAndTop) -> _CountAndTop:
        return left[0] + right[0], sorted({*left[1], *right[1]}, reverse=True)[:3]

    accumulator = Accumulator(
        create=lambda: (0, []),
        add=lambda state, value: merge(state, (1, [value])),
        merge=merge,
        result=lambda state: state,
        schema="pair_count bigint, top_values array<bigint>",
    )
    pairs_df = complete_pairs(read_pairs(spark, data_dir))
    return aggregate_with_accumulator(
        pairs_df, ["pair_key"], ["pair_value"], accumulator
    )


def custom_grouped_reducer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the increases and decreases in each key's value with a record-level Python reducer."""

    def merge_records(earlier: Record, later: Record) -> Record:
        delta = later["first_value"] - earlier["last_value"]
        return {
            "pair_count": earlier["pair_count"] + later["pair_count"],
            "first_value": earlier["first_value"],
            "last_value": later["last_value"],
            "rises": earlier["rises"] + later["rises"] + (delta > 0),
            "falls": earlier["falls"] + later["falls"] + (delta < 0),
        }

    records = complete_pairs(read_pairs(spark, data_dir)).selectExpr(
        "seq",
        "pair_key",
        "1L AS pair_count",
        "pair_value AS first_value",
        "pair_value AS last_value",
        "0L AS rises",
        "0L AS falls",
    )
    return reduce_records(records, ["pair_key"], ["seq"], merge_records)
