"""Data skew mitigation: split hot keys to balance rows across tasks."""

from collections.abc import Callable, Sequence
from typing import Self

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    lit,
    posexplode,
    row_number,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from streamtally.operators.search import with_bisect_index
from streamtally.session import get_shuffle_partitions

SLICE = "_slice"
MAX_SLICES = 50_000

# Minimum target number of rows per slice. This also keeps the sampling fraction small.
MIN_ROWS_CONF = "spark.streamtally.slices.minRows"

_DEFAULT_MIN_ROWS = 500
_SLICES_PER_PARTITION = 8
_SAMPLES_PER_SLICE = 20
_HOT_KEY_SAMPLES = _SAMPLES_PER_SLICE * _SLICES_PER_PARTITION // 2


class HotKeySlices:
    """Range-partitions the rows of each hot key into slices by the `order` columns.

    A key is hot if it would fill more than half of an average shuffle partition. Hot keys and their
    slice boundaries (`cuts`) come from a sample whose size is bounded by
    `spark.sql.shuffle.partitions`. Sampling only affects load balance: the boundaries are embedded
    in the plan as literals, so a row gets the same slice in every plan branch and task attempt.

    If `keys` is empty, all rows form one hot group. Passing `row_count` avoids an extra scan.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        row_count: int | None = None,
        cuts: list[Row] | None = None,
    ):
        self._keys = list(keys)
        self._key_hash = _key_hash(rows, keys)
        self._point = _point(rows, keys, order)
        if cuts is None:
            [cuts] = _compute_slice_boundaries(rows, [keys], order, row_count)
        self._cuts = [boundary.json for boundary in cuts]
        self._cut_type = rows.select(self._point).schema[0].dataType.toNullable()
        self._hot_hashes = sorted({boundary.point[0] for boundary in cuts})

    @classmethod
    def of_each(
        cls,
        rows: DataFrame,
        key_sets: Sequence[Sequence[str]],
        order: Sequence[str],
        row_count: int | None = None,
    ) -> list[Self]:
        """Build the slices for multiple key sets from a single sample."""
        key_set_boundaries = zip(
            key_sets,
            _compute_slice_boundaries(rows, key_sets, order, row_count),
            strict=True,
        )
        return [cls(rows, keys, order, cuts=cuts) for keys, cuts in key_set_boundaries]

    @property
    def has_hot_keys(self) -> bool:
        """Whether any hot keys were detected."""
        return bool(self._cuts)

    def is_hot(self) -> Column:
        """Return a boolean column that is true for rows with a hot key."""
        return self._key_hash.isin(self._hot_hashes)

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add the `SLICE` column, which is non-decreasing in sort order within each key."""
        if not self.has_hot_keys:
            return rows.withColumn(SLICE, lit(0))
        keyed_df = rows.withColumn(
            "_point", when(self.is_hot(), self._point.cast(self._cut_type))
        )
        return self._count_cuts(
            keyed_df, SLICE, lambda boundary: boundary <= col("_point")
        ).drop("_point")

    def replicate(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate each lookup row to every `SLICE` of its key. The key columns must match."""
        if not self.has_hot_keys:
            return lookup_df.withColumn(SLICE, lit(0))
        hot_hash = col("_hot_hash")
        ranges_df = lookup_df.withColumn(
            "_hot_hash", when(self.is_hot(), self._key_hash)
        )
        ranges_df = self._count_cuts(
            ranges_df, "_first", lambda boundary: boundary["_key_hash"] < hot_hash
        )
        ranges_df = self._count_cuts(
            ranges_df, "_last", lambda boundary: boundary["_key_hash"] <= hot_hash
        )
        return ranges_df.select(
            *lookup_df.columns, explode(sequence("_first", "_last")).alias(SLICE)
        )

    def join(
        self, rows: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join on the keys, replicating the lookup rows to each slice of a hot key.

        `lookup_df` must have few rows per key. `how` is "inner", "left", "semi" or "anti".
        """
        if not self.has_hot_keys:
            return rows.join(lookup_df, self._keys, how)
        return (
            self.assign(rows)
            .join(self.replicate(lookup_df), [*self._keys, SLICE], how)
            .drop(SLICE)
        )

    def _count_cuts(
        self, rows: DataFrame, name: str, predicate: Callable[[Column], Column]
    ) -> DataFrame:
        return with_bisect_index(rows, name, self._cuts, self._cut_type, predicate)


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    split_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join skewed `rows` to a lookup with few rows per key, splitting hot keys by `split_cols`."""
    return HotKeySlices(rows, keys, split_cols).join(rows, lookup_df, how)


def _key_hash(rows: DataFrame, keys: Sequence[str]) -> Column:
    # Cast so that equal keys get the same hash in a table that stores them as a different type.
    typed_keys = [col(key).try_cast(rows.schema[key].dataType) for key in keys]
    return xxhash64(*typed_keys) if keys else lit(0).cast("bigint")


def _point(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> Column:
    return struct(_key_hash(rows, keys).alias("_key_hash"), *order)


def _compute_slice_boundaries(
    rows: DataFrame,
    key_sets: Sequence[Sequence[str]],
    order: Sequence[str],
    row_count: int | None,
) -> list[list[Row]]:
    """Return the sorted slice boundaries for each key set.

    The sample is sorted in Spark, and only the boundaries are collected to the driver.
    """
    spark = rows.sparkSession
    row_count = rows.count() if row_count is None else row_count
    min_rows = int(spark.conf.get(MIN_ROWS_CONF, str(_DEFAULT_MIN_ROWS)))
    sample_size = _SAMPLES_PER_SLICE * min(
        MAX_SLICES,
        _SLICES_PER_PARTITION * get_shuffle_partitions(spark),
        row_count // min_rows,
    )
    if sample_size <= _HOT_KEY_SAMPLES:
        return [[] for _ in key_sets]

    sort_keys = array(*(_point(rows, keys, order) for keys in key_sets))
    key_window = Window.partitionBy("key_set", "key_hash")
    sample_index = row_number().over(key_window.orderBy("point")) - 1
    is_hot = count("*").over(key_window) > _HOT_KEY_SAMPLES
    boundaries = (
        rows.dropna(subset=list(order))
        .sample(min(sample_size / row_count, 1.0), seed=1)
        .select(posexplode(sort_keys).alias("key_set", "point"))
        .withColumn("key_hash", col("point._key_hash"))
        .withColumn(
            "is_cut",
            is_hot & (sample_index > 0) & (sample_index % _SAMPLES_PER_SLICE == 0),
        )
        .filter("is_cut")
        .select("key_set", "point", to_json("point").alias("json"))
        .collect()
    )
    return [
        sorted(row for row in boundaries if row.key_set == index)
        for index in range(len(key_sets))
    ]
