"""DataFrame helpers for adding columns, deduplicating, sampling and salting."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    ceil,
    col,
    desc,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from streamtally.functions.columns import ColumnLike, as_column, evaluate_once

_SAMPLE_HASH_BUCKETS = 1 << 40


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Evaluate a struct once per row and add its fields, replacing columns of the same names."""
    temp_col = unique_column_name(df, "_fields")
    with_struct = df.withColumn(temp_col, evaluate_once(struct))
    names = with_struct.schema[temp_col].dataType.names
    return with_struct.withColumns({name: col(temp_col)[name] for name in names}).drop(
        temp_col
    )


def deduplicate_by_id(df: DataFrame, id_col: str, *order_cols: str) -> DataFrame:
    """Return one row per non-null id, keeping the first in descending `order_cols` order.

    Full rows are shuffled only if an initial pass over the id column finds duplicates.
    """
    df = df.filter(col(id_col).isNotNull())
    id_counts = df.groupBy(id_col).count()
    if not id_counts.filter(col("count") > 1).count():
        return df
    rank_col = unique_column_name(df, "_place")
    window = Window.partitionBy(id_col).orderBy(*map(desc, order_cols))
    ranked = df.withColumn(rank_col, row_number().over(window))
    return ranked.filter(col(rank_col) == 1).drop(rank_col)


def bounded_sample(df: DataFrame, id_col: str, limit: int, row_count: int) -> DataFrame:
    """Deterministically sample at most `limit` of `row_count` rows by hashing their ids."""
    bucket = pmod(xxhash64(lit("sample"), id_col), lit(_SAMPLE_HASH_BUCKETS))
    # Pre-filter so that tasks do not each send `limit` rows to the global top-k.
    fraction = min(1.0, 2 * limit / max(row_count, 1))
    return (
        df.filter(bucket < fraction * _SAMPLE_HASH_BUCKETS)
        .orderBy(bucket, id_col)
        .limit(limit)
    )


def block_count(group_size: ColumnLike, block_size: int) -> Column:
    """Return the number of blocks to split a group into, with a minimum of one."""
    return greatest(ceil(as_column(group_size) / block_size), lit(1))


def assign_block(id_col: str, n_blocks: ColumnLike) -> Column:
    """Assign a row to a block by hashing its id."""
    return pmod(xxhash64(id_col), as_column(n_blocks))


def all_block_ids(n_blocks: ColumnLike) -> Column:
    """Return an array of all block ids, for replicating a row to every block."""
    return sequence(lit(0), as_column(n_blocks) - 1)
