"""A blocked Bloom filter (Putze, Sanders and Singler, 2007), built with a Spark aggregation.

A key sets one bit in each of the eight words of one block, so a lookup reads a single cache line.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, lit, pmod, xxhash64

from streamtally.functions.columns import ColumnLike

_BLOCK_BYTES = 64
# The bit index for each word in a block comes from six bits of the key's second hash.
_HASH_SHIFTS = range(0, 48, 6)


class BlockedBloomFilter:
    """A probabilistic membership test over a DataFrame's keys, with no false negatives.

    The filter is collected and broadcast, so its size is capped at `max_bytes`. Exceeding its
    capacity only increases the false positive rate, which is about 0.1% at 16 bits per key.
    """

    def __init__(
        self,
        rows: DataFrame,
        key: str,
        bits_per_key: int = 16,
        max_bytes: int = 1 << 26,
    ):
        required_blocks = math.ceil(rows.count() * bits_per_key / 8 / _BLOCK_BYTES)
        self._block_count = max(min(required_blocks, max_bytes // _BLOCK_BYTES), 1)
        block, bits = self._hashes(key)
        words = (
            expr(f"bit_or(shiftleft(1L, int(bits >> {shift} & 63)))")
            for shift in _HASH_SHIFTS
        )
        hashed = rows.select(block.alias("block"), bits.alias("bits"))
        block_ids, *words = hashed.groupBy("block").agg(*words).toArrow().columns
        blocks = np.zeros((self._block_count, len(words)), np.int64)
        blocks[block_ids.to_numpy()] = np.column_stack(
            [word.to_numpy() for word in words]
        )
        self._blocks = rows.sparkSession.sparkContext.broadcast(blocks)

    def might_contain(self, value: ColumnLike) -> Column:
        """Return whether `value` may be in the filter. It must have the same type as the keys."""
        blocks = self._blocks

        def probe(block: pa.Array, bits: pa.Array) -> pa.Array:
            bit_indices = bits.to_numpy()[:, None] >> np.array(_HASH_SHIFTS) & 63
            return pa.array(
                (blocks.value[block.to_numpy()] >> bit_indices & 1).all(axis=1)
            )

        return arrow_udf(probe, "boolean")(*self._hashes(value))

    def _hashes(self, value: ColumnLike) -> tuple[Column, Column]:
        return pmod(xxhash64(value), lit(self._block_count)), xxhash64(lit(1), value)


def filtered_join(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Inner join with a materialized table, shuffling only rows that pass its Bloom filter."""
    return rows.filter(_build_bloom_predicate(lookup, key)).join(lookup, key)


def filtered_anti_join(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Anti join with a materialized table, shuffling only rows that pass its Bloom filter."""
    may_match = _build_bloom_predicate(lookup, key)
    return rows.filter(~may_match).unionByName(
        rows.filter(may_match).join(lookup, key, "anti")
    )


def _build_bloom_predicate(lookup: DataFrame, key: str) -> Column:
    cast_key = col(key).cast(lookup.schema[key].dataType)
    return BlockedBloomFilter(lookup, key).might_contain(cast_key)
