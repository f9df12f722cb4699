"""A count-min sketch (Cormode and Muthukrishnan, 2005) stored as a DataFrame of counters."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    xxhash64,
)

# Counters are two integers each, so the largest broadcast sketch takes about 100 MB.
_MAX_BROADCAST_COUNTERS = 4_000_000


@dataclass(frozen=True)
class CountMin:
    """Count-min sketch dimensions: `depth` independent hash rows of `width` counters each."""

    width: int
    depth: int

    @classmethod
    def with_error(cls, error: float, confidence: float) -> "CountMin":
        """Size a sketch to overestimate by at most `error` times the total, with `confidence`."""
        return cls(math.ceil(math.e / error), math.ceil(-math.log(1 - confidence)))

    def summarize(self, df: DataFrame, value_col: str) -> DataFrame:
        """Build a sketch of a column, with at most `width * depth` rows of `counter` and `weight`.

        Sketches with the same dimensions can be merged by summing `weight` per `counter`.
        """
        exploded_df = df.select(explode(self._counters(value_col)).alias("counter"))
        return exploded_df.groupBy("counter").agg(count("*").alias("weight"))

    def total(self, sketch_df: DataFrame) -> int:
        """Return the exact number of values in the sketch, which is the sum of any one hash row."""
        return (
            sketch_df.filter(col("counter") < self.width)
            .agg(F.sum("weight"))
            .first()[0]
            or 0
        )

    def estimate(
        self, sketch_df: DataFrame, df: DataFrame, value_col: str
    ) -> DataFrame:
        """Return each distinct value with its `estimate`, which is never below its true count."""
        if self.width * self.depth <= _MAX_BROADCAST_COUNTERS:
            sketch_df = broadcast(sketch_df)
        return (
            df.select(value_col)
            .distinct()
            .withColumn("counter", explode(self._counters(value_col)))
            .join(sketch_df, "counter", "left")
            .groupBy(value_col)
            .agg(F.min(coalesce("weight", lit(0))).alias("estimate"))
        )

    def _counters(self, value_col: str) -> Column:
        def counter_index(hash_row: int) -> Column:
            return hash_row * self.width + pmod(
                xxhash64(lit(hash_row), value_col), self.width
            )

        return array(*map(counter_index, range(self.depth)))
