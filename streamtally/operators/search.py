"""Per-row binary search over sorted constants, without a join."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, lit, when
from pyspark.sql.types import DataType

from streamtally.functions.columns import evaluate_once, constant_array


def with_bisect_index(
    df: DataFrame,
    output_col: str,
    json_constants: Sequence[str],
    constant_type: DataType,
    predicate: Callable[[Column], Column],
) -> DataFrame:
    """Add a column with the number of leading constants that satisfy `predicate` for each row.

    The binary search uses one projection per step, which Spark compiles with the rest of the stage.
    Each step determines one bit of the index and embeds only the constants that it can probe.
    """
    index = col(output_col)
    df = df.withColumn(output_col, lit(0))
    for bit in reversed(range(len(json_constants).bit_length())):
        stride = 1 << bit
        probes = constant_array(json_constants[stride - 1 :: 2 * stride], constant_type)
        next_bit = when(predicate(get(probes, index)), 1).otherwise(0)
        df = df.withColumn(output_col, 2 * index + next_bit)
    return df.withColumn(output_col, evaluate_once(index)) if json_constants else df
