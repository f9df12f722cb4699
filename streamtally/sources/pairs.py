"""Integer key-value pairs, numbered in arrival order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from streamtally.sources.files import read_table, stream_table

PAIR_SCHEMA = "seq bigint, pair_key bigint, pair_value bigint"


def read_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `keyed_pairs` table."""
    return read_table(spark, data_dir, "keyed_pairs", PAIR_SCHEMA)


def stream_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the `keyed_pairs` table with no ordering guarantee."""
    return stream_table(spark, data_dir, "keyed_pairs", PAIR_SCHEMA)


def complete_pairs(pairs: DataFrame) -> DataFrame:
    """Filter to pairs with a non-null key and value."""
    return pairs.filter(col("pair_key").isNotNull() & col("pair_value").isNotNull())
