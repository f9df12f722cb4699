"""Size limit for the Arrow batches that tasks send to Python workers."""

from pyspark.sql import SparkSession

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 1 << 22


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to `BATCH_BYTES`, unless the session already configures a limit.

    Text data fills Spark's default 64 MB batches, and both the JVM and the worker then retain
    off-heap buffers of that size. Rows are never split, regardless of size. The setting is not
    restored, because Spark only reads it when a DataFrame is evaluated.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
