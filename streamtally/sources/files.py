"""Batch and streaming Parquet readers with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

# By default, Spark ignores new files that are over a week older than the latest file it has seen.
_MAX_FILE_AGE = "3650000d"


def read_table(spark: SparkSession, data_dir: str, name: str, schema: str) -> DataFrame:
    """Read the table `<data_dir>/<name>.parquet`."""
    return spark.read.schema(schema).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, schema: str
) -> DataFrame:
    """Stream `<data_dir>/<name>.parquet` in place, for jobs that do not depend on row order."""
    # Spark can stream a single file only if the path is a glob pattern.
    return stream_parquet_directory(spark, f"{data_dir}/{name}[.]parquet", schema)


def repartition_small_table(df: DataFrame, id_col: str) -> DataFrame:
    """Repartition a small table with few files across all cores before expensive per-row work.

    A table with more splits than cores is returned unchanged, so large inputs avoid a shuffle.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() > num_cores or len(df.inputFiles()) >= num_cores:
        return df
    return df.repartition(num_cores, id_col)


def create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    """Create a reader that ingests new files oldest first, optionally limiting files per batch.

    The file age limit is effectively disabled, so the query tracks every file name it has processed.
    """
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxFileAge=_MAX_FILE_AGE
    )
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def stream_parquet_directory(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files as they arrive in a directory."""
    return create_stream_reader(spark, files_per_batch).schema(schema).parquet(path)
