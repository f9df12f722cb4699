"""Sources built from small in-memory lists of rows, for trying out a job."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from streamtally.sinks.folders import ManagedDirectory
from streamtally.sources.files import stream_parquet_directory


def create_literal_table(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from `rows`, with a 1-based row number as the schema's first column."""
    return spark.createDataFrame(
        [(seq, *row) for seq, row in enumerate(rows, 1)], schema
    )


def create_literal_stream(
    spark: SparkSession, rows: Iterable[tuple], schema: str, checkpoint_dir: str
) -> DataFrame:
    """Create a streaming DataFrame from `rows`, numbered as in `create_literal_table`.

    The rows are stored with the job's checkpoint, so a restarted job resumes the same input. Raises
    `ValueError` if the checkpoint was created for different rows.
    """
    df = create_literal_table(spark, rows, schema)
    path = f"{checkpoint_dir}/literal_rows"
    with ManagedDirectory(spark, checkpoint_dir) as staging_dir:
        df.write.mode("append").parquet(staging_dir.path)
        is_new = staging_dir.publish(path)
    if not is_new:
        existing_df = spark.read.schema(schema).parquet(path)
        if not df.subtract(existing_df).union(existing_df.subtract(df)).isEmpty():
            raise ValueError(f"{checkpoint_dir} belongs to another list of rows")
    return stream_parquet_directory(spark, path, schema)
