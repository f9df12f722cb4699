"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile

from pyspark.sql import DataFrame, SparkSession

from streamtally.session import is_local
from streamtally.sinks.folders import ManagedDirectory


def create_scratch_directory(spark: SparkSession, label: str) -> ManagedDirectory:
    """Create a folder under `spark.checkpoint.dir` that lasts until the application ends."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root is None:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.gettempdir()
    directory = ManagedDirectory(spark, root, f"streamtally-{label}")
    directory.remove_on_exit()
    return directory


def materialize(
    rows: DataFrame, directory: ManagedDirectory | None = None
) -> DataFrame:
    """Write a DataFrame to a scratch Parquet table and read it back, so it is computed only once.

    This truncates lineage, enables column pruning downstream, and gives the optimizer accurate size
    statistics for choosing a join strategy. Pass your own `directory` to delete the table early.
    """
    spark = rows.sparkSession
    path = (directory or create_scratch_directory(spark, "table")).path
    rows.write.mode("append").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
