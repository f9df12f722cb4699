"""SparkSession setup for the CLI."""

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording the call site of every expression would slow down each micro-batch's planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Size the codegen cache to hold all of a micro-batch's classes so the next batch reuses them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Share one class loader so that later streams can reuse the generated classes too.
    "spark.sql.artifact.isolation.enabled": "false",
}


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_spark_session(app_name: str) -> SparkSession:
    """Get or create a SparkSession, leaving master and resource settings to `spark-submit`."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map=SESSION_SETTINGS)
        .getOrCreate()
    )
    if is_local(spark) and spark.conf.get("spark.sql.shuffle.partitions", None) is None:
        spark.conf.set(
            "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
        )
    return spark
