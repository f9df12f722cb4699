"""Input tables for the training-data queries, each stored at `<data_dir>/<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

# Columns selected from each table; any others are ignored.
COLUMNS = {
    "documents": ("doc_id", "text", "lang", "source", "n_chars"),
    "labels": ("doc_id", "toxic"),
    "benchmark": ("item_id", "text"),
    "embeddings": ("vec_id", "embedding", "label"),
    "pages": ("page_id", "url"),
    "conversations": ("conv_id", "turn", "role", "text"),
}


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table, selecting the columns listed in `COLUMNS`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet").select(*COLUMNS[name])
