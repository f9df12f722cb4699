"""Text sources: a stored corpus, whole documents and a live feed of lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, posexplode, unix_millis

from streamtally.functions.text import tokens, words
from streamtally.sources.files import read_table, repartition_small_table

CORPUS_SCHEMA = "seq bigint, line string"
FEED_SCHEMA = "seq bigint, arrived_at timestamp, conn_id bigint, line string"
DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string"

ARRIVED_MS = "arrived_ms"
FEED_ORDER = ("arrived_at", "seq")
WORD_PANE = ("word", "window_end")


def read_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus from the `text_lines` table."""
    return read_table(spark, data_dir, "text_lines", CORPUS_SCHEMA)


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the recorded feed from the `feed_lines` table."""
    return read_table(spark, data_dir, "feed_lines", FEED_SCHEMA)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table, repartitioning it if it is small."""
    return repartition_small_table(
        read_table(spark, data_dir, "documents", DOCUMENT_SCHEMA), "doc_id"
    )


def read_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Read plain text files into a `line` column."""
    return spark.read.text(path).select(col("value").alias("line"))


def stream_socket(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Stream text from a socket into a `line` column.

    A socket source is not replayable, so in-flight lines are lost if the job stops.
    """
    lines = spark.readStream.format("socket").options(host=host, port=port).load()
    return lines.select(col("value").alias("line"))


def explode_words(lines: DataFrame) -> DataFrame:
    """Explode each line into one row per `word`, keeping the other columns."""
    return lines.withColumn("word", explode(words("line"))).drop("line")


def explode_tokens(lines: DataFrame) -> DataFrame:
    """Explode each line into one row per token, as `word`, with its zero-based position `pos`."""
    return lines.select("*", posexplode(tokens("line")).alias("pos", "word")).drop(
        "line"
    )


def with_arrival_time(feed: DataFrame) -> DataFrame:
    """Replace `arrived_at` with `arrived_ms`, in the epoch milliseconds that operators expect."""
    return feed.withColumn(ARRIVED_MS, unix_millis("arrived_at")).drop("arrived_at")


def feed_words(feed: DataFrame) -> DataFrame:
    """Explode a feed into one row per `word`, with its `arrived_ms`."""
    return explode_words(with_arrival_time(feed))
