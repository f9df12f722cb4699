"""Queries on stored text. A word is a run of a-z, 0-9 and underscore in the lower-cased text."""

from collections.abc import Iterable
from itertools import groupby, pairwise

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, size

from streamtally.functions.formats import histogram_json
from streamtally.functions.text import UNICODE_WORD, words
from streamtally.jobs import corpus
from streamtally.operators.histograms import (
    HISTOGRAM,
    histogram_total,
    with_array_histogram,
)
from streamtally.operators.ranking import RANK, top_n
from streamtally.operators.routing import ROUTE
from streamtally.operators.sketches import CountMin
from streamtally.operators.user_functions import filter_map_count, flat_map
from streamtally.operators.words import count_words
from streamtally.sinks.scratch import materialize, create_scratch_directory
from streamtally.sources.files import repartition_small_table
from streamtally.sources.lines import (
    explode_words,
    read_corpus,
    read_documents,
    read_feed,
)
from streamtally.streaming.replay import replay


def word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word in the corpus."""
    output_dir = create_scratch_directory(spark, "word-count").path
    return corpus.word_count(read_corpus(spark, data_dir), output_dir).read()


def short_word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit a running count for each token shorter than five characters."""
    return replay(read_corpus(spark, data_dir), ["seq"], corpus.short_word_counts)


def word_route_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route corpus tokens to three outputs by length and read each token back with its route."""
    output_dir = create_scratch_directory(spark, "token-routes").path
    return corpus.route_tokens(read_corpus(spark, data_dir), output_dir).read()


def long_word_branch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences and distinct lines per word on the two long-word routes."""
    return (
        corpus.LENGTH_ROUTER.branch(
            explode_words(read_corpus(spark, data_dir)), *corpus.LONG_WORD_ROUTES
        )
        .groupBy("word", ROUTE)
        .agg(count("*").alias("word_count"), count_distinct("seq").alias("line_count"))
    )


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent words with their cumulative share of the corpus."""
    counts = count_words(read_corpus(spark, data_dir), "line")
    total_words = counts.agg(F.sum("word_count")).scalar()
    cumulative_count = F.sum("word_count").over(Window.orderBy(RANK))
    return top_n(counts, [], "word_count", "word", 100).withColumn(
        "coverage", cumulative_count / total_words
    )


def unicode_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words per language, preserving accented letters and non-Latin scripts."""
    return count_words(read_documents(spark, data_dir), "text", ["lang"], UNICODE_WORD)


def document_word_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word histogram as JSON."""
    return with_array_histogram(read_documents(spark, data_dir), words("text")).select(
        "doc_id",
        histogram_total(HISTOGRAM).alias("total_words"),
        size(HISTOGRAM).cast("bigint").alias("distinct_words"),
        histogram_json(HISTOGRAM).alias("payload"),
    )


def approx_word_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the corpus frequency of each feed word with a fixed-size count-min sketch."""
    count_min = CountMin.with_error(0.00001, confidence=0.99)
    sketch = materialize(
        count_min.summarize(explode_words(read_corpus(spark, data_dir)), "word")
    )
    return count_min.estimate(
        sketch, explode_words(read_feed(spark, data_dir)), "word"
    ).select(
        "word",
        col("estimate").alias("approx_count"),
        lit(count_min.total(sketch)).cast("bigint").alias("corpus_words"),
    )


def custom_scalar_functions_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words by their sorted letters after collapsing repeats, using Python functions."""
    form_counts = filter_map_count(
        explode_words(read_corpus(spark, data_dir)),
        "word",
        keep=str.isalpha,
        transform=lambda word: "".join(letter for letter, _ in groupby(word)),
        key=lambda form: "".join(sorted(form)),
        schema="word_key string, form string",
    )
    return form_counts.groupBy("word_key").agg(
        F.sum("occurrences").alias("word_count"),
        count_distinct("form").alias("form_count"),
    )


def custom_flat_map_word_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bigrams extracted from each line by a Python flat-map function."""

    def extract_bigrams(tokens: list[str] | None) -> Iterable[tuple[str, str]]:
        return pairwise(tokens or [])

    lines = repartition_small_table(read_corpus(spark, data_dir), "seq").select(
        words("line").alias("words")
    )
    bigrams = flat_map(lines, extract_bigrams, "first_word string, second_word string")
    return bigrams.groupBy("first_word", "second_word").agg(
        count("*").alias("pair_count")
    )
