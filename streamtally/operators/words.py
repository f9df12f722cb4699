"""Word count operator."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, explode

from streamtally.functions.text import ASCII_WORD, words


def count_words(
    df: DataFrame, text_col: str, keys: Sequence[str] = (), pattern: str = ASCII_WORD
) -> DataFrame:
    """Return the `word_count` for each key and `word` in a text column.

    The text is lowercased and tokenized by extracting the matches of `pattern`.
    """
    words_df = df.select(*keys, explode(words(text_col, pattern)).alias("word"))
    return words_df.groupBy(*keys, "word").agg(count("*").alias("word_count"))
