"""Tokenize text into lowercase words."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, regexp_extract_all

from streamtally.functions.columns import ColumnLike, as_column

ASCII_WORD = "[a-z0-9_]+"
UNICODE_WORD = r"[\p{L}\p{M}\p{N}_]+"

# Zero-width match at the start of a string that is empty or has separators before its first word.
_LEADING_SEPARATOR_PATTERN = r"\A(?=\z|[^a-z0-9_]++[a-z0-9_])"


def words(text: ColumnLike, pattern: str = ASCII_WORD) -> Column:
    """Extract all matches of `pattern` from the lowercased text, in order; null for null input."""
    return regexp_extract_all(lower(as_column(text)), lit(pattern), 0)


def tokens(text: ColumnLike) -> Column:
    """Split text into ASCII words, prepending an empty token if separators precede the first word.

    An empty string yields one empty token, and a string of only separators yields no tokens.
    """
    return words(text, f"{ASCII_WORD}|{_LEADING_SEPARATOR_PATTERN}")
