import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import concat, lit, repeat

from streamtally.functions.text import UNICODE_WORD, tokens, words
from tests.support import create_df


@pytest.mark.parametrize(
    ("line", "expected_words", "expected_tokens"),
    [
        (None, None, None),
        ("", [], [""]),
        ("--", [], []),
        ("\n", [], []),
        ("'Tis so.", ["tis", "so"], ["", "tis", "so"]),
        ("wish'd.", ["wish", "d"], ["wish", "d"]),
        ("a_b 42", ["a_b", "42"], ["a_b", "42"]),
        ("Größe été", ["gr", "e", "t"], ["gr", "e", "t"]),
        ("🌸a", ["a"], ["", "a"]),
        ("İs \N{KELVIN SIGN}", ["i", "s", "k"], ["i", "s", "k"]),
    ],
)
def test_words_and_tokens_handle_edge_cases(
    spark, line, expected_words, expected_tokens
):
    actual = (
        create_df(spark, [(line,)], "line string")
        .select(words("line"), tokens("line"))
        .first()
    )
    assert tuple(actual) == (expected_words, expected_tokens)


@settings(max_examples=15, deadline=None, database=None)
@given(lines=st.lists(st.text("aZ_7 '-\té🌸\n", max_size=8), min_size=20, max_size=40))
def test_tokens_match_regex_split_without_trailing_empty_strings(spark, lines):
    df = create_df(spark, [(line,) for line in lines], "line string")
    for line, actual in df.select("line", tokens("line")).collect():
        expected = re.split(r"\W+", line.lower(), flags=re.ASCII)
        while line and expected and not expected[-1]:
            expected.pop()
        assert actual == expected


def test_tokens_handle_very_long_words_and_delimiter_runs(spark):
    line = concat(repeat(lit("-"), 200_000), repeat(lit("A"), 200_000))
    assert spark.range(1).select(tokens(line)).first()[0] == ["", "a" * 200_000]


def test_unicode_words_preserve_combining_marks_and_non_latin_scripts(spark):
    text = lit("Été e\N{COMBINING ACUTE ACCENT} ΟΔΟΣ, 漢字²")
    actual = spark.range(1).select(words(text, UNICODE_WORD)).first()[0]
    assert actual == ["été", "e\N{COMBINING ACUTE ACCENT}", "οδος", "漢字²"]
