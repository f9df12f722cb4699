"""Recognising licences by their sentences (German, Manabe and Inoue, 2010).

A text is cut into sentences, and those with a legal keyword are normalised and mapped to the
identifiers of known sentences. Ordered rules then match the sequence of identifiers. All of this is
built-in expressions on each row, without a shuffle or any Python.
"""

import re
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    exists,
    get,
    lit,
    lower,
    map_from_arrays,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    when,
)

from streamtally.llm.common.frames import with_struct_fields
from streamtally.llm.license_rules import (
    COPYLEFT,
    KEYWORDS,
    PERMISSIVE,
    RESERVED,
    RESTRICTED,
    RULES,
    SENTENCE_PATTERNS,
    LicenseRule,
)

UNKNOWN = "unknown"

# A reservation of rights counts only where no licence grants any.
_FAMILIES_BY_STRICTNESS = (RESTRICTED, COPYLEFT, PERMISSIVE, RESERVED)

# Notices wrap their lines, so a line end alone ends a sentence only before a typical opening.
_SENTENCE_END_PATTERN = (
    r"[.!?\n](?:(?<=[.!?])(?<!\b[vV]\.|\bInc\.|\bLtd\.)\s|(?<=:\n|:\r\n)|"
    r"(?<=\n)(?=[ \t\r/*#;-]{0,20}(?:\n|©|Copyright|SPDX|Licen[sc]ed|Released|All rights|This )))"
)


def scan_licenses(
    docs: DataFrame,
    sentences: Sequence[tuple[str, str]] = SENTENCE_PATTERNS,
    rules: Sequence[LicenseRule] = RULES,
    keywords: Sequence[str] = KEYWORDS,
) -> DataFrame:
    """Add to each row the licences that its whole `text` states, wherever it does so.

    A null or empty text states none. A sentence takes the first identifier that fits, and goes to
    the first rule that matches. An unknown legal sentence inside a notice keeps it from matching,
    since it may change the terms. Each row is judged on its own, so repeated rows agree, and no
    rows give no rows.

    Returns:
        The rows with these columns, which replace any of the same name: the `sentence_ids` of the
        legal sentences; the distinct `licenses` in order of appearance; the strictest as `license`,
        the earliest of them in a tie, and its `license_family`, both null if there is none; and
        `n_unknown`, the legal sentences that were not recognised.
    """
    identifiers = _identify_sentences(col("text").cast("string"), sentences, keywords)
    docs = with_struct_fields(docs, struct(identifiers.alias("sentence_ids")))
    docs = with_struct_fields(
        docs, struct(_match_license_rules(col("sentence_ids"), rules).alias("licenses"))
    )

    families = {rule.license: rule.family for rule in rules}
    family_of = map_from_arrays(lit(list(families)), lit(list(families.values())))

    def earliest(family: str) -> Column:
        return get(F.filter("licenses", lambda name: family_of[name] == family), 0)

    strictest = coalesce(*map(earliest, _FAMILIES_BY_STRICTNESS), get("licenses", 0))
    unknown = F.filter("sentence_ids", lambda identifier: identifier == UNKNOWN)
    return docs.withColumn("license", strictest).withColumns(
        {
            "license_family": family_of[col("license")],
            "n_unknown": size(unknown).cast("bigint"),
        }
    )


def _identify_sentences(
    text: Column, known: Sequence[tuple[str, str]], keywords: Sequence[str]
) -> Column:
    def is_legal(lower_case: Column) -> Column:
        return reduce(or_, map(lower_case.contains, keywords))

    def identifier(sentence: Column) -> Column:
        fitting = (
            when(sentence.rlike(rf"\b(?:{pattern})\b"), name) for name, pattern in known
        )
        return coalesce(*fitting, lit(UNKNOWN))

    legal = F.filter(
        transform(split(text, _SENTENCE_END_PATTERN), lambda it: lower(it)), is_legal
    )
    identifiers = transform(transform(legal, _normalise_text), identifier)
    # Most texts hold no keyword, and need not be split.
    return when(exists(array(lower(text)), is_legal), identifiers).otherwise(array())


def _normalise_text(lower_case: Column) -> Column:
    words = regexp_replace(
        regexp_replace(lower_case, "licenc", "licens"), "[^a-z0-9]+", " "
    )
    return regexp_replace(words, r"(?: version| v|(?<=gpl)v) ?(?=\d)", " ")


def _match_license_rules(identifiers: Column, rules: Sequence[LicenseRule]) -> Column:
    """Rewrite the sequence, rule by rule, from `<sentence>`s to `[licence]`s."""
    sequence = concat(lit("<"), array_join(identifiers, "><"), lit(">"))
    for rule in rules:
        steps = (
            re.fullmatch(r"(.+?)(\??)", step).groups()
            for step in rule.sentences.split()
        )
        pattern = "".join(
            f"(?:<{re.escape(name)}>){optional}" for name, optional in steps
        )
        sequence = regexp_replace(sequence, pattern, f"[{rule.license}]")
    return array_distinct(regexp_extract_all(sequence, lit(r"\[(.+?)\]")))
