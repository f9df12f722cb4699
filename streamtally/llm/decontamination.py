"""Detect and remove benchmark contamination in training documents.

Benchmark items are indexed in a suffix automaton, which scans each document's words in one pass
without a shuffle. A benchmark too large for one automaton is split into shards of bounded size.
Each additional shard costs one more corpus scan, and its hits are joined back to the documents.
"""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise, repeat
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from streamtally.functions.columns import evaluate_once
from streamtally.llm.common.frames import unique_column_name, with_struct_fields
from streamtally.llm.common.sharing import share
from streamtally.llm.common.workspace import Workspace
from streamtally.llm.kernels.suffix_automaton import Matches, SuffixAutomaton
from streamtally.llm.kernels.texts import LOWER_ALPHANUMERIC_TABLE, chunks, split_words
from streamtally.operators.measures import total
from streamtally.operators.running import running

# Matches runs of ASCII letters, digits and non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_WORD_BYTES_REGEX = re.compile(_WORD_PATTERN.encode())
_WINDOWS_PER_CHUNK = 1000
_CONTAMINATION_SCHEMA = (
    "n_words bigint, n_hit bigint, longest_match bigint, item_ids array<string>, "
    "hit_spans array<struct<first: bigint, end: bigint>>, cut_text string"
)


@dataclass(frozen=True)
class MatchConfig:
    """Configuration for matching documents against a benchmark.

    Attributes:
        window: The n-gram size. Matching this many consecutive words of an item counts as a hit.
            Shorter items must match in full.
        shard_words: Benchmark words per automaton, to within about a thousand. This bounds the
            broadcast size; a Python worker needs about 1 KB per word.
    """

    window: int = 10
    shard_words: int = 200_000


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Annotate each row with the overlap between its `text` and a benchmark (`item_id`, `text`).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Null and
    empty texts in either table have no words, and long texts are never truncated. Results depend
    only on a row's text, so duplicate rows and null ids need no special handling. An item with a
    null id produces hits but is omitted from `item_ids`. An empty benchmark produces no hits, and
    empty input produces empty output.

    Returns:
        The input rows with the following columns, replacing any of the same name: `n_words`;
        `n_hit`, the number of words covered by a hit; `longest_match` in words, exact up to
        `window`; the sorted `item_ids` as strings; the maximal `hit_spans` as word offsets; and
        `cut_text`, the text with those spans removed, or null if there are no hits.
    """
    text = col("text").cast("string")
    with Workspace(docs.sparkSession, "benchmark") as workspace:
        *prior_automata, last_automaton = _broadcast_automata(
            benchmark, config, workspace
        )
        if not prior_automata:
            return with_struct_fields(docs, _scan_text_column(last_automaton, text))
        shard_hits = [
            workspace.table(_find_hits_by_digest(docs, text, automaton))
            for automaton in prior_automata
        ]
        hits_df = (
            reduce(DataFrame.union, shard_hits)
            .groupBy("digest")
            .agg(collect_list("hits"))
        )
        digest_col = unique_column_name(docs, "_digest")
        hits_col = unique_column_name(docs, "_earlier")
        hits_df = workspace.result(hits_df.toDF(digest_col, hits_col))
    joined_df = docs.withColumn(digest_col, sha2(text, 256)).join(
        hits_df, digest_col, "left"
    )
    return with_struct_fields(
        joined_df, _scan_text_column(last_automaton, text, col(hits_col))
    ).drop(digest_col, hits_col)


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    max_coverage: float = 0.2,
    config: MatchConfig = MatchConfig(),
) -> DataFrame:
    """Remove hit spans from `text` and drop rows whose fraction of hit words exceeds `max_coverage`.

    A `max_coverage` of 0 drops every row with a hit. Uncontaminated rows and all other columns are
    unchanged. Edge cases are handled as in `find_contamination`.
    """
    annotated_df = find_contamination(
        docs.select(struct("*").alias("row"), "text"), benchmark, config
    )
    retained_df = annotated_df.where(col("n_hit") <= max_coverage * col("n_words"))
    cleaned_row = col("row").withField("text", coalesce("cut_text", "text"))
    return retained_df.select(cleaned_row.alias("row")).select("row.*")


def _broadcast_automata(
    benchmark: DataFrame, config: MatchConfig, workspace: Workspace
) -> Iterator[Broadcast]:
    """Broadcast one automaton per shard, splitting long items with `window - 1` words of overlap."""
    words = regexp_extract_all(col("text").cast("string"), lit(_WORD_PATTERN), 0)
    last_start = greatest(size("words") - config.window + 1, lit(1))
    chunks_df = workspace.table(
        benchmark.select(
            col("item_id").cast("string"), evaluate_once(words).alias("words")
        )
        .where(size("words") > 0)
        .withColumn(
            "start", explode(sequence(lit(1), last_start, lit(_WINDOWS_PER_CHUNK)))
        )
        .withColumn(
            "words", F.slice("words", "start", _WINDOWS_PER_CHUNK + config.window - 1)
        )
        .withColumn("piece", monotonically_increasing_id())
    )
    sharded_df = running(
        chunks_df, [], ["piece"], {"end": total(size("words").cast("bigint"))}
    )
    sharded_df = workspace.table(
        sharded_df.withColumn("shard", ceil(col("end") / config.shard_words))
    )
    shard_ids = sorted(
        row.shard for row in sharded_df.select("shard").distinct().collect()
    )
    for shard_id in shard_ids or [0]:
        rows = (
            sharded_df.where(col("shard") == shard_id)
            .select("item_id", "words")
            .collect()
        )
        items = (
            (item_id, [word.encode().lower() for word in words])
            for item_id, words in rows
        )
        yield share(benchmark.sparkSession, SuffixAutomaton(items, config.window))


def _find_hits_by_digest(
    docs: DataFrame, text: Column, automaton: Broadcast
) -> DataFrame:
    scanned_df = with_struct_fields(
        docs.select(text.alias("text")), _scan_text_column(automaton, text)
    )
    hits = struct("longest_match", "hit_spans", "item_ids").alias("hits")
    return scanned_df.select(sha2(text, 256).alias("digest"), hits).distinct()


def _scan_text_column(automaton: Broadcast, text: Column, *earlier: Column) -> Column:
    """Scan a text column, merging in hits from previous shards if an `earlier` column is given."""
    schema = StructType.fromDDL(_CONTAMINATION_SCHEMA)
    arrow_type = to_arrow_type(schema)

    def scan(*columns: pa.Array) -> pa.Array:
        texts = columns[0].cast(pa.large_binary())
        prior_hits = columns[1].to_pylist() if len(columns) > 1 else repeat(None)
        scanned = (
            result
            for chunk in chunks(texts)
            for result in _scan_texts(automaton.value, texts[chunk])
        )
        return pa.array(
            map(_build_contamination_result, texts, scanned, prior_hits), arrow_type
        )

    return arrow_udf(scan, schema)(text, *earlier)


def _scan_texts(
    automaton: SuffixAutomaton, texts: pa.Array
) -> Iterator[tuple[int, Matches]]:
    words = split_words(texts, LOWER_ALPHANUMERIC_TABLE)
    token_ids = np.fromiter(
        map(automaton.tokens.get, words.spellings(), repeat(0)), np.int32
    )
    token_stream = memoryview(token_ids[words.codes])
    for start, end in pairwise(words.bounds.tolist()):
        yield end - start, automaton.scan(token_stream[start:end])


def _build_contamination_result(
    text: pa.Scalar, scanned: tuple[int, Matches], earlier: list[dict[str, Any]] | None
) -> tuple:
    word_count, (longest_match, spans, item_ids) = scanned
    for hits in earlier or ():
        longest_match = max(longest_match, hits["longest_match"])
        spans.extend((span["first"], span["end"]) for span in hits["hit_spans"])
        item_ids.update(hits["item_ids"])
    spans = _merge_spans(spans)
    hit_count = sum(end - start for start, end in spans)
    cut_text = _remove_spans(text.as_py(), spans) if spans else None
    return (
        word_count,
        hit_count,
        longest_match,
        sorted(item_ids - {None}),
        spans,
        cut_text,
    )


def _merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged


def _remove_spans(text: bytes, spans: list[tuple[int, int]]) -> str:
    """Remove each span from the start of its first word to the end of its last word."""
    word_offsets = np.fromiter(
        (word.span() for word in _WORD_BYTES_REGEX.finditer(text)), (np.int64, 2)
    )
    starts = [0, *(word_offsets[end - 1, 1] for _, end in spans)]
    ends = [*(word_offsets[start, 0] for start, _ in spans), len(text)]
    return b"".join(text[a:b] for a, b in zip(starts, ends, strict=True)).decode(
        errors="replace"
    )
