"""Format conversations with typed content parts for training, and audit the result.

A typical conversation produces one row. Longer ones are split into several rows at turn boundaries,
and their sections are formatted by separate tasks, so no row or task has to hold one in full.
"""

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched, groupby
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, coalesce, col, floor, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from streamtally.llm.chat_parts import typed_part
from streamtally.llm.chat_template import (
    TurnFormatter,
    ChatTemplate,
    parse_turns,
    unescape,
)
from streamtally.llm.common.tokenizing import broadcast_tokenizer
from streamtally.llm.kernels.arrays import lengths_to_offsets
from streamtally.llm.kernels.texts import IDENTITY_TABLE, split_words
from streamtally.sinks.scratch import materialize

_FORMATTED_SCHEMA = (
    "conv_id bigint, section bigint, piece bigint, is_whole boolean, n_turns bigint, text string, "
    "loss_spans array<struct<start: bigint, end: bigint>>, "
    "attachments array<struct<position: bigint, kind: string, uri: string, n_tokens: bigint>>, "
    "n_tokens bigint"
)
_DIGEST_SCHEMA = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
    "formatted_chars bigint, n_attachments bigint, n_tokens bigint"
)
_LAST_SECTION = (1 << 63) - 1
_BATCH_CHARS, _BATCH_ROWS = 1 << 22, 1 << 10

_PendingPiece = tuple[tuple[int | None, int, int, bool], TurnFormatter]


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    tokenizer_path: str | None = None,
    section_turns: int = 1024,
    piece_chars: int = 1 << 20,
) -> DataFrame:
    """Apply the chat template to rows of `conv_id`, `turn`, `role` and `parts` (see `chat_parts`).

    Each row is one turn, and duplicates are kept. Null turn numbers sort last, and ties are broken
    by role and then parts. A null role, text or parts array is treated as empty, and rows with a
    null `conv_id` form one conversation. Turns are never split, regardless of length. Other columns
    are ignored, and empty input produces empty output.

    Args:
        turns: The input turns. Use `chat_parts.text_parts` to build `parts` from a text column.
        template: The loss mask and attachment token count settings.
        tokenizer_path: A local JSON file for the `tokenizers` library. If omitted, words are
            counted instead of tokens.
        section_turns: The size of the range of turn numbers that one task formats.
        piece_chars: The character count at which a section rolls over to a new row.

    Returns:
        Rows keyed by `conv_id`, `section` and `piece`, which define their order. Each has
        `n_turns`, the formatted `text`, its `loss_spans` and `attachments` with code point offsets,
        and `n_tokens` after attachment expansion. A row flagged `is_whole` is guaranteed to contain
        its entire conversation.
    """
    schema = StructType.fromDDL(_FORMATTED_SCHEMA)
    tokenizer = (
        broadcast_tokenizer(turns.sparkSession, tokenizer_path)
        if tokenizer_path
        else None
    )
    section = coalesce(floor(col("turn") / section_turns), lit(_LAST_SECTION))
    format_fn = partial(
        _format_batches, template, tokenizer, piece_chars, to_arrow_schema(schema)
    )
    turns = turns.select(col("conv_id").cast("bigint"), "turn", "role", "parts")
    # A sentinel row tells the task processing section 0 that the conversation has other sections.
    sentinels = turns.where(section != 0).select("conv_id").distinct()
    sentinels = sentinels.withColumns({"section": lit(0), "is_notice": lit(True)})
    return (
        turns.withColumn("section", section)
        .unionByName(sentinels, allowMissingColumns=True)
        .repartition("conv_id", "section")
        .sortWithinPartitions(
            "conv_id", "section", "turn", asc_nulls_last("role"), "parts"
        )
        .mapInArrow(format_fn, schema)
    )


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """Compute checksums and counts of formatted conversations to validate them against the source.

    Rows flagged `is_whole` are processed without a shuffle. Hashing is order-sensitive, so the
    remaining rows are repartitioned by conversation, sorted and streamed through a task row by row.

    Returns:
        One row per `conv_id` with `n_turns`; `turns_sha256`, over each role and content, both
        newline-terminated; `loss_chars` and `loss_sha256`, over the unescaped text in the loss
        spans; and the totals `formatted_chars`, `n_attachments` and `n_tokens`.
    """
    schema = StructType.fromDDL(_DIGEST_SCHEMA)
    staging_schema = (
        StructType().add("digest", schema).add("part", formatted.schema.toNullable())
    )
    arrow_schema = to_arrow_schema(schema)
    staged = materialize(
        formatted.mapInArrow(
            partial(_digest_whole_conversations, arrow_schema), staging_schema
        )
    )
    digests, parts = (
        staged.dropna(subset=name).select(f"{name}.*") for name in staging_schema.names
    )
    ordered = parts.repartition("conv_id").sortWithinPartitions(
        "conv_id", "section", "piece"
    )
    return digests.union(
        ordered.mapInArrow(partial(_digest_all_conversations, arrow_schema), schema)
    )


def _format_batches(
    template: ChatTemplate,
    tokenizer: Broadcast | None,
    piece_chars: int,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_chars = [], 0
    for key, formatter in _pieces(_iter_records(batches), template, piece_chars):
        buffer.append((key, formatter))
        buffered_chars += formatter.length
        if buffered_chars >= _BATCH_CHARS:
            yield _to_record_batch(
                _build_rows_with_token_counts(buffer, tokenizer), schema
            )
            buffer, buffered_chars = [], 0
    if buffer:
        yield _to_record_batch(_build_rows_with_token_counts(buffer, tokenizer), schema)


def _pieces(
    rows: Iterator[dict], template: ChatTemplate, piece_chars: int
) -> Iterator[_PendingPiece]:
    for (conv_id, section), turns in groupby(rows, itemgetter("conv_id", "section")):
        piece_index = 0
        formatter = TurnFormatter(template)
        is_only_section = section == 0
        for row in turns:
            if row["is_notice"]:
                is_only_section = False
                continue
            if formatter.length >= piece_chars:
                yield (conv_id, section, piece_index, False), formatter
                piece_index = piece_index + 1
                formatter = TurnFormatter(template)
            formatter.add_turn(row["role"] or "", map(typed_part, row["parts"] or ()))
        if formatter.turn_count:
            yield (
                conv_id,
                section,
                piece_index,
                is_only_section and piece_index == 0,
            ), formatter


def _build_rows_with_token_counts(
    pieces: list[_PendingPiece], tokenizer: Broadcast | None
) -> Iterator[tuple]:
    """Yield one output row per piece, tokenizing all texts in a single batch."""
    texts = pa.array(
        [text for _, piece in pieces for text in piece.texts], pa.large_string()
    )
    if tokenizer:
        offsets = tokenizer.value.encode(texts).bounds
    else:
        offsets = split_words(texts, IDENTITY_TABLE).bounds
    counts = np.diff(
        offsets[lengths_to_offsets([len(piece.texts) for _, piece in pieces])]
    )
    for (key, piece), count in zip(pieces, counts.tolist(), strict=True):
        annotations = piece.loss_spans, piece.attachments
        yield *key, piece.turn_count, piece.formatted, *annotations, count + piece.control_tokens


def _digest_whole_conversations(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a `digest` for each `is_whole` row, and pass other rows through as `part`."""
    for batch in batches:
        parts = batch.filter(pc.invert(batch["is_whole"])).to_struct_array()
        yield pa.record_batch(
            {"digest": pa.nulls(len(parts), pa.struct(schema)), "part": parts}
        )
        for digests in _digest_all_conversations(
            schema, iter([batch.filter(batch["is_whole"])])
        ):
            null_parts = pa.nulls(len(digests), parts.type)
            yield pa.record_batch(
                {"digest": digests.to_struct_array(), "part": null_parts}
            )


def _digest_all_conversations(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    conversations = groupby(_iter_records(batches), itemgetter("conv_id"))
    digests = ((conv_id, *_digest(pieces)) for conv_id, pieces in conversations)
    return (_to_record_batch(rows, schema) for rows in batched(digests, _BATCH_ROWS))


def _digest(pieces: Iterable[dict[str, Any]]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = n_chars = n_attachments = n_tokens = 0
    for piece in pieces:
        for role, content in parse_turns(piece["text"]):
            turns_hash.update(f"{role}\n{content}\n".encode())
            n_turns += 1
        for span in piece["loss_spans"]:
            loss_text = unescape(piece["text"][span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
        n_chars += len(piece["text"])
        n_attachments += len(piece["attachments"])
        n_tokens += piece["n_tokens"]
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        n_chars,
        n_attachments,
        n_tokens,
    )


def _iter_records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, Any]]:
    for batch in batches:
        for start in range(0, len(batch), _BATCH_ROWS):
            yield from batch[start : start + _BATCH_ROWS].to_pylist()


def _to_record_batch(rows: Iterable[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))
