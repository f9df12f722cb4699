"""Exact substring deduplication using suffix arrays.

A suffix array of the whole corpus would not fit on one machine. Identical byte windows share an
anchor (`kernels.anchors`), so suffixes can be partitioned by anchor and sorted in separate blocks.

1. Shuffle only the anchors to find the candidate ranges of each document that may be duplicated.
2. Split only those ranges into segments and shuffle them. Identical segments are deduplicated, and
   a skewed anchor with too many distinct segments is split using longer anchors.
3. Build a suffix array per block to group identical windows and find their first occurrence.
4. Every other window in the candidate ranges is a duplicate and is removed from its document.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    struct,
    xxhash64,
)

from streamtally.llm.common.frames import deduplicate_by_id
from streamtally.llm.common.workspace import Workspace
from streamtally.llm.kernels.anchors import MAX_WINDOW, split_into_segments
from streamtally.llm.kernels.arrays import (
    lengths_to_offsets,
    slice_by_total_size,
    ranges,
    find_runs,
)
from streamtally.llm.kernels.suffix_array import suffix_array
from streamtally.llm.kernels.texts import (
    to_binary_array,
    concatenate_texts,
    iter_chunks,
)

_RANGE_SCHEMA = "doc_id bigint, first int, end int"
_ANCHOR_SCHEMA = f"{_RANGE_SCHEMA}, anchor bigint, recurs boolean"
_SEGMENT_SCHEMA = (
    "anchor bigint, text binary, recurs boolean, doc_id bigint, offset int"
)
_RESULT_SCHEMA = (
    "doc_id bigint, n_bytes bigint, n_removed bigint, "
    "spans array<struct<start: bigint, end: bigint>>, kept binary"
)
_OUTPUT_BATCH_BYTES = 1 << 21


def remove_repeated_strings(
    docs: DataFrame, length: int = 100, block_bytes: int = 1 << 20
) -> DataFrame:
    """Remove every byte covered by a substring of `length` bytes that has an earlier occurrence.

    Occurrences are ordered by `doc_id`, then by start offset. Substrings may overlap, never cross
    document boundaries, and are matched against the original input rather than the remaining text.

    Null text is treated as empty, and texts are never truncated. Rows are deduplicated by id,
    keeping the greatest text. Rows with a null id have no position in the ordering and are returned
    unchanged. Other columns are ignored, and empty input gives empty output.

    Args:
        docs: DataFrame with `doc_id` and `text`. The text is processed as UTF-8 bytes.
        length: Minimum length in bytes of a duplicate substring to remove.
        block_bytes: Approximate input size per suffix array. A task needs 100x this much memory.

    Returns:
        One row per document with `doc_id`, `n_bytes`, `n_removed`, the maximal removed `spans` as
        byte offsets, and the remaining bytes as `kept`, which is binary because a span boundary may
        fall inside a multi-byte character.
    """
    if not 1 <= length <= MAX_WINDOW:
        raise ValueError(f"length must lie between 1 and {MAX_WINDOW}")
    docs = docs.select(col("doc_id").cast("bigint"), col("text").cast("binary"))
    unique_docs = deduplicate_by_id(docs, "doc_id", "text")
    with Workspace(docs.sparkSession, "substrings") as workspace:
        candidate_ranges = workspace.table(
            _collect_ranges_per_document(
                _find_candidate_ranges(unique_docs, length), "ranges"
            )
        )
        fragments = unique_docs.join(candidate_ranges, "doc_id").withColumn(
            "offset", lit(0)
        )
        segments = _build_balanced_segments(fragments, length, block_bytes, workspace)
        first_occurrences = (
            segments.repartition("anchor")
            .sortWithinPartitions("anchor")
            .mapInArrow(
                partial(_find_first_occurrences, length, block_bytes), _RANGE_SCHEMA
            )
        )
        ranges_by_doc = workspace.result(
            candidate_ranges.join(
                _collect_ranges_per_document(first_occurrences, "originals"),
                "doc_id",
                "left",
            )
        )
    docs_with_ranges = unique_docs.join(ranges_by_doc, "doc_id", "left").unionByName(
        docs.filter(col("doc_id").isNull()), allowMissingColumns=True
    )
    return docs_with_ranges.mapInArrow(
        partial(_remove_duplicate_spans, length), _RESULT_SCHEMA
    )


def _anchor_lengths(length: int) -> list[int]:
    """Return ascending anchor lengths, from one long enough to be rare up to the full window."""
    return sorted({max(length // 3, 1), max(length * 5 // 6, 1), length})


def _collect_ranges_per_document(
    window_ranges: DataFrame, output_col: str
) -> DataFrame:
    range_list = collect_list(struct("first", "end")).alias(output_col)
    return window_ranges.repartition("doc_id").groupBy("doc_id").agg(range_list)


def _find_candidate_ranges(docs: DataFrame, length: int) -> DataFrame:
    """Return the window ranges whose anchor occurs more than once in the corpus."""
    anchors = docs.mapInArrow(partial(_extract_anchors, length), _ANCHOR_SCHEMA)
    # Ranges with a null anchor are already known candidates, so salt them across partitions.
    salted = anchors.withColumn(
        "anchor", coalesce("anchor", xxhash64("doc_id", "first"))
    )
    with_counts = salted.withColumn(
        "uses", count("*").over(Window.partitionBy("anchor"))
    )
    return with_counts.filter(col("recurs") | (col("uses") > 1))


def _extract_anchors(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield window ranges and their anchors, nulling repeats within a chunk to avoid key skew."""
    for docs in iter_chunks(batches, limit=1 << 24):
        data, offsets = concatenate_texts(docs["text"])
        segments = split_into_segments(
            data,
            offsets[:-1],
            offsets[1:] - length + 1,
            length,
            _anchor_lengths(length)[0],
        )
        sort_order = segments.anchor.argsort()
        run_starts, run_lengths = find_runs(segments.anchor[sort_order])
        emit_anchor = np.zeros_like(segments.recurs)
        is_repeated = segments.recurs.copy()
        emit_anchor[sort_order[run_starts]] = True
        is_repeated[sort_order] |= (run_lengths > 1).repeat(run_lengths)
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"].take(segments.source),
                "first": (segments.first - offsets[segments.source]).astype(np.int32),
                "end": (segments.end - offsets[segments.source]).astype(np.int32),
                "anchor": pa.array(segments.anchor, mask=~emit_anchor),
                "recurs": is_repeated,
            }
        )


def _build_balanced_segments(
    fragments: DataFrame, length: int, block_bytes: int, workspace: Workspace
) -> DataFrame:
    """Return the first occurrence of each distinct segment, splitting anchors over `block_bytes`.

    Identical windows share an anchor at every anchor length, so they stay together when a skewed
    anchor is split. Splitting stops at the window length, where an anchor's windows are identical.
    """
    balanced_dfs = []
    for anchor_length in _anchor_lengths(length):
        segments = workspace.table(
            fragments.mapInArrow(
                partial(_extract_segments, length, anchor_length), _SEGMENT_SCHEMA
            )
            .groupBy("anchor", "text")
            .agg(F.min(struct("doc_id", "offset", "recurs")).alias("earliest"))
            .select("anchor", "text", "earliest.*")
        )
        anchor_sizes = segments.groupBy("anchor").agg(
            F.sum(F.length("text")).alias("size")
        )
        skewed_anchors = workspace.table(anchor_sizes.filter(col("size") > block_bytes))
        if anchor_length == length or not skewed_anchors.count():
            break
        balanced_dfs.append(segments.join(skewed_anchors, "anchor", "anti"))
        full_range = struct(
            lit(0).alias("first"), (F.length("text") - length + 1).alias("end")
        )
        fragments = segments.join(skewed_anchors, "anchor", "semi").withColumn(
            "ranges", array(full_range)
        )
    return reduce(DataFrame.unionByName, balanced_dfs, segments)


def _extract_segments(
    length: int, anchor_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split the `ranges` of each text fragment into segments.

    A fragment's `offset` is its start position within its document.
    """
    for fragments in iter_chunks(batches):
        data, offsets = concatenate_texts(fragments["text"])
        range_starts, range_ends = _find_covered_ranges(
            (*_flatten_ranges(fragments["ranges"], offsets), 1)
        )
        # Hash only the bytes covered by the ranges.
        data = np.concatenate(
            [
                data[a : b + length - 1]
                for a, b in zip(range_starts, range_ends, strict=True)
            ]
        )
        packed_offsets = lengths_to_offsets(range_ends - range_starts + length - 1)
        segments = split_into_segments(
            data,
            packed_offsets[:-1],
            packed_offsets[1:] - length + 1,
            length,
            anchor_length,
        )
        segment_starts = (
            segments.first + (range_starts - packed_offsets[:-1])[segments.source]
        )
        row_indices = offsets.searchsorted(segment_starts, "right") - 1
        segment_starts += (fragments["offset"].to_numpy() - offsets[:-1])[row_indices]
        segment_sizes = segments.end - segments.first + length - 1
        for chunk in slice_by_total_size(segment_sizes, _OUTPUT_BATCH_BYTES):
            text = data[ranges(segments.first[chunk], segment_sizes[chunk])]
            yield pa.record_batch(
                {
                    "anchor": segments.anchor[chunk],
                    "text": to_binary_array(text, segment_sizes[chunk]),
                    "recurs": segments.recurs[chunk],
                    "doc_id": fragments["doc_id"].take(row_indices[chunk]),
                    "offset": segment_starts[chunk].astype(np.int32),
                }
            )


def _find_first_occurrences(
    length: int, block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the window ranges with no earlier occurrence. Segments must be sorted by anchor."""
    for segments in _rebatch_by_anchor(batches, 16 * block_bytes):
        segment_sizes = np.diff(concatenate_texts(segments["text"])[1])
        _, run_lengths = find_runs(segments["anchor"].to_numpy())
        needs_comparison = (run_lengths > 1).repeat(run_lengths) | segments[
            "recurs"
        ].to_numpy(zero_copy_only=False)
        unique_indices = np.flatnonzero(~needs_comparison)
        yield _build_window_ranges(
            segments, unique_indices, 0, segment_sizes[unique_indices] - length + 1
        )

        candidates = segments.filter(needs_comparison)
        anchor_offsets = lengths_to_offsets(
            find_runs(candidates["anchor"].to_numpy())[1]
        )
        for block in slice_by_total_size(
            np.diff(
                lengths_to_offsets(segment_sizes[needs_comparison])[anchor_offsets]
            ),
            block_bytes,
        ):
            yield _find_earliest_windows(
                candidates[anchor_offsets[block.start] : anchor_offsets[block.stop]],
                length,
            )


def _rebatch_by_anchor(
    batches: Iterator[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted segments to about `target_bytes`, never splitting an anchor across batches."""
    buffered = []
    for batch in iter_chunks(batches):
        buffered.append(batch)
        if sum(chunk.nbytes for chunk in buffered) >= target_bytes:
            segments = pa.concat_batches(buffered)
            last_run_start = find_runs(segments["anchor"].to_numpy())[0][-1]
            yield segments[:last_run_start]
            buffered = [segments[last_run_start:]]
    if buffered:
        yield pa.concat_batches(buffered)


def _find_earliest_windows(segments: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Return the earliest window from each run of identical windows in the suffix array."""
    segments = segments.sort_by([("doc_id", "ascending"), ("offset", "ascending")])
    data, offsets = concatenate_texts(segments["text"])
    is_window_start = np.zeros(len(data), bool)
    is_window_start[ranges(offsets[:-1], np.diff(offsets) - length + 1)] = True
    suffixes = suffix_array(data)
    suffixes = suffixes[is_window_start[suffixes]]

    windows = np.ndarray(len(data) - length + 1, f"S{length}", data, strides=1)
    is_run_start = np.ones(len(suffixes), bool)
    for chunk in slice_by_total_size(
        np.full(len(suffixes) - 1, length), _OUTPUT_BATCH_BYTES
    ):
        is_run_start[1:][chunk] = (
            windows[suffixes[1:][chunk]] != windows[suffixes[chunk]]
        )
    first_positions = np.sort(
        np.minimum.reduceat(suffixes, np.flatnonzero(is_run_start))
    )

    row_indices = offsets.searchsorted(first_positions, "right") - 1
    run_starts, run_lengths = find_runs(
        first_positions + row_indices - np.arange(len(first_positions))
    )
    row_indices = row_indices[run_starts]
    return _build_window_ranges(
        segments,
        row_indices,
        first_positions[run_starts] - offsets[row_indices],
        run_lengths,
    )


def _build_window_ranges(
    segments: pa.RecordBatch,
    row_indices: np.ndarray,
    relative_starts: np.ndarray | int,
    window_counts: np.ndarray,
) -> pa.RecordBatch:
    starts = segments["offset"].to_numpy()[row_indices] + relative_starts
    return pa.record_batch(
        {
            "doc_id": segments["doc_id"].take(row_indices),
            "first": starts.astype(np.int32),
            "end": (starts + window_counts).astype(np.int32),
        }
    )


def _remove_duplicate_spans(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for docs in iter_chunks(batches):
        data, offsets = concatenate_texts(docs["text"])
        # Pad the offsets so that spans in adjacent documents do not merge.
        padded_offsets = offsets + np.arange(len(offsets))
        window_starts, ends = _find_covered_ranges(
            (*_flatten_ranges(docs["ranges"], padded_offsets), 1),
            (*_flatten_ranges(docs["originals"], padded_offsets), -1),
        )
        starts, ends = _find_covered_ranges((window_starts, ends + length - 1, 1))
        row_indices = padded_offsets.searchsorted(starts, "right") - 1
        span_offsets = starts.searchsorted(padded_offsets)
        removed_bytes = np.diff(lengths_to_offsets(ends - starts)[span_offsets])
        spans = pa.StructArray.from_arrays(
            [starts - padded_offsets[row_indices], ends - padded_offsets[row_indices]],
            ["start", "end"],
        )
        boundaries = np.column_stack([starts - row_indices, ends - row_indices]).ravel()
        run_lengths = np.diff(boundaries, prepend=0, append=len(data))
        keep_mask = (np.arange(len(run_lengths)) % 2 == 0).repeat(run_lengths)
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"],
                "n_bytes": np.diff(offsets),
                "n_removed": removed_bytes,
                "spans": pa.ListArray.from_arrays(span_offsets, spans),
                "kept": to_binary_array(
                    data[keep_mask], np.diff(offsets) - removed_bytes
                ),
            }
        )


def _flatten_ranges(
    range_lists: pa.ListArray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten per-row ranges into start and end arrays, shifted by each row's offset."""
    shifts = offsets[:-1].repeat(range_lists.value_lengths().fill_null(0).to_numpy())
    starts, ends = range_lists.flatten().flatten()
    return starts.to_numpy() + shifts, ends.to_numpy() + shifts


def _find_covered_ranges(
    *weighted_ranges: tuple[np.ndarray, np.ndarray, int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the maximal ranges with positive total weight, from (starts, ends, weight) tuples."""
    points = np.concatenate(
        [
            endpoints
            for starts, ends, _ in weighted_ranges
            for endpoints in (starts, ends)
        ]
    )
    deltas = np.concatenate(
        [
            np.repeat([weight, -weight], len(starts))
            for starts, _, weight in weighted_ranges
        ]
    )
    points, inverse_indices = np.unique(points, return_inverse=True)
    is_covered = np.bincount(inverse_indices, deltas).cumsum() > 0
    boundaries = points[np.diff(is_covered, prepend=False)]
    return boundaries[::2], boundaries[1::2]
