"""Content-defined chunking that assigns the same key to identical byte windows.

A window's anchor is its minimizer (Roberts et al., 2004): the minimum hash of its fixed-length
substrings. Adjacent windows usually share an anchor and are grouped into one segment.
"""

from typing import NamedTuple

import numpy as np

from streamtally.llm.kernels.arrays import ranges, find_runs

_WINDOWS_PER_BATCH = 1 << 15
_MAX_SEGMENT_WINDOWS = 1 << 10
_POSITION_MASK = np.uint64((1 << 16) - 1)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

MAX_WINDOW = 1 << 15


class Segments(NamedTuple):
    """Runs of consecutive windows that share an anchor.

    Attributes:
        source: Index of the input range that contains the segment.
        first, end: Half-open range of the segment's window start offsets.
        anchor: Hash of the anchor.
        recurs: Whether the anchor may occur more than once in the segment. If false, all of the
            segment's windows are distinct.
    """

    source: np.ndarray
    first: np.ndarray
    end: np.ndarray
    anchor: np.ndarray
    recurs: np.ndarray


def split_into_segments(
    data: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    window: int,
    anchor_length: int,
) -> Segments:
    """Group the windows that start in the given ranges of a byte array into segments."""
    sources = np.flatnonzero(starts < ends)
    if not len(sources):
        return Segments(sources, sources, sources, sources, sources.astype(bool))
    run_starts, anchors, recurs = _find_anchor_runs(data, window, anchor_length)
    first_run = run_starts.searchsorted(starts[sources], "right") - 1
    counts = run_starts.searchsorted(ends[sources]) - first_run
    run_idx = ranges(first_run, counts)
    sources = sources.repeat(counts)
    start = np.maximum(run_starts[run_idx], starts[sources])
    end = np.minimum(np.append(run_starts[1:], len(data))[run_idx], ends[sources])

    # Cap the segment length, since periodic text can keep the same anchor indefinitely.
    counts = -((start - end) // _MAX_SEGMENT_WINDOWS)
    start = start.repeat(counts) + _MAX_SEGMENT_WINDOWS * ranges(
        np.zeros_like(counts), counts
    )
    end = np.minimum(start + _MAX_SEGMENT_WINDOWS, end.repeat(counts))
    run_idx = run_idx.repeat(counts)
    return Segments(
        sources.repeat(counts),
        start,
        end,
        anchors[run_idx].view(np.int64),
        recurs[run_idx],
    )


def _find_anchor_runs(
    data: np.ndarray, window: int, anchor_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each run's start offset, its anchor hash, and whether the anchor recurs within it."""
    batch_results = []
    # Process in batches so the working arrays fit in the CPU cache.
    for offset in range(0, len(data) - window + 1, _WINDOWS_PER_BATCH):
        hashes = _hash_substrings(
            data[offset : offset + _WINDOWS_PER_BATCH + window - 1], anchor_length
        )
        minimizers = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        for step in _doubling_steps(1, window - anchor_length + 1):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        starts, _ = find_runs(minimizers)
        positions = (minimizers[starts] & _POSITION_MASK).astype(np.int64)
        batch_results.append((starts + offset, positions + offset, hashes[positions]))
    starts, positions, anchors = map(np.concatenate, zip(*batch_results, strict=True))
    first_idx, counts = find_runs(anchors)
    return (
        starts[first_idx],
        anchors[first_idx],
        positions[first_idx] != positions[first_idx + counts - 1],
    )


def _hash_substrings(data: np.ndarray, length: int) -> np.ndarray:
    """Hash the substring of `length` bytes starting at each position."""
    itemsize = 8 if length >= 8 else 1
    hashes = np.ndarray(
        len(data) - itemsize + 1, f"<u{itemsize}", data, strides=1
    ).astype(np.uint64)
    for step in _doubling_steps(itemsize, length):
        mixed = hashes[:-step] * _HASH_MULTIPLIER
        mixed ^= mixed >> 29
        mixed *= _HASH_MULTIPLIER
        mixed += hashes[step:]
        hashes = mixed
    return hashes * _HASH_MULTIPLIER


def _doubling_steps(width: int, target_width: int) -> list[int]:
    """Return the shifts that grow a sliding-window aggregate from `width` to `target_width`."""
    steps = []
    while width < target_width:
        steps.append(min(width, target_width - width))
        width += steps[-1]
    return steps
