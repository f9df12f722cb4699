"""Word shingle sets and their exact intersection sizes."""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from streamtally.llm.kernels.arrays import ranges, find_runs, mix64
from streamtally.llm.kernels.texts import LOWERCASE_TABLE, split_words

_SHINGLES_PER_BATCH = 1 << 11


def build_shingle_sets(
    texts: pa.Array | pa.ChunkedArray, width: int
) -> list[np.ndarray]:
    """Return each text's distinct shingles of `width` words as sorted 64-bit hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with at least one word but
    fewer than `width` produces a single shingle.
    """
    words = split_words(texts, LOWERCASE_TABLE)
    word_counts = np.diff(words.bounds)
    # Zero-pad each text so that a short one still forms a full shingle.
    starts = words.bounds + (width - 1) * np.arange(len(words.bounds))
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[ranges(starts[:-1], word_counts)] = words.hashes()[words.codes]
    hashes = np.zeros(starts[-1], np.uint64)
    for offset in range(width):
        hashes = mix64(hashes + padded[offset : offset + len(hashes)])

    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    sorted_hashes = (
        np.sort(hashes[start : start + count])
        for start, count in zip(starts, shingle_counts)
    )
    return [shingles[find_runs(shingles)[0]] for shingles in sorted_hashes]


def pairwise_intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes. Diagonal entries are not meaningful."""
    elements = np.concatenate(sets)
    set_ids = np.arange(len(sets)).repeat([len(members) for members in sets])
    sort_order = elements.argsort()
    _, doc_freqs = find_runs(elements[sort_order])
    # Keep only elements found in multiple sets; each becomes one column of an incidence matrix.
    set_ids = set_ids[sort_order][(doc_freqs > 1).repeat(doc_freqs)]
    doc_freqs = doc_freqs[doc_freqs > 1]
    columns = np.arange(len(doc_freqs)).repeat(doc_freqs)

    intersection_sizes = np.zeros((len(sets), len(sets)), np.int32)
    batch_bounds = columns.searchsorted(
        np.arange(0, len(doc_freqs) + _SHINGLES_PER_BATCH, _SHINGLES_PER_BATCH)
    )
    for start, end in pairwise(batch_bounds):
        batch_sets = np.flatnonzero(np.bincount(set_ids[start:end]))
        incidence = np.zeros(
            (len(batch_sets), columns[end - 1] - columns[start] + 1), np.float32
        )
        incidence[
            batch_sets.searchsorted(set_ids[start:end]),
            columns[start:end] - columns[start],
        ] = 1
        intersection_sizes[np.ix_(batch_sets, batch_sets)] += (
            incidence @ incidence.T
        ).astype(np.int32)
    return intersection_sizes
