from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from streamtally.llm.kernels.anchors import split_into_segments
from streamtally.llm.kernels.arrays import label_components, slice_by_total_size, mix64
from streamtally.llm.kernels.multi_index import multi_sequence
from streamtally.llm.kernels.rans import CorruptBlockError, FrequencyTable
from streamtally.llm.kernels.set_sketch import SetSketch
from streamtally.llm.kernels.shingles import pairwise_intersection_sizes
from streamtally.llm.kernels.suffix_array import suffix_array
from streamtally.llm.kernels.suffix_automaton import SuffixAutomaton
from streamtally.llm.kernels.texts import LOWERCASE_TABLE, split_words
from tests.llm.support import random_text, reference_components

no_deadline = settings(deadline=None, database=None)


def hash_range(start: int, end: int) -> np.ndarray:
    return mix64(np.arange(start + 1, end + 1, dtype=np.uint64))


@no_deadline
@given(st.lists(st.sampled_from([0, 1, 2, 255]), max_size=80), st.integers(1, 4))
def test_suffix_array_matches_naive_sort(symbols, repeats):
    text = bytes(symbols) * repeats
    expected = sorted(range(len(text)), key=lambda start: text[start:])
    assert suffix_array(np.frombuffer(text, np.uint8)).tolist() == expected


def test_suffix_array_handles_text_with_repeated_passages():
    text = (random_text(900, 1) + random_text(300, 1) + random_text(300, 2)).encode()
    expected = sorted(range(len(text)), key=lambda start: text[start:])
    assert suffix_array(np.frombuffer(text, np.uint8)).tolist() == expected


@pytest.mark.parametrize(("window", "anchor_length"), [(100, 33), (9, 3), (12, 12)])
def test_segments_cover_each_window_once_with_content_defined_anchors(
    window, anchor_length
):
    text = (random_text(4000, 1) + "ab" * 1500 + random_text(4000, 1)).encode()
    ends = np.array([len(text) - window + 1])
    segments = split_into_segments(
        np.frombuffer(text, np.uint8), np.array([0]), ends, window, anchor_length
    )
    assert [0, *segments.end] == [*segments.first, *ends]
    anchors = {}
    for _, first, end, anchor, may_repeat in zip(*segments, strict=True):
        windows = [text[start : start + window] for start in range(first, end)]
        assert all(anchors.setdefault(content, anchor) == anchor for content in windows)
        assert may_repeat or len(set(windows)) == len(windows)


@no_deadline
@given(st.lists(st.none() | st.text("aB \t\n\x0b\x1c\xa0É"), max_size=6))
def test_split_words_matches_bytes_split(texts):
    words = split_words(pa.array(["skipped", *texts])[1:], LOWERCASE_TABLE)
    decoded = words.spellings()[words.codes].tolist()
    actual = [
        decoded[start:end]
        for start, end in zip(words.bounds, words.bounds[1:], strict=False)
    ]
    assert actual == [(text or "").encode().lower().split() for text in texts]


def test_slices_respect_size_limit_except_for_oversized_items():
    bounds = [
        (part.start, part.stop)
        for part in slice_by_total_size(np.array([2, 3, 9, 0, 1, 4, 1]), 5)
    ]
    assert bounds == [(0, 2), (2, 3), (3, 6), (6, 7)]


@no_deadline
@given(st.lists(st.tuples(st.integers(-9, 30), st.integers(-9, 30))))
def test_components_are_labeled_by_minimum_node_id(edges):
    nodes, roots = label_components(*np.array(edges, np.int64).reshape(-1, 2).T)
    assert dict(zip(nodes, roots, strict=True)) == reference_components(nodes, edges)


@settings(no_deadline, max_examples=400)
@given(
    st.lists(st.text("abc", max_size=9), max_size=5), st.text("abcd"), st.integers(1, 5)
)
def test_suffix_automaton_finds_all_matching_windows_and_longest_match(
    items, text, window
):
    items_by_id = {str(index): item for index, item in enumerate(items) if item}
    automaton = SuffixAutomaton(items_by_id.items(), window)
    longest, spans, matched_ids = automaton.scan(
        automaton.tokens.get(word, 0) for word in text
    )

    all_spans = [(a, b) for a in range(len(text)) for b in range(a + 1, len(text) + 1)]
    matches = [
        (a, b, item_id)
        for a, b in all_spans
        for item_id in items_by_id
        if text[a:b] in items_by_id[item_id]
    ]
    hits = [
        (a, b, item_id)
        for a, b, item_id in matches
        if b - a == min(window, len(items_by_id[item_id]))
    ]
    assert longest == max((b - a for a, b, _ in matches), default=0)
    assert matched_ids == {item_id for _, _, item_id in hits}
    assert {pos for a, b in spans for pos in range(a, b)} == {
        pos for a, b, _ in hits for pos in range(a, b)
    }


def test_merged_sketches_equal_sketch_of_union():
    sketch = SetSketch()
    merged = sketch.merge(
        sketch.of(hash_range(0, 900)), sketch.of(hash_range(700, 3000))
    )
    assert (merged == sketch.of(hash_range(0, 3000))).all()
    assert (sketch.merge(merged, sketch.of(hash_range(0, 0))) == merged).all()


@pytest.mark.parametrize(
    ("own", "shared", "other"), [(1, 6, 1), (0, 300, 100), (900, 200, 900)]
)
def test_jaccard_estimates_are_unbiased_with_low_variance(own, shared, other):
    sketch = SetSketch()
    union_size = own + shared + other
    starts = range(0, 300 * union_size, union_size)
    left_sketches = np.array(
        [sketch.of(hash_range(start, start + own + shared)) for start in starts]
    )
    right_sketches = np.array(
        [sketch.of(hash_range(start + own, start + union_size)) for start in starts]
    )
    sizes = np.full(300, own + shared), np.full(300, shared + other)
    estimates = sketch.similarity(left_sketches, right_sketches, *sizes)
    jaccard = shared / union_size
    assert estimates.mean() == pytest.approx(jaccard, abs=0.01)
    assert estimates.std() < 1.15 * np.sqrt(jaccard * (1 - jaccard) / sketch.size)


def test_pairwise_intersection_sizes_are_exact():
    bounds = [(0, 5000), (100, 4000), (3990, 9000), (9000, 9001), (0, 0), (0, 5000)]
    sizes = pairwise_intersection_sizes([np.sort(hash_range(*pair)) for pair in bounds])
    for (i, left), (j, right) in product(enumerate(bounds), repeat=2):
        assert i == j or sizes[i, j] == len(set(range(*left)) & set(range(*right)))


def test_multi_sequence_yields_all_cells_in_distance_order():
    left = np.array([3.0, 0.5, 0.5, 9.0])
    right = np.array([2.0, 7.0, 1.0])
    cells = list(multi_sequence(left, right))
    assert sorted(cells) == sorted(
        (left[i] + right[j], i, j) for i in range(4) for j in range(3)
    )
    assert [cell[0] for cell in cells] == sorted(cell[0] for cell in cells)


@pytest.mark.parametrize("count", [0, 1, 511, 512, 513, 70_001, 1_200_003])
def test_rans_round_trips_full_blocks_and_ranges(count):
    symbols = np.random.default_rng(count).zipf(1.3, count) % 70_000
    table = FrequencyTable.of_counts(np.bincount(symbols))
    block = table.encode(symbols)
    assert np.array_equal(table.decode(block), symbols)
    start, end = count // 2, count * 9 // 10
    assert np.array_equal(table.decode(block, start, end), symbols[start:end])


def test_rans_encoded_size_is_close_to_entropy():
    symbols = np.random.default_rng(0).zipf(1.3, 1_000_000) % 40_000
    counts = np.bincount(symbols)
    block = FrequencyTable.of_counts(counts).encode(symbols)
    entropy = -np.log2(counts[symbols] / len(symbols)).sum()
    assert entropy < 8 * (len(block.words) + len(block.checkpoints)) < 1.04 * entropy


def test_rans_rejects_corrupt_block_mismatched_table_and_unknown_symbol():
    symbols = np.arange(5000) % 7
    table = FrequencyTable.of_counts(np.bincount(symbols, minlength=9))
    block = table.encode(symbols)
    with pytest.raises(CorruptBlockError, match="checksum"):
        table.decode(block._replace(words=block.words[::-1]))
    with pytest.raises(CorruptBlockError, match="frequency table"):
        FrequencyTable.of_counts(np.arange(9)).decode(block)
    with pytest.raises(ValueError, match="no slot"):
        table.encode(np.array([8]))
