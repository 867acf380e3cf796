"""Tests for the shared tokenization, window hashing and span utilities."""

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tallyworks.llm import spans, words
from tallyworks.llm.suffix_dedup import minimisers
from tests.llm import corpus

HASHES = st.lists(st.integers(0, 2**64 - 1), max_size=40)


@given(st.text())
def test_byte_tokenization_matches_regex_reference(text):
    assert [
        word.decode() for word in text.encode().split()
    ] == corpus.split_on_whitespace(text)
    assert [
        word.decode() for word in words.plain_words(text.encode())
    ] == corpus.normalized_words(text)


@given(HASHES, st.integers(1, 15))
def test_window_hashes_match_polynomial_hash(hashes, length):
    expected = [
        sum(
            value * words.FIRST_HASH_BASE**power
            for power, value in enumerate(window[::-1])
        )
        % 2**64
        for window in corpus.windows(hashes, length)
    ]
    assert words.window_hashes(np.array(hashes, np.uint64), length).tolist() == expected


@given(st.lists(st.integers(0, 4), max_size=60), st.integers(1, 20))
def test_minimisers_select_leftmost_minimum_per_window(seeds, width):
    windows = corpus.windows(seeds, width)
    expected = [
        start + window.index(min(window)) for start, window in enumerate(windows)
    ]
    assert minimisers(np.array(seeds, np.uint64) << 32, width).tolist() == expected


@given(st.sets(st.integers(0, 60)), st.integers(1, 6))
def test_merged_spans_are_maximal_and_cover_the_same_words(starts, length):
    merged = spans.merge_spans((start, start + length) for start in starts)
    assert merged == spans.window_spans(np.array(sorted(starts)), length)
    positions = [position for span in merged for position in range(*span)]
    assert positions == sorted(
        {start + offset for start in starts for offset in range(length)}
    )
    assert all(left[1] < right[0] for left, right in zip(merged, merged[1:]))


def test_remove_spans_preserves_whitespace_in_remaining_text():
    spans_to_remove = [(1, 3), (5, 6)]
    text = " a\n\nb  c\té\r\nf g "
    assert spans.remove_spans(text.encode(), spans_to_remove) == (
        " a\n\né\r\nf ",
        6,
        3,
        spans_to_remove,
    )
