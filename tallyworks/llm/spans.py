"""Utilities for merging half-open word-index spans and removing them from text."""

from collections.abc import Iterable

import numpy as np

Span = tuple[int, int]

SPANS_TYPE = "array<struct<start: int, end: int>>"
SPAN_REMOVAL_SCHEMA = (
    f"text string, n_words long, n_removed long, removed_spans {SPANS_TYPE}"
)

_IS_WORD_BYTE = np.array([not bytes([code]).isspace() for code in range(256)])


def merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Merge overlapping or adjacent spans and return them in sorted order."""
    merged: list[Span] = []
    for start, end in sorted(spans):
        if not merged or start > merged[-1][1]:
            merged.append((start, end))
        elif end > merged[-1][1]:
            merged[-1] = (merged[-1][0], end)
    return merged


def window_spans(starts: np.ndarray, length: int) -> list[Span]:
    """Merge windows of ``length`` words into spans. ``starts`` must be sorted ascending."""
    if not len(starts):
        return []
    gaps = np.diff(starts) > length
    first_starts = starts[np.r_[True, gaps]]
    last_starts = starts[np.r_[gaps, True]]
    return list(zip(first_starts.tolist(), (last_starts + length).tolist()))


def count_covered_words(spans: Iterable[Span]) -> int:
    """Count the words covered by ``spans``, which must not overlap."""
    return sum(end - start for start, end in spans)


def remove_spans(text: bytes, spans: list[Span]) -> tuple[str, int, int, list[Span]]:
    """Remove merged spans of whitespace-delimited words, returning a :data:`SPAN_REMOVAL_SCHEMA` row.

    Each span's trailing whitespace is removed with it. The rest of the text is unchanged.
    """
    in_word = _IS_WORD_BYTE[np.frombuffer(b" " + text, np.uint8)]
    word_starts = np.flatnonzero(in_word[1:] > in_word[:-1])
    if spans:
        offsets = [
            0,
            *np.append(word_starts, len(text))[np.ravel(spans)].tolist(),
            len(text),
        ]
        text = b"".join(
            text[start:end] for start, end in zip(offsets[::2], offsets[1::2])
        )
    return (
        text.decode(errors="replace"),
        len(word_starts),
        count_covered_words(spans),
        spans,
    )
