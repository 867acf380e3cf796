"""Tests for benchmark contamination detection against a brute-force sliding-window search."""

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyworks.llm.decontamination import (
    build_search_tables,
    find_contamination,
    find_pattern_matches,
)
from tests.checks import assert_rows, collect_sorted_rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    REPEATED_TEXT,
    normalized_words,
    generate_text,
    windows,
)

ITEMS_SCHEMA = "item_id long, text string"
COLUMNS = "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
WORDS = st.sampled_from([b"a", b"b", b"c", b"ab"])


def expected_contamination(
    rows: list[tuple], items: list[tuple], window: int = 13
) -> list[tuple]:
    item_ids_by_pattern: dict[tuple, set] = {}
    for item_id, text in items:
        words = normalized_words(text)
        for pattern in windows(words, min(window, len(words))) if words else []:
            item_ids_by_pattern.setdefault(pattern, set()).update(
                [] if item_id is None else [str(item_id)]
            )
    results = []
    for doc_id, text in rows:
        words = normalized_words(text)
        matched_positions = set()
        matched_ids = set()
        for length in set(map(len, item_ids_by_pattern)):
            for start, ngram in enumerate(windows(words, length)):
                if ngram in item_ids_by_pattern:
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids_by_pattern[ngram]
        contaminated = bool(matched_positions) and 20 * len(matched_positions) >= len(
            words
        )
        results.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                sorted(matched_ids),
                contaminated,
            )
        )
    return results


@given(
    st.lists(st.lists(WORDS, min_size=1, max_size=6), max_size=6),
    st.lists(WORDS, max_size=60),
)
def test_shift_tables_never_skip_a_match(patterns, text):
    tables = build_search_tables({b" ".join(pattern): [] for pattern in patterns})
    for length in tables:
        expected = [
            n
            for n, window in enumerate(windows(text, length))
            if list(window) in patterns
        ]
        assert [
            start
            for start, _ in find_pattern_matches(tuple(text), length, tables[length])
        ] == expected


def test_contamination_threshold_is_five_percent_of_words(frame, docs_of):
    items = frame([(9, "Red-Fox"), (10, "red fox"), (11, "fox red")], ITEMS_SCHEMA)
    docs = docs_of(
        f"{generate_text(1, 38)} RED, fox!",
        f"red fox {generate_text(1, 39)}",
        "red foxes",
    )
    assert collect_sorted_rows(
        find_contamination(docs, items), *COLUMNS, "hit_spans"
    ) == [
        (0, 40, 2, ["10", "9"], True, [(38, 40)]),
        (1, 41, 2, ["10", "9"], False, [(0, 2)]),
        (2, 2, 0, [], False, []),
    ]


@pytest.mark.parametrize("shard_windows", [1_000, 12])
def test_results_are_independent_of_shard_count(frame, docs_of, shard_windows):
    rng = random.Random(3)
    items = [
        (n, " ".join(rng.choices("abcde", k=rng.randint(3, 9)))) for n in range(15)
    ]
    texts = [" ".join(rng.choices("abcde", k=60)) for _ in range(80)] * 2
    benchmark = frame(items, ITEMS_SCHEMA)
    result = find_contamination(
        docs_of(*texts), benchmark, window=5, shard_windows=shard_windows
    )
    assert_rows(
        result.select(*COLUMNS),
        expected_contamination(list(enumerate(texts)), items, 5),
    )


def test_handles_edge_cases_and_empty_input(frame, odd_docs):
    items = [
        (1, None),
        (2, "?!"),
        (None, "word"),
        (3, LONG_TEXT[-300:]),
        (3, REPEATED_TEXT),
    ] * 2
    for benchmark_rows in (items, []):
        result = find_contamination(odd_docs, frame(benchmark_rows, ITEMS_SCHEMA))
        assert_rows(
            result.select(*COLUMNS),
            expected_contamination(EDGE_CASE_ROWS, benchmark_rows),
        )
    assert (
        find_contamination(odd_docs.limit(0), frame(items, ITEMS_SCHEMA)).collect()
        == []
    )
