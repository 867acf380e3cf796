"""Tests for the heuristic quality rules and for likelihood-ratio scoring and filtering."""

import random
from collections import Counter
from math import log

import pytest

from tallyworks.llm import jobs
from tallyworks.llm.quality_rules import apply_quality_rules, fit_log_ratios
from tests.checks import assert_rows, final_plan, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_ROWS, split_on_whitespace, windows

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def expected_counts(doc_id: int | None, text: str | None) -> tuple:
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    trigrams = windows(words, 3)
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        n + k
        for n, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    counts = (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
    return doc_id, *counts, failed


def test_counts_match_brute_force(docs_of):
    rng, fragments = random.Random(1), [
        "a ",
        "b ",
        "é ",
        "A ",
        "#<",
        "\n",
        "\n",
        "\r",
        " ",
        "c\n",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 150))) for _ in range(300)]
    scored = apply_quality_rules(docs_of(*texts), [0.0])
    assert_rows(
        scored.select("doc_id", *COUNT_COLUMNS),
        [expected_counts(*row) for row in enumerate(texts)],
    )


def test_thresholds_are_inclusive(docs_of):
    def make_text(n_repeated: int, n_unique: int) -> str:
        return " ".join(["x"] * n_repeated + [f"w{n}" for n in range(n_unique)])

    docs = docs_of(make_text(0, 49), make_text(25, 25), make_text(26, 25))
    scored = apply_quality_rules(docs, [-0.5], min_log_ratio=-0.5)
    assert collect_sorted_rows(scored, "doc_id", "kept") == [
        (0, False),
        (1, True),
        (2, False),
    ]
    assert (
        apply_quality_rules(docs, [-0.5], min_log_ratio=-0.49).filter("kept").isEmpty()
    )


def test_log_ratio_matches_hand_computed_example(docs_of):
    trusted = docs_of("a b")
    raw = docs_of("a b", "a c")
    ratios = fit_log_ratios(trusted, raw, prior_count=1.0)
    # Scaled to the trusted corpus size, raw counts are 1 for "a" and 0.5 for "b", "c" and both bigrams.
    expected = [2 * log(2 / 1.5) / 3, 2 * log(1 / 1.5) / 3]
    actual = collect_sorted_rows(
        apply_quality_rules(raw, ratios), "doc_id", "log_ratio"
    )
    assert [ratio for _, ratio in actual] == pytest.approx(expected, abs=1e-4)


def test_job_keeps_high_quality_docs_and_drops_low_quality_docs_missed_by_rules(
    spark, medium_data, stored
):
    scored = jobs.quality_filter(spark, medium_data)
    plan = final_plan(scored)
    assert "Exchange" not in plan and "Python" not in plan
    rows_by_id = {row.doc_id: row for row in scored.collect()}
    for document in stored(medium_data):
        assert rows_by_id[document["doc_id"]][:7] == expected_counts(
            document["doc_id"], document["text"]
        )
    confusion_matrix = Counter(
        (label["quality"], rows_by_id[label["doc_id"]].kept)
        for label in stored(medium_data, "labels")
        if not rows_by_id[label["doc_id"]].base_failed
    )
    assert (
        confusion_matrix[1, False] == 0
        and confusion_matrix[0, False] > 4 * confusion_matrix[0, True]
    )


def test_handles_edge_cases_and_empty_input(odd_docs):
    empty_docs = odd_docs.limit(0)
    scored = apply_quality_rules(odd_docs, fit_log_ratios(odd_docs, odd_docs))
    expected = [
        (*counts, not counts[-1])
        for counts in (expected_counts(*row) for row in EDGE_CASE_ROWS)
    ]
    assert_rows(scored.select("doc_id", *COUNT_COLUMNS, "kept"), expected)
    assert scored.filter("kept").count() == sum(row[-1] for row in expected)
    assert (
        set(fit_log_ratios(empty_docs, odd_docs))
        == set(fit_log_ratios(empty_docs, empty_docs))
        == {0.0}
    )
    assert apply_quality_rules(empty_docs, [0.0]).collect() == []
