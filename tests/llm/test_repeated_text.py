"""Tests for both substring deduplication methods against a brute-force index of all windows."""

import random
from functools import partial

import pytest
from pyspark.sql import DataFrame

from tallyworks.errors import TallyError
from tallyworks.llm import jobs
from tallyworks.llm.substring_dedup import remove_repeated_windows
from tallyworks.llm.suffix_dedup import remove_repeated_passages
from tests.checks import configured, sort_rows, collect_sorted_rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_ROWS,
    replace_random_words,
    generate_text,
    split_on_whitespace,
    expected_window_dedup,
)

METHODS = pytest.mark.parametrize(
    ("remove", "length"),
    [(remove_repeated_windows, 13), (remove_repeated_passages, 50)],
)
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def collect_dedup_results(deduplicated: DataFrame) -> list[tuple]:
    rows = deduplicated.select("doc_id", "n_words", "n_removed", "text").collect()
    return sort_rows((*row[:3], split_on_whitespace(row.text)) for row in rows)


@METHODS
def test_keeps_first_occurrence_and_repeats_below_min_length(docs_of, remove, length):
    words = [f"w{n}" for n in range(length)]
    passage = " ".join(words)
    short_passage = " ".join(words[1:])
    texts = (
        f"{passage} and {passage}",
        f"a\n{'  '.join(words)}\tb  c",
        f"a {short_passage}",
        passage.upper(),
    )
    assert collect_sorted_rows(
        remove(docs_of(*texts)), "doc_id", "text", "removed_spans"
    ) == [
        (0, texts[0], []),
        (1, "a\nb  c", [(1, 1 + length)]),
        (2, texts[2], []),
        (3, texts[3], []),
    ]


@pytest.mark.parametrize(
    "remove",
    [
        partial(remove_repeated_windows, window=9, bucket_bytes=100),
        partial(remove_repeated_passages, min_words=9, seed_words=3, slice_size=7),
        partial(remove_repeated_passages, min_words=9, seed_words=1),
    ],
)
def test_removes_overlapping_and_periodic_repeats_across_partitions(
    spark, frame, remove
):
    rng = random.Random(5)
    ids = rng.sample(range(-500, 500), 150)
    rows = [
        (n, " ".join(rng.choices("abc", [6, 3, 1], k=rng.randint(0, 70)))) for n in ids
    ]
    with configured(spark, NO_COALESCE_CONF):
        assert collect_dedup_results(remove(frame(rows, DOCS_SCHEMA))) == sort_rows(
            expected_window_dedup(rows, 9)
        )


@METHODS
def test_deduplicates_high_frequency_passage(spark, frame, remove, length):
    passage = generate_text("common", 130)
    rows = [
        (
            n,
            f"{generate_text(n, 20)} {replace_random_words(passage, n, n % 2) if n % 3 == 0 else ''} {generate_text(-n, 20)}",
        )
        for n in range(1, 900)
    ]
    with configured(spark, NO_COALESCE_CONF):
        assert collect_dedup_results(remove(frame(rows, DOCS_SCHEMA))) == sort_rows(
            expected_window_dedup(rows, length)
        )


@METHODS
def test_handles_edge_cases_and_empty_input(odd_docs, remove, length):
    deduplicated = remove(odd_docs)
    assert collect_dedup_results(deduplicated) == sort_rows(
        expected_window_dedup(EDGE_CASE_ROWS, length)
    )
    assert set(collect_sorted_rows(deduplicated, "text_key", "found")) == {
        ("extra", "extra")
    }
    assert remove(odd_docs.limit(0)).collect() == []


def test_repeated_passages_job_matches_brute_force(spark, medium_data, stored):
    expected = expected_window_dedup(
        [(row["doc_id"], row["text"]) for row in stored(medium_data)], 50
    )
    assert any(0 < n_removed < n_words for _, n_words, n_removed, _ in expected)
    assert collect_dedup_results(
        jobs.repeated_passages(spark, medium_data)
    ) == sort_rows(expected)


def test_rejects_seed_longer_than_min_passage_length(docs_of):
    with pytest.raises(TallyError, match="seed_words"):
        remove_repeated_passages(docs_of("text"), min_words=5)
