"""Tests for near-duplicate grouping against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from tallyworks.llm import lsh_forest, prefix_join, set_links
from tallyworks.llm.components import find_component_roots
from tallyworks.llm.near_dedup import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    shingle_set,
)
from tests.checks import assert_rows, configured, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    expected_duplicate_groups,
    replace_random_words,
    generate_text,
)

SIGNATURES_SCHEMA = "doc_id long, paths binary, sketch binary"
SETS_SCHEMA = "neighbourhood long, doc_id long, members array<long>"
MANY_PARTITIONS_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "60",
}
SMALL_BATCHES_CONF = {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}


def compute_signatures(texts: list[str]) -> list[tuple]:
    shingle_sets = (shingle_set(text.encode(), 2) for text in texts)
    return [
        (n, *lsh_forest.compute_signature(shingles))
        for n, shingles in enumerate(shingle_sets)
    ]


def test_label_collision_rate_approximates_jaccard_similarity():
    members = np.random.default_rng(0).integers(
        2**64, size=(20, 1_000), dtype=np.uint64
    )
    paths = [
        [lsh_forest.compute_signature(subset)[0] for subset in (row[:800], row[200:])]
        for row in members
    ]
    labels = np.array([[list(a), list(b)] for a, b in paths]).reshape(
        20, 2, lsh_forest.NUM_TREES, -1
    )
    assert (labels[:, 0, :, 1:] == labels[:, 1, :, 1:]).mean() == pytest.approx(
        0.6, abs=0.02
    )


def test_region_depth_increases_with_path_density():
    common_prefix_lengths = np.array([4, 0, *[6] * lsh_forest.REGION_SIZE, 1])
    expected = [3, 3, *[7] * (lsh_forest.REGION_SIZE + 1), 3]
    assert lsh_forest.region_depths(common_prefix_lengths).tolist() == expected


def test_finds_candidate_pairs_across_partitions(spark, frame):
    text = generate_text(1, 100)
    with configured(spark, MANY_PARTITIONS_CONF):
        pairs = lsh_forest.candidate_pairs(
            frame(compute_signatures([text, f"{text} more"]), SIGNATURES_SCHEMA), 0.8
        )
        assert {tuple(sorted(pair)) for pair in pairs.collect()} == {(0, 1)}


def test_candidate_count_is_linear_in_cluster_size(frame):
    base = generate_text("crowd", 150)
    signatures = frame(
        compute_signatures([replace_random_words(base, n, 1) for n in range(3_000)]),
        SIGNATURES_SCHEMA,
    )
    assert (
        lsh_forest.candidate_pairs(signatures, 0.8).count()
        < 3_000 * 3 * lsh_forest.NUM_TREES
    )


def test_finds_chain_and_star_components_across_small_batches(spark, frame):
    edges = [(n + 1, n) for n in range(300)] + [(9_999, n) for n in range(1_000, 1_300)]
    edges.append((-1, -1))
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}):
        roots = collect_sorted_rows(
            find_component_roots(frame(edges, "a long, b long").repartition(8), 60)
        )
    star_nodes = [*range(1_000, 1_300), 9_999]
    assert roots == [
        (-1, -1),
        *((n, 0) for n in range(301)),
        *((n, 1_000) for n in star_nodes),
    ]


def test_similarity_threshold_is_inclusive_and_grouping_is_transitive(docs_of):
    def make_text(group: int, start: int, end: int) -> str:
        return " ".join(f"g{group}w{n}" for n in range(start, end + 1))

    texts = [make_text(n, 0, size) for n in range(200) for size in (100, 80 - n % 2)]
    texts += [make_text(-1, start, start + 100) for start in range(200, -1, -10)]
    texts += ["One", "one ", "ONE two", "one  TWO", "É", "é"]
    expected = expected_duplicate_groups(enumerate(texts), 2)
    assert sum(not is_kept for *_, is_kept in expected) == 100 + 20 + 2
    assert_rows(find_near_duplicate_groups(docs_of(*texts), shingle_words=2), expected)


def test_cluster_spanning_many_blocks_matches_brute_force(docs_of):
    base = generate_text("crowd", 150)
    outliers = [replace_random_words(base, n, 10) for n in range(80)]
    texts = [replace_random_words(base, -n, 1 + n % 6) for n in range(1, 150)] + [
        base
    ] * 50
    texts += outliers + [
        replace_random_words(text, "twin", 7) for text in outliers[::2]
    ]
    expected = expected_duplicate_groups(enumerate(texts), 2)
    assert sum(is_kept for *_, is_kept in expected) > 40
    assert_rows(
        find_near_duplicate_groups(docs_of(*texts), shingle_words=2, block_size=25),
        expected,
    )


def test_documents_sharing_only_a_template_skip_cross_block_comparison(
    docs_of, monkeypatch
):
    remaining_counts = []
    original_fn = set_links._meetings

    def record_count_and_delegate(sets):
        remaining_counts.append(sets.count())
        return original_fn(sets)

    monkeypatch.setattr(set_links, "_meetings", record_count_and_delegate)
    template = generate_text("template", 100)
    texts = [
        " ".join([template, *(f"p{n}w{k}" for k in range(15))]) for n in range(200)
    ]
    groups = find_near_duplicate_groups(docs_of(*texts), shingle_words=2, block_size=25)
    assert groups.filter("kept").count() == 200 and remaining_counts == [0]


def test_finds_duplicate_pair_among_many_documents_sharing_a_passage(spark):
    passage = " ".join(f"shared{n}" for n in range(101))
    suffix_expr = (
        "transform(sequence(1, IF(id < 2, 12, 80)), n -> concat('tail', id, 'w', n))"
    )
    docs = spark.range(2 + 100_000).selectExpr(
        "id AS doc_id", f"concat_ws(' ', '{passage}', {suffix_expr}) AS text"
    )
    groups = find_near_duplicate_groups(docs, shingle_words=2)
    assert collect_sorted_rows(groups.filter("NOT kept")) == [(1, 112, 0, False)]


@pytest.mark.parametrize("settings", [MANY_PARTITIONS_CONF, SMALL_BATCHES_CONF])
def test_reports_oversized_cluster_members_across_partitions_and_batches(
    spark, frame, settings
):
    size = lsh_forest.REGION_SIZE
    texts = [generate_text("fits", 50)] * size + [generate_text("crowded", 50)] * (
        size + 1
    )
    with configured(spark, settings):
        pairs = lsh_forest.candidate_pairs(
            frame(compute_signatures(texts), SIGNATURES_SCHEMA), 0.8
        )
        assert collect_sorted_rows(pairs.filter("a = b")) == [
            (n, n) for n in range(size, len(texts))
        ]


@pytest.mark.parametrize("min_percent", [50, 80, 100])
def test_prefix_join_matches_brute_force(frame, min_percent):
    rng = random.Random(min_percent)
    sets = [
        set(rng.choices(range(20), range(1, 21), k=rng.randint(1, 30)))
        for _ in range(400)
    ]
    sets = [
        members | {-n} if n % 3 else members
        for n, members in enumerate(sets + sets[:20])
    ]
    sets.append(sets[0])
    expected = [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if a % 50 != b % 50
        and 100 * len(sets[a] & sets[b]) >= min_percent * len(sets[a] | sets[b])
    ]
    rows = [(n % 50, n, list(members)) for n, members in enumerate(sets)]
    pairs = prefix_join.find_cross_neighbourhood_pairs(
        frame(rows, SETS_SCHEMA), min_percent
    ).collect()
    assert expected and sorted(tuple(sorted(pair)) for pair in pairs) == expected


def test_handles_edge_cases_and_empty_input(odd_docs):
    rows_by_length = sorted(EDGE_CASE_ROWS, key=lambda row: len(row[1] or ""))
    expected = expected_duplicate_groups(
        (row for row in rows_by_length if row[0] is not None), 5
    )
    assert_rows(find_near_duplicate_groups(odd_docs), expected)
    assert find_near_duplicate_groups(odd_docs.limit(0)).collect() == []


def test_keeps_one_row_per_duplicate_group(odd_docs):
    deduplicated = drop_near_duplicates(odd_docs)
    assert deduplicated.columns == odd_docs.columns
    assert collect_sorted_rows(deduplicated, "doc_id") == list(
        zip([None, None, -8, 1, 2, 3, 4, 5, 6, 2**62])
    )
