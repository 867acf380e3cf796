"""Tests for the generic operators, checked against brute-force reference implementations."""

import random
import statistics
from itertools import combinations, groupby

import numpy as np
import pandas as pd
import pytest

from tallyworks.errors import MissingColumnsError, TooManyValuesError
from tallyworks.operators import frames, joins, numbering, similarity, slots
from tallyworks.operators import statistics as figures
from tallyworks.operators.components import connected_components
from tests.brute_force import edit_distance, lowest_reachable
from tests.checks import assert_rows, configured, collect_sorted_rows

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture(autouse=True)
def many_partitions(spark):
    with configured(spark, NO_COALESCE_CONF):
        yield


def test_row_numbers_are_ordered_across_partitions(frame):
    values = random.Random(1).sample(range(10**6), 2_000)
    numbered_df = numbering.number_rows(
        frame(zip(values), "value int"), "n", ["value"], start=2**40
    )
    assert collect_sorted_rows(numbered_df) == [
        (value, 2**40 + n) for n, value in enumerate(sorted(values))
    ]


def test_unordered_row_numbers_are_contiguous_with_empty_partitions(spark):
    df = spark.range(0, 1_000, numPartitions=10).where("id < 50 OR id >= 700")
    assert collect_sorted_rows(numbering.number_rows(df, "n"), "n") == list(
        zip(range(350))
    )
    assert numbering.number_rows(df.limit(0), "n", ["id"]).collect() == []


def test_each_group_is_numbered_from_zero(frame):
    rows = [("hot", n) for n in range(900)] + [(f"g{n % 7}", n) for n in range(100)]
    df = frame(rows, "key string, value int")
    numbered_df = numbering.number_rows_within_groups(df, "n", ["key"], ["value"])
    groups = groupby(sorted(rows), key=lambda row: row[0])
    assert_rows(
        numbered_df, [(*row, n) for _, group in groups for n, row in enumerate(group)]
    )


def test_first_and_last_per_key_preserve_nulls(frame):
    df = frame(
        [(1, 1, None), (1, 2, "b"), (2, 5, "c"), (2, 9, None)],
        "key int, n int, v string",
    )
    assert_rows(joins.first_per_key(df, ["key"], ["n"]), [(1, 1, None), (2, 5, "c")])
    assert_rows(joins.last_per_key(df, ["key"], ["n"]), [(1, 2, "b"), (2, 9, None)])


def test_slots_unpivot_and_pivot_round_trip(frame):
    wide_df = frame(
        [(1, "A", "a", 5, None, None, 7), (2, None, None, None, "B", "b", None)],
        "id int, nom string, prenom string, voix int, nom2 string, prenom2 string, voix2 int",
    )
    long_df = slots.unpivot_slots(wide_df, ["id"])
    assert_rows(
        long_df, [(1, 1, "A", "a", 5), (1, 2, None, None, 7), (2, 2, "B", "b", None)]
    )
    assert_rows(
        slots.pivot_slots(long_df, slots.SLOT_FIELDS, [1, 2]), wide_df.collect()
    )
    with pytest.raises(MissingColumnsError, match="nom2"):
        slots.get_slot_numbers(wide_df.drop("nom2"))


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(frames.collect_bounded(spark.range(5), "ids", at_most=5)) == 5
    with pytest.raises(TooManyValuesError):
        frames.collect_bounded(spark.range(6), "ids", at_most=5)


def test_medians_are_exact_for_odd_even_single_row_and_large_groups(frame):
    rng = random.Random(2)
    groups = {10: [float(n) for n in range(10)]}
    for size in (1, 2, 7, 900):
        groups[size] = [rng.choice([0.5, rng.random()]) for _ in range(size)]
    rows = [(size, value, n) for size in groups for n, value in enumerate(groups[size])]
    df = frame(rows, "size int, value double, id int")
    assert_rows(
        figures.with_group_median(df, ["size"], "value", "id"),
        [
            (size, value, n, statistics.median(groups[size]), size)
            for size, value, n in rows
        ],
    )


def test_correlations_use_pairwise_complete_rows(spark):
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame({"a": rng.normal(size=60), "constant": 0.1, "empty": np.nan})
    pdf["b.2"] = (pdf["a"] + rng.normal(size=60)).mask(rng.random(60) < 0.3)
    pdf["once"] = [1.0] + [np.nan] * 59
    df = spark.createDataFrame(pdf).replace(np.nan, None)
    matrix_df = figures.correlation_matrix(df, list(pdf))
    expected = pdf.corr().replace(np.nan, None)
    not_null = pdf.notna()
    assert_rows(
        matrix_df,
        [
            (a, b, (not_null[a] & not_null[b]).sum(), expected[a][b])
            for a in pdf
            for b in pdf
        ],
    )


def test_profile_columns_handles_empty_and_populated_tables(frame):
    schema = "n bigint, `the.name` string"
    assert_rows(
        figures.profile_columns(frame([], schema)),
        [
            ("n", 1, "bigint", 0, 0, None, None),
            ("the.name", 2, "string", 0, 0, None, None),
        ],
    )
    assert_rows(
        figures.profile_columns(frame([(-1, ""), (4, None), (4, None)], schema)),
        [("n", 1, "bigint", 3, 3, -1, 4), ("the.name", 2, "string", 3, 1, None, None)],
    )


def generate_misspelt_texts(seed: int, count: int) -> list[str]:
    """Generate near-duplicate strings, from empty to long, by applying random edits."""
    rng = random.Random(seed)
    alphabet = "abé\N{GRINNING FACE} "
    texts = {"", "a", "abé", "aaaaaaaaaaaa", "ORME Lise", "DE LA HAIE-DES-PINS " * 3}
    while len(texts) < count:
        text = rng.choice(sorted(texts))
        position = rng.randint(0, len(text))
        inserted = rng.choice(["", *alphabet])
        texts.add(text[:position] + inserted + text[position + rng.randint(0, 1) :])
    return sorted(texts)


@pytest.mark.parametrize(
    ("segments", "crowd_size"),
    [(2, 999), (3, 999), (5, 999), (12, 999), (2, 5), (6, 1)],
)
def test_join_within_two_edits_matches_brute_force(frame, segments, crowd_size):
    queries = generate_misspelt_texts(4, 150)
    entries = generate_misspelt_texts(5, 150)
    input_dfs = frame(zip(queries), "query string"), frame(zip(entries), "entry string")
    matches_df = similarity.join_within_two_edits(
        *input_dfs, segments=segments, crowd_size=crowd_size
    )
    scored_pairs = ((q, e, edit_distance(q, e, 2)) for q in queries for e in entries)
    assert_rows(matches_df, [pair for pair in scored_pairs if pair[2] <= 2])


def test_shared_suffix_does_not_produce_quadratic_candidate_pairs(spark):
    size = 5_000
    entries = spark.range(size).selectExpr(
        "left(md5(string(id)), 12) || repeat(' X', 15) AS entry"
    )
    queries = entries.selectExpr("'É' || entry AS query")
    pairs = similarity.find_candidate_matches(queries, entries)
    assert pairs.where("query = 'É' || entry").distinct().count() == size
    assert pairs.count() < 50 * size


def test_one_edit_edges_yield_same_components_as_brute_force(frame):
    texts = generate_misspelt_texts(6, 400)[::2]
    edges = similarity.find_one_edit_edges(frame(zip(texts), "text string")).collect()
    reference_edges = [
        pair for pair in combinations(texts, 2) if edit_distance(*pair, 1) == 1
    ]
    assert lowest_reachable(edges) == lowest_reachable(reference_edges)


def test_connected_components_handles_chains_stars_and_cycles(frame):
    rng = random.Random(8)
    nodes = rng.sample(range(10**6), 900)
    edges = list(zip(nodes[:299], nodes[1:300]))
    edges += [(nodes[300], neighbor) for neighbor in nodes[300:600]]
    edges += [tuple(rng.choices(nodes[600:], k=2)) for _ in range(200)]
    expected = [
        (node, root) for node, root in lowest_reachable(edges).items() if node != root
    ]
    assert_rows(
        connected_components(frame(edges + edges[:50], "a int, b int")), expected
    )
    assert connected_components(frame([], "a int, b int")).collect() == []
