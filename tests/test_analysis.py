"""Tests for district winners, party swing, vote transfers and approximate aggregations."""

from itertools import product

import numpy as np
import pytest

from tallyworks.analysis import parties, results
from tallyworks.errors import ConvergenceError, NoDataError
from tallyworks.plans import audits, reports
from tallyworks.plans.catalog import expected_sql
from tests.builders import PARTY_VOTES_SCHEMA, make_data_folder, make_warehouse_tables
from tests.checks import assert_rows, connect_duckdb, collect_sorted_rows


@pytest.fixture
def party_results(frame):
    """Return a factory that builds party results from ``(year, round, district, party, votes)``.

    The number of valid ballots defaults to 100.
    """

    def build(
        *votes: tuple, election_type: str = "Presidentielle", valid_ballots: int = 100
    ):
        rows = [(election_type, *vote, 200, 120, valid_ballots) for vote in votes]
        return results.party_results(frame(rows, PARTY_VOTES_SCHEMA))

    return build


def test_winner_has_highest_party_total_in_final_round(party_results):
    votes_df = party_results(
        *[(2022, 1, 1, "G", 30), (2022, 1, 1, "G", 30), (2022, 1, 1, "D", 40)],
        *[(2022, 1, 2, "C", 90), (2022, 2, 2, "G", 50), (2022, 2, 2, "D", 50)],
    )
    assert_rows(
        results.district_winners(votes_df).drop(*results.ELECTION_KEY),
        [(1, 1, "G", 60, 0.6, 0.6, False), (2, 2, "D", 50, 0.5, 0.6, True)],
    )


def test_all_parties_tie_without_valid_ballots(party_results):
    votes_df = party_results(
        (2022, 1, 1, "G", 9), (2022, 1, 1, "D", 1), valid_ballots=0
    )
    winners_df = results.district_winners(votes_df)
    assert collect_sorted_rows(winners_df, "winner_party", "vote_share", "tied") == [
        ("D", 0.0, True)
    ]


def test_swing_compares_only_consecutive_elections_per_district(party_results):
    votes_df = party_results(
        *[(2012, 1, 1, "G", 50), (2012, 1, 1, "D", 20), (2012, 1, 2, "G", 10)],
        *[(2017, 1, 1, "G", 25), (2017, 1, 1, "C", 0), (2022, 1, 2, "G", 70)],
    )
    assert_rows(
        results.party_swing(votes_df).select(
            "election_year", "party_label", "swing", "presence"
        ),
        [
            (2017, "G", -0.25, "both"),
            (2017, "D", -0.2, "gone"),
            (2017, "C", 0.0, "new"),
        ],
    )


def test_closest_races_require_two_parties_and_nonzero_votes(party_results):
    votes_df = party_results(
        *[
            (2022, 1, 1, "D", 9),
            (2022, 2, 1, "G", 10),
            (2022, 1, 2, "D", 0),
            (2022, 1, 2, "G", 0),
        ],
        *[(2022, 1, district, party, 7) for district in (3, 4, 5) for party in "GD"],
    )
    races_df = results.closest_races(votes_df, top=2)
    assert collect_sorted_rows(
        races_df, "race_rank", "district_code", "first_party"
    ) == [(1, 3, "D"), (2, 4, "D")]


def test_reports_on_empty_warehouse(spark, tmp_path):
    data_dir = make_data_folder(tmp_path, **make_warehouse_tables(spark))
    for job in (
        reports.latest_winners,
        reports.last_two_years,
        reports.party_swing,
        reports.district_flips,
        reports.cross_election_correlation,
        reports.runoff_vote_transfers,
        reports.export_round_datasets,
    ):
        assert job(spark, data_dir).collect() == []
    with pytest.raises(NoDataError):
        reports.flat_vote_view(spark, data_dir)


def test_round_datasets_are_exported_separately_with_profile(
    spark, small_data, out, caplog
):
    with caplog.at_level("INFO", "tallyworks"):
        combined_df = reports.export_round_datasets(spark, small_data, out)
    for name in ("round_1", "round_2"):
        written_df = spark.read.parquet(f"{out}/{name}/*")
        assert_rows(
            written_df,
            combined_df.filter(combined_df.dataset == name).drop("dataset").collect(),
        )
    assert spark.read.parquet(f"{out}/profile/*").count() == 11
    assert caplog.text.count("Row(bord_politique=") == 10


def test_runoff_transfers_recover_known_rates(party_results):
    true_rates = np.array([[0.9, 0.1], [0.0, 0.5], [0.2, 0.8]])
    first_round = np.random.default_rng(1).integers(0, 50, (30, 3)) * 10
    second_round = (first_round @ true_rates).round().astype(int)
    votes = [(2022, 1, 99, "ONLY-HERE", 5)]
    for district in range(30):
        votes += [
            (2022, 1, district, p, int(n))
            for p, n in zip("ABC", first_round[district])
            if n
        ]
        votes += [
            (2022, 2, district, p, int(n)) for p, n in zip("AC", second_round[district])
        ]
    estimated = collect_sorted_rows(parties.runoff_transfers(party_results(*votes)))
    totals = dict(zip("ABC", first_round.sum(axis=0)))
    assert [row[:4] for row in estimated] == [
        (a, b, 30, totals[a]) for a in "ABC" for b in "AC"
    ]
    assert [row[4] for row in estimated] == pytest.approx(true_rates.ravel(), abs=1e-5)


@pytest.mark.parametrize("seed", range(5))
def test_transfer_rates_minimize_squared_error_within_constraints(seed):
    rng = np.random.default_rng(seed)
    first_round = rng.random((40, 1)) * [5_000, 30] + rng.random((40, 2)) * [500, 10]
    second_round = first_round @ rng.uniform(-0.3, 1.0, (2, 2)) + rng.normal(
        0, 20, (40, 2)
    )
    vote_matrix = np.hstack([first_round, second_round])
    rates = parties.fit_transfer_rates(vote_matrix.T @ vote_matrix, n_sources=2)
    assert rates.min() >= 0 and rates.sum(axis=1).max() <= 1 + 1e-12

    rate_grid = [(a / 20, b / 20) for a in range(21) for b in range(21 - a)]
    trial_rates = np.array(list(product(rate_grid, repeat=2)))
    trial_rates = np.concatenate([trial_rates, 0.99 * rates + 0.01 * trial_rates])
    min_trial_error = (
        ((first_round @ trial_rates - second_round) ** 2).sum(axis=(1, 2)).min()
    )
    assert ((first_round @ rates - second_round) ** 2).sum() <= min_trial_error * (
        1 + 1e-5
    )


def test_transfer_fit_raises_when_not_converged():
    vote_matrix = np.random.default_rng(1).random((40, 4)) + 5
    with pytest.raises(ConvergenceError):
        parties.fit_transfer_rates(
            vote_matrix.T @ vote_matrix, n_sources=3, max_steps=1
        )


def test_transfers_and_correlation_scale_to_hundreds_of_parties(party_results):
    labels = [f"P{n:03d}" for n in range(600)]
    first_round = [(2022, 1, n, label, 100) for n, label in enumerate(labels)]
    second_round = [(2022, 2, n, "P000", n % 100) for n in range(600)]
    transfers_df = parties.runoff_transfers(party_results(*first_round, *second_round))
    assert_rows(
        transfers_df.select("from_party", "rate"),
        [(label, n % 100 / 100) for n, label in enumerate(labels)],
    )
    combined_df = party_results(*first_round).union(
        party_results(*first_round, election_type="Municipales")
    )
    assert collect_sorted_rows(parties.cross_election_correlation(combined_df)) == [
        (p, p, 1, None) for p in labels
    ]


def test_approx_turnout_quantiles_are_within_rank_tolerance(spark, medium_data):
    with connect_duckdb(medium_data) as conn:
        groups = conn.sql(
            """SELECT (annee, tour, code_departement), list_sort(list(votants / inscrits))
            FROM presidential_stations
            WHERE code_departement IS NOT NULL AND inscrits > 0 AND votants IS NOT NULL
            GROUP BY ALL"""
        ).fetchall()
    turnouts_by_group = dict(groups)
    quantiles = collect_sorted_rows(audits.approx_turnout_quantiles(spark, medium_data))
    assert len(quantiles) == 5 * len(turnouts_by_group)
    for *group, percentile, n_rows, turnout in quantiles:
        assert n_rows == len(turnouts_by_group[tuple(group)])
        ranks = [
            rank
            for rank, value in enumerate(turnouts_by_group[tuple(group)], 1)
            if value == turnout
        ]
        assert (
            min(abs(rank - percentile / 100 * n_rows) for rank in ranks)
            <= 0.01 * n_rows + 1
        )


def test_approx_roster_size_is_close_to_exact_count(spark, medium_data):
    with connect_duckdb(medium_data) as conn:
        exact_counts = conn.sql(
            f"""SELECT coalesce(annee || '/' || tour, annee::VARCHAR, 'all') AS scope,
                       count(*), count(DISTINCT candidate)
            FROM ({expected_sql("named_cells")})
            WHERE annee IS NOT NULL AND tour IS NOT NULL AND candidate <> ''
            GROUP BY ROLLUP (annee, tour) ORDER BY scope"""
        ).fetchall()
    assert collect_sorted_rows(audits.approx_roster_size(spark, medium_data)) == [
        (scope, n_cells, pytest.approx(n_names, rel=0.05, abs=2))
        for scope, n_cells, n_names in exact_counts
    ]


def test_approx_column_cardinality_is_close_to_exact_count(spark, medium_data):
    with connect_duckdb(medium_data) as conn:
        by_round = conn.table("presidential_stations").df().groupby(["annee", "tour"])
    non_null_counts = by_round.count()
    distinct_counts = by_round.nunique()
    estimates = collect_sorted_rows(
        audits.approx_column_cardinality(spark, medium_data)
    )
    assert len(estimates) == non_null_counts.size
    for year, round_no, column, n_non_null, estimate in estimates:
        assert n_non_null == non_null_counts[column][year, round_no]
        assert estimate == pytest.approx(
            distinct_counts[column][year, round_no], rel=0.1, abs=2
        )
        assert (estimate == 0) == (n_non_null == 0)
