"""Test jobs against hand-computed results on small datasets with ties, nulls and duplicates."""

import pytest
from pyspark.sql.functions import expr

from tallyworks.plans import audits, features, ingest, names, reports
from tallyworks.warehouse.schema import (
    CANDIDATES,
    DISTRICTS,
    ELECTIONS,
    PARTIES,
    TURNOUT,
    VOTES,
)
from tests.builders import (
    LOOKUP_SCHEMA,
    RULES_SCHEMA,
    SHEET_ROWS_SCHEMA,
    STATIONS_SCHEMA,
    election_night_time,
    make_data_folder,
    make_sheet_row,
    make_station_row,
    make_warehouse_tables,
)
from tests.checks import assert_rows, configured, collect_sorted_rows

P, M = "Presidentielle", "Municipales"
SCHEMAS = {
    "presidential_stations": STATIONS_SCHEMA,
    "municipal_stations": SHEET_ROWS_SCHEMA,
    "party_lookup": LOOKUP_SCHEMA,
    "surname_rules": RULES_SCHEMA,
    "roster_lines": "line_no bigint, line_text string",
}


@pytest.fixture
def folder(spark, frame, tmp_path):
    """Return a factory that builds a data folder from the given rows, with other tables empty."""

    def build(**rows: list[tuple]) -> str:
        inputs = {
            name: frame(rows.get(name, []), schema) for name, schema in SCHEMAS.items()
        }
        return make_data_folder(
            tmp_path, **inputs, **make_warehouse_tables(spark, **rows)
        )

    return build


def build_warehouse_rows(*contests: tuple) -> dict[str, list[tuple]]:
    """Build warehouse rows from ``(type, year, round, district, {party: votes})`` tuples.

    Each contest has 100 valid ballots.
    """
    parties = sorted({party for *_, votes in contests for party in votes})
    facts = [
        (parties.index(party), n, count)
        for n, (*_, votes) in enumerate(contests)
        for party, count in votes.items()
    ]
    return {
        PARTIES: list(enumerate(parties)),
        CANDIDATES: [(n, n, party, "Camille") for n, party in enumerate(parties)],
        ELECTIONS: [(n, *contest[:3]) for n, contest in enumerate(contests)],
        DISTRICTS: [(n, contest[3]) for n, contest in enumerate(contests)],
        TURNOUT: [(n, n, n, 200, 80, 120, 100, 20) for n in range(len(contests))],
        VOTES: [(n, *fact) for n, fact in enumerate(facts)],
    }


def test_rollup_uses_latest_report_per_station(spark, folder):
    recount = make_station_row(
        2,
        ("ORNE", "", 30),
        ("PIN", "", 10),
        code_bureau="1",
        received_at=election_night_time(9),
    )
    stations = [
        make_station_row(
            1, ("ORME", "", 999), code_bureau="1", received_at=election_night_time(9)
        ),
        recount,
        recount,
        make_station_row(
            3, ("ORME", "", 888), code_bureau="1", received_at=election_night_time(8)
        ),
        make_station_row(
            4, ("ORME", "", 10), ("PIN", "", None), code_circonscription=2
        ),
        make_station_row(5, ("ORME", "", -10), code_departement="07"),
        make_station_row(6, code_commune=None),
        make_station_row(7, code_circonscription=None),
    ]
    rules = [("ORME", None, "G"), ("ORNE", "ORME", None)]
    data_dir = folder(presidential_stations=stations, surname_rules=rules)
    assert_rows(
        reports.results_rollup(spark, data_dir).drop("annee", "tour"),
        [
            ("district", "75/1", "G", 30, 0.75),
            ("district", "75/1", "Unknown", 10, 0.25),
            ("district", "75/2", "G", 10, 1.0),
            ("district", "07/1", "G", -10, 0.0),
            ("department", "75", "G", 40, 0.8),
            ("department", "75", "Unknown", 10, 0.2),
            ("department", "07", "G", -10, 0.0),
            ("nation", "all", "G", 30, 0.75),
            ("nation", "all", "Unknown", 10, 0.25),
        ],
    )


def test_turnout_outliers_deviate_from_median_by_more_than_25_points(spark, folder):
    voter_counts = [25, 50, 75, 125, 150, 300]
    stations = [
        make_station_row(n, votants=count)
        for n, count in enumerate(voter_counts, start=1)
    ] * 2
    stations += [
        make_station_row(7, votants=None),
        make_station_row(8, inscrits=0),
        make_station_row(9, code_bureau=None),
    ]
    stations.append(
        make_station_row(
            10, votants=0, code_bureau="0003", received_at=election_night_time(0)
        )
    )
    assert_rows(
        audits.station_turnout_outliers(spark, folder(presidential_stations=stations)),
        [(1, 2022, 1, 1, 0.125, 0.5, 6), (6, 2022, 1, 1, 1.5, 0.5, 6)],
    )


def test_missing_station_reports_compares_rounds_within_each_year(spark, folder):
    stations = [
        *(
            make_station_row(round_no, code_bureau="both", tour=round_no)
            for round_no in (1, 2)
        ),
        make_station_row(3, code_bureau="both", annee=2017, tour=2),
        make_station_row(4, code_bureau="first", received_at=election_night_time(1)),
        make_station_row(
            5,
            code_bureau="first",
            received_at=election_night_time(1),
            inscrits=None,
            code_circonscription=9,
        ),
        make_station_row(6, code_bureau="first", received_at=election_night_time(0)),
        make_station_row(7, code_bureau="first", tour=3),
        make_station_row(8, code_bureau=None),
    ]
    assert_rows(
        audits.missing_station_reports(
            spark, folder(presidential_stations=stations * 2)
        ),
        [
            (2017, "75", "056", "both", 1, 1, 200),
            (2022, "75", "056", "first", 2, 9, None),
        ],
    )


def test_district_code_conflict_resolves_to_department_with_most_rows(spark, folder):
    departments = ["7", "07", "2A", None]
    stations = [
        make_station_row(n, code_departement=code) for n, code in enumerate(departments)
    ]
    stations += [stations[2]] * 2 + [
        make_station_row(4, libelle_circonscription="la 1ere")
    ]
    for n, code in [(5, "07"), (6, "75"), (7, "75")]:
        stations.append(
            make_station_row(n, code_departement=code, libelle_circonscription="12eme")
        )
    stations.append(make_station_row(8, libelle_circonscription="3eme"))
    tied_rows = [(1, "07", 1, True), (1, "2A", 1, False), (1, "7", 1, False)]
    assert_rows(
        audits.district_code_conflicts(spark, folder(presidential_stations=stations)),
        [*tied_rows, (12, "07", 1, False), (12, "75", 2, True)],
    )


def test_municipal_turnout_reports_totals_for_first_file_and_all_files(spark, folder):
    rows = [
        *[make_sheet_row("a", 2)] * 2,
        make_sheet_row("Z", 2, nb_inscr=50, nb_votant=None, nb_nul=None, nb_bl_nul=7),
        make_sheet_row("A", 2, tour=None),
        make_sheet_row("a", 3, num_circ=2, nb_inscr=-1),
    ]
    assert_rows(
        reports.municipal_turnout_across_files(spark, folder(municipal_stations=rows)),
        [
            (2020, 1, 1, 2, "data/2020/1/Z", 50, 58, 250, 130, 120, 174, 11, 0.48),
            (2020, 1, 2, 1, "data/2020/1/a", -1, 58, -1, -61, 60, 58, 2, 0.0),
        ],
    )


def test_reconciliation_classifies_votes_as_mapped_recovered_or_lost(spark, folder):
    cells = [
        ("ORME Lise", "1"),
        ("PÎN Luc", "2"),
        ("IF Zoé", "4"),
        ("NUL Paul", "8"),
        (" ", None),
    ]
    data_dir = folder(
        municipal_stations=[
            make_sheet_row("a", 2, *cells),
            make_sheet_row("b", 2, ("NUL Paul", "16")),
            make_sheet_row("c", 2, ("PIN Luc", "32"), num_circ=2),
        ],
        party_lookup=[("ORME Lise", "G"), ("PIN Luc", "D")],
        candidats=[(1, 1, "if ", "ZOE"), (2, 1, "IF", "Zoe")],
    )
    assert_rows(
        audits.reconcile_municipal_votes(spark, data_dir),
        [(2020, 1, 1, 31, 1, 6, 24, 2), (2020, 1, 2, 32, 32, 0, 0, 0)],
    )


def test_summed_valid_ballots_cover_votes_unless_source_file_undercounts(spark, folder):
    rows = [make_sheet_row(name, 2, ("ORME Lise", "58")) for name in "ab"]
    rows.append(make_sheet_row("c", 2, ("ORME Lise", "58"), num_circ=2, nb_exprim=None))
    data_dir = folder(municipal_stations=rows, party_lookup=[("ORME Lise", "G")])
    facts_df = ingest.ingest_all_summed_counts(spark, data_dir)
    assert collect_sorted_rows(facts_df, "district_code", "voix", "exprimes") == [
        (1, 116, 116),
        (2, 58, 0),
    ]


def test_warehouse_reconciliation_joins_on_normalized_names(spark, folder):
    data_dir = folder(
        presidential_stations=[make_station_row(1)],
        surname_rules=[("ORME", None, "G"), ("LE SAULE", None, "D")],
        bords_politiques=[(1, "g ")],
        candidats=[(1, 1, "Ormé", "LISE"), (2, 1, "PIN", "Luc"), (3, 1, "Pin", "Luc")],
        scrutins=[(1, "présidentielle", 2022, 1)],
        circonscriptions=[(1, 1), (2, 1)],
        scrutins_circonscriptions=[
            (1, 1, 1, 200, 50, 150, 145, 5),
            (2, 1, 2, 0, 0, 0, 0, 0),
        ],
        votes=[(1, 1, 1, 60), (2, 1, 2, 40), (3, 3, 1, 0), (4, 2, 1, 0), (5, 9, 1, 7)],
    )
    assert_rows(
        ingest.reconcile_warehouse_with_sources(spark, data_dir).drop(
            "annee", "tour", "district_code"
        ),
        [
            (P, "ORME", "Lise", "both", 2, 100, 100, True, True, False),
            (P, "LE SAULE", "Noé", "fresh_only", 0, None, 45, None, None, None),
            (
                "présidentielle",
                "Pin",
                "Luc",
                "stored_only",
                2,
                0,
                None,
                None,
                None,
                None,
            ),
        ],
    )


def test_roster_matching_ignores_case_and_accents(spark, folder):
    lines = ["\tORME Lise\xa0", "orme lise", "orme lise", " ", "ORME  Lise", "OR% Lise"]
    data_dir = folder(
        roster_lines=list(enumerate(lines)),
        candidats=[
            (8, 1, "ORME ", "Lise "),
            (5, 1, "Orme\N{COMBINING ACUTE ACCENT}", "Lise"),
        ],
    )
    assert collect_sorted_rows(names.match_names_collated(spark, data_dir)) == [
        (0, "ORME Lise", 2, 5, True),
        (1, "orme lise", 2, 5, False),
        (2, "orme lise", 2, 5, False),
        (4, "ORME  Lise", 0, None, False),
        (5, "OR% Lise", 0, None, False),
    ]


def test_parties_conflict_when_normalized_names_differ_or_one_is_missing(spark, folder):
    lookup = [
        ("ORME Lise", "g "),
        ("ormé lise ", "D"),
        ("Lise ORME", "C"),
        ("PIN Luc", "G"),
    ]
    data_dir = folder(
        bords_politiques=[(1, "G")],
        candidats=[(1, 1, "ORME ", "Lise"), (2, 9, "PIN", "Luc")],
        party_lookup=lookup,
    )
    assert collect_sorted_rows(names.candidate_party_conflicts(spark, data_dir)) == [
        (1, "ormé lise ", "G", "D"),
        (2, "PIN Luc", None, "G"),
    ]


def test_multiline_header_is_treated_as_single_name(spark, folder, tmp_path, out):
    cells = [("Mme ORME\nLise", "1"), ("M. PIN Luc ", None), (None, "1"), (" ", "1")]
    data_dir = folder(
        municipal_stations=[
            make_sheet_row("a", 2, *cells),
            make_sheet_row("b", 2, *cells, annee=None),
        ],
        party_lookup=[("ORME\nLise", "G"), ("Pin Luc", "D")],
    )
    assert collect_sorted_rows(names.audit_sheet_names(spark, data_dir, out)) == [
        ("PIN Luc", "missing_from_lookup", 1),
        ("Pin Luc", "unused_in_lookup", 0),
    ]
    roster_text = "".join(
        file.read_text() for file in sorted(tmp_path.glob("out/roster/*/part-*"))
    )
    assert roster_text.splitlines() == [r"ORME\nLise", "PIN Luc"]


def test_latest_winners_uses_latest_year_with_votes(spark, folder):
    tables = build_warehouse_rows(
        (P, 2017, 1, 3, {"G": 99}),
        (P, 2022, 1, 1, {"C": 90}),
        (P, 2022, 2, 1, {"G": 50, "D": 50}),
        (P, 2022, 1, 2, {"G": 60, "D": 40}),
        (P, 2027, 1, 1, {}),
        (M, 2026, 1, 1, {"C": 1}),
    )
    assert collect_sorted_rows(reports.latest_winners(spark, folder(**tables))) == [
        (P, 2022, 1, 2, "D", 50, 0.5, 0.6, True),
        (P, 2022, 2, 1, "G", 60, 0.6, 0.6, False),
    ]


def test_last_two_years_excludes_years_without_votes(spark, folder):
    contests = [
        (P, year, round_no, 1, {"G": 0})
        for year in (2007, 2012, 2022)
        for round_no in (1, 2)
    ]
    tables = build_warehouse_rows(
        *contests, (P, 2017, 1, 1, {}), (M, 2020, 1, 1, {"G": 1}), (M, 2026, 1, 1, {})
    )
    assert collect_sorted_rows(reports.last_two_years(spark, folder(**tables))) == [
        (M, 1, None, 2020, False),
        (P, 3, 2012, 2022, True),
    ]


def test_district_flips_compares_consecutive_elections(spark, folder):
    tables = build_warehouse_rows(
        *((P, 2017, 1, district, {"G": 60, "D": 40}) for district in (1, 2, 3, 4)),
        (P, 2012, 1, 5, {"G": 1}),
        (P, 2022, 1, 1, {"G": 50, "D": 50}),
        (P, 2022, 1, 2, {"G": 90}),
        (P, 2022, 2, 2, {"G": 10, "D": 20}),
        (P, 2022, 1, 3, {"G": 1}),
        (P, 2022, 1, 5, {"D": 1}),
    )
    assert_rows(
        reports.district_flips(spark, folder(**tables)),
        [(P, 2022, "G", "D", 2017, 2, 2 / 3), (P, 2022, "G", "G", 2017, 1, 1 / 3)],
    )


def test_vote_share_correlation_uses_districts_where_both_parties_ran(spark, folder):
    tables = build_warehouse_rows(
        (M, 2020, 1, 1, {"G": 10, "C": 7}),
        (M, 2020, 1, 2, {"G": 20, "C": 7}),
        (M, 2020, 1, 3, {"G": 30}),
        (M, 2020, 2, 3, {"C": 99}),
        (M, 2014, 1, 4, {"G": 99}),
        (P, 2022, 1, 1, {"G": 10}),
        (P, 2022, 1, 2, {"G": 30}),
        (P, 2022, 1, 3, {"G": 20, "D": 5}),
        (P, 2022, 1, 4, {"G": 0}),
    )
    assert_rows(
        reports.cross_election_correlation(spark, folder(**tables)),
        [("G", "G", 3, 0.5), ("C", "G", 2, None), ("G", "D", 1, None)],
    )


def test_one_hot_encodes_unseen_party_as_all_zeros(spark, folder):
    tables = build_warehouse_rows(
        (P, 2012, 1, 1, {"NEW": 1}),
        (P, 2017, 1, 1, {"c": 0, "D": 1, "E": 1, "F": 1}),
        (P, 2017, 2, 2, {"G": 1}),
        *((P, 2022, round_no, 1, {"G": 1, "NEW": 1}) for round_no in (1, 2)),
    )
    with configured(spark, {"spark.tallyworks.maxListedValues": "4"}):
        encoded = collect_sorted_rows(features.one_hot_parties(spark, folder(**tables)))
    assert [row[2:4] for row in encoded] == list(zip("DEFGc", range(5))) * 2
    assert [row for row in encoded if row[4]] == [(1, "G", "G", 3, 1)]


def test_baseline_models_predict_previous_winners(spark, folder):
    tables = build_warehouse_rows(
        (P, 2022, 1, 1, {"G": 60, "D": 40, "C": 0}),
        (P, 2022, 1, 2, {"G": 50, "D": 50}),
        (P, 2017, 1, 1, {"D": 90}),
        (P, 2017, 2, 1, {"G": 30, "D": 20}),
        (M, 2014, 1, 1, {"G": 1}),
        (M, 2020, 1, 1, {"G": 5, "D": 5}),
        (M, 2020, 1, 2, {"D": 1}),
    )
    matrices_df = features.baseline_confusion_matrices(spark, folder(**tables))
    cell_counts = expr(
        "sort_array(collect_list(struct(actual, predicted, n_rows))).n_rows"
    )
    assert collect_sorted_rows(matrices_df.groupBy("model").agg(cell_counts)) == [
        ("always_lost", [3, 0, 2, 0]),
        ("latest_municipal", [2, 1, 1, 1]),
        ("previous_presidential", [3, 0, 1, 1]),
    ]
